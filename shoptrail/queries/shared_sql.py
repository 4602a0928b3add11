"""Common table expressions (CTEs) shared by the DuckDB queries."""

EVENT_NAMES_SQL = "('OrderCreated', 'OrderValidated', 'OrderApproved', 'OrderShipped', 'OrderCompleted')"
UUID_PATTERN = (
    "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
)
LOG_TIME_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}"
_HEADER_PATTERN = rf"(?s)^({LOG_TIME_PATTERN}) +([^ ]+) ([^ ]+) --- \[([^\]]*)\]"


def days_between(start: str, end: str) -> str:
    """Build a SQL expression for the number of elapsed 24-hour periods, truncated toward zero."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


EVENTS_CTE = """
    events AS (
        SELECT COLUMNS(lambda c: c NOT SIMILAR TO '.*_(date|at)'), timezone('UTC', COLUMNS('.*_(date|at)$'))
        FROM order_events
    )"""

ORDER_TIMES_CTE = f"""{EVENTS_CTE},
    order_times AS (
        SELECT order_id, min(created_date) AS created_at, min(validated_date) AS validated_at,
            min(approved_date) AS approved_at, min(shipped_date) AS shipped_at,
            min(completed_date) AS completed_at, count(*) AS event_count, max(logged_at) AS last_logged_at,
            CASE WHEN completed_at IS NOT NULL THEN 'completed' WHEN shipped_at IS NOT NULL THEN 'shipped'
                WHEN approved_at IS NOT NULL THEN 'approved' WHEN validated_at IS NOT NULL THEN 'validated'
                WHEN created_at IS NOT NULL THEN 'created' END AS current_stage
        FROM events GROUP BY order_id
    )"""

CREATIONS_CTE = f"""{ORDER_TIMES_CTE},
    creations AS (
        SELECT order_times.*, customer_id, order_items
        FROM events JOIN order_times USING (order_id)
        WHERE created_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_date, event_id, logged_at) = 1
    )"""

TIMED_EVENTS_CTE = f"""{EVENTS_CTE},
    timed_events AS (
        SELECT *, coalesce(created_date, validated_date, approved_date, shipped_date, completed_date) AS event_time
        FROM events WHERE event_time IS NOT NULL
    )"""


def _build_decode_cte(cte_name: str, source: str, json_col: str) -> str:
    """Build a CTE that parses the JSON events in ``json_col`` of ``source``, with any error code in ``fault``."""
    return rf"""
    {cte_name}_objects AS (
        SELECT *, CASE WHEN json_valid({json_col}) THEN CASE WHEN json_type({json_col}) = 'OBJECT' THEN {json_col} END END AS j
        FROM {source}
    ),
    {cte_name} AS (
        SELECT *, j->>'id' AS event_id, j->>'eventName' AS event_name, j->>'status' AS status,
            j->>'orderId' AS order_id, j->>'customerId' AS customer_id,
            from_json(j->'items', '[{{"id": "VARCHAR", "description": "VARCHAR", "quantity": "INTEGER",
                "price": "DOUBLE", "category": "VARCHAR"}}]') AS order_items,
            [j->>(stage || 'Date') FOR stage IN ['created', 'validated', 'approved', 'shipped', 'completed']]
                AS written,
            [CASE WHEN regexp_full_match(d, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{3}}Z')
                THEN try_strptime(d, '%Y-%m-%dT%H:%M:%S.%gZ') END FOR d IN written] AS dates,
            dates[1] AS created_date, dates[2] AS validated_date, dates[3] AS approved_date,
            dates[4] AS shipped_date, dates[5] AS completed_date,
            CASE WHEN j IS NULL THEN 'bad_json'
                WHEN list_count([event_id, event_name, status, order_id]) < 4 THEN 'missing_field'
                WHEN list_count(dates) < list_count(written)
                    OR json_type(j, '$.items') NOT IN ('ARRAY', 'NULL')
                    OR NOT list_has_all(['OBJECT', 'NULL'], json_type(j, '$.items[*]'))
                    OR NOT list_has_all(['VARCHAR', 'NULL'],
                        json_type(j, ['$.id', '$.eventName', '$.status', '$.orderId', '$.customerId'])
                        || json_type(j, '$.items[*].id') || json_type(j, '$.items[*].description')
                        || json_type(j, '$.items[*].category'))
                    OR NOT list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(j, '$.items[*].quantity'))
                    OR NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(j, '$.items[*].price'))
                THEN 'bad_value' END AS fault
        FROM {cte_name}_objects
    )"""


ENVELOPES_CTE = rf"""
    envelopes AS (
        SELECT line_id, line, try_strptime(f.time, '%Y-%m-%d %H:%M:%S.%g') AS logged_at, f.* EXCLUDE (time)
        FROM (
            SELECT *, regexp_extract(line, '{_HEADER_PATTERN} ([A-Za-z0-9$_]+):(.*)$',
                ['time', 'log_level', 'pid', 'thread', 'envelope_name', 'payload']) AS f
            FROM order_log
        )
    )"""

LOG_EVENTS_CTE = f"""{ENVELOPES_CTE}, {_build_decode_cte("log_payloads", "envelopes", "payload")},
    log_lines AS (
        SELECT *, CASE WHEN logged_at IS NULL THEN 'no_envelope'
            WHEN envelope_name NOT IN {EVENT_NAMES_SQL} THEN 'unknown_name' ELSE fault END AS reason
        FROM log_payloads
    ),
    log_events AS (
        SELECT line_id, logged_at, envelope_name, event_id, event_name, status, order_id,
            if(envelope_name = 'OrderCreated', customer_id, NULL) AS customer_id,
            if(envelope_name = 'OrderCreated', order_items, NULL) AS order_items,
            if(envelope_name = 'OrderCreated', created_date, NULL) AS created_date,
            if(envelope_name = 'OrderValidated', validated_date, NULL) AS validated_date,
            if(envelope_name = 'OrderApproved', approved_date, NULL) AS approved_date,
            if(envelope_name = 'OrderShipped', shipped_date, NULL) AS shipped_date,
            if(envelope_name = 'OrderCompleted', completed_date, NULL) AS completed_date
        FROM log_lines WHERE reason IS NULL
    )"""

JSON_EVENTS_CTE = f"""{_build_decode_cte("json_payloads", "order_json", "line")},
    json_events AS (
        SELECT line_id, event_id, event_name, status, order_id, customer_id, order_items, created_date,
            validated_date, approved_date, shipped_date, completed_date
        FROM json_payloads WHERE fault IS NULL
    )"""

ENTRIES_CTE = rf"""
    entries AS (
        SELECT line_id, log_file, try_strptime(f.time, '%Y-%m-%d %H:%M:%S.%g') AS logged_at, f.* EXCLUDE (time)
        FROM (
            SELECT *, regexp_extract(line, '{_HEADER_PATTERN} ((?:[A-Za-z0-9-]+\.)+[A-Za-z0-9$_]+) *: ?(.*)$',
                ['time', 'log_level', 'pid', 'thread', 'logger', 'message']) AS f
            FROM app_log
        )
        WHERE logged_at IS NOT NULL
    )"""

CLICKS_CTE = r"""
    click_lines AS (
        SELECT 'visit' AS kind, line_id, string_split(line, ' ') AS f FROM visit_log
        UNION ALL SELECT 'purchase', line_id, string_split(line, ' ') FROM purchase_log
    ),
    clicks AS (
        SELECT kind, line_id, try_strptime(f[1] || ' ' || f[2], '%d.%m.%Y %H:%M:%S') AS happened_at,
            f[3] AS client_id, f[4] AS product_id, if(kind = 'purchase', f[5], NULL) AS process_id
        FROM click_lines
        WHERE regexp_full_match(f[1] || ' ' || f[2], '\d\d\.\d\d\.\d{4} \d\d:\d\d:\d\d')
            AND happened_at IS NOT NULL AND f[3] <> '' AND f[4] <> '' AND (kind = 'visit' OR f[5] <> '')
    ),
    visits AS (SELECT * FROM clicks WHERE kind = 'visit'),
    purchases AS (SELECT * FROM clicks WHERE kind = 'purchase')"""


def build_sessionize_cte(
    source: str, partition_key: str, time_col: str, gap_seconds: int
) -> str:
    """Build a ``runs`` CTE that sessionizes ``source`` by key; a gap over ``gap_seconds`` increments ``run_no``."""
    return f"""
    run_starts AS (
        SELECT *, coalesce({time_col} > lag({time_col}) OVER (PARTITION BY {partition_key} ORDER BY {time_col})
            + INTERVAL {gap_seconds} SECONDS, true) AS starts
        FROM {source}
    ),
    runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY {partition_key} ORDER BY {time_col}) AS run_no FROM run_starts)"""
