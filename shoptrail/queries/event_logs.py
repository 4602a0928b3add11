"""Queries that read, validate and write order events as text logs and JSON lines."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    json_object_keys,
    json_tuple,
    left,
    length,
    sort_array,
)

from shoptrail import jobs
from shoptrail.plans.order_quality import merge_event_logs, reconcile_event_logs
from shoptrail.plans.order_reports import ALL_REPORTS
from shoptrail.queries import inputs
from shoptrail.queries.shared_sql import (
    ENVELOPES_CTE,
    JSON_EVENTS_CTE,
    LOG_EVENTS_CTE,
    days_between,
)
from shoptrail.sinks.order_events import append_event_json, append_event_log
from shoptrail.sinks.tables import write_and_reload
from shoptrail.sources.bad_lines import DROP, BadLinePolicy, get_rejected_lines
from shoptrail.sources.json_schema import infer_field_types
from shoptrail.sources.lines import read_lines
from shoptrail.sources.order_events import (
    bind_order_json,
    classify_order_log,
    parse_envelopes,
    parse_order_json,
    parse_order_log,
)
from shoptrail.sources.tables import read_repartitioned_table
from shoptrail.storage import new_scratch_path

# Includes two fields that only some producers send (channel, giftWrap) and widens quantity to string.
_CHANNEL_RECORD = """
    orderId string, eventName string, channel string,
    items array<struct<quantity: string, price: double, giftWrap: boolean>>
"""
_NOT_ALWAYS_SENT = ("channel", "items[].quantity", "items[].price", "items[].giftWrap")


def order_log_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event counts, slowest orders, slowest shipments and top customers from the text event log."""
    return jobs.report_on_order_log(
        spark, inputs.text_files(spark, data_dir, "order_log"), ALL_REPORTS
    )


ORDER_LOG_REPORTS_SQL = f"""
    WITH {LOG_EVENTS_CTE},
    amounts(report, subject, amount) AS (
        SELECT 'event_counts', event_name, count(*) FROM log_events GROUP BY event_name
        UNION ALL SELECT 'slowest_orders', order_id, {days_between("min(created_date)", "min(completed_date)")}
            FROM log_events GROUP BY order_id HAVING count(*) = 5
        UNION ALL SELECT 'slowest_shipments', order_id, {days_between("min(approved_date)", "min(shipped_date)")}
            FROM log_events GROUP BY order_id HAVING count(*) IN (4, 5)
        UNION ALL SELECT 'top_customers', customer_id, count(*) FROM log_events GROUP BY customer_id
    )
    SELECT report, (row_number() OVER (PARTITION BY report ORDER BY amount DESC, subject))::INT AS place,
        subject, amount
    FROM amounts WHERE subject IS NOT NULL AND amount IS NOT NULL
    QUALIFY place <= 10 OR report = 'event_counts'
"""


def order_json_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four order reports from the JSON event files, whose timestamps are in Europe/Warsaw local time."""
    return jobs.report_on_order_json(
        spark, inputs.text_files(spark, data_dir, "order_json"), ALL_REPORTS
    )


ORDER_JSON_REPORTS_SQL = f"""
    WITH {JSON_EVENTS_CTE},
    orders_in_zone AS (
        SELECT order_id, min(timezone('Europe/Warsaw', COLUMNS('.*_date'))) FROM json_events GROUP BY order_id
    ),
    amounts(report, subject, amount) AS (
        SELECT 'event_counts', event_name, count(*) FROM json_events GROUP BY event_name
        UNION ALL SELECT 'slowest_orders', order_id, {days_between("created_date", "completed_date")}
            FROM orders_in_zone
        UNION ALL SELECT 'slowest_shipments', order_id, {days_between("approved_date", "shipped_date")}
            FROM orders_in_zone
        UNION ALL SELECT 'top_customers', customer_id, count(*) FROM json_events GROUP BY customer_id
    )
    SELECT report,
        (row_number() OVER (PARTITION BY report ORDER BY if(report = 'event_counts', amount, -amount), subject))::INT
            AS place,
        subject, amount
    FROM amounts WHERE subject IS NOT NULL AND amount >= 0
    QUALIFY place <= 10 OR report = 'event_counts'
"""


def parse_event_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event log lines into header fields, event name and raw payload."""
    return parse_envelopes(read_repartitioned_table(spark, data_dir, "order_log"))


PARSE_EVENT_ENVELOPE_SQL = f"WITH {ENVELOPES_CTE} SELECT * EXCLUDE (line) FROM envelopes WHERE logged_at IS NOT NULL"


def decode_order_log(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    bad_lines: BadLinePolicy = DROP,
) -> DataFrame:
    """Parse the text event log into a typed table, write it and read it back."""
    events = parse_order_log(
        read_repartitioned_table(spark, data_dir, "order_log"), bad_lines
    )
    return write_and_reload(events, folder or new_scratch_path(spark, "decoded-events"))


DECODE_ORDER_LOG_SQL = (
    f"WITH {LOG_EVENTS_CTE} SELECT * EXCLUDE (envelope_name) FROM log_events"
)


def order_log_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write malformed event log lines and their rejection reasons to a quarantine table and read it back."""
    rejected = get_rejected_lines(
        classify_order_log(read_repartitioned_table(spark, data_dir, "order_log"))
    )
    return write_and_reload(rejected, folder or new_scratch_path(spark, "quarantine"))


ORDER_LOG_QUARANTINE_SQL = f"WITH {LOG_EVENTS_CTE} SELECT line_id, reason, line FROM log_lines WHERE reason IS NOT NULL"


def ingest_order_json(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    bad_lines: BadLinePolicy = DROP,
) -> DataFrame:
    """Parse the JSON event lines into a typed table, write it and read it back."""
    events = parse_order_json(
        read_repartitioned_table(spark, data_dir, "order_json"), bad_lines
    )
    return write_and_reload(events, folder or new_scratch_path(spark, "json-events"))


INGEST_ORDER_JSON_SQL = f"WITH {JSON_EVENTS_CTE} SELECT * FROM json_events"


def infer_order_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every field path in the JSON event lines to reveal schema drift."""
    return infer_field_types(read_repartitioned_table(spark, data_dir, "order_json"))


def order_json_as_custom_record(
    spark: SparkSession,
    data_dir: str,
    record: str = _CHANNEL_RECORD,
    optional: Collection[str] = _NOT_ALWAYS_SENT,
) -> DataFrame:
    """Read the JSON events with their inferred nested schema and conform them to the target schema ``record``."""
    return bind_order_json(
        read_repartitioned_table(spark, data_dir, "order_json"), record, optional
    )


ORDER_JSON_AS_CUSTOM_RECORD_SQL = f"""
    WITH {JSON_EVENTS_CTE}
    SELECT order_id AS orderId, event_name AS eventName, j->>'channel' AS channel,
        from_json(j->'items', '[{{"quantity": "VARCHAR", "price": "DOUBLE", "giftWrap": "BOOLEAN"}}]') AS items
    FROM json_payloads
    WHERE fault IS NULL AND list_has_all(['BOOLEAN', 'NULL'], json_type(j, '$.items[*].giftWrap'))
        AND coalesce(json_type(j, '$.channel'), 'NULL') NOT IN ('OBJECT', 'ARRAY')
"""


def reconcile_order_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the text and JSON logs, returning events that are missing from one or whose counts differ."""
    text_events = parse_order_log(
        read_repartitioned_table(spark, data_dir, "order_log")
    )
    return reconcile_event_logs(
        text_events,
        parse_order_json(read_repartitioned_table(spark, data_dir, "order_json")),
    )


RECONCILE_ORDER_LOGS_SQL = f"""
    WITH {LOG_EVENTS_CTE}, {JSON_EVENTS_CTE}
    SELECT event_id, order_id, event_name, coalesce(t.n, 0) AS text_count, coalesce(j.n, 0) AS json_count,
        CASE WHEN j.n IS NULL THEN 'only_text' WHEN t.n IS NULL THEN 'only_json' ELSE 'count_differs' END AS finding
    FROM (SELECT event_id, order_id, event_name, count(*) AS n FROM log_events GROUP BY ALL) t
    FULL JOIN (SELECT event_id, order_id, event_name, count(*) AS n FROM json_events GROUP BY ALL) j
        USING (event_id, order_id, event_name)
    WHERE t.n IS DISTINCT FROM j.n
"""


def consolidate_order_logs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the text and JSON logs into one stored, deduplicated table, recovering events missing from either."""
    text_events = parse_order_log(
        read_repartitioned_table(spark, data_dir, "order_log")
    )
    events = merge_event_logs(
        text_events,
        parse_order_json(read_repartitioned_table(spark, data_dir, "order_json")),
    )
    return write_and_reload(
        events, folder or new_scratch_path(spark, "consolidated-events")
    )


CONSOLIDATE_ORDER_LOGS_SQL = f"""
    WITH {LOG_EVENTS_CTE}, {JSON_EVENTS_CTE}
    SELECT * EXCLUDE (line_id, copy, envelope_name, logged_at), min(logged_at) OVER event AS logged_at,
        if(count(DISTINCT copy) OVER event = 2, 'both', copy) AS found_in
    FROM (SELECT *, 'json' AS copy FROM json_events UNION ALL BY NAME SELECT *, 'text' AS copy FROM log_events)
    WINDOW event AS (PARTITION BY event_id)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY copy, line_id) = 1
"""


def _extract_payload_ids(payload_column: str) -> Column:
    return json_tuple(payload_column, "id", "orderId").alias("event_id", "order_id")


def write_event_log(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    pid: int = 1,
    thread: str = "thread-0",
) -> DataFrame:
    """Append the ``order_events`` table to a text event log and read the lines back."""
    folder = folder or new_scratch_path(spark, "event-log")
    append_event_log(
        read_repartitioned_table(spark, data_dir, "order_events"), folder, pid, thread
    )
    lines = parse_envelopes(
        read_lines(spark, folder).select("line", col("line").alias("text"))
    )
    header = left("text", length("text") - length("payload"))
    return lines.select(
        _extract_payload_ids("payload"), header.alias("header"), "payload"
    )


def write_event_json(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append the ``order_events`` table to JSON Lines files and read the lines back."""
    folder = folder or new_scratch_path(spark, "event-json")
    append_event_json(read_repartitioned_table(spark, data_dir, "order_events"), folder)
    field_names = array_join(sort_array(json_object_keys("line")), ",")
    return read_lines(spark, folder).select(
        _extract_payload_ids("line"), field_names.alias("field_names"), "line"
    )
