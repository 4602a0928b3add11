"""Queries on the archive of order events."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.generators import order_events as generator
from shoptrail.incremental.daily_counts import DailyCounts
from shoptrail.incremental.order_state import OrderState
from shoptrail.operators.binding import report_schema_compatibility
from shoptrail.order_model import DATE_COLUMNS, SHIPPING, TOTAL
from shoptrail.plans import lifecycle, order_quality, sales
from shoptrail.queries.inputs import events
from shoptrail.queries.shared_sql import (
    CREATIONS_CTE,
    EVENTS_CTE,
    ORDER_TIMES_CTE,
    EVENT_NAMES_SQL,
    TIMED_EVENTS_CTE,
    days_between,
)
from shoptrail.sinks.tables import write_and_reload
from shoptrail.sources.tables import read_table
from shoptrail.storage import new_scratch_path

# Target schema for a billing export. Some fields are incompatible with the archive schema.
_BILLING_RECORD = """
    order_id string, created_date date, cancelled_date timestamp,
    order_items array<struct<category: string, price: int, quantity: string, sku: string>>
"""


def _ranking_sql(start: str, end: str, rank_type: str) -> str:
    return f"""
        WITH {ORDER_TIMES_CTE}, days AS (SELECT order_id, {days_between(start, end)} AS whole_days FROM order_times)
        SELECT (row_number() OVER (ORDER BY whole_days DESC, order_id))::{rank_type} AS place, *
        FROM days WHERE whole_days >= 0
    """


def event_type_counts(
    spark: SparkSession, data_dir: str, descending: bool = True
) -> DataFrame:
    """Count events by name, most frequent first by default."""
    return lifecycle.event_counts(events(spark, data_dir), descending)


EVENT_TYPE_COUNTS_SQL = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, event_name))::INT AS place, event_name,
        count(*) AS event_count
    FROM order_events GROUP BY event_name
"""


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its five stage timestamps."""
    return lifecycle.get_order_milestones(events(spark, data_dir))


ORDER_MILESTONES_SQL = f"WITH {ORDER_TIMES_CTE} SELECT * EXCLUDE (last_logged_at, current_stage) FROM order_times"


def slowest_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` orders by whole days from creation to completion."""
    return lifecycle.top_slowest_orders(events(spark, data_dir), TOTAL, k)


SLOWEST_ORDERS_SQL = (
    f"{_ranking_sql('created_at', 'completed_at', 'INT')} QUALIFY place <= 10"
)


def slowest_orders_by_aggregator(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` slowest orders, selecting their timestamps with a mergeable user-defined aggregate."""
    return lifecycle.top_slowest_orders_by_aggregator(events(spark, data_dir), TOTAL, k)


SLOWEST_ORDERS_BY_AGGREGATOR_SQL = SLOWEST_ORDERS_SQL


def slowest_shipments(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` orders by whole days from approval to shipping."""
    return lifecycle.top_slowest_orders(events(spark, data_dir), SHIPPING, k)


SLOWEST_SHIPMENTS_SQL = (
    f"{_ranking_sql('approved_at', 'shipped_at', 'INT')} QUALIFY place <= 10"
)


def order_duration_ranking(
    spark: SparkSession, data_dir: str, descending: bool = True
) -> DataFrame:
    """Rank all completed orders by duration."""
    return lifecycle.rank_by_duration(events(spark, data_dir), TOTAL, descending)


ORDER_DURATION_RANKING_SQL = _ranking_sql("created_at", "completed_at", "BIGINT")


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by order count, including duplicate events."""
    return sales.top_customers(events(spark, data_dir), k)


TOP_CUSTOMERS_SQL = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, customer_id))::INT AS place, customer_id,
        count(*) AS order_count
    FROM order_events WHERE customer_id IS NOT NULL GROUP BY customer_id QUALIFY place <= 10
"""


def event_stage_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its stage number and expected status from a small lookup table."""
    return order_quality.with_expected_status(
        events(spark, data_dir).select("event_id", "event_name", "status")
    )


EVENT_STAGE_LOOKUP_SQL = """
    SELECT event_id, event_name, status, stage_no, expected_status, status = expected_status AS status_matches
    FROM order_events LEFT JOIN (
        VALUES ('OrderCreated', 1, 'CREATED'), ('OrderValidated', 2, 'VALIDATED'), ('OrderApproved', 3, 'APPROVED'),
            ('OrderShipped', 4, 'SHIPPED'), ('OrderCompleted', 5, 'COMPLETED')
    ) stages(event_name, stage_no, expected_status) USING (event_name)
"""


def category_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity-weighted mean price per category with a two-column user-defined aggregate."""
    return sales.category_prices(events(spark, data_dir), sales.WEIGHTED_PRICE)


CATEGORY_WEIGHTED_PRICE_SQL = """
    SELECT item.category, count(*) AS item_count, sum(item.quantity)::BIGINT AS total_quantity,
        sum(item.quantity * item.price) / nullif(total_quantity, 0) AS weighted_price
    FROM (SELECT unnest(order_items) AS item FROM order_events)
    WHERE item.quantity IS NOT NULL AND isfinite(item.price) GROUP BY 1
"""


def dedupe_order_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the archive, write it to a table and return the stored rows."""
    deduplicated_df = order_quality.deduplicate_events(events(spark, data_dir))
    return write_and_reload(
        deduplicated_df, folder or new_scratch_path(spark, "first-deliveries")
    )


DEDUPE_ORDER_EVENTS_SQL = f"""
    WITH {EVENTS_CTE}
    SELECT *, count(*) OVER (PARTITION BY event_id) AS delivery_count
    FROM events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at) = 1
"""


def order_lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations of the five-stage lifecycle, one row per order and issue."""
    return order_quality.find_lifecycle_issues(events(spark, data_dir))


ORDER_LIFECYCLE_AUDIT_SQL = f"""
    WITH {EVENTS_CTE},
    cells AS (
        SELECT order_id, event_id, event_name, status, unnest(range(5)) AS stage_no,
            unnest(list_value{EVENT_NAMES_SQL}) AS stage_name,
            unnest([created_date, validated_date, approved_date, shipped_date, completed_date]) AS stage_date
        FROM events
    ),
    stages AS (SELECT order_id, stage_no, min(stage_date) AS reached_at FROM cells GROUP BY ALL),
    stage_pairs AS (
        SELECT order_id, a.reached_at AS earlier, b.reached_at AS later
        FROM stages a JOIN stages b USING (order_id) WHERE a.stage_no < b.stage_no
    )
    SELECT order_id, 'missing_stage' AS issue FROM stage_pairs WHERE earlier IS NULL AND later IS NOT NULL
    UNION SELECT order_id, 'out_of_order' FROM stage_pairs WHERE later < earlier
    UNION SELECT order_id, 'repeated_stage' FROM cells WHERE stage_date IS NOT NULL
        GROUP BY order_id, stage_no HAVING count(DISTINCT event_id) > 1
    UNION SELECT order_id, 'unknown_event' FROM events WHERE event_name NOT IN {EVENT_NAMES_SQL}
    UNION SELECT order_id, 'wrong_status' FROM cells WHERE event_name = stage_name AND status <> upper(stage_name[6:])
    UNION SELECT order_id, 'missing_date' FROM cells WHERE event_name = stage_name AND stage_date IS NULL
"""


def event_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the delay from event time to arrival, per event name."""
    return order_quality.arrival_delay_percentiles(events(spark, data_dir))


EVENT_ARRIVAL_DELAYS_SQL = f"""
    WITH {TIMED_EVENTS_CTE},
    sorted AS (
        SELECT event_name, count(*) AS n, list_sort(list((epoch_us(logged_at) - epoch_us(event_time)) // 1000000)) AS s
        FROM timed_events GROUP BY 1
    )
    SELECT event_name, n AS delivery_count, s[(n * 50 + 99) // 100] AS p50_seconds,
        s[(n * 99 + 99) // 100] AS p99_seconds, s[n] AS max_seconds
    FROM sorted
"""


def order_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that reached each stage, grouped by creation date."""
    return lifecycle.stage_funnel(events(spark, data_dir))


ORDER_STAGE_FUNNEL_SQL = f"""
    WITH {ORDER_TIMES_CTE}
    SELECT created_at::DATE AS created_day, count(*) AS created_orders, count(validated_at) AS validated_orders,
        count(approved_at) AS approved_orders, count(shipped_at) AS shipped_orders,
        count(completed_at) AS completed_orders, completed_orders / created_orders AS completion_rate
    FROM order_times WHERE created_at IS NOT NULL GROUP BY 1
"""


def stage_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly percentiles of the durations between order stages."""
    return lifecycle.monthly_duration_percentiles(events(spark, data_dir))


STAGE_DURATION_PERCENTILES_SQL = f"""
    WITH {ORDER_TIMES_CTE},
    legs AS (
        SELECT unnest(['validation', 'approval', 'shipping', 'delivery', 'total']) AS leg,
            unnest([created_at, validated_at, approved_at, shipped_at, created_at]) AS began,
            unnest([validated_at, approved_at, shipped_at, completed_at, completed_at]) AS ended
        FROM order_times
    ),
    sorted AS (
        SELECT leg, date_trunc('month', began)::DATE AS start_month, count(*) AS n,
            list_sort(list((epoch_us(ended) - epoch_us(began)) // 1000)) AS ms
        FROM legs WHERE ended >= began GROUP BY 1, 2
    )
    SELECT leg, start_month, n AS order_count, ms[(n * 50 + 99) // 100] AS p50_ms,
        ms[(n * 90 + 99) // 100] AS p90_ms, ms[(n * 99 + 99) // 100] AS p99_ms, ms[n] AS max_ms
    FROM sorted
"""


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of shipping and total order duration over the whole archive."""
    return lifecycle.approximate_duration_percentiles(events(spark, data_dir))


def open_order_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open orders with their current stage and the days spent in it."""
    return lifecycle.open_orders(events(spark, data_dir))


OPEN_ORDER_AGING_SQL = f"""
    WITH {ORDER_TIMES_CTE}
    SELECT order_id, current_stage, coalesce(shipped_at, approved_at, validated_at, created_at) AS waiting_since,
        {days_between("waiting_since", "(SELECT max(logged_at) FROM events)")} AS waiting_days
    FROM order_times WHERE current_stage <> 'completed'
"""


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders opened, closed and still open on each calendar day."""
    return lifecycle.daily_backlog(events(spark, data_dir))


DAILY_ORDER_BACKLOG_SQL = f"""
    WITH {ORDER_TIMES_CTE},
    spans AS (
        SELECT created_at::DATE AS opened,
            if(completed_at IS NULL, NULL, greatest(created_at, completed_at))::DATE AS closed
        FROM order_times WHERE created_at IS NOT NULL
    ),
    days AS (
        SELECT unnest(generate_series(min(opened), max(coalesce(closed, opened)), INTERVAL 1 DAY))::DATE AS d
        FROM spans
    )
    SELECT d AS backlog_day, count(*) FILTER (opened = d) AS opened_orders,
        count(*) FILTER (closed = d) AS closed_orders, count(*) FILTER (closed IS NULL OR closed > d) AS open_orders
    FROM days JOIN spans ON opened <= d GROUP BY d
"""


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units and revenue per item category and month, counting each order once."""
    return sales.monthly_category_revenue(events(spark, data_dir))


CATEGORY_MONTHLY_REVENUE_SQL = f"""
    WITH {CREATIONS_CTE}
    SELECT date_trunc('month', created_at)::DATE AS order_month, item.category,
        count(DISTINCT order_id) AS order_count, sum(item.quantity)::BIGINT AS total_quantity,
        sum(item.quantity * item.price) AS revenue,
        sum(if(completed_at IS NULL, 0, item.quantity * item.price)) AS completed_revenue
    FROM (SELECT *, unnest(order_items) AS item FROM creations)
    WHERE item.quantity IS NOT NULL AND isfinite(item.price) GROUP BY 1, 2
"""


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's orders, spend and completions, counting each order once."""
    return sales.customer_summary(events(spark, data_dir))


CUSTOMER_ORDER_SUMMARY_SQL = f"""
    WITH {CREATIONS_CTE}
    SELECT customer_id, count(*) AS order_count, count(completed_at) AS completed_orders,
        min(created_at) AS first_order_at, max(created_at) AS last_order_at,
        coalesce(sum(list_sum([i.quantity * i.price FOR i IN order_items IF isfinite(i.price)])), 0) AS total_spend
    FROM creations WHERE customer_id IS NOT NULL GROUP BY 1
"""


def slowest_shipments_by_category(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` slowest shipments in each item category."""
    return sales.slowest_shipments_by_category(events(spark, data_dir), k)


SLOWEST_SHIPMENTS_BY_CATEGORY_SQL = f"""
    WITH {CREATIONS_CTE},
    shipments AS (
        SELECT DISTINCT unnest(order_items).category AS category, order_id,
            {days_between("approved_at", "shipped_at")} AS whole_days
        FROM creations
    )
    SELECT category, (row_number() OVER (PARTITION BY category ORDER BY whole_days DESC, order_id))::INT AS place,
        order_id, whole_days
    FROM shipments WHERE category IS NOT NULL AND whole_days >= 0 QUALIFY place <= 10
"""


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return sales.retention_cohorts(events(spark, data_dir))


CUSTOMER_RETENTION_COHORTS_SQL = f"""
    WITH {CREATIONS_CTE},
    placed AS (
        SELECT customer_id, date_trunc('month', created_at)::DATE AS month,
            min(month) OVER (PARTITION BY customer_id) AS cohort_month, max(month) OVER () AS last_month
        FROM creations WHERE customer_id IS NOT NULL
    ),
    grid AS (
        SELECT cohort_month, unnest(range(date_diff('month', cohort_month, last_month) + 1))::INT AS months_since,
            count(DISTINCT customer_id) AS cohort_size
        FROM placed GROUP BY cohort_month, last_month
    )
    SELECT g.*, count(DISTINCT customer_id) AS active_customers, count(customer_id) AS order_count,
        active_customers / cohort_size AS retention_rate
    FROM grid g LEFT JOIN placed p
        ON p.cohort_month = g.cohort_month AND date_diff('month', p.cohort_month, p.month) = g.months_since
    GROUP BY g.cohort_month, months_since, cohort_size
"""


def record_fit_report(
    spark: SparkSession, data_dir: str, record: str = _BILLING_RECORD
) -> DataFrame:
    """Report the archive's compatibility with the target schema ``record``, counting lossy casts per field."""
    return report_schema_compatibility(events(spark, data_dir), record)


RECORD_FIT_REPORT_SQL = f"""
    WITH {EVENTS_CTE}, items AS (SELECT item.* FROM (SELECT unnest(order_items) AS item FROM events))
    SELECT 'order_id' AS field_path, 'same' AS verdict, count(order_id) AS value_count, 0 AS lossy_count FROM events
    UNION ALL SELECT 'created_date', 'narrowing', count(created_date),
        count(*) FILTER (created_date <> date_trunc('day', created_date)) FROM events
    UNION ALL SELECT 'cancelled_date', 'missing', 0, 0
    UNION ALL SELECT 'order_items[].category', 'same', count(category), 0 FROM items
    UNION ALL SELECT 'order_items[].price', 'narrowing', count(price),
        count(*) FILTER (price <> floor(price) OR price NOT BETWEEN -2147483648 AND 2147483647) FROM items
    UNION ALL SELECT 'order_items[].quantity', 'up_cast', count(quantity), 0 FROM items
    UNION ALL SELECT 'order_items[].sku', 'missing', 0, 0
"""


def order_state_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the archive into a state table in monthly batches and return each order's current state."""
    state = OrderState(spark, folder or new_scratch_path(spark, "order-state"))
    state.apply_by_month(events(spark, data_dir))
    return state.read()


ORDER_STATE_UPSERT_SQL = f"""
    WITH {ORDER_TIMES_CTE}
    SELECT * EXCLUDE (event_count, last_logged_at), event_count, last_logged_at FROM order_times
"""


def daily_stage_counts_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill the daily event counts table, then refresh it incrementally with the archive's last week."""
    counts = DailyCounts(spark, folder or new_scratch_path(spark, "daily-counts"))
    return counts.load_history_then_recent(events(spark, data_dir))


DAILY_STAGE_COUNTS_REFRESH_SQL = f"""
    WITH {TIMED_EVENTS_CTE}
    SELECT event_time::DATE AS event_day, event_name, count(DISTINCT event_id) AS event_count,
        max(max(logged_at)) OVER (PARTITION BY event_day) > (SELECT max(logged_at) FROM events) - INTERVAL 168 HOURS
            AS was_refreshed
    FROM timed_events GROUP BY 1, 2
"""


def generate_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate load-test events, with one synthetic order per row of the ``orders`` table."""
    generated_df = generator.generate_order_events(
        spark, read_table(spark, data_dir, "orders").count()
    )
    return generated_df.withColumn("stage_date", lifecycle.event_time()).drop(
        *DATE_COLUMNS, "logged_at"
    )
