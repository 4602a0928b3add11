"""Streaming jobs that process all available files of a table and then stop.

Rerunning a query with the same ``folder`` resumes it from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.ml import logistic
from shoptrail.queries import inputs
from shoptrail.queries.shared_sql import (
    CLICKS_CTE,
    ENTRIES_CTE,
    LOG_EVENTS_CTE,
    ORDER_TIMES_CTE,
    TIMED_EVENTS_CTE,
    days_between,
    build_sessionize_cte,
)
from shoptrail.storage import new_scratch_path
from shoptrail.streaming.app_log import ErrorShareAlerts
from shoptrail.streaming.clickstream import VisitsBeforePurchase, VisitSessions
from shoptrail.streaming.orders import (
    HourlyEventCounts,
    OrderCompletion,
    OrderLogIngest,
    OverdueShipments,
    TopCustomers,
)
from shoptrail.streaming.scoring import ExampleScores


def stream_order_log_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse incoming event log lines into a typed table with exactly-once semantics."""
    job = OrderLogIngest(spark, folder or new_scratch_path(spark, "order-log-ingest"))
    return job.catch_up(inputs.read_stream(spark, data_dir, "order_log")).select(
        "line_id",
        "logged_at",
        "envelope_name",
        "event_id",
        "order_id",
        "event_name",
        "stage_date",
        "customer_id",
    )


STREAM_ORDER_LOG_INGEST_SQL = f"""
    WITH {LOG_EVENTS_CTE}
    SELECT line_id, logged_at, envelope_name, event_id, order_id, event_name,
        coalesce(created_date, validated_date, approved_date, shipped_date, completed_date) AS stage_date, customer_id
    FROM log_events
"""


def stream_event_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count distinct events per hourly event-time window and event name."""
    job = HourlyEventCounts(
        spark, folder or new_scratch_path(spark, "hourly-event-counts")
    )
    return job.catch_up(inputs.read_stream(spark, data_dir, "order_events"))


STREAM_EVENT_COUNTS_SQL = f"""
    WITH {TIMED_EVENTS_CTE}
    SELECT date_trunc('hour', event_time) AS hour_start, event_name, count(DISTINCT event_id) AS event_count
    FROM timed_events GROUP BY 1, 2
"""


def stream_order_completion(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit each order's duration once both its creation and completion events have arrived."""
    job = OrderCompletion(spark, folder or new_scratch_path(spark, "order-completion"))
    return job.catch_up(inputs.read_stream(spark, data_dir, "order_events"))


STREAM_ORDER_COMPLETION_SQL = f"""
    WITH {ORDER_TIMES_CTE}
    SELECT order_id, created_at, completed_at, {days_between("created_at", "completed_at")} AS whole_days
    FROM order_times WHERE whole_days IS NOT NULL
"""


def stream_overdue_shipments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit alerts for orders not shipped within ten days of approval."""
    job = OverdueShipments(
        spark, folder or new_scratch_path(spark, "overdue-shipments")
    )
    return job.catch_up(inputs.read_stream(spark, data_dir, "order_events"))


STREAM_OVERDUE_SHIPMENTS_SQL = f"""
    WITH {ORDER_TIMES_CTE}
    SELECT order_id, approved_at, approved_at + INTERVAL 240 HOURS AS due_at, shipped_at
    FROM order_times
    WHERE due_at < (SELECT max(logged_at) FROM events) AND (shipped_at IS NULL OR shipped_at > due_at)
"""


def stream_top_customers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the top ten customers by distinct order count."""
    job = TopCustomers(spark, folder or new_scratch_path(spark, "top-customers"))
    return job.catch_up(inputs.read_stream(spark, data_dir, "order_events"))


STREAM_TOP_CUSTOMERS_SQL = """
    SELECT (row_number() OVER (ORDER BY count(DISTINCT order_id) DESC, customer_id))::INT AS place, customer_id,
        count(DISTINCT order_id) AS order_count
    FROM order_events WHERE customer_id IS NOT NULL GROUP BY customer_id QUALIFY place <= 10
"""


def stream_purchase_visits(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join each purchase to its visits in the preceding 24 hours, regardless of which stream arrives first."""
    job = VisitsBeforePurchase(
        spark, folder or new_scratch_path(spark, "purchase-visits")
    )
    return job.catch_up(
        inputs.read_stream(spark, data_dir, "visit_log"),
        inputs.read_stream(spark, data_dir, "purchase_log"),
    )


STREAM_PURCHASE_VISITS_SQL = f"""
    WITH {CLICKS_CTE}
    SELECT p.line_id AS purchase_line_id, p.client_id, p.product_id, p.happened_at AS purchased_at,
        count(v.line_id) AS recent_visits, max(v.happened_at) AS last_visit_at
    FROM purchases p LEFT JOIN visits v ON v.client_id = p.client_id AND v.product_id = p.product_id
        AND v.happened_at >= p.happened_at - INTERVAL 86400 SECONDS AND v.happened_at < p.happened_at
    GROUP BY 1, 2, 3, 4
"""


def stream_visit_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize visits by client, updating sessions as log lines arrive."""
    job = VisitSessions(spark, folder or new_scratch_path(spark, "visit-sessions"))
    return job.catch_up(inputs.read_stream(spark, data_dir, "visit_log"))


STREAM_VISIT_SESSIONS_SQL = f"""
    WITH {CLICKS_CTE}, {build_sessionize_cte("visits", "client_id", "happened_at", 1800)}
    SELECT client_id, min(happened_at) AS started_at, max(happened_at) AS ended_at, count(*) AS visit_count
    FROM runs GROUP BY client_id, run_no
"""


def stream_app_log_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit alerts for sliding windows in which a logger's error rate is high."""
    job = ErrorShareAlerts(
        spark, folder or new_scratch_path(spark, "error-share-alerts")
    )
    return job.catch_up(inputs.read_stream(spark, data_dir, "app_log"))


STREAM_APP_LOG_ALERTS_SQL = f"""
    WITH {ENTRIES_CTE},
    windowed AS (
        SELECT *, time_bucket(INTERVAL 5 MINUTES, logged_at) - to_minutes(unnest([0, 5])) AS window_start FROM entries
    )
    SELECT logger, window_start, count(*) AS line_count, count(*) FILTER (log_level = 'ERROR') AS error_count
    FROM windowed GROUP BY 1, 2 HAVING error_count >= 3 AND error_count * 5 >= line_count
"""


def stream_score_examples(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score incoming feature vectors with a saved classifier, training it on all examples on the first run."""
    folder = folder or new_scratch_path(spark, "example-scores")
    model_path = f"{folder}/model"
    if logistic.Classifier.load(spark, model_path) is None:
        logistic.train(inputs.read_examples(spark, data_dir)).save(spark, model_path)
    return ExampleScores(spark, folder, model_path).catch_up(
        inputs.read_stream(spark, data_dir, "libsvm_lines")
    )
