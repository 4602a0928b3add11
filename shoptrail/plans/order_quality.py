"""Data quality checks, deduplication and reconciliation for order events."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from shoptrail.functions.logic import any_of
from shoptrail.functions.times import elapsed_seconds
from shoptrail.operators.lookup import enrich_with_lookup
from shoptrail.operators.quantiles import exact_percentiles
from shoptrail.order_model import EVENT_NAMES, JSON_FIELDS, STAGES, Stage
from shoptrail.plans.lifecycle import event_time, stage_time_aggregates

STAGE_RECORDS = [
    (stage.event_name, number, stage.status)
    for number, stage in enumerate(STAGES, start=1)
]
STAGE_RECORD_SCHEMA = "event_name string, stage_no int, expected_status string"


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep each event's first delivery and add ``delivery_count``. Duplicates are combined before the shuffle."""
    payload = struct(*(name for name in events.columns if name != "event_id"))
    return (
        events.groupBy("event_id")
        .agg(
            min_by(payload, "logged_at").alias("first"),
            count("*").alias("delivery_count"),
        )
        .select("event_id", "first.*", "delivery_count")
    )


def with_expected_status(
    events: DataFrame,
    records: Sequence = STAGE_RECORDS,
    schema: str = STAGE_RECORD_SCHEMA,
) -> DataFrame:
    """Add the lookup columns for each event name, plus ``status_matches``. All are null for unknown names."""
    enriched = enrich_with_lookup(events, records, schema, ["event_name"])
    lookup_columns = [name for name in enriched.columns if name not in events.columns]
    status_matches = col("status") == col("expected_status")
    return enriched.select(
        *events.columns, *lookup_columns, status_matches.alias("status_matches")
    )


def find_lifecycle_issues(events: DataFrame) -> DataFrame:
    """Validate events against the five-stage lifecycle and return one row per order and issue type.

    * ``unknown_event``: an event's name is not one of the five known names.
    * ``wrong_status``, ``missing_date``: an event lacks the expected status or date for its stage.
    * ``repeated_stage``: two distinct events have a date for the same stage.
    * ``missing_stage``: a stage has no timestamp but a later stage does.
    * ``out_of_order``: a stage's timestamp precedes that of an earlier stage.
    """
    event_name = col("event_name")

    def is_repeated(stage: Stage) -> Column:
        stage_event_id = when(col(stage.date_column).isNotNull(), col("event_id"))
        return F.min(stage_event_id) != F.max(stage_event_id)

    event_checks = {
        "unknown_event": bool_or(~event_name.isin(EVENT_NAMES)),
        "wrong_status": bool_or(
            any_of(
                (event_name == s.event_name) & (col("status") != s.status)
                for s in STAGES
            )
        ),
        "missing_date": bool_or(
            any_of(
                (event_name == s.event_name) & col(s.date_column).isNull()
                for s in STAGES
            )
        ),
        "repeated_stage": any_of(map(is_repeated, STAGES)),
    }
    time_pairs = list(combinations((col(stage.time_column) for stage in STAGES), 2))
    issue_conditions = {issue: col(issue) for issue in event_checks} | {
        "missing_stage": any_of(
            earlier.isNull() & later.isNotNull() for earlier, later in time_pairs
        ),
        "out_of_order": any_of(later < earlier for earlier, later in time_pairs),
    }
    orders = events.groupBy("order_id").agg(
        *stage_time_aggregates(),
        *(check.alias(issue) for issue, check in event_checks.items())
    )
    detected_issues = array_compact(
        array(
            *(when(condition, issue) for issue, condition in issue_conditions.items())
        )
    )
    return orders.select("order_id", explode(detected_issues).alias("issue"))


def arrival_delay_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay in seconds from event time to arrival, per event name.

    Use them to size the lookback window for late-arriving data and the state retention of streaming jobs.
    """
    delays = events.select(
        "event_name", elapsed_seconds(event_time(), "logged_at").alias("delay")
    ).dropna()
    percent_by_column = {"p50_seconds": 50, "p99_seconds": 99, "max_seconds": 100}
    percentiles = exact_percentiles(delays, ["event_name"], "delay", percent_by_column)
    return percentiles.withColumnRenamed("value_count", "delivery_count")


def reconcile_event_logs(text_events: DataFrame, json_events: DataFrame) -> DataFrame:
    """Return the events whose row counts differ between the text and JSON logs."""
    keys = ["event_id", "order_id", "event_name"]
    from_text = text_events.select(*keys, lit(True).alias("in_text"))
    combined = from_text.union(json_events.select(*keys, lit(False)))
    text_count = col("text_count")
    json_count = col("json_count")
    mismatch_type = (
        when(json_count == 0, "only_text")
        .when(text_count == 0, "only_json")
        .otherwise("count_differs")
    )
    return (
        combined.groupBy(*keys)
        .agg(
            count_if("in_text").alias("text_count"),
            count_if(~col("in_text")).alias("json_count"),
        )
        .filter(text_count != json_count)
        .withColumn("finding", mismatch_type)
    )


def merge_event_logs(text_events: DataFrame, json_events: DataFrame) -> DataFrame:
    """Merge both logs into one row per event ID, with ``found_in`` set to ``both``, ``text`` or ``json``.

    Values come from the first JSON line, which has all fields, falling back to the first text line. ``logged_at``
    is the earliest arrival in the text log. Duplicate lines are combined before the single shuffle.
    """
    payload = struct(*(name for name in JSON_FIELDS if name != "event_id"))
    found_in = (
        when(bool_and("in_text"), "text")
        .when(bool_or("in_text"), "both")
        .otherwise("json")
    )
    return (
        text_events.withColumn("in_text", lit(True))
        .unionByName(
            json_events.withColumn("in_text", lit(False)), allowMissingColumns=True
        )
        .groupBy("event_id")
        .agg(
            min_by(payload, struct("in_text", "line_id")).alias("first"),
            F.min("logged_at").alias("logged_at"),
            found_in.alias("found_in"),
        )
        .select("event_id", "first.*", "logged_at", "found_in")
    )
