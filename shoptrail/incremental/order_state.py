"""An incrementally maintained table of each order's current state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    count,
    exists,
    flatten,
    lit,
    struct,
)

from shoptrail.functions.records import content_checksum
from shoptrail.functions.times import utc_month
from shoptrail.order_model import STAGES
from shoptrail.plans.lifecycle import current_stage, stage_time_aggregates
from shoptrail.sinks.batch_table import BatchTable
from shoptrail.storage import materialize

_TIMES = [stage.time_column for stage in STAGES]
# Archive events are counted per month, so that a month can be reapplied after it gains new rows.
_STORED_SCHEMA = f"""
    order_id string, {", ".join(f"{name} timestamp" for name in _TIMES)}, last_logged_at timestamp,
    batch_events bigint, archive_months array<struct<month: date, events: bigint>>
"""


class OrderState:
    """The order state table in ``folder``. Its contents don't depend on how events are split into batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BatchTable(
            spark, folder, _STORED_SCHEMA, keys=["order_id"], bucketed=True
        )

    def read(self) -> DataFrame:
        """Return each order's state as of the last committed batch."""
        event_count = aggregate(
            "archive_months", "batch_events", lambda total, month: total + month.events
        )
        stage = current_stage().alias("current_stage")
        return self._table.read().select(
            "order_id",
            *_TIMES,
            stage,
            event_count.alias("event_count"),
            "last_logged_at",
        )

    def apply(self, events: DataFrame, batch_name: str) -> None:
        """Upsert the orders in a batch, unless the batch has already been applied."""
        if batch_name not in self._table.batches:
            count_columns = {"batch_events": col("events"), "archive_months": array()}
            self._table.merge(
                materialize(_aggregate_order_events(events))
                .withColumns(count_columns)
                .drop("events"),
                batch_name,
                _merge_states,
            )

    def apply_by_month(self, events: DataFrame) -> None:
        """Apply an archive as one batch per arrival month, oldest first, scanning it only once.

        Each batch name includes its month's checksum. A rerun after an interruption or on an archive with new rows
        applies only the months that differ, regardless of the new rows' timestamps. Events are never retracted, so
        entire months can be dropped from the archive once applied.
        """
        monthly = _aggregate_order_events(
            events.withColumn("month", utc_month("logged_at")), "month"
        )
        summaries = materialize(monthly, partition_by=["month"])
        count_columns = {
            "batch_events": lit(0),
            "archive_months": array(struct("month", "events")),
        }
        for month, checksum in sorted(
            summaries.groupBy("month")
            .agg(content_checksum(*summaries.columns))
            .collect()
        ):
            batch = (
                summaries.filter(col("month") == month)
                .withColumns(count_columns)
                .drop("month", "events")
            )
            self._table.merge(batch, f"{month:%Y-%m}-{checksum}", _merge_states)


def _aggregate_order_events(events: DataFrame, *extra_group_keys: str) -> DataFrame:
    return events.groupBy("order_id", *extra_group_keys).agg(
        *stage_time_aggregates(),
        F.max("logged_at").alias("last_logged_at"),
        count("*").alias("events"),
    )


def _merge_states(states: DataFrame) -> DataFrame:
    """Merge each order's existing and incoming rows, keeping the highest event count for each month."""

    def is_max_for_month(entry: Column) -> Column:
        return ~exists(
            "archive_months",
            lambda other: (other.month == entry.month) & (other.events > entry.events),
        )

    orders = states.groupBy("order_id").agg(
        *(F.min(name).alias(name) for name in _TIMES),
        F.max("last_logged_at").alias("last_logged_at"),
        F.sum("batch_events").alias("batch_events"),
        array_distinct(flatten(collect_list("archive_months"))).alias("archive_months"),
    )
    return orders.withColumn(
        "archive_months", F.filter("archive_months", is_max_for_month)
    )
