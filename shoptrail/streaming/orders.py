"""Streaming jobs for order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_micros, when

from shoptrail.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    epoch_day,
    floor_timestamp,
    add_seconds,
    elapsed_days,
)
from shoptrail.operators.ranking import build_sort_order, top_k
from shoptrail.order_model import APPROVED, ARCHIVE_SCHEMA, COMPLETED, CREATED, SHIPPED
from shoptrail.plans.lifecycle import event_time, stage_time_aggregates, get_stage_times
from shoptrail.sources.bad_lines import DROP, get_rejected_lines
from shoptrail.sources.order_events import classify_order_log
from shoptrail.streaming.job import StreamJob, deduplicate_stream


class OrderLogIngest(StreamJob):
    """Parses incoming event log lines into a typed table and quarantines rejected lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = self._output_log(
            "events", f"line_id bigint, envelope_name string, {ARCHIVE_SCHEMA}"
        )
        self.quarantine = self._output_log(
            "quarantine", "line_id bigint, reason string, line string"
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return classify_order_log(lines_df).withColumn(
            "line", when(col("reason").isNotNull(), col("line"))
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.events.append(DROP.apply(batch_df), batch_id)
        self.quarantine.append(get_rejected_lines(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.events.read().withColumn("stage_date", event_time())


class HourlyEventCounts(StreamJob):
    """Counts distinct events by event-time hour and event name."""

    output_mode = "update"
    _KEYS = ("hour_start", "event_name")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "hour_start timestamp, event_name string, event_count bigint"
        self.counts = self._table(
            "counts", schema, self._KEYS, partition=epoch_day("hour_start")
        )

    def transform(self, events_df: DataFrame) -> DataFrame:
        hourly_df = events_df.filter(event_time().isNotNull()).withColumn(
            "hour_start", floor_timestamp(event_time(), HOUR)
        )
        return deduplicate_stream(hourly_df.select(*self._KEYS, "event_id"))

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.counts.accumulate(
            batch_df.groupBy(*self._KEYS).agg(count("*").alias("event_count")), batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class OrderCompletion(StreamJob):
    """Upserts an order's duration once its creation and completion times are known.

    The duration is corrected if an event with an earlier timestamp arrives later.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "order_id string, created_at timestamp, completed_at timestamp, whole_days bigint"
        self.durations = self._table("durations", schema, ["order_id"])

    def transform(self, events_df: DataFrame) -> DataFrame:
        orders_df = get_stage_times(events_df, CREATED, COMPLETED)
        return orders_df.withColumn(
            "whole_days", elapsed_days("created_at", "completed_at")
        ).dropna()

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.durations.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.durations.read()


class OverdueShipments(StreamJob):
    """Maintains an alert for each approved order that was not shipped within ``allowed_seconds``.

    The job's clock is the maximum ``logged_at`` across all orders. Orders that are not yet due and have no on-time
    shipment are stored in ``at_risk``, with a reminder partitioned by due date. Each micro-batch reads only the
    newly expired reminders, so alerts fire without a new event for the order and other orders add no cost.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, allowed_seconds: int = 10 * DAY
    ):
        super().__init__(spark, folder)
        self.allowed_seconds = allowed_seconds
        schema = "order_id string, approved_at timestamp, due_at timestamp, shipped_at timestamp"
        self.alerts = self._table("alerts", schema, ["order_id"])
        self.at_risk = self._table("at_risk", schema, ["order_id"], bucketed=True)
        self.reminders = self._table(
            "reminders",
            "order_id string, due_at timestamp",
            partition=epoch_day("due_at"),
        )
        self.clock = self._table("clock", "previous_micros bigint, micros bigint")

    def transform(self, events_df: DataFrame) -> DataFrame:
        max_logged_at = F.max("logged_at").alias("logged_at")
        orders_df = events_df.groupBy("order_id").agg(
            *stage_time_aggregates([APPROVED, SHIPPED]), max_logged_at
        )
        return orders_df.withColumn(
            "due_at", add_seconds("approved_at", self.allowed_seconds)
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        # Store the previous clock value too, so that a replayed batch covers the same time range.
        clock_df = self.clock.read().select(
            col("micros").alias("previous_micros"), "micros"
        )
        clock_df = clock_df.union(batch_df.select(lit(None), unix_micros("logged_at")))
        self.clock.replace(
            clock_df.agg(*(F.max(name).alias(name) for name in clock_df.columns)),
            batch_id,
        )
        previous_micros, current_micros = self.clock.read().first()

        is_past_due = coalesce(unix_micros("due_at") < current_micros, lit(False))
        misses_sla = col("shipped_at").isNull() | (col("shipped_at") > col("due_at"))
        approved_df = batch_df.filter(col("due_at").isNotNull()).drop("logged_at")
        self.at_risk.upsert(
            approved_df.filter(misses_sla & ~is_past_due),
            batch_id,
            remove=approved_df.filter(~misses_sla | is_past_due),
        )
        self.reminders.append(approved_df.filter(misses_sla & ~is_past_due), batch_id)

        overdue_df = approved_df.filter(misses_sla & is_past_due)
        if previous_micros is not None:
            first_day, last_day = (
                micros // (DAY * MICROS_PER_SECOND)
                for micros in (previous_micros, current_micros)
            )
            expired_df = self.reminders.read(partitions=range(first_day, last_day + 1))
            expired_df = expired_df.filter(
                is_past_due & (unix_micros("due_at") >= previous_micros)
            )
            overdue_df = overdue_df.unionByName(
                self.at_risk.read(matching=expired_df.select("order_id"))
            )
        self.alerts.upsert(
            overdue_df, batch_id, remove=approved_df.filter(~misses_sla & is_past_due)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class TopCustomers(StreamJob):
    """Maintains the top ``k`` customers by distinct order count."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, k: int = 10):
        super().__init__(spark, folder)
        self.k = k
        self.counts = self._table(
            "counts",
            "customer_id string, order_count bigint",
            ["customer_id"],
            bucketed=True,
        )
        self.top = self._table(
            f"top_{k}", "place int, customer_id string, order_count bigint"
        )

    def transform(self, events_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            events_df.filter(col("customer_id").isNotNull()).select(
                "customer_id", "order_id"
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        increments_df = batch_df.groupBy("customer_id").agg(
            count("*").alias("order_count")
        )
        self.counts.accumulate(increments_df, batch_id)
        # Counts never decrease, so only customers with new orders in this batch can enter the top k.
        candidate_ids_df = increments_df.select("customer_id").union(
            self.top.read().select("customer_id")
        )
        candidates_df = self.counts.read(
            matching=candidate_ids_df if self.top.batches else None
        )
        self.top.replace(
            top_k(
                candidates_df, build_sort_order("order_count", "customer_id"), self.k
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.top.read()
