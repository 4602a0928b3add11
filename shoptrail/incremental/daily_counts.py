"""Daily distinct event counts by event time, updated incrementally as new and late events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from shoptrail.functions.records import content_checksum
from shoptrail.functions.times import DAY, MICROS_PER_SECOND, utc_date
from shoptrail.plans.lifecycle import event_time
from shoptrail.sinks.batch_table import BatchTable
from shoptrail.storage import materialize

_LEDGER_SCHEMA = "event_day date, event_name string, event_id string"
_SUMMARY_SCHEMA = (
    "event_day date, event_name string, event_count bigint, refreshed_by string"
)


class DailyCounts:
    """A summary table in ``folder``, plus a ledger of event ids used to deduplicate events across loads.

    Both tables are partitioned by day.
    """

    def __init__(self, spark: SparkSession, folder: str):
        day_partition = unix_date("event_day")
        keys = ["event_day", "event_name"]
        self._ledger = BatchTable(
            spark, f"{folder}/ledger", _LEDGER_SCHEMA, partition=day_partition
        )
        self._summary = BatchTable(
            spark, f"{folder}/summary", _SUMMARY_SCHEMA, keys, partition=day_partition
        )

    def read(self) -> DataFrame:
        """Return counts per day and event name. ``refreshed_by`` is the load that last wrote that day."""
        return self._summary.read()

    def load(self, events: DataFrame, batch_name: str) -> None:
        """Recompute and upsert the counts for the days in ``events``, without reading other partitions."""
        if batch_name in self._summary.batches:
            return
        dated_events = events.select(
            utc_date(event_time()).alias("event_day"), "event_name", "event_id"
        )
        distinct_events = materialize(
            dated_events.filter(col("event_day").isNotNull()).distinct()
        )
        affected_days = self._ledger.partitions_of(distinct_events)
        self._ledger.append(
            distinct_events.subtract(self._ledger.read(partitions=affected_days)),
            batch_name,
        )
        counts = (
            self._ledger.read(partitions=affected_days)
            .groupBy("event_day", "event_name")
            .agg(
                count("event_id").alias("event_count"),
                lit(batch_name).alias("refreshed_by"),
            )
        )
        self._summary.upsert(counts, batch_name)

    def load_history_then_recent(
        self, events: DataFrame, recent_seconds: int = 7 * DAY
    ) -> DataFrame:
        """Backfill an archive's older arrivals, then load its recent ones and flag their days as ``was_refreshed``.

        Batch names include a checksum of the archive, so the loads are skipped only if no rows have been added.
        """
        checksum_expr = content_checksum(
            "event_id", "event_name", event_time(), "logged_at"
        )
        latest_micros, checksum = events.agg(
            coalesce(unix_micros(F.max("logged_at")), lit(0)), checksum_expr
        ).first()
        is_recent = col("logged_at") > timestamp_micros(
            lit(latest_micros - recent_seconds * MICROS_PER_SECOND)
        )
        self.load(events.filter(~is_recent), f"history-{recent_seconds}-{checksum}")
        recent_batch_name = f"recent-{recent_seconds}-{checksum}"
        self.load(events.filter(is_recent), recent_batch_name)
        return (
            self.read()
            .withColumn("was_refreshed", col("refreshed_by") == recent_batch_name)
            .drop("refreshed_by")
        )
