"""Streaming jobs for the visit and purchase logs.

Spark's stream-stream outer joins and session windows require a watermark, which would drop late data. These
jobs store history in tables partitioned by day instead, and each micro-batch reads only the partitions it can affect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    timestamp_seconds,
    unix_seconds,
    when,
)

from shoptrail.functions.times import DAY, epoch_day, elapsed_seconds, add_seconds
from shoptrail.operators.joins import join_details
from shoptrail.operators.running import with_trailing_count
from shoptrail.operators.sessions import merge_spans, aggregate_slot_spans
from shoptrail.plans.attribution import (
    CLIENT_PRODUCT_KEYS,
    is_purchase,
    is_visit,
    aggregate_clicks_by_time,
)
from shoptrail.plans.browsing import SESSION_GAP_SECONDS
from shoptrail.sources.clickstream import parse_clickstream, parse_visits
from shoptrail.streaming.job import StreamJob

_EVENT_TIME_KEYS = [*CLIENT_PRODUCT_KEYS, "second"]
_EVENT_TIME_KEY_SCHEMA = "client_id string, product_id string, second bigint"
_PERIOD_KEYS = [*CLIENT_PRODUCT_KEYS, "period"]
# Sentinel partition for the few sessions longer than a day. It cannot collide with a real epoch day.
_LONG_SESSION_PARTITION = 2**31 - 1


def _shifted_periods(df: DataFrame, *offsets: int) -> DataFrame:
    periods = array(*(col("period") + offset for offset in offsets))
    return df.select(*CLIENT_PRODUCT_KEYS, explode(periods).alias("period")).distinct()


class VisitsBeforePurchase(StreamJob):
    """Counts the client's visits to the product in the ``window_seconds`` before each purchase."""

    def __init__(self, spark: SparkSession, folder: str, window_seconds: int = DAY):
        super().__init__(spark, folder)
        self.window_seconds = window_seconds
        self._period = floor(col("second") / window_seconds)
        schema = f"{_EVENT_TIME_KEY_SCHEMA}, visits bigint, purchases bigint"
        self.history = self._table("history", schema, partition=self._period)
        self.purchases = self._output_log(
            "purchases", f"line_id bigint, {_EVENT_TIME_KEY_SCHEMA}"
        )
        self.counts = self._table(
            "counts",
            f"{_EVENT_TIME_KEY_SCHEMA}, trailing_count bigint, trailing_tick bigint",
            _EVENT_TIME_KEYS,
        )

    def transform(
        self, visit_lines_df: DataFrame, purchase_lines_df: DataFrame
    ) -> DataFrame:
        return parse_clickstream(visit_lines_df, purchase_lines_df).drop("process_id")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        epoch_seconds = unix_seconds("happened_at")
        self.history.append(
            aggregate_clicks_by_time(batch_df).withColumn("second", epoch_seconds),
            batch_id,
        )
        self.counts.upsert(self._recount(batch_df), batch_id)
        self.purchases.append(
            batch_df.filter(is_purchase()).withColumn("second", epoch_seconds), batch_id
        )

    def _recount(self, clicks_df: DataFrame) -> DataFrame:
        """Recompute visit counts for all purchases that the new clicks can affect.

        Time is bucketed into periods of one window length. A click affects its own period and the next, and
        recomputing a period also requires the previous period's history.
        """
        new_df = clicks_df.withColumn("second", unix_seconds("happened_at")).withColumn(
            "period", self._period
        )
        periods_to_read = {
            period + offset
            for period in self.history.partitions_of(new_df)
            for offset in (-1, 0, 1)
        }
        history_df = self.history.read(partitions=periods_to_read).withColumn(
            "period", self._period
        )

        purchase_periods_df = (
            history_df.filter(col("purchases") > 0).select(*_PERIOD_KEYS).distinct()
        )
        affected_periods_df = purchase_periods_df.join(
            _shifted_periods(new_df, 0, 1), _PERIOD_KEYS, "left_semi"
        )
        lookback_df = (
            history_df.join(
                _shifted_periods(affected_periods_df, -1, 0), _PERIOD_KEYS, "left_semi"
            )
            .groupBy(*_PERIOD_KEYS, "second")
            .agg(F.sum("visits").alias("visits"), F.sum("purchases").alias("purchases"))
        )
        counts_df = with_trailing_count(
            lookback_df, CLIENT_PRODUCT_KEYS, "second", "visits", self.window_seconds
        )
        return counts_df.filter(col("purchases") > 0).join(
            affected_periods_df, _PERIOD_KEYS, "left_semi"
        )

    def result(self) -> DataFrame:
        return join_details(
            self.purchases.read(), self.counts.read(), _EVENT_TIME_KEYS
        ).select(
            col("line_id").alias("purchase_line_id"),
            *CLIENT_PRODUCT_KEYS,
            timestamp_seconds("second").alias("purchased_at"),
            col("trailing_count").alias("recent_visits"),
            timestamp_seconds("trailing_tick").alias("last_visit_at"),
        )


class VisitSessions(StreamJob):
    """Sessionizes visits per client, merging sessions when a late visit closes the gap between them.

    Sessions are partitioned by start day, with a separate partition for those longer than a day. A visit can
    therefore only affect the surrounding day partitions and the long-session partition.
    """

    _KEYS = ["client_id", "started_at", "ended_at"]

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        schema = "client_id string, started_at timestamp, ended_at timestamp, visit_count bigint"
        is_long_session = elapsed_seconds("started_at", "ended_at") > DAY
        partition = when(is_long_session, _LONG_SESSION_PARTITION).otherwise(
            epoch_day("started_at")
        )
        self.sessions = self._table("sessions", schema, self._KEYS, partition=partition)

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return parse_visits(lines_df).select("kind", "client_id", "happened_at")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        spans_df = aggregate_slot_spans(
            batch_df,
            ["client_id"],
            "happened_at",
            self.gap_seconds,
            {"visit_count": is_visit()},
        )
        day_bounds = (
            epoch_day(add_seconds("happened_at", offset))
            for offset in (-self.gap_seconds - DAY, self.gap_seconds)
        )
        days = {
            day
            for first, last in batch_df.select(*day_bounds).distinct().collect()
            for day in range(first, last + 1)
        }
        candidates_df = self.sessions.read(partitions=days | {_LONG_SESSION_PARTITION})
        existing_df = candidates_df.join(
            batch_df.select("client_id").distinct(), "client_id", "left_semi"
        )
        merged_df = merge_spans(
            existing_df.unionByName(spans_df.drop("slot")),
            "client_id",
            self.gap_seconds,
            ["visit_count"],
        )
        changed_df = merged_df.join(
            existing_df, [*self._KEYS, "visit_count"], "left_anti"
        )
        self.sessions.upsert(
            changed_df,
            batch_id,
            remove=existing_df.join(merged_df, self._KEYS, "left_anti"),
        )

    def result(self) -> DataFrame:
        return self.sessions.read()
