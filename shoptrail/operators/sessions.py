"""Sessionize events by key, starting a new session when the inactivity gap exceeds a threshold.

Events are bucketed into time slots as long as the maximum gap. A key's rows in the same slot always belong to
one session, so they are pre-aggregated into one span before any shuffle. Each key then has at most one span per
slot, regardless of its row count.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, when

from shoptrail.functions.times import floor_timestamp, add_seconds
from shoptrail.storage import materialize


def aggregate_slot_spans(
    df: DataFrame,
    key_cols: list[str],
    time_col: str,
    gap_seconds: int,
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Return one span per key and ``slot``, with ``started_at``, ``ended_at`` and a row count per condition."""
    return df.groupBy(
        *key_cols, floor_timestamp(time_col, gap_seconds).alias("slot")
    ).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )


def _with_session_start(
    spans_df: DataFrame, key_col: str, gap_seconds: int
) -> DataFrame:
    window = Window.partitionBy(key_col).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = prev_max_end.isNull() | (
        col("started_at") > add_seconds(prev_max_end, gap_seconds)
    )
    marked_df = spans_df.withColumn(
        "session_start", when(is_new_session, col("started_at"))
    )
    return marked_df.withColumn("session_start", F.max("session_start").over(window))


def _aggregate_sessions(
    spans_df: DataFrame, key_col: str, *agg_exprs: Column
) -> DataFrame:
    sessions_df = spans_df.groupBy(key_col, "session_start").agg(
        F.max("ended_at").alias("ended_at"), *agg_exprs
    )
    return sessions_df.withColumnRenamed("session_start", "started_at")


def merge_spans(
    spans_df: DataFrame, key_col: str, gap_seconds: int, count_cols: list[str]
) -> DataFrame:
    """Merge spans that overlap or are at most ``gap_seconds`` apart, summing their ``count_cols``."""
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    return _aggregate_sessions(
        _with_session_start(spans_df, key_col, gap_seconds), key_col, *sum_exprs
    )


def sessionize(
    df: DataFrame,
    key_col: str,
    time_col: str,
    gap_seconds: int,
    count_conditions: Mapping[str, Column],
    distinct: str,
) -> DataFrame:
    """Return one row per session for each non-null key. A gap of exactly ``gap_seconds`` doesn't end a session.

    The output contains the key, ``started_at``, ``ended_at``, a row count for each of ``count_conditions``,
    and ``distinct_count``, the number of distinct values in the column named by ``distinct``.
    """
    spans_df = materialize(
        aggregate_slot_spans(
            df, [key_col, distinct], time_col, gap_seconds, count_conditions
        )
    )
    slots_df = spans_df.groupBy(key_col, "slot").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
    )
    slot_to_session_df = _with_session_start(slots_df, key_col, gap_seconds).select(
        key_col, "slot", "session_start"
    )
    return _aggregate_sessions(
        spans_df.join(slot_to_session_df, [key_col, "slot"]),
        key_col,
        *(F.sum(name).alias(name) for name in count_conditions),
        count_distinct(distinct).alias("distinct_count"),
    )
