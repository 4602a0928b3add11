"""Running aggregates that avoid processing a key's entire history in one task.

A window partitioned by key alone sends a hot key to a single task. Here each key's rows are split into buckets,
such as days. Windows run within a bucket, and only one summary row per bucket is sorted across buckets.

``order_cols`` lists the columns that order a key's rows from coarse to fine, as in ``["day", "second"]``; all but
the last identify the bucket. Key and order columns must be non-null and together uniquely identify a row, so
callers must aggregate first. This also collapses duplicate rows before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from shoptrail.storage import materialize


def with_range_buckets(
    df: DataFrame, order_by: Sequence[Column | str], bucket_col: str
) -> DataFrame:
    """Add a bucket id that increases with ``order_by``, for values that have no natural bucket such as a day."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(bucket_col, spark_partition_id())
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add sums and maxima over all strictly preceding rows with the same key.

    ``sums`` and ``maxima`` map output column names to source columns. With no preceding rows, a sum is 0 and a
    maximum is null. To get the latest preceding value, take the maximum of a struct whose first field is its time.
    """
    sums, maxima = sums or {}, maxima or {}
    *bucket_cols, sort_col = order_cols
    group_cols = [*keys, *bucket_cols]
    preceding = (
        Window.partitionBy(*group_cols)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_bucket = df.withColumns(
        {
            name: coalesce(F.sum(source).over(preceding), lit(0))
            for name, source in sums.items()
        }
        | {name: F.max(source).over(preceding) for name, source in maxima.items()}
    )
    if not bucket_cols:
        return within_bucket

    bucket_totals = df.groupBy(*group_cols).agg(
        *(F.sum(source).alias(name) for name, source in sums.items()),
        *(F.max(source).alias(name) for name, source in maxima.items()),
    )
    carry_cols = {name: f"_carried_{name}" for name in (*sums, *maxima)}
    preceding_totals = with_preceding_aggregates(
        bucket_totals,
        keys,
        bucket_cols,
        {carry_cols[name]: name for name in sums},
        {carry_cols[name]: name for name in maxima},
    )
    return within_bucket.join(
        preceding_totals.select(*group_cols, *carry_cols.values()), group_cols
    ).select(
        *df.columns,
        *((col(name) + col(carry_cols[name])).alias(name) for name in sums),
        *(greatest(name, carry_cols[name]).alias(name) for name in maxima),
    )


def with_trailing_count(
    df: DataFrame, keys: Sequence[str], tick_col: str, count_col: str, window_size: int
) -> DataFrame:
    """Sum ``count_col`` per key over the preceding ``window_size`` ticks, excluding the current tick.

    ``tick_col`` is an integer time step, such as a second. Adds ``trailing_count`` and ``trailing_tick``, the latest
    tick in the window with a positive count, or null. Buckets span ``window_size`` ticks, and rows with a positive
    count are replicated into the next bucket, so each bucket can be processed independently.
    """
    bucket_start = col(tick_col) - pmod(col(tick_col), lit(window_size))
    is_positive = col(count_col) > 0
    buckets = when(
        is_positive, array(bucket_start, bucket_start + window_size)
    ).otherwise(array(bucket_start))
    # Spark recomputes a sliding frame for every row; subtracting two cumulative frames takes linear time.
    window = Window.partitionBy(*keys, "_slice").orderBy(tick_col)
    preceding = window.rangeBetween(Window.unboundedPreceding, -1)
    expired = window.rangeBetween(Window.unboundedPreceding, -window_size - 1)
    total = coalesce(F.sum(count_col).over(preceding), lit(0)) - coalesce(
        F.sum(count_col).over(expired), lit(0)
    )
    latest_tick = F.max(when(is_positive, col(tick_col))).over(preceding)
    return (
        df.withColumn("_slice", explode(buckets))
        .withColumns(
            {"trailing_count": total, "trailing_tick": when(total > 0, latest_tick)}
        )
        .filter(col("_slice") == bucket_start)
        .drop("_slice")
    )


def count_ordered_pairs(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    first_col: str,
    second_col: str,
    tie_weight: float = 0,
) -> DataFrame:
    """Count, per key, the pairs in which an event of the first type strictly precedes one of the second type.

    ``first_col`` and ``second_col`` hold the count of each type at a row's position. Returns the keys, the totals
    of both columns and ``pair_count``, where pairs at the same position are weighted by ``tie_weight``. Pairs are
    never materialized: merging two segments adds the earlier one's ``first_col`` times the later one's ``second_col``.
    """
    segments = df.withColumn(
        "pair_count", tie_weight * col(first_col) * col(second_col)
    )
    for depth in reversed(range(len(order_cols))):
        group_cols = [*keys, *order_cols[:depth]]
        segments = (
            with_preceding_aggregates(
                segments, group_cols, [order_cols[depth]], sums={"_earlier": first_col}
            )
            .groupBy(*group_cols)
            .agg(
                F.sum(first_col).alias(first_col),
                F.sum(second_col).alias(second_col),
                F.sum(col("pair_count") + col("_earlier") * col(second_col)).alias(
                    "pair_count"
                ),
            )
        )
    return segments
