"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shoptrail.operators.joins import join_details
from shoptrail.operators.running import with_preceding_aggregates, with_range_buckets


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return ``value_count`` and the nearest-rank percentiles of each group.

    ``percentiles`` maps each output column to a percent from 1 to 100. The result is the value at position
    ``ceil(n * percent / 100)`` in ascending order. Keys and values must not be null.
    Spark's ``percentile`` holds a group's values in one task's memory; this uses a distributed sort.
    """
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("_tally"))
    bucketed = with_range_buckets(value_counts, [*keys, value_col], "_slice")
    sizes = bucketed.groupBy(*keys).agg(F.sum("_tally").alias("value_count"))
    ranked = join_details(
        with_preceding_aggregates(
            bucketed, keys, ["_slice", value_col], sums={"_below": "_tally"}
        ),
        sizes,
        keys,
    )
    return ranked.groupBy(*keys, "value_count").agg(
        *(
            F.max(
                when(col("_below") * 100 < col("value_count") * percent, col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        )
    )
