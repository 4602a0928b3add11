"""Find frequent values in one pass and fixed memory using mergeable Misra-Gries summaries."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.storage import materialize

_SUMMARY_SCHEMA = pa.schema(
    {"value": pa.string(), "count": pa.int64(), "seen": pa.int64(), "slack": pa.int64()}
)


def find_frequent_values(
    df: DataFrame, column: str, min_share: float, max_error: float
) -> DataFrame:
    """Find every string that makes up at least ``min_share`` of the non-null values in ``column``.

    Returns the value, ``estimated_count`` and ``total_count``. Values just below the threshold may be included.
    Estimates never overcount, and undercount by less than ``max_error`` times the total. Each task holds and
    emits up to ``ceil(1 / max_error)`` counters.
    """
    if not 0 < max_error <= min_share:
        raise ValueError("max_error must be above 0 and at most min_share")
    summarise = partial(_summarise_partition, math.ceil(1 / max_error))
    summaries = materialize(
        df.select(column).mapInArrow(
            summarise, "value string, count bigint, seen bigint, slack bigint"
        )
    )
    total = summaries.agg(F.sum("seen")).scalar()
    max_undercount = summaries.agg(F.sum("slack")).scalar()
    return (
        summaries.filter(col("value").isNotNull())
        .groupBy(col("value").alias(column))
        .agg(F.sum("count").alias("estimated_count"))
        .withColumn("total_count", total)
        .filter(
            (col("estimated_count") + max_undercount) / col("total_count") >= min_share
        )
    )


def _summarise_partition(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counters, then a row with its value count (``seen``) and maximum undercount (``slack``)."""
    summary = _SUMMARY_SCHEMA.empty_table().select(["value", "count"])
    total = max_undercount = 0
    for batch in batches:
        values = batch.column(0).drop_null()
        total += len(values)
        batch_counts = pa.table(
            pc.value_counts(values).flatten(), schema=summary.schema
        )
        merged = (
            pa.concat_tables([summary, batch_counts])
            .group_by("value", use_threads=False)
            .aggregate([("count", "sum")])
        )
        counts = merged["count_sum"].to_numpy()
        decrement = (
            int(np.partition(counts, -counters - 1)[-counters - 1])
            if len(counts) > counters
            else 0
        )
        summary = pa.table(
            [merged["value"], counts - decrement], schema=summary.schema
        ).filter(counts > decrement)
        max_undercount += decrement
    yield pa.RecordBatch.from_pylist(
        [*summary.to_pylist(), {"seen": total, "slack": max_undercount}],
        schema=_SUMMARY_SCHEMA,
    )
