"""Ranking operators: global top-k, top-k per group and global row numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from shoptrail.storage import materialize


def build_sort_order(
    sort_col: str, tiebreaker: str, descending: bool = True
) -> list[Column]:
    """Build a total ordering: ``sort_col`` in the given direction, then ``tiebreaker`` ascending."""
    return [desc(sort_col) if descending else asc(sort_col), asc(tiebreaker)]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with their rank in ``place``. Each task emits only its local top ``k``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their rank in ``place``.

    Spark limits each group to ``k`` rows per task before the shuffle, so skewed groups are safe as long as
    ``k`` is within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    value_cols = [name for name in df.columns if name not in keys]
    return df.select(*keys, row_number.alias("place"), *value_cols).filter(
        col("place") <= k
    )


def add_global_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a global row number, ``place``, without moving all rows to a single partition.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the sizes of preceding
    partitions. Range boundaries are sampled, so the partitions are materialized before being read twice.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    sizes = partitioned.groupBy("_range").agg(
        count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    last_row_number = F.sum("size").over(Window.orderBy("_range"))
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    offsets = broadcast(
        sizes.select("_range", (last_row_number - col("last_serial")).alias("_shift"))
    )
    row_number = col("_serial") + col("_shift")
    return partitioned.join(offsets, "_range").select(
        row_number.alias("place"), *df.columns
    )


def add_global_row_number_small(
    df: DataFrame, order_by: Sequence[Column], max_expected_rows: int = 10_000
) -> DataFrame:
    """Add a global row number in a single job, for results that stay small regardless of source data size.

    If there are more than ``max_expected_rows`` rows, recompute them with :func:`add_global_row_number`.
    """
    ranked = top_k(df, order_by, max_expected_rows + 1).withColumn(
        "place", col("place").cast("bigint")
    )
    arrow_table = ranked.toArrow()
    if len(arrow_table) > max_expected_rows:
        return add_global_row_number(df, order_by)
    return df.sparkSession.createDataFrame(arrow_table, ranked.schema)
