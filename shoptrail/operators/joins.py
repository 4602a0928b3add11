"""Equi-joins for skewed join keys on one or both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.logic import all_of
from shoptrail.storage import materialize

# Only the hottest keys are salted, which caps the size of the broadcast table. Any other key accounts for less
# than 1/10,000 of the join's work and is joined without salting.
MAX_HOT_KEYS = 10_000
MAX_BANDS = 4096


def join_details(
    df: DataFrame, details: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df``, which may have skewed keys, to ``details``, which has few rows per key.

    Spark broadcasts ``details`` if its materialized size is within the broadcast threshold. Otherwise adaptive
    query execution (AQE) splits the skewed partitions of ``df``, but only if the join doesn't read directly from
    an aggregation and no downstream operator relies on its partitioning. Materializing ``details`` meets the first
    condition. Joining on a struct of the keys, a partitioning nothing downstream can reuse, meets the second.
    """
    key = struct(
        *(col(name).cast(df.schema[name].dataType).alias(name) for name in keys)
    )
    # Struct comparisons are slow, so sort on a hash first, which resolves nearly every comparison.
    join_keys = {"_key_hash": xxhash64(key), "_key": key}
    keyed_details = materialize(details).withColumns(join_keys).drop(*keys)
    return (
        df.withColumns(join_keys)
        .join(keyed_details, list(join_keys), how)
        .drop(*join_keys)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    band_rows: int = 2000,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return ``left.join(right, keys, how)`` plus ``is_matched``, salting hot keys to spread them across tasks.

    ``how`` is ``inner``, ``left``, ``right`` or ``full``, and the sides must share only the key columns. Each side
    of a hot key is split into salt buckets (bands) of about ``band_rows`` rows, and each pair of bands is joined
    independently. AQE's skew join is similar, but it doesn't support full joins, and it detects skew by input
    size when the problem is output size.

    If key counts are already available, pass them as ``sizes`` to save a shuffle: one row per key, with
    ``left_rows`` and ``right_rows``. Keys that aren't listed are joined without salting.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unknown kind of join: {how!r}")
    sizes = (
        _count_rows_per_key(left, right, keys)
        if sizes is None
        else sizes.withColumn("_hot_key", struct(*keys))
    )
    hot_keys = materialize(_find_hot_keys(sizes, keys, band_rows))
    if hot_keys.isEmpty():
        join_keys = list(keys)
        sides = left.withColumn("_left_copied", lit(False)), right.withColumn(
            "_right_copied", lit(False)
        )
    else:
        join_keys = [*keys, "_left_band", "_right_band"]
        # An explicit partition count stops AQE from coalescing partitions with small input but large output.
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sides = (
            _salt_and_replicate(left, hot_keys, keys, "left", "right").repartition(
                num_partitions, *join_keys
            ),
            _salt_and_replicate(right, hot_keys, keys, "right", "left").repartition(
                num_partitions, *join_keys
            ),
        )
    joined = sides[0].join(sides[1], join_keys, how)
    is_matched = col("_left_copied").isNotNull() & col("_right_copied").isNotNull()
    # A replicated row always matches in some band, so a replica joined to an empty band is not an unmatched row.
    is_unmatched = ~coalesce("_left_copied", "_right_copied")
    value_cols = [name for name in (*left.columns, *right.columns) if name not in keys]
    return joined.filter(is_matched | is_unmatched).select(
        *keys, *value_cols, is_matched.alias("is_matched")
    )


def _count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    key = struct(*keys).alias("_hot_key")
    sides = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    return sides.groupBy("_hot_key").agg(
        count_if("is_left").alias("left_rows"),
        count_if(~col("is_left")).alias("right_rows"),
    )


def _find_hot_keys(sizes: DataFrame, keys: Sequence[str], band_rows: int) -> DataFrame:
    """Return the keys to salt, including null keys, with the number of bands on each side."""
    left_rows = col("left_rows")
    right_rows = col("right_rows")
    can_match = all_of(col("_hot_key")[name].isNotNull() for name in keys)
    band_counts = [
        least(floor(col(f"{side}_rows") / band_rows) + 1, lit(MAX_BANDS)).alias(
            f"_{side}_bands"
        )
        for side in ("left", "right")
    ]
    return (
        sizes.filter(greatest(left_rows, right_rows) >= band_rows)
        .orderBy(desc((left_rows + 1.0) * (right_rows + 1.0)))
        .limit(MAX_HOT_KEYS)
        .select(
            "_hot_key",
            *band_counts,
            (can_match & (left_rows > 0) & (right_rows > 0)).alias("_has_pairs"),
        )
    )


def _salt_and_replicate(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], side: str, other_side: str
) -> DataFrame:
    """Assign each row to one band on its own side and replicate it for every band on the other side."""
    # The partition id spreads out duplicate rows and, unlike a random number, is stable across task retries.
    salt = xxhash64(struct(*df.columns).cast("string"), spark_partition_id())
    band = when(col(f"_{side}_bands") > 1, pmod(salt, col(f"_{side}_bands"))).otherwise(
        0
    )
    is_replicated = coalesce("_has_pairs", lit(False))
    last_other_band = when(is_replicated, col(f"_{other_side}_bands") - 1).otherwise(0)
    return (
        df.join(broadcast(hot_keys), struct(*keys) == col("_hot_key"), "left")
        .withColumns({f"_{side}_band": band, f"_{side}_copied": is_replicated})
        .withColumn(f"_{other_side}_band", explode(sequence(lit(0), last_other_band)))
        .drop(*hot_keys.columns)
    )
