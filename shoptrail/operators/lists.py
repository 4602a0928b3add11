"""Collect each key's values into sorted arrays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc,
    col,
    collect_list,
    count,
    flatten,
    floor,
    sort_array,
    struct,
    transform,
    when,
)

from shoptrail.operators.joins import join_details
from shoptrail.operators.ranking import add_global_row_number
from shoptrail.storage import materialize


def collect_sorted(
    df: DataFrame, key: str, value_col: str, page_size: int = 100_000
) -> DataFrame:
    """Return each key's sorted non-null ``values``, including duplicates, and its ``row_count``.

    A key with more than ``page_size`` values is sorted across tasks, and its pages are then concatenated. The
    array is still a single value, subject to Spark's 2 GB row limit; use :func:`collect_pages` for larger keys.
    """
    sizes = df.groupBy(key).agg(
        count("*").alias("row_count"), (count(value_col) > page_size).alias("_is_large")
    )
    large_keys = materialize(sizes.filter("_is_large").drop("_is_large"))
    if large_keys.isEmpty():
        return _collect_sorted_unpaged(df, key, value_col)
    pages = collect_pages(
        join_details(df, large_keys, [key], "left_semi"), key, value_col, page_size
    )
    sorted_pages = sort_array(collect_list(struct("page_no", "values")))
    large_arrays = join_details(
        pages.groupBy(key).agg(flatten(sorted_pages["values"]).alias("values")),
        large_keys,
        [key],
    )
    return _collect_sorted_unpaged(
        join_details(df, large_keys, [key], "left_anti"), key, value_col
    ).unionByName(large_arrays)


def _collect_sorted_unpaged(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Collect sorted values per key, pre-aggregating duplicates into counts to reduce shuffle size."""
    value_counts = df.groupBy(key, col(value_col).alias("_value")).agg(
        count("*").alias("_copies")
    )
    runs = sort_array(
        collect_list(when(col("_value").isNotNull(), struct("_value", "_copies")))
    )
    values = flatten(
        transform(
            runs, lambda run: array_repeat(run["_value"], run["_copies"].cast("int"))
        )
    )
    return value_counts.groupBy(key).agg(
        values.alias("values"), F.sum("_copies").alias("row_count")
    )


def collect_pages(df: DataFrame, key: str, value_col: str, page_size: int) -> DataFrame:
    """Split each key's sorted non-null ``values`` into pages of at most ``page_size``, with a 1-based ``page_no``.

    No task aggregates more than one page of a key into an array, so this scales to keys of any size.
    """
    numbered = add_global_row_number(
        df.filter(col(value_col).isNotNull()).select(key, value_col),
        [asc(key), asc(value_col)],
    )
    key_offsets = numbered.groupBy(key).agg(F.min("place").alias("_first"))
    page_no = floor((col("place") - col("_first")) / page_size) + 1
    return (
        join_details(numbered, key_offsets, [key])
        .groupBy(key, page_no.alias("page_no"))
        .agg(sort_array(collect_list(value_col)).alias("values"))
    )
