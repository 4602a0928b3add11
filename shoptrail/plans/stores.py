"""Joins and aggregations of store addresses and ratings. Both tables are keyed by the ``store`` struct."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from shoptrail.operators.joins import salted_join
from shoptrail.operators.lists import collect_pages, collect_sorted


def _key_by_store_name(df: DataFrame, value_column: str) -> DataFrame:
    return df.select(col("store.name").alias("store_name"), value_column)


def join_addresses_to_ratings(
    addresses: DataFrame, ratings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join addresses to ratings on store name, using an ``inner``, ``left``, ``right`` or ``full`` join."""
    return salted_join(
        _key_by_store_name(addresses, "address"),
        _key_by_store_name(ratings, "rating"),
        ["store_name"],
        how,
    )


def compare_rating_joins(addresses: DataFrame, ratings: DataFrame) -> DataFrame:
    """Derive the inner, left and right join results from a single full join, labelled by ``join_kind``."""
    flagged_addresses = _key_by_store_name(addresses, "address").withColumn(
        "has_address_row", lit(True)
    )
    joined = salted_join(
        flagged_addresses, _key_by_store_name(ratings, "rating"), ["store_name"], "full"
    )
    join_kinds = (
        when(col("is_matched"), lit(["inner", "left", "right"]))
        .when(col("has_address_row"), lit(["left"]))
        .otherwise(lit(["right"]))
    )
    return joined.select(
        explode(join_kinds).alias("join_kind"),
        "store_name",
        "address",
        "rating",
        "is_matched",
    )


def collect_address_lists(addresses: DataFrame) -> DataFrame:
    """Return one row per store with a sorted ``addresses`` array and its ``row_count``."""
    address_lists = collect_sorted(
        _key_by_store_name(addresses, "address"), "store_name", "address"
    )
    return address_lists.withColumnRenamed("values", "addresses")


def collect_address_pages(addresses: DataFrame, page_size: int = 100) -> DataFrame:
    """Split each store's sorted addresses into numbered pages, for stores with too many to fit in one row."""
    pages = collect_pages(
        _key_by_store_name(addresses, "address"), "store_name", "address", page_size
    )
    return pages.withColumnRenamed("values", "addresses")
