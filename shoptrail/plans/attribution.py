"""Attribution of purchases to prior visits.

``clicks`` is the DataFrame of visits and purchases returned by ``parse_clickstream``. A visit matches a purchase
if the same client visited the same product strictly earlier. Only :func:`join_purchases_to_prior_visits` generates
these pairs; the other jobs use per-key aggregates, which stay small even for hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.functions.times import elapsed_seconds, utc_date
from shoptrail.operators.joins import join_details, salted_join
from shoptrail.operators.running import count_ordered_pairs, with_preceding_aggregates
from shoptrail.storage import materialize

CLIENT_PRODUCT_KEYS = ["client_id", "product_id"]
TIME_ORDER_COLUMNS = ["day", "happened_at"]


def is_visit() -> Column:
    """Return whether a click is a visit."""
    return col("kind") == "visit"


def is_purchase() -> Column:
    """Return whether a click is a purchase."""
    return col("kind") == "purchase"


def aggregate_clicks_by_time(clicks: DataFrame, *aggregates: Column) -> DataFrame:
    """Count ``visits`` and ``purchases`` per client, product and timestamp, and add a ``day`` column."""
    counts = [
        count_if(is_visit()).alias("visits"),
        count_if(is_purchase()).alias("purchases"),
    ]
    return (
        clicks.groupBy(*CLIENT_PRODUCT_KEYS, "happened_at")
        .agg(*counts, *aggregates)
        .withColumn("day", utc_date("happened_at"))
    )


def _with_last_purchase(clicks: DataFrame, how: str) -> DataFrame:
    """Join each click to ``last_purchase_at``, the latest purchase time for its client and product."""
    last_purchases = (
        clicks.filter(is_purchase())
        .groupBy(*CLIENT_PRODUCT_KEYS)
        .agg(F.max("happened_at").alias("last_purchase_at"))
    )
    return join_details(clicks, last_purchases, CLIENT_PRODUCT_KEYS, how)


def filter_to_last_purchase(clicks: DataFrame) -> DataFrame:
    """Keep clicks up to the last purchase per client and product. Most visits never convert and need no sorting."""
    joined = _with_last_purchase(clicks, "inner")
    return joined.filter(col("happened_at") <= col("last_purchase_at")).drop(
        "last_purchase_at"
    )


def visits_before_purchase(clicks: DataFrame) -> DataFrame:
    """Count (purchase, prior visit) pairs per client and product, omitting zero counts."""
    pair_counts = count_ordered_pairs(
        aggregate_clicks_by_time(clicks),
        CLIENT_PRODUCT_KEYS,
        TIME_ORDER_COLUMNS,
        "visits",
        "purchases",
    )
    return pair_counts.filter(col("pair_count") > 0).select(
        *CLIENT_PRODUCT_KEYS, "pair_count"
    )


def join_purchases_to_prior_visits(
    clicks: DataFrame, band_rows: int = 2000
) -> DataFrame:
    """Join each purchase to every prior visit by the same client to the same product."""
    purchases, visits = salt_by_time_range(clicks, band_rows)
    return (
        salted_join(
            purchases, visits, [*CLIENT_PRODUCT_KEYS, "band"], band_rows=band_rows
        )
        .filter(col("visited_at") < col("purchased_at"))
        .select(
            "purchase_line_id",
            "visit_line_id",
            *CLIENT_PRODUCT_KEYS,
            "purchased_at",
            "visited_at",
        )
    )


def salt_by_time_range(
    clicks: DataFrame, band_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return purchases and the visits up to them, salted so that each matching pair shares exactly one ``band``.

    When a client and product have more than ``band_rows`` visits, the visits are split into time-ordered buckets of
    that size, and each purchase is replicated to every bucket containing a prior visit. Joining on ``band`` then
    compares a purchase with at most one bucket of later visits.
    """
    clicks = materialize(
        filter_to_last_purchase(clicks).select(
            "kind", "line_id", *CLIENT_PRODUCT_KEYS, "happened_at"
        )
    )
    hot_keys = materialize(
        clicks.filter(is_visit())
        .groupBy(*CLIENT_PRODUCT_KEYS)
        .count()
        .filter(col("count") > band_rows)
    )
    salts = array(lit(0))
    if not hot_keys.isEmpty():
        timeline = materialize(
            aggregate_clicks_by_time(
                clicks.join(hot_keys, CLIENT_PRODUCT_KEYS, "left_semi")
            )
        )
        timeline = with_preceding_aggregates(
            timeline,
            CLIENT_PRODUCT_KEYS,
            TIME_ORDER_COLUMNS,
            sums={"earlier": "visits"},
        )
        clicks = join_details(
            clicks, timeline, [*CLIENT_PRODUCT_KEYS, "happened_at"], "left"
        )
        prior_visit_count = col("earlier")
        salts = (
            when(prior_visit_count.isNull(), salts)
            .when(
                is_visit(),
                array(
                    floor(
                        (prior_visit_count + pmod(xxhash64("line_id"), "visits"))
                        / band_rows
                    )
                ),
            )
            .when(
                prior_visit_count > 0,
                sequence(lit(0), floor((prior_visit_count - 1) / band_rows)),
            )
        )
    salted = clicks.select(
        "kind", "line_id", *CLIENT_PRODUCT_KEYS, "happened_at", explode(salts)
    )
    return (
        salted.filter(is_purchase())
        .drop("kind")
        .toDF("purchase_line_id", *CLIENT_PRODUCT_KEYS, "purchased_at", "band"),
        salted.filter(is_visit())
        .drop("kind")
        .toDF("visit_line_id", *CLIENT_PRODUCT_KEYS, "visited_at", "band"),
    )


def attribute_to_last_visit(clicks: DataFrame) -> DataFrame:
    """Attribute each purchase to its latest prior visit, if any, breaking ties by highest ``line_id``."""
    last_line_id = F.max(when(is_visit(), col("line_id"))).alias("line_id")
    visit = when(col("visits") > 0, struct("happened_at", "line_id")).alias("visit")
    timeline = materialize(
        aggregate_clicks_by_time(filter_to_last_purchase(clicks), last_line_id).select(
            *CLIENT_PRODUCT_KEYS, *TIME_ORDER_COLUMNS, "purchases", visit
        )
    )
    with_last_visit = with_preceding_aggregates(
        timeline,
        CLIENT_PRODUCT_KEYS,
        TIME_ORDER_COLUMNS,
        maxima={"last_visit": "visit"},
    )
    attributions = with_last_visit.filter(col("purchases") > 0).select(
        *CLIENT_PRODUCT_KEYS, "happened_at", "last_visit"
    )
    return join_details(
        clicks.filter(is_purchase()),
        attributions,
        [*CLIENT_PRODUCT_KEYS, "happened_at"],
    ).select(
        col("line_id").alias("purchase_line_id"),
        *CLIENT_PRODUCT_KEYS,
        col("happened_at").alias("purchased_at"),
        col("last_visit.line_id").alias("visit_line_id"),
        col("last_visit.happened_at").alias("visited_at"),
        elapsed_seconds("last_visit.happened_at", "happened_at").alias("lag_seconds"),
    )


def product_conversion(clicks: DataFrame) -> DataFrame:
    """Count visits, purchases, visitors and converted visitors per product, and compute the conversion rate."""
    click_time = col("happened_at")
    per_client = clicks.groupBy(*CLIENT_PRODUCT_KEYS).agg(
        count_if(is_visit()).alias("visits"),
        count_if(is_purchase()).alias("purchases"),
        (
            F.min(when(is_visit(), click_time)) < F.max(when(is_purchase(), click_time))
        ).alias("converted"),
    )
    return (
        per_client.groupBy("product_id")
        .agg(
            F.sum("visits").alias("visit_count"),
            F.sum("purchases").alias("purchase_count"),
            count_if(col("visits") > 0).alias("visitor_count"),
            count_if("converted").alias("converted_count"),
        )
        .withColumn("conversion_rate", try_divide("converted_count", "visitor_count"))
    )


def summarise_unconverted_visits(clicks: DataFrame) -> DataFrame:
    """Summarise visits with no subsequent purchase, per client and product."""
    click_time = col("happened_at")
    last_purchase_at = col("last_purchase_at")
    return (
        _with_last_purchase(clicks, "left")
        .filter(
            is_visit() & (last_purchase_at.isNull() | (click_time >= last_purchase_at))
        )
        .groupBy(*CLIENT_PRODUCT_KEYS)
        .agg(
            count("*").alias("visit_count"),
            F.min(click_time).alias("first_visit_at"),
            F.max(click_time).alias("last_visit_at"),
            bool_or(last_purchase_at.isNotNull()).alias("ever_bought"),
        )
    )
