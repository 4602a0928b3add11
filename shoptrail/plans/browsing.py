"""Browsing analysis: sessions, co-viewed products and unique visitor estimates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from shoptrail.functions.times import MINUTE, utc_date
from shoptrail.operators.cooccurrence import top_cooccurring_items
from shoptrail.operators.sessions import sessionize
from shoptrail.plans.attribution import is_purchase, is_visit

SESSION_GAP_SECONDS = 30 * MINUTE


def sessions(clicks: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionize clicks by client, counting visits, purchases and distinct products per session."""
    counts = {"visit_count": is_visit(), "purchase_count": is_purchase()}
    client_sessions = sessionize(
        clicks, "client_id", "happened_at", gap_seconds, counts, distinct="product_id"
    )
    return client_sessions.withColumnRenamed("distinct_count", "product_count")


def top_coviewed_products(visits: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` co-viewed products for each product, ranked by number of shared visitors."""
    coviewed = top_cooccurring_items(visits, owner="client_id", item="product_id", k=k)
    return coviewed.toDF("product_id", "place", "other_product_id", "shared_clients")


def daily_visitor_sketches(visits: DataFrame, precision: int = 14) -> DataFrame:
    """Return the ``visit_count`` and a HyperLogLog sketch of ``visitors`` per product and ``day``.

    A sketch has at most ``2 ** precision`` registers; the default uses 8 KB with a relative error of about 0.8%.
    """
    return visits.groupBy("product_id", utc_date("happened_at").alias("day")).agg(
        count("*").alias("visit_count"),
        hll_sketch_agg("client_id", precision).alias("visitors"),
    )


def estimate_visitors_by_period(sketches: DataFrame, period: Column) -> DataFrame:
    """Roll up sketches into visits and estimated visitors per product and ``period``, an expression over ``day``."""
    return sketches.groupBy("product_id", period.alias("period")).agg(
        F.sum("visit_count").alias("visit_count"),
        hll_sketch_estimate(hll_union_agg("visitors")).alias("visitor_estimate"),
    )


def daily_and_overall_visitors(sketches: DataFrame) -> DataFrame:
    """Return visits and estimated visitors per product and day, plus a total per product with period ``all``."""
    daily = sketches.select(
        "product_id",
        col("day").cast("string"),
        "visit_count",
        hll_sketch_estimate("visitors"),
    )
    return estimate_visitors_by_period(sketches, lit("all")).union(daily)
