"""Synthetic clickstream of visits and subsequent purchases."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, posexplode, when

from shoptrail.functions.draws import Draws
from shoptrail.functions.times import add_seconds
from shoptrail.generators import DEFAULT_SEED, DEFAULT_START


def generate_clickstream(
    spark: SparkSession,
    visit_count: int,
    seed: int = DEFAULT_SEED,
    start: datetime = DEFAULT_START,
    client_count: int = 101,
    product_count: int = 1001,
    conversion_rate: float = 0.1,
) -> DataFrame:
    """Generate one visit per second after ``start``, with a purchase a second later at the given conversion rate."""
    visit_no = col("visit_no")
    visit_rng = Draws(seed, visit_no)

    def sample_id(prefix: str, cardinality: int) -> Column:
        return concat(
            lit(prefix), visit_rng.integer(prefix, 0, cardinality - 1).cast("string")
        )

    has_purchase = visit_rng.fraction("buys") < conversion_rate
    event_types = when(has_purchase, lit(["visit", "purchase"])).otherwise(
        lit(["visit"])
    )
    visits = spark.range(1, visit_count + 1).toDF("visit_no")
    return visits.select(
        visit_no, posexplode(event_types).alias("delay", "kind")
    ).select(
        "kind",
        visit_no,
        add_seconds(lit(start), visit_no + col("delay")).alias("happened_at"),
        sample_id("c", client_count).alias("client_id"),
        sample_id("p", product_count).alias("product_id"),
        when(col("kind") == "purchase", visit_rng.uuid("process")).alias("process_id"),
    )
