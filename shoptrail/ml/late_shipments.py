"""Late shipment prediction at order creation time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    weekday,
)

from shoptrail.functions.times import DAY, add_seconds, utc_date
from shoptrail.ml.split import DEFAULT_SPLIT, Split
from shoptrail.ml.tabular import base_rate, fit_and_score, smoothed_log_odds
from shoptrail.operators.joins import join_details
from shoptrail.order_model import APPROVED, SHIPPED
from shoptrail.plans.sales import get_created_orders, total_quantity
from shoptrail.storage import materialize

_FRIDAY = 4
# Clip the unit count at this value; a few very large orders would otherwise pull its coefficient towards zero.
_BULK_UNITS = 10
_CATEGORY_SHRINKAGE = 10


def score_late_shipments(
    events: DataFrame, late_seconds: int = 3 * DAY, split: Split = DEFAULT_SPLIT
) -> DataFrame:
    """Return each shipped order with its ``is_late`` label, ``is_train`` flag and predicted probability ``score``.

    An order is late if it ships at least ``late_seconds`` after approval. Features use only data available at order
    creation: the training-set late rate of the first item's category, the number of units, and whether the order
    was created on a Friday or weekend (UTC).
    """
    shipped = get_created_orders(events, APPROVED, SHIPPED).dropna(
        subset=["approved_at", "shipped_at"]
    )
    labelled_orders = shipped.select(
        "order_id",
        (col("shipped_at") >= add_seconds("approved_at", late_seconds)).alias(
            "is_late"
        ),
        get("order_items", 0)["category"].alias("category"),
        coalesce(total_quantity(col("order_items")), lit(0)).alias("units"),
        weekday(utc_date("created_at")).alias("weekday"),
    )
    orders = materialize(split.by_key(labelled_orders, "order_id"))

    train_orders = orders.filter("is_train")
    prior = base_rate(train_orders, "is_late")
    category_stats = train_orders.groupBy("category").agg(
        count_if("is_late").alias("late"), count("*").alias("seen")
    )
    enriched = join_details(orders, category_stats, ["category"], "left").fillna(
        0, ["late", "seen"]
    )
    features = [
        smoothed_log_odds(col("late"), col("seen"), prior, _CATEGORY_SHRINKAGE),
        greatest(least("units", lit(_BULK_UNITS)), lit(0)),
        col("weekday") >= _FRIDAY,
    ]
    scored = fit_and_score(
        enriched.filter("is_train"), enriched, features, "is_late", penalty=0.001
    )
    return scored.select("order_id", "is_late", "is_train", "score")
