"""Purchase propensity model: predicts whether a visit converts within a time horizon."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, log1p, unix_seconds

from shoptrail.functions.times import DAY, HOUR, elapsed_seconds
from shoptrail.ml.tabular import base_rate, fit_and_score, smoothed_log_odds
from shoptrail.operators.joins import join_details
from shoptrail.operators.running import with_preceding_aggregates, with_trailing_count
from shoptrail.plans.attribution import (
    TIME_ORDER_COLUMNS,
    CLIENT_PRODUCT_KEYS,
    is_visit,
    filter_to_last_purchase,
    aggregate_clicks_by_time,
)
from shoptrail.storage import materialize

# Smoothing strength per entity: the number of visits needed for its purchase rate to outweigh the prior.
_SHRINKAGE = {"client": 20, "product": 20, "pair": 5}


def score_visits(
    clicks: DataFrame, horizon_seconds: int = HOUR, holdout_seconds: int = 7 * DAY
) -> DataFrame:
    """Return each visit in the last ``holdout_seconds`` with ``is_converted`` and its predicted probability, ``score``.

    A visit converts if the client buys the product within ``horizon_seconds``. To avoid leakage, the model trains
    on visits whose label was final before the holdout period, and features use only strictly earlier clicks.
    """
    clicks = materialize(
        clicks.select("kind", "line_id", *CLIENT_PRODUCT_KEYS, "happened_at")
    )
    epoch_seconds = unix_seconds("happened_at")
    cutoff = (
        clicks.filter(is_visit()).agg(F.max(epoch_seconds)).first()[0] or 0
    ) - holdout_seconds

    visits = materialize(_build_visit_history(clicks, horizon_seconds))
    train_df = visits.filter(epoch_seconds + horizon_seconds <= cutoff)
    features = _build_features(base_rate(train_df, "is_converted"), horizon_seconds)
    scored_df = fit_and_score(
        train_df,
        visits.filter(epoch_seconds > cutoff),
        features,
        "is_converted",
        penalty=0.001,
    )
    return scored_df.select("line_id", "is_converted", "score")


def _build_visit_history(clicks: DataFrame, horizon_seconds: int) -> DataFrame:
    """Enrich each visit with its label and the click history of its client, product and client-product pair.

    Client and product histories are as of the start of the day. This loses little information and needs only
    daily aggregates instead of a running total over every click.
    """

    def get_history_columns(entity: str) -> dict[str, str]:
        return {f"{entity}_{metric}": metric for metric in ("visits", "purchases")}

    join_keys = [*CLIENT_PRODUCT_KEYS, "happened_at"]
    timeline = materialize(aggregate_clicks_by_time(clicks))
    pair_history = with_preceding_aggregates(
        timeline,
        CLIENT_PRODUCT_KEYS,
        TIME_ORDER_COLUMNS,
        get_history_columns("pair"),
        {"pair_seen_at": "happened_at"},
    )
    visits = join_details(
        clicks.filter(is_visit()), pair_history.drop("visits", "purchases"), join_keys
    )
    for entity in ("client", "product"):
        key = f"{entity}_id"
        daily_counts = timeline.groupBy(key, "day").agg(
            *(F.sum(name).alias(name) for name in ("visits", "purchases"))
        )
        history = with_preceding_aggregates(
            daily_counts, [key], ["day"], get_history_columns(entity)
        )
        visits = join_details(visits, history.drop("visits", "purchases"), [key, "day"])
    labelled_df = join_details(
        visits, _find_converted_visit_times(clicks, horizon_seconds), join_keys, "left"
    )
    return labelled_df.fillna({"is_converted": False}).drop(
        "kind", "day", *CLIENT_PRODUCT_KEYS
    )


def _find_converted_visit_times(clicks: DataFrame, horizon_seconds: int) -> DataFrame:
    # Negate the timestamp so that the trailing window counts the purchases that follow each visit.
    reversed_df = aggregate_clicks_by_time(filter_to_last_purchase(clicks)).withColumn(
        "countdown", -unix_seconds("happened_at")
    )
    purchase_counts = with_trailing_count(
        reversed_df, CLIENT_PRODUCT_KEYS, "countdown", "purchases", horizon_seconds
    )
    return purchase_counts.filter(col("trailing_count") > 0).select(
        *CLIENT_PRODUCT_KEYS, "happened_at", lit(True).alias("is_converted")
    )


def _build_features(prior: float, horizon_seconds: int) -> list[Column]:
    is_recently_seen = elapsed_seconds("pair_seen_at", "happened_at") <= horizon_seconds
    features = [coalesce(is_recently_seen, lit(False)), least("pair_visits", lit(3))]
    for entity, prior_strength in _SHRINKAGE.items():
        visits = col(f"{entity}_visits")
        purchases = col(f"{entity}_purchases")
        features += [
            smoothed_log_odds(purchases, visits, prior, prior_strength),
            log1p(visits),
        ]
    return features
