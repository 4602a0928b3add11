"""Product recommendations using item-to-item collaborative filtering.

Only neighbours of the products a client has interacted with are scored, so the cost scales with the number of
clicks rather than with clients times products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    log1p,
    sequence,
    when,
)

from shoptrail.functions.times import DAY, add_seconds
from shoptrail.operators.cooccurrence import top_cooccurring_items
from shoptrail.operators.joins import join_details
from shoptrail.operators.ranking import (
    build_sort_order,
    add_global_row_number,
    top_k_per_group,
)
from shoptrail.plans.attribution import CLIENT_PRODUCT_KEYS, is_purchase, is_visit
from shoptrail.storage import materialize

DEFAULT_NEIGHBOURS = 10
_PURCHASE_WEIGHT = 2
_RANK_BUCKET_SIZE = 10_000


def recommend(
    clicks: DataFrame, k: int = 5, neighbour_count: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Recommend ``k`` products that each client has neither visited nor bought, or fewer if no more exist.

    A product's neighbours are the ``neighbour_count`` products with which it shares the most clients. A candidate's
    ``score`` is a sum over the client's products that have it as a neighbour: the client's interest in that product
    times the fraction of its clients who also interacted with the candidate. These rows have ``basis`` ``similar``.
    Remaining slots fall back to the global popularity ranking, with score 0 and ``basis`` ``popular``.
    """
    interests = _compute_interest_scores(clicks)
    return _select_top_unseen(
        _get_similar_candidates(interests, neighbour_count).unionByName(
            _get_popular_candidates(interests, k)
        ),
        interests,
        k,
    )


def evaluate(
    clicks: DataFrame,
    k: int = 5,
    neighbour_count: int = DEFAULT_NEIGHBOURS,
    holdout_seconds: int = 7 * DAY,
) -> DataFrame:
    """Hold out the last ``holdout_seconds`` of clicks and measure the recommendation hit rate against them.

    Returns one row for :func:`recommend` and one for a popularity baseline. Only clients active in both the
    training and holdout periods are included.
    """
    clicks = materialize(clicks.select("kind", *CLIENT_PRODUCT_KEYS, "happened_at"))
    is_train = (
        col("happened_at")
        <= clicks.agg(add_seconds(F.max("happened_at"), -holdout_seconds)).scalar()
    )
    interests = _compute_interest_scores(clicks.filter(is_train))
    results_by_method = {
        "collaborative": recommend(clicks.filter(is_train), k, neighbour_count),
        "popularity": _select_top_unseen(
            _get_popular_candidates(interests, k), interests, k
        ),
    }
    recommendations = DataFrame.union(
        *(
            df.select(lit(method).alias("method"), *CLIENT_PRODUCT_KEYS)
            for method, df in results_by_method.items()
        )
    )
    holdout_df = (
        clicks.filter(~is_train)
        .select(*CLIENT_PRODUCT_KEYS, lit(True).alias("taken_up"))
        .distinct()
    )
    return (
        recommendations.join(holdout_df.select("client_id").distinct(), "client_id")
        .join(holdout_df, CLIENT_PRODUCT_KEYS, "left")
        .groupBy("method")
        .agg(count("*").alias("suggestion_count"), count("taken_up").alias("hit_count"))
        .withColumn("hit_rate", col("hit_count") / col("suggestion_count"))
    )


def _compute_interest_scores(clicks: DataFrame) -> DataFrame:
    interest = log1p(count_if(is_visit()) + _PURCHASE_WEIGHT * count_if(is_purchase()))
    return materialize(
        clicks.groupBy(*CLIENT_PRODUCT_KEYS).agg(interest.alias("interest"))
    )


def _count_clients_per_product(interests: DataFrame) -> DataFrame:
    return interests.groupBy("product_id").agg(count("*").alias("audience"))


def _get_similar_candidates(interests: DataFrame, neighbour_count: int) -> DataFrame:
    cooccurrences = top_cooccurring_items(
        interests, "client_id", "product_id", neighbour_count
    ).withColumnRenamed("item", "product_id")
    neighbours = cooccurrences.drop("place").join(
        _count_clients_per_product(interests), "product_id"
    )
    return join_details(interests, neighbours, ["product_id"]).select(
        "client_id",
        col("partner").alias("product_id"),
        (col("interest") * col("shared_owners") / (col("audience") + 1)).alias("score"),
        lit(0).alias("audience"),
    )


def _get_popular_candidates(interests: DataFrame, k: int) -> DataFrame:
    """Return the n + k most popular products for a client who has seen n, which includes their top k unseen ones."""
    ranking = add_global_row_number(
        _count_clients_per_product(interests),
        build_sort_order("audience", "product_id"),
    )
    clients = interests.groupBy("client_id").agg((count("*") + k).alias("last_place"))
    # Explode the ranks in two stages to keep the arrays small, even for a client who has seen every product.
    buckets = clients.withColumn(
        "start", explode(sequence(lit(1), "last_place", lit(_RANK_BUCKET_SIZE)))
    )
    ranks = sequence("start", least("last_place", col("start") + _RANK_BUCKET_SIZE - 1))
    client_ranks = buckets.select("client_id", explode(ranks).alias("place"))
    return join_details(client_ranks, ranking, ["place"]).select(
        *CLIENT_PRODUCT_KEYS, "audience", lit(0.0).alias("score")
    )


def _select_top_unseen(
    candidates: DataFrame, interests: DataFrame, k: int
) -> DataFrame:
    # Round scores to nine decimals so that floating-point summation order can't affect the ranking.
    score = F.round(F.sum("score"), 9)
    totals = candidates.groupBy(*CLIENT_PRODUCT_KEYS).agg(
        score.alias("score"), F.max("audience").alias("audience")
    )
    sort_order = [desc("score"), *build_sort_order("audience", "product_id")]
    top_k_df = top_k_per_group(
        totals.join(interests, CLIENT_PRODUCT_KEYS, "left_anti"),
        ["client_id"],
        sort_order,
        k,
    )
    return top_k_df.withColumn(
        "basis", when(col("score") > 0, "similar").otherwise("popular")
    ).drop("audience")
