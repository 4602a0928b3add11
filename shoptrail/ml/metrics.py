"""Exact (unbinned) binary classification metrics for a ``score`` column, where ``label`` 1 is the positive class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit, try_divide, when

from shoptrail.operators.running import (
    count_ordered_pairs,
    with_preceding_aggregates,
    with_range_buckets,
)
from shoptrail.storage import materialize


def _count_by_class(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    row_weight = col(weight) if weight else lit(1)
    is_positive = col("label") == 1
    return df.groupBy(*keys).agg(
        F.sum(when(is_positive, row_weight).otherwise(0)).alias("positives"),
        F.sum(when(is_positive, 0).otherwise(row_weight)).alias("negatives"),
    )


def _compute_auc(score_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    # Cast to double because the pair count of a large table overflows a 64-bit integer.
    counts = score_counts.withColumns(
        {name: col(name).cast("double") for name in ("positives", "negatives")}
    )
    bucketed_df = with_range_buckets(counts, [*keys, "score"], "slice")
    pairs = count_ordered_pairs(
        bucketed_df, keys, ["slice", "score"], "negatives", "positives", tie_weight=0.5
    )
    return pairs.select(
        *keys,
        try_divide("pair_count", col("positives") * col("negatives")).alias("auc")
    )


def roc_auc(
    scored_df: DataFrame, keys: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute the area under the ROC curve (``auc``), per key or overall. It is null if either class is missing."""
    return _compute_auc(_count_by_class(scored_df, [*keys, "score"], weight), keys)


def roc_curve(scored_df: DataFrame) -> DataFrame:
    """Compute ROC counts and rates with each distinct score as ``threshold``; scores at or above it are positive."""
    score_counts = _count_by_class(scored_df, ["score"]).withColumn(
        "descent", -col("score")
    )
    bucketed_df = with_range_buckets(score_counts, ["descent"], "slice")
    running_sums = {"positives_above": "positives", "negatives_above": "negatives"}
    true_positives = col("positives_above") + col("positives")
    false_positives = col("negatives_above") + col("negatives")
    return with_preceding_aggregates(
        bucketed_df, [], ["slice", "descent"], sums=running_sums
    ).select(
        col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        try_divide(true_positives, bucketed_df.agg(F.sum("positives")).scalar()).alias(
            "true_positive_rate"
        ),
        try_divide(false_positives, bucketed_df.agg(F.sum("negatives")).scalar()).alias(
            "false_positive_rate"
        ),
        (true_positives / (true_positives + false_positives)).alias("precision_rate"),
    )


def feature_roc_auc(examples: DataFrame) -> DataFrame:
    """Compute ``nonzero_count`` and univariate ``auc`` for each feature present, using its value as the score.

    Vectors stay sparse: a feature's zero counts are derived by subtracting its non-zero counts from the totals.
    """
    examples = materialize(examples.select("label", "indices", "values"))
    totals = _count_by_class(examples, []).first()
    entries = examples.select(
        "label", inline(arrays_zip("indices", "values")).alias("feature_index", "score")
    )
    score_counts = materialize(_count_by_class(entries, ["feature_index", "score"]))

    is_nonzero = col("score") != 0
    classes = ("positives", "negatives")
    nonzero_df = score_counts.groupBy("feature_index").agg(
        *(
            F.sum(when(is_nonzero, col(name)).otherwise(0)).alias(name)
            for name in classes
        )
    )
    zero_df = nonzero_df.select(
        "feature_index",
        lit(0.0),
        *((totals[name] or 0) - col(name) for name in classes)
    )
    auc_df = _compute_auc(
        score_counts.filter(is_nonzero).union(zero_df), ["feature_index"]
    )
    nonzero_count = col("positives") + col("negatives")
    return nonzero_df.join(auc_df, "feature_index").select(
        "feature_index", nonzero_count.alias("nonzero_count"), "auc"
    )
