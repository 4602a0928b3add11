"""Shared helpers for models trained on a small set of derived feature columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, greatest, lit, log


def smoothed_log_odds(
    successes: Column, trials: Column, prior: float, prior_strength: float
) -> Column:
    """Return the log-odds of a rate smoothed toward ``prior`` with ``prior_strength`` pseudo-observations."""
    failures = greatest(trials - successes, lit(0))
    return log(
        (successes + prior * prior_strength) / (failures + (1 - prior) * prior_strength)
    )


def base_rate(df: DataFrame, label_col: str) -> float:
    """Return the positive rate of ``label_col``, Laplace-smoothed to avoid 0 and 1. Empty input gives 0.5."""
    return df.agg((count_if(label_col) + 1) / (count("*") + 2)).first()[0]


def fit_and_score(
    train_df: DataFrame,
    df: DataFrame,
    features: Sequence[Column],
    label_col: str,
    penalty: float,
) -> DataFrame:
    """Fit a logistic regression for the boolean ``label_col`` on ``train_df`` and add its ``score`` to ``df``.

    Features must not be null. Falls back to the base rate unless the training data contains both classes.
    """
    if not train_df.agg(F.min(label_col) < F.max(label_col)).first()[0]:
        return df.withColumn("score", lit(base_rate(train_df, label_col)))
    vector = array_to_vector(
        array(*(feature.cast("double") for feature in features))
    ).alias("features")
    estimator = LogisticRegression(
        family="binomial", regParam=penalty, maxIter=50, tol=1e-4
    )
    model = estimator.fit(
        train_df.select(col(label_col).cast("double").alias("label"), vector)
    )
    score = vector_to_array(col("probability"))[1]
    return model.transform(df.select("*", vector)).select(
        *df.columns, score.alias("score")
    )
