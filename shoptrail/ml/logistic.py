"""Binary logistic regression on sparse examples, using Spark's distributed L-BFGS.

The objective is the mean log-loss plus ``penalty / 2`` times the sum of the squared weights (L2 regularization).
The bias is treated as an ordinary feature, so it is also regularized. Features are not standardized.
"""

import json
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from itertools import product
from statistics import fmean

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, exp, lit, pmod, when

from shoptrail.ml.extreme_values import fit_extreme_values
from shoptrail.ml.metrics import roc_auc
from shoptrail.ml.split import DEFAULT_SPLIT, Split
from shoptrail.ml.vectors import (
    count_features,
    dot_product,
    max_feature_index,
    log_loss,
    sparse_vector,
)
from shoptrail.operators.lookup import create_dataframe
from shoptrail.sinks.batch_table import BatchTable
from shoptrail.sources.lines import add_line_numbers
from shoptrail.storage import materialize

_EXAMPLE_COLUMNS = ("label", "indices", "values")
_WEIGHT_SCHEMA = "feature_index int, is_bias boolean, weight double"
_RUN_SCHEMA = """
    example_count bigint, feature_count int, train_count bigint, test_count bigint, iterations int, final_loss double
"""
_CORRECTIONS = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Regularization strength and stopping criteria for the solver."""

    penalty: float = 0.1
    max_iterations: int = 20
    tolerance: float = 1e-4


DEFAULT_TRAINING = TrainingConfig()


@dataclass(frozen=True)
class Classifier:
    """A trained model: a weight for each feature from 1 on, the bias, and the objective after each iteration."""

    feature_weights: Sequence[float]
    bias: float
    losses: Sequence[float] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier | None":
        """Load the latest classifier in ``folder``, without its loss history. Return ``None`` if there is none."""
        weights = [
            row["weight"]
            for row in sorted(
                BatchTable(spark, folder, _WEIGHT_SCHEMA).read().collect()
            )
        ]
        return cls(weights[:-1], weights[-1]) if weights else None

    def save(self, spark: SparkSession, folder: str) -> None:
        """Atomically save the weights as the current model in ``folder``."""
        table = BatchTable(spark, folder, _WEIGHT_SCHEMA)
        table.replace(self.weights(spark), f"model {len(table.batches) + 1}")

    def margin(self) -> Column:
        """Return the log-odds of label 1 for each example, ignoring features unknown to the model."""
        return dot_product(self.feature_weights) + self.bias

    def score(self, examples: DataFrame) -> DataFrame:
        """Replace the feature columns with ``score``, the predicted probability of label 1."""
        return examples.withColumn("score", 1 / (1 + exp(-self.margin()))).drop(
            "indices", "values"
        )

    def mean_log_loss(self, examples: DataFrame) -> float:
        """Compute the unregularized mean log-loss from the margin, since probabilities can round to exactly 0 or 1."""
        errors = examples.select(
            (self.margin() * (1 - 2 * col("label"))).alias("error")
        )
        return errors.agg(avg(log_loss(col("error")))).first()[0]

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return the weights as one row per feature, with the bias last."""
        weights = [*self.feature_weights, self.bias]
        records = [
            (index, index == len(weights), weight)
            for index, weight in enumerate(weights, start=1)
        ]
        return create_dataframe(spark, records, _WEIGHT_SCHEMA)

    def loss_history(self, spark: SparkSession) -> DataFrame:
        """The objective after 0, 1, ... iterations."""
        return create_dataframe(
            spark, list(enumerate(self.losses)), "step_no int, loss double"
        )


def train(examples: DataFrame, config: TrainingConfig = DEFAULT_TRAINING) -> Classifier:
    """Fit a classifier to all examples, starting from zero weights. Empty input gives zero weights and no losses."""
    examples = materialize(examples.select(*_EXAMPLE_COLUMNS))
    return _fit(examples, count_features(examples), config)


def _fit(examples: DataFrame, feature_count: int, config: TrainingConfig) -> Classifier:
    """Fit a classifier to materialized examples and check convergence using the gradient norm.

    MLlib's line search fails silently on outliers millions of times larger than typical values. In that case,
    refit from zero weights with a slower, more robust search and return the model with the lower loss.
    """
    if examples.isEmpty():
        return Classifier([0.0] * feature_count, 0.0)
    classifier, gradient_norm = _fit_with_mllib(examples, feature_count, config)
    if gradient_norm**2 <= config.tolerance:
        return classifier
    (bias, *weights), losses = fit_extreme_values(
        examples, feature_count, **asdict(config), memory=_CORRECTIONS
    )
    return (
        classifier
        if classifier.losses[-1] <= losses[-1]
        else Classifier(weights, bias, losses)
    )


def _fit_with_mllib(
    examples: DataFrame, feature_count: int, config: TrainingConfig
) -> tuple[Classifier, float]:
    """Fit with MLlib's L-BFGS and return the classifier and its gradient norm.

    The optimizer has no Python wrapper, so it is called through Py4J, and rows stay in the JVM.
    ``pyspark.ml`` is avoided because it scales each feature by its standard deviation, even with
    ``standardization=False``. A rare feature or a single outlier then leaves it far from this objective's minimum.
    """
    jvm_spark = examples.sparkSession._jvm.org.apache.spark
    encoders = jvm_spark.sql.Encoders
    optim = jvm_spark.mllib.optimization
    linalg = jvm_spark.mllib.linalg
    encoder = encoders.tuple(encoders.scalaDouble(), encoders.udt(linalg.VectorUDT()))
    rdd = (
        getattr(examples.select("label", sparse_vector(feature_count))._jdf, "as")(
            encoder
        )
        .rdd()
        .cache()
    )
    objective = (rdd, optim.LogisticGradient(), optim.SquaredL2Updater())
    penalty = float(config.penalty)
    limits = float(config.tolerance), config.max_iterations
    try:
        fit = optim.LBFGS.runLBFGS(
            *objective,
            _CORRECTIONS,
            *limits,
            penalty,
            linalg.Vectors.zeros(feature_count + 1),
        )
        # Recover the gradient: one full-batch step of size 1 changes the weights by exactly that amount.
        sgd_step = optim.GradientDescent.runMiniBatchSGD(
            *objective, 1.0, 1, penalty, 1.0, fit._1()
        )
    finally:
        rdd.unpersist(False)
    weights, next_weights = (
        json.loads(result._1().toDense().toJson())["values"]
        for result in (fit, sgd_step)
    )
    return Classifier(weights[1:], weights[0], list(fit._2())), math.dist(
        weights, next_weights
    )


def train_and_evaluate(
    examples: DataFrame,
    split: Split = DEFAULT_SPLIT,
    config: TrainingConfig = DEFAULT_TRAINING,
) -> tuple[Classifier, DataFrame]:
    """Split examples read from text files and train a classifier. Return it and a summary row with the test AUC."""
    split_df = split_lines(examples, split)
    total, train_count, feature_count = split_df.agg(
        count("*"), count_if("is_train"), max_feature_index()
    ).first()
    classifier = _fit(split_df.filter("is_train"), feature_count, config)
    losses = classifier.losses or [None]
    summary = (
        total,
        feature_count,
        train_count,
        total - train_count,
        len(losses) - 1,
        losses[-1],
    )
    auc = roc_auc(classifier.score(split_df.filter(~col("is_train")))).scalar()
    return classifier, create_dataframe(
        examples.sparkSession, [summary], _RUN_SCHEMA
    ).withColumn("test_auc", auc)


def split_lines(examples: DataFrame, split: Split) -> DataFrame:
    """Materialize examples read from text files and assign ``is_train`` based on content and line number.

    The split needs no shuffle, assigns duplicate lines independently, and is deterministic across runs.
    """
    return split.by_key(
        add_line_numbers(examples.select("log_file", *_EXAMPLE_COLUMNS)),
        "line_no",
        *_EXAMPLE_COLUMNS,
    )


def score_held_out(
    examples: DataFrame,
    key: str,
    split: Split = DEFAULT_SPLIT,
    config: TrainingConfig = DEFAULT_TRAINING,
) -> DataFrame:
    """Fit on the training set and return all examples with ``is_train`` and ``score`` (null for training rows)."""
    split_df = materialize(split.by_key(examples, key))
    scored_df = _fit(
        split_df.filter("is_train"), count_features(split_df), config
    ).score(split_df)
    return scored_df.withColumn("score", when(~col("is_train"), col("score")))


def cross_validate_penalties(
    examples: DataFrame,
    key: str,
    penalties: Sequence[float] = (0.01, 0.1, 1.0),
    folds: int = 3,
    parallelism: int = 4,
) -> DataFrame:
    """Run k-fold cross-validation and return one row per penalty and fold, with the fold's mean log-loss.

    Folds are assigned by the integer ``key`` modulo ``folds``. ``is_best`` flags the penalty with the lowest
    mean loss across folds; ties go to the larger penalty. Up to ``parallelism`` models are trained concurrently.
    """
    spark = examples.sparkSession
    folds_df = materialize(
        examples.select(pmod(key, lit(folds)).alias("fold"), *_EXAMPLE_COLUMNS)
    )
    feature_count = count_features(folds_df)
    fold_sizes = dict(folds_df.groupBy("fold").count().collect())
    trials = list(product(penalties, sorted(fold_sizes))) if len(fold_sizes) > 1 else []

    def evaluate_trial(trial: tuple[float, int]) -> float:
        penalty, fold = trial
        convergence_config = TrainingConfig(penalty, max_iterations=500, tolerance=1e-5)
        classifier = _fit(
            folds_df.filter(col("fold") != fold), feature_count, convergence_config
        )
        return classifier.mean_log_loss(folds_df.filter(col("fold") == fold))

    with ThreadPoolExecutor(parallelism) as pool:
        losses = dict(
            zip(
                trials,
                pool.map(inheritable_thread_target(spark)(evaluate_trial), trials),
            )
        )
    mean_losses = {
        penalty: fmean(losses[penalty, fold] for fold in fold_sizes)
        for penalty, _ in trials
    }
    best_penalty = min(
        mean_losses, key=lambda penalty: (mean_losses[penalty], -penalty), default=None
    )
    records = [
        (
            penalty,
            fold,
            sum(fold_sizes.values()) - fold_sizes[fold],
            fold_sizes[fold],
            loss,
            penalty == best_penalty,
        )
        for (penalty, fold), loss in losses.items()
    ]
    schema = "penalty double, fold int, train_count bigint, test_count bigint, test_loss double, is_best boolean"
    return create_dataframe(spark, records, schema)
