"""Queries that train, apply and evaluate models."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail import jobs
from shoptrail.ml import logistic, metrics, recommendations, vectors
from shoptrail.ml.late_shipments import score_late_shipments
from shoptrail.ml.log_templates import assign_templates
from shoptrail.ml.logistic import DEFAULT_TRAINING, TrainingConfig
from shoptrail.ml.propensity import score_visits
from shoptrail.ml.split import DEFAULT_SPLIT, Split
from shoptrail.queries import inputs
from shoptrail.sources.bad_lines import DROP, BadLinePolicy
from shoptrail.sources.libsvm import parse_examples
from shoptrail.sources.tables import read_repartitioned_table
from shoptrail.storage import materialize

_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_EXAMPLES = rf"""
    split_lines AS (
        SELECT line_id, regexp_split_to_array(trim(line, ' '), ' +') AS f, try_cast(f[1] AS DOUBLE) AS label,
            [try_cast(split_part(pair, ':', 1) AS INT) FOR pair IN f[2:]] AS ix,
            [try_cast(split_part(pair, ':', 2) AS DOUBLE) FOR pair IN f[2:]] AS vals
        FROM libsvm_lines
    ),
    examples AS (
        SELECT line_id, label, ix, vals FROM split_lines
        WHERE regexp_full_match(f[1], '{_DECIMAL}') AND label IN (0, 1)
            AND len(ix) = len([i FOR i IN range(1, len(ix) + 1)
                IF regexp_full_match(f[i + 1], '\d{{1,6}}:{_DECIMAL}') AND isfinite(vals[i])
                    AND ix[i] > if(i = 1, 0, ix[i - 1])])
    )"""


def load_labeled_vectors(
    spark: SparkSession, data_dir: str, bad_lines: BadLinePolicy = DROP
) -> DataFrame:
    """Load the sparse labelled vectors and append a constant bias feature after the highest feature index."""
    examples = materialize(
        parse_examples(
            read_repartitioned_table(spark, data_dir, "libsvm_lines"), bad_lines
        )
    )
    return vectors.with_bias(examples, vectors.count_features(examples))


LOAD_LABELED_VECTORS_SQL = f"""
    WITH {_EXAMPLES}, sized AS (SELECT *, coalesce(max(list_max(ix)) OVER (), 0) + 1 AS vector_size FROM examples)
    SELECT line_id, label, vector_size,
        list_filter(ix, lambda x, i: vals[i] <> 0) || [vector_size] AS feature_indices,
        [v FOR v IN vals IF v <> 0] || [1.0::DOUBLE] AS feature_values
    FROM sized
"""


def train_test_split(
    spark: SparkSession, data_dir: str, split: Split = DEFAULT_SPLIT
) -> DataFrame:
    """Split the examples into training and test sets (60/40 by default), seeded for reproducibility."""
    return split.by_key(
        inputs.read_examples(spark, data_dir).select("line_id", "label"), "line_id"
    )


def feature_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact ROC AUC to measure how well it separates the classes on its own."""
    return metrics.feature_roc_auc(inputs.read_examples(spark, data_dir))


FEATURE_ROC_AUC_SQL = f"""
    WITH {_EXAMPLES},
    dense AS (
        SELECT *, unnest((SELECT list_distinct(flatten(list(ix))) FROM examples)) AS feature_index FROM examples
    ),
    scores AS (SELECT feature_index, label, coalesce(vals[list_position(ix, feature_index)], 0) AS score FROM dense),
    ranked AS (
        SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
        FROM scores WINDOW w AS (PARTITION BY feature_index ORDER BY score)
    )
    SELECT feature_index, count(*) FILTER (score <> 0) AS nonzero_count,
        (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
    FROM ranked GROUP BY 1
"""


def roc_curve(spark: SparkSession, data_dir: str, feature: int = 1) -> DataFrame:
    """Compute the full ROC and precision curves with one feature as the score, for threshold selection."""
    return metrics.roc_curve(
        inputs.read_examples(spark, data_dir).withColumn(
            "score", vectors.feature_value(feature)
        )
    )


ROC_CURVE_SQL = f"""
    WITH {_EXAMPLES}, scores AS (SELECT label, coalesce(vals[list_position(ix, 1)], 0) + 0 AS threshold FROM examples)
    SELECT DISTINCT threshold, count(*) FILTER (label = 1) OVER w AS true_positives,
        count(*) FILTER (label = 0) OVER w AS false_positives,
        true_positives / nullif(sum(label) OVER (), 0) AS true_positive_rate,
        false_positives / nullif(sum(1 - label) OVER (), 0) AS false_positive_rate,
        avg(label) OVER w AS precision_rate
    FROM scores WINDOW w AS (ORDER BY threshold DESC)
"""


def logistic_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression model on 60% of the examples and evaluate its ROC AUC on the rest."""
    return jobs.evaluate_classifier(
        spark, inputs.text_files(spark, data_dir, "libsvm_lines")
    )


def logistic_weights(
    spark: SparkSession, data_dir: str, training: TrainingConfig = DEFAULT_TRAINING
) -> DataFrame:
    """Fit a logistic regression model to all examples and return its weights, or no rows if the input is empty."""
    classifier = logistic.train(inputs.read_examples(spark, data_dir), training)
    return (
        classifier.weights(spark)
        if classifier.losses
        else classifier.weights(spark).limit(0)
    )


def logistic_loss_history(
    spark: SparkSession, data_dir: str, training: TrainingConfig = DEFAULT_TRAINING
) -> DataFrame:
    """The classifier's training objective after each iteration."""
    return logistic.train(inputs.read_examples(spark, data_dir), training).loss_history(
        spark
    )


def logistic_heldout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 60% of the examples and predict the probability of label 1 for each held-out example."""
    return logistic.score_held_out(inputs.read_examples(spark, data_dir), "line_id")


def logistic_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the classifier's regularisation penalty with three-fold cross-validation."""
    return logistic.cross_validate_penalties(
        inputs.read_examples(spark, data_dir), "line_id"
    )


def late_shipment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, as of creation time, the probability that each order ships three or more days after approval."""
    return score_late_shipments(inputs.events(spark, data_dir))


def purchase_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each visit in the last week leads to a purchase within an hour."""
    return score_visits(inputs.read_clicks(spark, data_dir))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    neighbours: int = recommendations.DEFAULT_NEIGHBOURS,
) -> DataFrame:
    """Recommend unseen products to each client based on visit and purchase history."""
    return recommendations.recommend(inputs.read_clicks(spark, data_dir), k, neighbours)


def recommendation_hit_rate(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    neighbours: int = recommendations.DEFAULT_NEIGHBOURS,
) -> DataFrame:
    """Evaluate the recommendation hit rate on the held-out last week against a popularity baseline."""
    return recommendations.evaluate(inputs.read_clicks(spark, data_dir), k, neighbours)


def log_template_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each application log line a message template learnt without masking rules."""
    return assign_templates(inputs.read_log_entries(spark, data_dir))
