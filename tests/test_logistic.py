"""Test logistic regression against a reference solution computed with Newton's method."""

import math
from statistics import fmean

import numpy as np
import pytest

from shoptrail.ml import logistic
from shoptrail.ml.metrics import roc_auc
from shoptrail.ml.split import Split
from shoptrail.operators.lookup import create_dataframe
from shoptrail.queries import inputs, models, streams
from shoptrail.sources.libsvm import parse_examples
from shoptrail.sources.lines import read_lines
from tests.awkward_data import write_table
from tests.helpers import (
    reference_roc_auc,
    create_lines_df,
    collect_dicts,
    run_sql,
    to_sorted_tuples,
)


class Problem:
    """NumPy reference implementation over dense examples, ordered by ID and including the bias term."""

    def __init__(self, ids, features, labels):
        self.ids = np.array(ids)
        self.features = np.array(features, float)
        self.labels = np.array(labels, float)

    @classmethod
    def read(cls, data_dir) -> "Problem":
        rows = collect_dicts(
            run_sql(data_dir, f"{models.LOAD_LABELED_VECTORS_SQL} ORDER BY line_id")
        )
        features = np.zeros((len(rows), rows[0]["vector_size"]))
        for vector, row in zip(features, rows):
            vector[np.array(row["feature_indices"]) - 1] = row["feature_values"]
        return cls(
            [row["line_id"] for row in rows], features, [row["label"] for row in rows]
        )

    def __getitem__(self, mask) -> "Problem":
        return Problem(self.ids[mask], self.features[mask], self.labels[mask])

    def scores(self, weights):
        return 1 / (1 + np.exp(-self.features @ weights))

    def objective(self, weights, penalty=0.1) -> float:
        margins = self.features @ weights
        return (
            np.mean(np.logaddexp(0, margins) - self.labels * margins)
            + penalty / 2 * weights @ weights
        )

    def minimiser(self, penalty=0.1):
        num_examples, num_features = self.features.shape
        weights = np.zeros(num_features)
        for _ in range(15):
            scores = self.scores(weights)
            hessian = self.features.T * (
                scores * (1 - scores)
            ) @ self.features / num_examples + penalty * np.eye(num_features)
            weights -= np.linalg.solve(
                hessian,
                self.features.T @ (scores - self.labels) / num_examples
                + penalty * weights,
            )
        return weights


def to_pandas_sorted_by_line(df):
    return df.orderBy("line_id").toArrow().to_pandas()


def is_rate_within_tolerance(flags, expected_rate=0.6) -> bool:
    return abs(sum(flags) - expected_rate * len(flags)) <= 2.5 * math.sqrt(len(flags))


def test_weights_match_reference_with_regularized_bias(spark, any_dir):
    problem = Problem.read(any_dir)
    weights_pdf = (
        models.logistic_weights(spark, any_dir).orderBy("feature_index").toPandas()
    )
    num_features = problem.features.shape[1]
    assert list(weights_pdf.feature_index) == list(range(1, num_features + 1)) and list(
        weights_pdf.feature_index[weights_pdf.is_bias]
    ) == [num_features]
    assert np.abs(weights_pdf.weight - problem.minimiser()).max() < 0.002
    assert not weights_pdf.weight[~problem.features.any(axis=0)].any()


def test_loss_decreases_from_ln_2_to_minimum(spark, any_dir):
    problem = Problem.read(any_dir)
    steps, losses = zip(
        *sorted(to_sorted_tuples(models.logistic_loss_history(spark, any_dir)))
    )
    assert steps == tuple(range(len(steps))) and len(steps) <= 21
    assert losses[0] == pytest.approx(math.log(2), abs=1e-9) and list(losses) == sorted(
        losses, reverse=True
    )
    assert 1 - 1e-12 <= losses[-1] / problem.objective(problem.minimiser()) < 1 + 1e-5


@pytest.mark.parametrize(
    "lines",
    [
        ["1 1:2"],
        ["0 1:1", "0 1:1"],
        ["1", "1", "0"],
        ["1 1:900 2:0.001", "0 1:-700", "0 1:100 2:0.002", "1 1:-50"],
    ],
    ids=[
        "one example",
        "one class and a constant feature",
        "no feature",
        "very different scales",
    ],
)
def test_training_converges_on_degenerate_input(spark, tmp_path, lines):
    write_table(tmp_path, "libsvm_lines", list(enumerate(lines)))
    weights = (
        models.logistic_weights(spark, tmp_path)
        .orderBy("feature_index")
        .toPandas()
        .weight
    )
    assert np.abs(weights - Problem.read(tmp_path).minimiser()).max() < 0.002


def test_single_outlier_does_not_suppress_feature_weight(spark, data_dir, tmp_path):
    lines = to_sorted_tuples(
        run_sql(data_dir, "SELECT line_id, line FROM libsvm_lines")
    )
    write_table(tmp_path, "libsvm_lines", [*lines, (-1, "1 1:1e6")])
    problem = Problem.read(tmp_path)
    weights = (
        models.logistic_weights(spark, tmp_path)
        .orderBy("feature_index")
        .toPandas()
        .weight.to_numpy()
    )
    expected_weights = problem[problem.ids >= 0].minimiser(
        penalty=0.1 * len(problem.ids) / (len(problem.ids) - 1)
    )
    assert expected_weights[0] > 0.4 and np.abs(weights - expected_weights).max() < 0.03
    assert problem.objective(weights) < 1.001 * problem.objective(expected_weights)


@pytest.mark.parametrize("line, is_pinned", [("0 1:1e6", True), ("1 1:1e9", False)])
def test_training_converges_when_outliers_break_standard_line_search(
    spark, data_dir, tmp_path, line, is_pinned
):
    lines = to_sorted_tuples(
        run_sql(data_dir, "SELECT line_id, line FROM libsvm_lines")
    )
    write_table(tmp_path, "libsvm_lines", [*lines, (-1, line)])
    problem = Problem.read(tmp_path)
    classifier = logistic.train(inputs.read_examples(spark, tmp_path))
    # An outlier against the feature's trend forces its weight just below zero; one along the trend adds no loss.
    inliers = problem[problem.ids >= 0]
    inliers.features[:, 0] *= not is_pinned
    expected_weights = inliers.minimiser(
        penalty=0.1 * len(problem.ids) / len(inliers.ids)
    )
    expected_weights[0] -= 2e-5 * is_pinned
    weights = np.array([*classifier.feature_weights, classifier.bias])
    losses = classifier.losses
    assert np.abs(weights - expected_weights).max() < 0.002 and problem.objective(
        weights
    ) < 1.0001 * problem.objective(expected_weights)
    assert len(losses) <= 21 and losses == sorted(losses, reverse=True)
    assert (losses[0], losses[-1]) == pytest.approx(
        (math.log(2), problem.objective(weights))
    )


@pytest.mark.parametrize(
    "query", [models.logistic_weights, models.logistic_penalty_search]
)
def test_typical_input_skips_extreme_value_refit(spark, data_dir, monkeypatch, query):
    monkeypatch.delattr(logistic, "fit_extreme_values")
    assert not query(spark, data_dir).isEmpty()


def test_empty_input_returns_empty_results(spark, empty_dir):
    assert models.logistic_weights(spark, empty_dir).isEmpty()
    assert models.logistic_loss_history(spark, empty_dir).isEmpty()
    assert models.logistic_penalty_search(spark, empty_dir).isEmpty()


def test_penalty_and_max_iterations_are_configurable(spark, awkward_dir):
    weights = (
        models.logistic_weights(
            spark, awkward_dir, logistic.TrainingConfig(penalty=2.0)
        )
        .toPandas()
        .weight
    )
    assert np.abs(weights - Problem.read(awkward_dir).minimiser(2.0)).max() < 0.001
    assert (
        models.logistic_loss_history(
            spark, awkward_dir, logistic.TrainingConfig(max_iterations=2)
        ).count()
        == 3
    )


def test_holdout_scores_use_model_fitted_on_training_set_only(spark, any_dir):
    problem = Problem.read(any_dir)
    scores_pdf = to_pandas_sorted_by_line(
        models.logistic_heldout_scores(spark, any_dir)
    )
    train_mask = scores_pdf.is_train.to_numpy()
    assert list(scores_pdf.line_id) == list(problem.ids) and list(
        scores_pdf.label
    ) == list(problem.labels)
    assert (
        is_rate_within_tolerance(train_mask)
        and scores_pdf.score[train_mask].isna().all()
    )
    expected_scores = problem[~train_mask].scores(problem[train_mask].minimiser())
    assert (
        np.abs(scores_pdf.score[~train_mask].to_numpy() - expected_scores).max() < 0.002
    )


def test_training_report_counts_and_metrics(spark, data_dir):
    problem = Problem.read(data_dir)
    num_examples = len(problem.ids)
    expected_weights = problem.minimiser()
    (report,) = collect_dicts(models.logistic_train_evaluate(spark, data_dir))
    assert (
        report["example_count"]
        == num_examples
        == report["train_count"] + report["test_count"]
    )
    assert (
        report["feature_count"] == len(expected_weights) - 1
        and 0 < report["iterations"] <= 20
    )
    assert report["train_count"] == pytest.approx(
        0.6 * num_examples, abs=2.5 * math.sqrt(num_examples)
    )
    assert report["final_loss"] == pytest.approx(
        problem.objective(expected_weights), abs=0.005 + 2 / math.sqrt(num_examples)
    )
    expected_auc = reference_roc_auc(problem.labels, problem.scores(expected_weights))
    assert report["test_auc"] == pytest.approx(
        expected_auc, abs=0.01 + 5 / math.sqrt(num_examples)
    )


def test_cross_validation_matches_reference(spark, awkward_dir):
    problem = Problem.read(awkward_dir)
    rows = collect_dicts(models.logistic_penalty_search(spark, awkward_dir))
    assert len(rows) == 9
    for row in rows:
        test_mask = problem.ids % 3 == row["fold"]
        expected_loss = problem[test_mask].objective(
            problem[~test_mask].minimiser(row["penalty"]), penalty=0
        )
        assert (row["train_count"], row["test_count"]) == (
            sum(~test_mask),
            sum(test_mask),
        )
        assert row["test_loss"] == pytest.approx(expected_loss, rel=1e-3)
    best_penalty = min(
        (0.01, 0.1, 1.0),
        key=lambda penalty: fmean(
            r["test_loss"] for r in rows if r["penalty"] == penalty
        ),
    )
    assert all(row["is_best"] == (row["penalty"] == best_penalty) for row in rows)


def test_saved_classifier_scores_stream_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, stop_after_commits
):
    problem = Problem.read(awkward_dir)
    scores_df = stop_after_commits(
        lambda: streams.stream_score_examples(spark, awkward_dir, tmp_path)
    )
    scores_pdf = to_pandas_sorted_by_line(scores_df)
    assert list(scores_pdf.line_id) == list(problem.ids)
    assert np.abs(scores_pdf.score - problem.scores(problem.minimiser())).max() < 0.002


def test_scoring_ignores_the_label_and_unknown_features(spark):
    classifier = logistic.train(
        parse_examples(create_lines_df(spark, ["1 1:1", "0 1:-1", "0"]))
    )
    scores_df = classifier.score(
        parse_examples(create_lines_df(spark, ["1 1:2", "0 1:2", "1 1:2 2:50 9:1"]))
    )
    assert scores_df.select("score").distinct().count() == 1


def test_split_is_independent_of_label_and_row_position(spark, data_dir):
    split_pdf = to_pandas_sorted_by_line(models.train_test_split(spark, data_dir))
    midpoint = len(split_pdf) // 2
    assert list(split_pdf.line_id) == list(Problem.read(data_dir).ids)
    for subset_pdf in (
        split_pdf,
        split_pdf[split_pdf.label == 0],
        split_pdf[split_pdf.label == 1],
        split_pdf[:midpoint],
        split_pdf[midpoint:],
    ):
        assert is_rate_within_tolerance(subset_pdf.is_train)


def test_split_depends_on_seed_and_ratio_but_not_on_partitioning(spark):
    df = spark.range(2000)
    assignments = to_sorted_tuples(Split(seed=3).by_key(df, "id"))
    assert (
        to_sorted_tuples(Split(seed=3).by_key(df.repartition(5), "id")) == assignments
    )
    assert to_sorted_tuples(Split(seed=4).by_key(df, "id")) != assignments
    assert is_rate_within_tolerance(
        [is_train for _, is_train in to_sorted_tuples(Split(1, 9).by_key(df, "id"))],
        0.1,
    )


def test_split_lines_avoids_shuffle_and_is_independent_of_partitioning_and_duplicates(
    spark, tmp_path, setting
):
    (tmp_path / "examples.txt").write_text(
        "".join(f"1 1:{min(i, 2000)}\n#\n" for i in range(3000))
    )

    def collect_assignments():
        split_df = logistic.split_lines(
            parse_examples(read_lines(spark, tmp_path)), Split()
        )
        assert (
            "- Exchange "
            not in split_df._jdf.queryExecution().executedPlan().toString()
        )
        return sorted(to_sorted_tuples(split_df.select("line_no", "is_train")))

    baseline = collect_assignments()
    assert [line_no for line_no, _ in baseline] == list(range(1, 3001))
    assert is_rate_within_tolerance([is_train for _, is_train in baseline[:2000]])
    assert is_rate_within_tolerance([is_train for _, is_train in baseline[2000:]])
    setting("spark.sql.files.maxPartitionBytes", "5000")
    assert collect_assignments() == baseline


@pytest.mark.usefixtures("many_partitions")
def test_roc_auc_is_exact_with_ties_and_weights_and_null_for_single_class(spark):
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, 2000)
    sample_weights = rng.integers(1, 3, 2000)
    scores = (rng.normal(size=2000) + labels).round(3).clip(0)
    rows = list(zip(labels.tolist(), scores.tolist(), sample_weights.tolist()))
    scores_df = create_dataframe(spark, rows, "label int, score double, copies int")
    expected = reference_roc_auc(
        labels.repeat(sample_weights), scores.repeat(sample_weights)
    )
    assert roc_auc(scores_df, weight="copies").first()["auc"] == pytest.approx(
        expected, abs=1e-12
    )
    assert to_sorted_tuples(roc_auc(scores_df.where("label = 1"))) == [(None,)]
