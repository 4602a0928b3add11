"""Logistic regression for feature values that span many orders of magnitude.

A single extreme value makes the objective nearly non-smooth, which causes a standard line search to fail. This module
preconditions L-BFGS with the current Hessian diagonal and evaluates step sizes across thirty orders of magnitude in one
aggregation. Each iteration takes three passes over the examples. The bias is the first element of the weight vector.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    avg,
    col,
    count,
    exp,
    explode,
    inline,
    lit,
    posexplode,
)

from shoptrail.ml.vectors import dot_product, log_loss
from shoptrail.operators.evaluation import with_columns_evaluated_once

_COARSE_STEP_SIZES = 4.0 ** np.arange(-24, 25)
_FINE_STEP_SIZES = 4.0 ** np.linspace(-1, 1, 17)
# Discard a correction pair once its implied curvature exceeds the objective's current curvature bound by this factor.
_STALE_CURVATURE = 4


class _CorrectionPair(NamedTuple):
    step: np.ndarray
    gradient_change: np.ndarray

    def holds_under(self, curvature: np.ndarray) -> bool:
        max_gradient_change = np.sqrt(curvature) * (
            np.abs(self.step) @ np.sqrt(curvature)
        )
        is_stale = (
            np.abs(self.gradient_change) > _STALE_CURVATURE * max_gradient_change
        ).any()
        return self.step @ self.gradient_change > 0 and not is_stale


def fit_extreme_values(
    examples: DataFrame,
    feature_count: int,
    penalty: float,
    max_iterations: int,
    tolerance: float,
    memory: int,
) -> tuple[list[float], list[float]]:
    """Fit from zero weights and return the weights and loss history. Converges at gradient norm <= ``tolerance``."""
    weights, losses, corrections = np.zeros(feature_count + 1), [float(np.log(2))], []
    gradient, curvature = _compute_gradient_and_curvature(examples, weights, penalty)
    while len(losses) <= max_iterations and np.linalg.norm(gradient) > tolerance:
        corrections = [
            correction
            for correction in corrections[-memory:]
            if correction.holds_under(curvature)
        ]
        # High curvature near a kink can stall a weight that should move away from it, so also try steepest descent.
        directions = [
            _quasi_newton_direction(gradient, curvature, corrections),
            -gradient,
        ]
        _, step = _line_search(
            examples, weights, penalty, directions, _COARSE_STEP_SIZES
        )
        loss, step = _line_search(examples, weights, penalty, [step], _FINE_STEP_SIZES)
        if not loss < losses[-1]:
            break
        weights = weights + step
        previous_gradient = gradient
        gradient, curvature = _compute_gradient_and_curvature(
            examples, weights, penalty
        )
        corrections.append(_CorrectionPair(step, gradient - previous_gradient))
        losses.append(loss)
    return weights.tolist(), losses


def _quasi_newton_direction(
    gradient: np.ndarray, curvature: np.ndarray, corrections: Sequence[_CorrectionPair]
) -> np.ndarray:
    """Apply the L-BFGS inverse Hessian approximation to the negative gradient. ``corrections`` are oldest first."""
    if not corrections:
        return np.divide(
            -gradient, curvature, out=np.zeros_like(gradient), where=curvature > 0
        )
    step, gradient_change = corrections[-1]
    alpha = step @ gradient / (step @ gradient_change)
    direction = _quasi_newton_direction(
        gradient - alpha * gradient_change, curvature, corrections[:-1]
    )
    return (
        direction
        - (alpha + gradient_change @ direction / (step @ gradient_change)) * step
    )


def _wrong_label_log_odds(weights: np.ndarray) -> Column:
    """Return the predicted log-odds of the incorrect label."""
    return (dot_product(weights[1:].tolist()) + float(weights[0])) * (
        1 - 2 * col("label")
    )


def _compute_gradient_and_curvature(
    examples: DataFrame, weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and Hessian diagonal of the objective with respect to the weights."""
    error_prob = col("miss")
    value = col("value")
    sign = 1 - 2 * col("label")
    features = arrays_zip(
        array_prepend("indices", 0).alias("index"),
        array_prepend("values", 1.0).alias("value"),
    )
    scored = with_columns_evaluated_once(
        examples, miss=1 / (1 + exp(-_wrong_label_log_odds(weights)))
    )
    sums = scored.select("label", "miss", inline(features)).groupBy("index")
    sums = sums.agg(
        count("*"),
        F.sum(error_prob * sign * value),
        F.sum(error_prob * (1 - error_prob) * value * value),
    )
    indices, counts, gradient_sums, curvature_sums = (
        column.to_numpy() for column in sums.toArrow().columns
    )
    means = np.zeros((2, len(weights)))
    means[:, indices] = np.stack([gradient_sums, curvature_sums]) / counts[indices == 0]
    return means[0] + penalty * weights, means[1] + penalty


def _line_search(
    examples: DataFrame,
    weights: np.ndarray,
    penalty: float,
    directions: Sequence[np.ndarray],
    step_sizes: np.ndarray,
) -> tuple[float, np.ndarray]:
    """The lowest objective after any of these ``lengths`` of any of these ``directions``, and that step."""
    candidates = with_columns_evaluated_once(
        examples, error=_wrong_label_log_odds(weights)
    )
    candidates = candidates.select(
        "error",
        posexplode(array(*map(_wrong_label_log_odds, directions))).alias(
            "direction", "change"
        ),
    )
    candidates = candidates.withColumn("length", explode(lit(step_sizes))).groupBy(
        "direction", "length"
    )
    mean_losses = candidates.agg(
        avg(log_loss(col("error") + col("length") * col("change")))
    )
    best = np.inf, np.zeros_like(weights)
    for direction_idx, step_size, mean_loss in sorted(mean_losses.collect()):
        step = step_size * directions[direction_idx]
        if (
            loss := mean_loss + penalty / 2 * float(np.sum((weights + step) ** 2))
        ) < best[0]:
            best = loss, step
    return best
