"""Vectorised quantiles of beta distributions."""

import numpy as np

_GRID_POINTS = 513


def beta_quantiles(
    alphas: np.ndarray, betas: np.ndarray, probability: float
) -> np.ndarray:
    """Return the quantile at ``probability`` for each pair of positive shape parameters.

    The density is integrated in log-odds space, where it is unimodal and has no singularity for any shapes. The grid
    is fine around the mode and coarser in the tails, which decay like ``exp(-shape * distance)``.
    """
    alphas, betas = alphas[:, None], betas[:, None]
    scale = np.minimum(np.sqrt(1 / alphas + 1 / betas), 1)
    left_extent, right_extent = (
        np.arcsinh(8 + 20 / (shape * scale)) for shape in (alphas, betas)
    )
    grid = (left_extent + right_extent) * np.linspace(0, 1, _GRID_POINTS) - left_extent
    log_odds = np.log(alphas / betas) + scale * np.sinh(grid)
    log_density = alphas * log_odds - (alphas + betas) * np.logaddexp(0, log_odds)
    density = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.cosh(
        grid
    )
    cdf = np.cumsum(density, axis=1) - (density + density[:, :1]) / 2
    cdf /= cdf[:, -1:]

    rows = np.arange(len(grid))
    upper = (cdf < probability).sum(axis=1)
    weight = (probability - cdf[rows, upper - 1]) / (
        cdf[rows, upper] - cdf[rows, upper - 1]
    )
    return np.exp(
        -np.logaddexp(
            0, (weight - 1) * log_odds[rows, upper - 1] - weight * log_odds[rows, upper]
        )
    )
