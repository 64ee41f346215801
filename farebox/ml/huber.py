"""Linear regression with the Huber loss, which is less sensitive to outliers than least squares.

Spark ML's Huber regression estimates its own threshold, so it solves a different problem. With a
fixed threshold, the loss is quadratic as long as no residual crosses it. Newton's method therefore
converges in a few scans, each of which aggregates only the rows beyond the threshold.

The parameter vector is `terms`: a row's residual is terms @ (1, *centred features, centred target),
so the first term is the offset at the column means and the last is always -1.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.ml.linear import LinearModel, fit_linear, solve_min_norm
from farebox.ml.moments import Moments, compute_moments_by_group

_TOLERANCE = 1e-9
_MAX_SCANS = 100
_MIN_DAMPING = 1e-6


class _LossState(NamedTuple):
    """The loss and gradient at `terms`, with the Gram matrices of the inliers and outliers."""

    terms: np.ndarray
    loss: float
    gradient: np.ndarray
    inliers: np.ndarray
    outliers: np.ndarray


def fit_huber(df: DataFrame, moments: Moments, threshold: float) -> LinearModel:
    """Minimise the Huber loss, starting from least squares; `moments` must describe `df`.

    A step that overshoots is retried with more damping. At full damping the loss cannot increase.
    """
    initial_model = fit_linear(moments)
    if not threshold:
        return initial_model
    scale = np.array([1.0, *moments.deviation[:-1], 0.0])
    terms = np.array([0.0, *initial_model.coefficients.values(), -1.0])
    best, damping = None, _MIN_DAMPING
    for _ in range(_MAX_SCANS):
        candidate = _evaluate_loss(df, moments, terms, threshold)
        if best is None or candidate.loss <= best.loss or damping == 1:
            best = candidate
            damping = max(damping / 10, _MIN_DAMPING)
        else:
            damping = min(damping * 100, 1)
        step = _newton_step(best, damping, scale)
        terms = best.terms - step
        if np.abs(step * scale).max() <= _TOLERANCE * threshold:
            return _to_linear_model(moments, terms)
    raise RuntimeError(f"The Huber fit did not converge in {_MAX_SCANS} scans")


def _evaluate_loss(
    df: DataFrame, moments: Moments, terms: np.ndarray, threshold: float
) -> _LossState:
    residual = _to_linear_model(moments, terms).prediction() - F.col(
        moments.columns[-1]
    )
    moments_by_sign = compute_moments_by_group(
        df.filter(F.abs(residual) > threshold), moments.columns, residual > 0
    )
    positive_gram, negative_gram = (
        moments_by_sign.get(is_positive, Moments.total(moments.columns)).products_about(
            moments.mean
        )
        for is_positive in (True, False)
    )
    outliers = positive_gram + negative_gram
    inliers = moments.products_about(moments.mean) - outliers
    # The first row of each Gram matrix holds the row count, followed by the centred column sums.
    outlier_gradient = threshold * (positive_gram - negative_gram)[0]
    outlier_count = outliers[0, 0]
    loss = (
        terms @ (inliers @ terms / 2 + outlier_gradient)
        - outlier_count * threshold**2 / 2
    )
    return _LossState(
        terms, loss, inliers @ terms + outlier_gradient, inliers, outliers
    )


def _newton_step(state: _LossState, damping: float, scale: np.ndarray) -> np.ndarray:
    """Return the step for terms with nonzero scale; `damping` weights outliers in the Hessian."""
    active = np.flatnonzero(scale)
    hessian = (state.inliers + damping * state.outliers)[np.ix_(active, active)]
    active_scale = scale[active]
    step = np.zeros(len(scale))
    step[active] = (
        solve_min_norm(
            hessian / np.outer(active_scale, active_scale),
            state.gradient[active] / active_scale,
        )
        / active_scale
    )
    return step


def _to_linear_model(moments: Moments, terms: np.ndarray) -> LinearModel:
    return LinearModel.through_means(moments, terms[1:-1], offset=terms[0])
