"""Linear models fitted from moments and applied as column expressions.

Spark does all the work that scales with row count, leaving a system of about ten equations.
In every fit the last column of the moments is the target and the others are the features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.errors import NoTrainingRowsError
from farebox.ml.moments import Moments

_TOLERANCE = 1e-12
_MAX_SWEEPS = 100_000


class Penalty(NamedTuple):
    """Regularisation settings, equivalent to Spark ML's `regParam` and `elasticNetParam`."""

    reg_param: float
    elastic_net: float


NO_PENALTY = Penalty(0.0, 0.0)


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per unscaled feature."""

    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def through_means(
        cls, rows: Moments, weights: np.ndarray, offset: float = 0
    ) -> "LinearModel":
        """Build a model from `weights` whose residual at the column means equals `offset`."""
        intercept = rows.mean[-1] + offset - weights @ rows.mean[:-1]
        return cls(float(intercept), dict(zip(rows.columns[:-1], weights.tolist())))

    def prediction(self) -> Column:
        """Return the prediction column, which is null if any feature is null."""
        terms = [
            f"`{name}` * {weight!r}D" for name, weight in self.coefficients.items()
        ]
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def with_feature_renamed(self, old: str, new: str) -> "LinearModel":
        """Return a copy of the model with the feature column `old` renamed to `new`."""
        weights = {
            new if name == old else name: value
            for name, value in self.coefficients.items()
        }
        return LinearModel(self.intercept, weights)

    def mean_error(self, rows: Moments) -> float:
        """Compute the mean error (prediction minus target) from the given moments."""
        return float(self.intercept + self._error_weights() @ rows.mean)

    def rmse(self, rows: Moments) -> float | None:
        """Compute the root mean squared error from the given moments, without scanning the data."""
        if not rows.count:
            return None
        variance = self._error_weights() @ rows.covariance @ self._error_weights()
        return float(np.sqrt(max(variance, 0.0) + self.mean_error(rows) ** 2))

    def _error_weights(self) -> np.ndarray:
        return np.array([*self.coefficients.values(), -1.0])


def fit_linear(moments: Moments, penalty: Penalty = NO_PENALTY) -> LinearModel:
    """Fit the model that Spark ML's `LinearRegression` converges to; constant features get 0.

    With b = coefficient * sd(feature), it minimises
    MSE/2 + reg_param * (elastic_net * sum|b| + (1 - elastic_net) * sum(b^2) / (2 * sd(target))).
    """
    if not moments.count:
        raise NoTrainingRowsError
    covariance = moments.covariance
    stddev = moments.deviation
    weights = np.zeros(len(moments.columns) - 1)
    active = np.flatnonzero(stddev[:-1])
    if active.size and stddev[-1]:
        scale = stddev[active]
        l2_penalty = penalty.reg_param * (1 - penalty.elastic_net) / stddev[-1]
        hessian = covariance[np.ix_(active, active)] / np.outer(scale, scale)
        hessian += l2_penalty * np.eye(active.size)
        l1_penalty = penalty.reg_param * penalty.elastic_net
        weights[active] = (
            _minimise_objective(hessian, covariance[active, -1] / scale, l1_penalty)
            / scale
        )
    return LinearModel.through_means(moments, weights)


def solve_min_norm(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of matrix @ x = vector, tolerating collinear features."""
    return np.linalg.lstsq(matrix, vector, rcond=_TOLERANCE)[0]


def _minimise_objective(
    hessian: np.ndarray, target_cov: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Minimise b'Hb/2 - target_cov'b + l1_penalty * sum|b|, by coordinate descent if L1 applies."""
    weights = solve_min_norm(hessian, target_cov)
    if not l1_penalty:
        return weights
    for _ in range(_MAX_SWEEPS):
        previous_weights = weights.copy()
        for index, row in enumerate(hessian):
            residual_cov = (
                target_cov[index] - row @ weights + row[index] * weights[index]
            )
            weights[index] = (
                residual_cov - np.clip(residual_cov, -l1_penalty, l1_penalty)
            ) / row[index]
        if np.abs(weights - previous_weights).max() <= _TOLERANCE:
            return weights
    raise RuntimeError(f"The lasso fit did not converge in {_MAX_SWEEPS} sweeps")
