"""Counts, means and covariances: sufficient statistics for linear models and feature summaries.

One aggregation reduces any number of rows to under a hundred values per group. Groups can be
merged afterwards, so every fold, month and penalty is fitted from a single scan.
"""

from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Sums of squares lose precision when the standard deviation is below this fraction of the mean.
_MIN_RELATIVE_STDDEV = 1e-3


@dataclass(frozen=True, eq=False)
class Moments:
    """The row count, means and population covariance of a dataset, exact for constant columns."""

    columns: tuple[str, ...]
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def total(
        cls, columns: Sequence[str], groups: Iterable["Moments"] = ()
    ) -> "Moments":
        """Merge the moments of all groups; return empty moments if there are none."""
        size = len(columns)
        return sum(
            groups, cls(tuple(columns), 0, np.zeros(size), np.zeros((size, size)))
        )

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        weight = other.count / max(count, 1)
        delta = other.mean - self.mean
        within = (1 - weight) * self.covariance + weight * other.covariance
        between = (1 - weight) * weight * np.outer(delta, delta)
        return Moments(
            self.columns, count, self.mean + weight * delta, within + between
        )

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviations."""
        return np.sqrt(np.diag(self.covariance))

    def without(self, column: str) -> "Moments":
        """Return the moments with `column` dropped."""
        indices = [index for index, name in enumerate(self.columns) if name != column]
        names = tuple(self.columns[index] for index in indices)
        return Moments(
            names,
            self.count,
            self.mean[indices],
            self.covariance[np.ix_(indices, indices)],
        )

    def products_about(self, centre: np.ndarray) -> np.ndarray:
        """Return the Gram matrix: outer products of (1, *(values - centre)), summed over rows."""
        offset = np.array([1.0, *(self.mean - centre)])
        return self.count * (np.outer(offset, offset) + np.pad(self.covariance, (1, 0)))

    def sigma_points(self) -> np.ndarray:
        """Return two points per column that together match the means and population covariance."""
        scale = np.where(self.deviation > 0, self.deviation, 1.0)
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.covariance / np.outer(scale, scale)
        )
        offsets = (
            eigenvectors * np.sqrt(len(self.columns) * np.maximum(eigenvalues, 0))
        ).T * self.deviation
        return self.mean + np.concatenate([offsets, -offsets])


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of numeric columns, which must not contain nulls."""
    return Moments.total(
        columns, _compute_stable_moments(df, columns, keys=[]).values()
    )


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group_key: Column
) -> dict[Hashable, Moments]:
    """Compute moments per `group_key`, which must have low cardinality (e.g. fold, month, hour)."""
    groups = _compute_stable_moments(
        df.withColumn("_group", group_key), columns, keys=["_group"]
    )
    return {value: moments for (value,), moments in groups.items()}


def _compute_stable_moments(
    df: DataFrame, columns: Sequence[str], keys: list[str]
) -> dict[tuple, Moments]:
    """Compute moments, rescanning with mean-centred values in the rare case of precision loss."""
    groups = _compute_shifted_moments(np.zeros(len(columns)), df, columns, keys)
    overall = Moments.total(columns, groups.values())
    has_precision_loss = overall.deviation < _MIN_RELATIVE_STDDEV * np.abs(overall.mean)
    if np.any(has_precision_loss & (overall.deviation > 0)):
        return _compute_shifted_moments(overall.mean, df, columns, keys)
    return groups


def _compute_shifted_moments(
    origin: np.ndarray, df: DataFrame, columns: Sequence[str], keys: list[str]
) -> dict[tuple, Moments]:
    names = [f"`{name}`" for name in columns]
    shifted = [
        f"double({name}) - ({shift!r}D) AS {name}"
        for name, shift in zip(names, origin.tolist())
    ]
    agg_exprs = {
        "sums": [f"sum({name})" for name in names],
        "products": [
            f"sum({a} * {b})" for a, b in combinations_with_replacement(names, 2)
        ],
        "least": [f"min({name})" for name in names],
        "greatest": [f"max({name})" for name in names],
    }
    aggregates = [
        F.expr(f"array({', '.join(exprs)}) AS {name}")
        for name, exprs in agg_exprs.items()
    ]
    grouped = df.selectExpr(*keys, *shifted).groupBy(*keys)
    totals = grouped.agg(F.count("*").alias("rows"), *aggregates).collect()
    return {
        row[: len(keys)]: _unpack_moments(row, columns, origin)
        for row in totals
        if row.rows
    }


def _unpack_moments(totals: Row, columns: Sequence[str], origin: np.ndarray) -> Moments:
    mean = np.clip(np.array(totals.sums) / totals.rows, totals.least, totals.greatest)
    products = np.zeros((len(columns), len(columns)))
    products[np.triu_indices(len(columns))] = totals.products
    covariance = (products + np.triu(products, 1).T) / totals.rows - np.outer(
        mean, mean
    )

    # The min and max identify constant columns exactly and give a lower bound on the variance.
    value_range = np.subtract(totals.greatest, totals.least)
    covariance = np.where(np.outer(value_range > 0, value_range > 0), covariance, 0.0)
    np.fill_diagonal(
        covariance, np.maximum(np.diag(covariance), value_range**2 / (2 * totals.rows))
    )
    return Moments(tuple(columns), totals.rows, origin + mean, covariance)
