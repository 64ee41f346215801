"""Gradient-boosted trees for binary classification, grown level-wise on binned features."""

from typing import NamedTuple

import numpy as np

from farebox.llm import arrays

_NUM_BINS = 32


class Tree(NamedTuple):
    """A complete binary tree: split features and thresholds per level, plus the leaf values."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(features))
        node_ids = np.zeros(len(features), np.int64)
        for split_features, thresholds in self.levels:
            node_ids = 2 * node_ids + (
                features[row_indices, split_features[node_ids]] > thresholds[node_ids]
            )
        return self.leaves[node_ids]


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the log odds of the positive class for each row."""
    return sum(tree.predict(features) for tree in trees)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit trees sequentially, each taking a Newton step on the current ensemble's log loss."""
    num_rows, num_features = features.shape
    bin_edges = np.array([_compute_bin_edges(column) for column in features.T])
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, features.T, strict=True)]
    )
    global_bins = bins + _NUM_BINS * np.arange(num_features)
    trees, margins = [], np.zeros(num_rows)
    for _ in range(num_trees):
        probabilities = arrays.sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        levels, node_ids = [], np.zeros(num_rows, np.int64)
        for level in range(depth):
            split_features, split_bins = _find_best_splits(
                global_bins, node_ids, 2**level, residuals, hessians
            )
            levels.append((split_features, bin_edges[split_features, split_bins]))
            node_ids = 2 * node_ids + (
                bins[np.arange(num_rows), split_features[node_ids]]
                > split_bins[node_ids]
            )
        residual_sum, hessian_sum = (
            np.bincount(node_ids, values, 2**depth) for values in (residuals, hessians)
        )
        trees.append(Tree(levels, learning_rate * residual_sum / (hessian_sum + 1)))
        margins += trees[-1].leaves[node_ids]
    return trees


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at quantiles of the distinct values. The last bin is unbounded."""
    return np.append(
        np.quantile(np.unique(values), np.arange(1, _NUM_BINS) / _NUM_BINS), np.inf
    )


def _find_best_splits(
    global_bins: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and the last bin assigned to its left child."""
    num_features = global_bins.shape[1]
    histogram_indices = (
        global_bins + num_features * _NUM_BINS * node_ids[:, None]
    ).ravel()
    residual_sum, hessian_sum = (
        np.bincount(
            histogram_indices,
            np.repeat(values, num_features),
            num_nodes * num_features * _NUM_BINS,
        )
        .reshape(num_nodes, num_features, _NUM_BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gains = residual_sum**2 / (hessian_sum + 1) + (
        residual_sum[..., -1:] - residual_sum
    ) ** 2 / (hessian_sum[..., -1:] - hessian_sum + 1)
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)
