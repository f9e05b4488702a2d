"""Histogram-based gradient-boosted decision trees for binary classification, grown level by level."""

from typing import NamedTuple

import numpy as np

from tierhouse.llm.logistic import sigmoid

BINS = 32


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees, stored one per array row.

    Node ``n`` branches to ``2n + 2`` if the feature value exceeds its threshold, and to ``2n + 1`` otherwise.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of features."""
        tree_ids = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(rows), len(tree_ids)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_reg: float = 1.0,
) -> BoostedTrees:
    """Fit a boosted ensemble in which each tree takes one Newton step on the logistic loss."""
    edges = np.array([_bin_edges(column) for column in rows.T])
    binned = np.column_stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, rows.T)
        ]
    )
    num_features = rows.shape[1]
    bin_ids = binned + BINS * np.arange(num_features)
    margins = np.zeros(len(rows))
    fitted_trees = []
    for _ in range(trees):
        probabilities = sigmoid(margins)
        gradients = probabilities - labels
        hessians = probabilities * (1 - probabilities)
        hist_weights = np.repeat(gradients, num_features), np.repeat(
            hessians, num_features
        )
        nodes = np.zeros(len(rows), np.intp)
        features = []
        thresholds = []
        for level in range(depth):
            hist_indices, shape = (
                bin_ids + nodes[:, None] * num_features * BINS
            ).ravel(), (2**level, num_features, BINS)
            cum_grad, cum_hess = (
                np.bincount(hist_indices, weights, np.prod(shape))
                .reshape(shape)
                .cumsum(axis=2)
                for weights in hist_weights
            )
            gains = cum_grad**2 / (cum_hess + l2_reg) + (
                cum_grad[..., -1:] - cum_grad
            ) ** 2 / (cum_hess[..., -1:] - cum_hess + l2_reg)
            feature, split_bin = np.divmod(
                gains.reshape(2**level, -1).argmax(axis=1), BINS
            )
            nodes = 2 * nodes + (
                binned[np.arange(len(rows)), feature[nodes]] > split_bin[nodes]
            )
            features.extend(feature)
            thresholds.extend(edges[feature, split_bin])
        leaves = (
            -learning_rate
            * np.bincount(nodes, gradients, 2**depth)
            / (np.bincount(nodes, hessians, 2**depth) + l2_reg)
        )
        margins += leaves[nodes]
        fitted_trees.append((features, thresholds, leaves))
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of ``BINS`` bins, using the distinct values, or quantiles if there are too many."""
    values = np.unique(column)
    if len(values) >= BINS:
        values = np.unique(
            np.quantile(column, np.linspace(0, 1, BINS - 1), method="lower")
        )
    return np.pad(values, (0, BINS - len(values)), constant_values=np.inf)
