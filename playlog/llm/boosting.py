"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

NUM_TREES = 80
TREE_DEPTH = 4
LEARNING_RATE = 0.2

_NUM_BINS = 64
_MIN_LEAF_ROWS = 2
_L2_PENALTY = 1.0
# Fraction of features sampled per tree, so that predictions do not rely on a single feature.
_FEATURE_FRACTION = 0.25


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of complete binary trees, stored consecutively in each array.

    Within a tree, node ``n`` has the children ``2n`` and ``2n + 1``, and the root is node 1. A row
    goes right if its feature exceeds the threshold, which is infinite where a node has no split.
    """

    bias: float
    depth: int
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row, vectorized over rows and trees."""
        num_leaves = 2**self.depth
        tree_offsets = np.arange(0, len(self.leaves), num_leaves)
        nodes = np.ones((len(rows), len(tree_offsets)), np.intp)
        for _ in range(self.depth):
            values = np.take_along_axis(
                rows, self.features[tree_offsets + nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.thresholds[tree_offsets + nodes])
        return _sigmoid(
            self.bias + self.leaves[tree_offsets + nodes - num_leaves].sum(axis=1)
        )


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    num_trees: int = NUM_TREES,
    depth: int = TREE_DEPTH,
    learning_rate: float = LEARNING_RATE,
) -> TreeEnsemble:
    """Fit 0/1 labels with Newton steps on the log loss. Empty input gives a constant 0.5 model."""
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    num_leaves = 2**depth
    features = np.zeros((num_trees, num_leaves), np.intp)
    thresholds = np.full((num_trees, num_leaves), np.inf)
    leaves = np.zeros((num_trees, num_leaves))
    if len(rows):
        bin_edges = _compute_bin_edges(rows)
        binned = np.array(
            [np.searchsorted(edges, col) for edges, col in zip(bin_edges, rows.T)]
        )
        logits = np.full(len(rows), bias)
        rng = np.random.default_rng(0)
        for tree in range(num_trees):
            predicted = _sigmoid(logits)
            gradients, hessians = labels - predicted, predicted * (1 - predicted)
            sampled_features = rng.permutation(len(bin_edges))[
                : max(2, int(len(bin_edges) * _FEATURE_FRACTION))
            ]
            nodes = np.zeros(len(rows), np.intp)
            for num_nodes in 2 ** np.arange(depth):
                best_features, bins, gains = _find_best_splits(
                    binned[sampled_features], nodes, num_nodes, gradients, hessians
                )
                feature = sampled_features[best_features]
                threshold = np.where(gains > 0, bin_edges[feature, bins], np.inf)
                features[tree, num_nodes : 2 * num_nodes] = feature
                thresholds[tree, num_nodes : 2 * num_nodes] = threshold
                nodes = 2 * nodes + (
                    rows[np.arange(len(rows)), feature[nodes]] > threshold[nodes]
                )
            grad_sums, hess_sums = (
                np.bincount(nodes, weights, num_leaves)
                for weights in (gradients, hessians)
            )
            leaves[tree] = learning_rate * grad_sums / (hess_sums + _L2_PENALTY)
            logits += leaves[tree, nodes]
    return TreeEnsemble(
        bias, depth, features.ravel(), thresholds.ravel(), leaves.ravel()
    )


def _compute_bin_edges(rows: np.ndarray) -> np.ndarray:
    """Compute bin edges per feature: half quantiles, half evenly spaced to cover sparse ranges."""
    half = _NUM_BINS // 2
    quantiles = np.quantile(rows, np.arange(1, half) / half, axis=0, method="midpoint")
    uniform_edges = np.linspace(rows.min(axis=0), rows.max(axis=0), half + 2)[1:-1]
    return np.sort(np.vstack([quantiles, uniform_edges]), axis=0).T


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature, last left bin and gain of the best split for each node in a level.

    When several bins produce the same split, the middle one is chosen to maximize the margin.
    """
    histograms = [
        [
            np.bincount(indices, weights, num_nodes * _NUM_BINS)
            for weights in (None, gradients, hessians)
        ]
        for indices in binned + nodes * _NUM_BINS
    ]
    # Axes after the transpose: statistic (row count, gradient, hessian), node, feature, bin.
    sums = (
        np.reshape(histograms, (len(binned), 3, num_nodes, _NUM_BINS))
        .transpose(1, 2, 0, 3)
        .cumsum(3)
    )
    left, parent = sums[..., :-1], sums[..., -1:]
    right = parent - left

    def leaf_score(stats: np.ndarray) -> np.ndarray:
        return stats[1] ** 2 / (stats[2] + _L2_PENALTY)

    has_min_rows = np.minimum(left[0], right[0]) >= _MIN_LEAF_ROWS
    gains = (leaf_score(left) + leaf_score(right) - leaf_score(parent)) * has_min_rows
    best_features = gains.max(axis=2).argmax(axis=1)
    gains = gains[np.arange(num_nodes), best_features]
    first = gains.argmax(axis=1)
    last = _NUM_BINS - 2 - gains[:, ::-1].argmax(axis=1)
    middle = (first + last) // 2
    bins = np.where(
        gains[np.arange(num_nodes), middle] == gains.max(axis=1), middle, first
    )
    return best_features, bins, gains.max(axis=1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
