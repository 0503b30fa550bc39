"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    n_trees: int = 80
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array. The children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    intercept: float

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all samples one level at a time."""
        n_trees, n_nodes = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(x), n_trees), np.intp)
        for _ in range(n_nodes.bit_length()):
            values = np.take_along_axis(x, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.intercept + self.leaves[trees, nodes - n_nodes].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_forest(
    x: np.ndarray, y: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Minimise the log-loss with one Newton step per tree. An empty training set gives a model that predicts 0.5."""
    edges = np.array([_bin_edges(column, config.n_bins) for column in x.T])
    bins = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, x.T, strict=True)
        ]
    )
    n_leaves = 2**config.depth
    rows = np.arange(len(x))
    forest = Forest(
        features=np.zeros((config.n_trees, n_leaves - 1), np.intp),
        thresholds=np.zeros((config.n_trees, n_leaves - 1)),
        leaves=np.zeros((config.n_trees, n_leaves)),
        intercept=float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))),
    )
    log_odds = np.full(len(y), forest.intercept)
    for tree in range(config.n_trees):
        predicted = sigmoid(log_odds)
        derivs = (predicted - y, predicted * (1 - predicted))
        nodes = np.zeros(len(y), np.intp)
        for width in 2 ** np.arange(config.depth):
            features, split_bins = _find_best_splits(bins, nodes, width, derivs, config)
            forest.features[tree, width - 1 : 2 * width - 1] = features
            forest.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (bins[features[nodes], rows] > split_bins[nodes])
        gradient, hessian = (np.bincount(nodes, deriv, n_leaves) for deriv in derivs)
        forest.leaves[tree] = -config.learning_rate * gradient / (hessian + config.l2)
        log_odds += forest.leaves[tree, nodes]
    return forest


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper bin edges, padded with infinity.

    Most edges are quantiles. A quarter are placed in the widest gaps between values, so that rare groups of samples
    can be separated from the rest.
    """
    edges = np.full(n_bins, np.inf)
    distinct = np.unique(values)
    if len(distinct) > 1:
        quantiles = np.quantile(
            values,
            np.linspace(0, 1, n_bins - n_bins // 4, endpoint=False)[1:],
            method="lower",
        )
        widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 4]
        lower_indices = np.union1d(
            np.searchsorted(distinct[:-2], quantiles), widest_gaps
        )
        edges[: len(lower_indices)] = (
            distinct[lower_indices] + distinct[lower_indices + 1]
        ) / 2
    return edges


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    derivs: tuple[np.ndarray, np.ndarray],
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a tree level."""
    n_bins = config.n_bins
    cells = bins + nodes * n_bins
    gradient, hessian = (
        np.stack(
            [
                np.bincount(idx, deriv, width * n_bins).reshape(width, n_bins)
                for idx in cells
            ],
            1,
        ).cumsum(axis=2)
        for deriv in derivs
    )
    left_score = gradient**2 / (hessian + config.l2)
    right_score = (gradient[..., -1:] - gradient) ** 2 / (
        hessian[..., -1:] - hessian + config.l2
    )
    gains = (left_score + right_score - left_score[..., -1:]).reshape(width, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), n_bins)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, n_bins - 1)
