"""Gradient-boosted trees with monotonic constraints (not supported by MLlib), stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    rounds: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    bins: int = 128
    min_leaf_rows: int = 3
    l2: float = 1.0


@dataclass(frozen=True)
class FlatTrees:
    """A tree ensemble stored as one array per node field.

    A row goes to ``left`` if its feature is at most the threshold, and to ``left + 1`` otherwise. A leaf
    has an infinite threshold and is its own left child, so rows that reach a shallow leaf stay there.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1. Each level of traversal is vectorized over rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    params: BoostingParams,
) -> FlatTrees:
    """Fit boosted trees on binned features, minimizing logistic loss with Newton steps.

    Predictions are non-decreasing in features with constraint 1 and non-increasing in features with
    constraint -1. With no training rows, the model always predicts 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.asarray(monotone_constraints), params)
    margin, roots = np.full(len(labels), bias), []
    for _ in range(params.rounds):
        probabilities = sigmoid(margin)
        roots.append(len(builder.nodes))
        margin += builder.add_tree(
            probabilities - labels, probabilities * (1 - probabilities)
        )
    return FlatTrees(
        *map(np.array, zip(*builder.nodes)), np.array(roots), params.depth, bias
    )


class _TreeBuilder:
    """Appends trees to one list of (feature, threshold, left, value) nodes."""

    def __init__(
        self,
        features: np.ndarray,
        monotone_constraints: np.ndarray,
        params: BoostingParams,
    ):
        self.directions = monotone_constraints
        self.settings = params
        self.nodes = []
        self.edges = [_bin_edges(column, params.bins) for column in features.T]
        self.binned = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, features.T)
            ]
        )

    def add_tree(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Grow a tree and return its prediction for each row."""
        predictions = np.zeros(len(gradient))
        stack = [(len(self.nodes), np.arange(len(gradient)), 0, -np.inf, np.inf)]
        self.nodes.append(None)
        while stack:
            node, rows, depth, lower, upper = stack.pop()
            split = depth < self.settings.depth and self._best_split(
                rows, gradient[rows], hessian[rows], lower, upper
            )
            if not split:
                weight, _ = self._leaf(
                    gradient[rows].sum(), hessian[rows].sum(), lower, upper
                )
                predictions[rows] = value = self.settings.learning_rate * weight
                self.nodes[node] = (0, np.inf, node, value)
                continue
            feature, split_bin, midpoint = split
            left = len(self.nodes)
            left_mask = self.binned[feature, rows] <= split_bin
            self.nodes[node] = (feature, self.edges[feature][split_bin], left, 0.0)
            self.nodes += [None, None]
            # To enforce monotonicity, no leaf on the low side of a constrained split may exceed one on the high side.
            below = (lower, midpoint)
            above = (midpoint, upper)
            inherited = (lower, upper)
            child_bounds = {
                1: (below, above),
                -1: (above, below),
                0: (inherited, inherited),
            }[self.directions[feature]]
            stack.append((left, rows[left_mask], depth + 1, *child_bounds[0]))
            stack.append((left + 1, rows[~left_mask], depth + 1, *child_bounds[1]))
        return predictions

    def _leaf(self, gradient, hessian, lower: float, upper: float):
        """Return the optimal leaf weight within the bounds and its loss reduction."""
        regularized_hessian = hessian + self.settings.l2
        weight = np.clip(-gradient / regularized_hessian, lower, upper)
        return weight, -weight * (gradient + regularized_hessian * weight / 2)

    def _best_split(
        self, rows, gradient, hessian, lower: float, upper: float
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, mean child weight), or None if no valid split has gain."""
        columns = self.binned[:, rows]
        num_bins = self.settings.bins
        left_stats = np.cumsum(
            [
                [np.bincount(c, weights, num_bins) for c in columns]
                for weights in (gradient, hessian, None)
            ],
            2,
        )
        right_stats = left_stats[:, :, -1:] - left_stats
        left_weight, left_gain = self._leaf(left_stats[0], left_stats[1], lower, upper)
        right_weight, right_gain = self._leaf(
            right_stats[0], right_stats[1], lower, upper
        )
        is_valid = (
            np.minimum(left_stats[2], right_stats[2]) >= self.settings.min_leaf_rows
        )
        is_valid &= self.directions[:, None] * (right_weight - left_weight) >= 0
        gain = np.where(
            is_valid,
            left_gain
            + right_gain
            - self._leaf(gradient.sum(), hessian.sum(), lower, upper)[1],
            0,
        )
        if gain.max() <= 1e-9:
            return None
        feature = gain.max(axis=1).argmax()
        # Empty bins give several edges the same gain. Pick the middle one to leave a margin on both sides.
        tied_bins = np.flatnonzero(gain[feature] == gain[feature].max())
        best = feature, tied_bins[len(tied_bins) // 2]
        return *best, (left_weight[best] + right_weight[best]) / 2


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges: half are quantiles, and half are evenly spaced to cover gaps in the data."""
    if not len(column):
        return np.zeros(1)
    levels = np.linspace(0, 1, num_bins // 2, endpoint=False)
    return np.union1d(
        np.quantile(column, levels), column.min() + levels * np.ptp(column)
    )
