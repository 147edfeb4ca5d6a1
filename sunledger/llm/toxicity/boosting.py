"""Gradient-boosted trees for binary classification (Friedman 2001), and isotonic calibration of their margins."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
# The L2 penalty on leaf values, and the minimum number of rows per leaf.
_L2_REGULARIZATION = 1.0
_MIN_LEAF_ROWS = 3


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, stored one per row. Node `n` has children `2n + 1` and `2n + 2`."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        feature_matrix: np.ndarray,
        labels: np.ndarray,
        num_rounds: int = 60,
        depth: int = 3,
        learning_rate: float = 0.2,
    ) -> BoostedTrees:
        """Minimize log loss with Newton steps. Each tree is grown on histograms of a random half of the features."""
        bin_edges = np.array(
            [_compute_bin_edges(column) for column in feature_matrix.T]
        )
        binned = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, feature_matrix.T)
            ]
        )
        rng = np.random.default_rng(0)
        rows = np.arange(len(feature_matrix))
        margins = np.zeros(len(feature_matrix))
        trees = []
        for _ in range(num_rounds):
            probabilities = 1 / (1 + np.exp(-margins))
            gradients, hessians = probabilities - labels, probabilities * (
                1 - probabilities
            )
            sampled_features = rng.permutation(len(bin_edges))[
                : len(bin_edges) // 2 + 1
            ]
            nodes, splits = np.zeros(len(feature_matrix), np.int64), []
            for level in range(depth):
                best_idx, split_bins = _find_best_splits(
                    nodes * _NUM_BINS + binned[sampled_features],
                    1 << level,
                    gradients,
                    hessians,
                )
                split_features = sampled_features[best_idx]
                splits.append((split_features, bin_edges[split_features, split_bins]))
                nodes = 2 * nodes + (
                    binned[split_features[nodes], rows] > split_bins[nodes]
                )
            leaf_sums = [
                np.bincount(nodes, values, 1 << depth)
                for values in (gradients, hessians)
            ]
            leaf_values = (
                -learning_rate * leaf_sums[0] / (leaf_sums[1] + _L2_REGULARIZATION)
            )
            margins += leaf_values[nodes]
            trees.append((*map(np.concatenate, zip(*splits)), leaf_values))
        return cls(*map(np.array, zip(*trees)))

    def margins(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        rows = np.arange(len(feature_matrix))
        log_odds = np.zeros(len(feature_matrix))
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.zeros(len(feature_matrix), np.int64)
            for _ in range(len(features).bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (feature_matrix[rows, features[nodes]] > thresholds[nodes])
                )
            log_odds += leaf_values[nodes - len(features)]
        return log_odds


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit with the pool adjacent violators algorithm (PAVA). With empty input, every probability is 0."""
        unique_margins, inverse = np.unique(margins, return_inverse=True)
        pools: list[tuple[float, float, float, int]] = []
        for high, positives, count in zip(
            unique_margins, np.bincount(inverse, labels), np.bincount(inverse)
        ):
            low = high
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                low, _, prev_positives, prev_count = pools.pop()
                positives, count = positives + prev_positives, count + prev_count
            pools.append((low, high, positives, count))
        knots = {
            bound: positives / count
            for low, high, positives, count in pools
            for bound in (low, high)
        } or {0.0: 0.0}
        return cls(np.array(list(knots)), np.array(list(knots.values())))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges: evenly sampled midpoints of its distinct values, padded with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.append(midpoints, np.full(_NUM_BINS - len(midpoints), np.inf))


def _find_best_splits(
    histogram_idx: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the feature and bin of each node's highest-gain split, or the last bin (no split) if there is no gain."""

    def sum_left_right(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(feature_bins, weights, num_nodes * _NUM_BINS)
                for feature_bins in histogram_idx
            ]
        )
        left = (
            histograms.reshape(len(histogram_idx), num_nodes, _NUM_BINS)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return np.array([left, left[..., -1:] - left])

    scores = (
        sum_left_right(gradients) ** 2 / (sum_left_right(hessians) + _L2_REGULARIZATION)
    ).sum(axis=0)
    gains = np.where(
        sum_left_right(None).min(axis=0) >= _MIN_LEAF_ROWS,
        scores - scores[..., -1:],
        -1.0,
    )
    gains[..., -1] = 1e-9
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)
