"""Gradient-boosted trees for binary classification on small integer features, with score calibration."""

from typing import NamedTuple

import numpy as np

# Features are non-negative integers below this limit, so each value has its own histogram bin.
HISTOGRAM_BINS = 48


class TreeEnsemble(NamedTuple):
    """Complete binary trees in heap order. A row goes right if a node's feature exceeds its threshold in `cuts`."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        tree_idx = np.arange(len(self.leaves))
        n_internal = self.cuts.shape[1]
        nodes = np.zeros((len(rows), len(tree_idx)), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_idx, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.cuts[tree_idx, nodes])
        return self.leaves[tree_idx, nodes - n_internal].sum(axis=1)


class Calibration(NamedTuple):
    """Platt scaling parameters that map a score to the probability of the positive class."""

    slope: float
    intercept: float

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return _logistic(self.slope * scores + self.intercept)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_penalty: float = 1.0,
) -> TreeEnsemble:
    """Minimise the logistic loss with one Newton step per tree, growing each tree level by level from histograms."""
    (n_rows, n_features), n_internal = rows.shape, 2**depth - 1
    trees = TreeEnsemble(
        *np.zeros((2, n_trees, n_internal), np.int64),
        np.zeros((n_trees, n_internal + 1)),
    )
    feature_bins = np.ascontiguousarray(rows.T, np.int64)
    scores = np.zeros(n_rows)
    for features, thresholds, leaves in zip(*trees):
        probabilities = _logistic(scores)
        derivatives, nodes = (
            labels - probabilities,
            probabilities * (1 - probabilities),
        ), np.zeros(n_rows, np.int64)
        for n_nodes in 2 ** np.arange(depth):
            bin_idx = feature_bins + nodes * HISTOGRAM_BINS
            histograms = np.array(
                [
                    [
                        np.bincount(bins, derivative, n_nodes * HISTOGRAM_BINS)
                        for bins in bin_idx
                    ]
                    for derivative in derivatives
                ]
            )
            left_sums = histograms.reshape(
                2, n_features, n_nodes, HISTOGRAM_BINS
            ).cumsum(axis=3)
            gains = sum(
                child[0] ** 2 / (child[1] + l2_penalty)
                for child in (left_sums, left_sums[..., -1:] - left_sums)
            )
            best_feature, best_threshold = np.divmod(
                gains.transpose(1, 0, 2).reshape(n_nodes, -1).argmax(axis=1),
                HISTOGRAM_BINS,
            )
            (
                features[n_nodes - 1 : 2 * n_nodes - 1],
                thresholds[n_nodes - 1 : 2 * n_nodes - 1],
            ) = (best_feature, best_threshold)
            nodes = 2 * nodes + (
                rows[np.arange(n_rows), best_feature[nodes]] > best_threshold[nodes]
            )
        neg_gradient, hessian = (
            np.bincount(nodes, derivative, n_internal + 1) for derivative in derivatives
        )
        leaves[:] = learning_rate * neg_gradient / (hessian + l2_penalty)
        scores += leaves[nodes]
    return trees


def calibrate(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling on held-out rows. Label smoothing keeps the fit finite if the classes separate perfectly."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])
    weights = np.zeros(2)
    for _ in range(30):
        probabilities = _logistic(inputs @ weights)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-3 * np.eye(2)
        weights += np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
    return Calibration(*weights.tolist())


def find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold from 0.5 to 0.99 that achieves `min_precision`, or infinity if none does."""
    for threshold in np.linspace(0.5, 0.99, 50):
        if (selected_labels := labels[probabilities >= threshold]).sum() >= max(
            min_precision * len(selected_labels), 1
        ):
            return float(threshold)
    return np.inf


def _logistic(scores: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(scores / 2)) / 2
