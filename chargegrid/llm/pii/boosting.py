"""Gradient-boosted trees for binary classification (Friedman, 2001), with Platt scaling of their scores."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BINS, _LEARNING_RATE, _RIDGE = 32, 0.3, 1.0


class BoostedTrees(NamedTuple):
    """Complete binary trees, stored one per array row. The root is node 1, and node i has children 2i and 2i + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def scores(self, samples: np.ndarray) -> np.ndarray:
        total = np.zeros(len(samples))
        row_indices = np.arange(len(samples))
        for features, thresholds, leaves in zip(*self):
            nodes = np.ones(len(samples), int)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (
                    samples[row_indices, features[nodes]] > thresholds[nodes]
                )
            total += leaves[nodes - len(leaves)]
        return total


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(scores / 2)) / 2


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, num_trees: int = 60, depth: int = 5
) -> BoostedTrees:
    """Fit trees that minimise the logistic loss with Newton steps, choosing splits from gradient histograms."""
    bin_edges = [_compute_bin_edges(column) for column in samples.T]
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    model = BoostedTrees(
        np.zeros((num_trees, 2**depth), int),
        np.zeros((num_trees, 2**depth)),
        np.zeros((num_trees, 2**depth)),
    )
    scores = np.zeros(len(samples))
    row_indices = np.arange(len(samples))
    for features, thresholds, leaves in zip(*model):
        probabilities = sigmoid(scores)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(samples), int)
        for num_nodes in 2 ** np.arange(depth):
            split_features, split_bins = _find_best_splits(
                binned, nodes, num_nodes, residuals, hessians
            )
            features[num_nodes : 2 * num_nodes] = split_features
            thresholds[num_nodes : 2 * num_nodes] = [
                bin_edges[column][bin_index]
                for column, bin_index in zip(split_features, split_bins)
            ]
            nodes = 2 * nodes + (
                binned[split_features[nodes], row_indices] > split_bins[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes, weights, len(leaves))
            for weights in (residuals, hessians)
        )
        leaves[:] = _LEARNING_RATE * residual_sums / (hessian_sums + _RIDGE)
        scores += leaves[nodes]
    return model


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out scores to log-odds, using Platt's smoothed targets."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])
    weights = np.zeros(2)
    for _ in range(25):
        probabilities = sigmoid(design @ weights)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, design.T @ (targets - probabilities))
    return float(weights[0]), float(weights[1])


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges: its distinct values if cardinality is low, otherwise quantiles."""
    values = np.unique(column)
    if len(values) >= _BINS:
        values = np.unique(
            np.quantile(column, np.arange(1, _BINS) / _BINS, method="lower")
        )
    return np.pad(values, (0, _BINS - len(values)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and the last bin of the left child for each node in one tree level."""
    histogram_indices = nodes * _BINS + binned
    left_residual, left_hessian = (
        np.stack(
            [
                np.bincount(row, weights, num_nodes * _BINS)
                .reshape(num_nodes, -1)
                .cumsum(axis=1)
                for row in histogram_indices
            ],
            axis=1,
        )
        for weights in (residuals, hessians)
    )
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    gains = left_residual**2 / (left_hessian + _RIDGE) + right_residual**2 / (
        right_hessian + _RIDGE
    )
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _BINS)
