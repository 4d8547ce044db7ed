"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# L2 penalty on leaf values, and the minimum Hessian sum required on each side of a split.
_L2_PENALTY = 1.0
_MIN_HESSIAN = 1e-3


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node n has children 2n + 1 and 2n + 2.

    A sample goes right if its feature value exceeds the node's threshold. Nodes with no useful
    split have an infinite threshold, so every sample is traversed to the same depth.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of label 1, vectorized across samples and trees."""
        num_trees, num_internal = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.prior + self.leaves[trees, nodes - num_internal].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 40,
    depth: int = 4,
    num_bins: int = 64,
    learning_rate: float = 0.25,
) -> BoostedTrees:
    """Fit trees by minimising logistic loss with Newton steps.

    If the training set is empty, the model always predicts 0.5.
    """
    edges, binned = _bin_features(samples, num_bins)
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), prior)
    features = np.zeros((trees, 2**depth - 1), np.intp)
    thresholds = np.zeros(features.shape)
    leaves = np.zeros((trees, 2**depth))

    for tree in range(trees):
        probabilities = _sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(labels), np.intp)
        for width in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                binned, nodes, width, num_bins, residuals, hessians
            )
            features[tree, width - 1 : 2 * width - 1] = feature
            thresholds[tree, width - 1 : 2 * width - 1] = edges[feature, split_bin]
            nodes = 2 * nodes + (
                binned[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes, w, 2**depth) for w in (residuals, hessians)
        )
        leaves[tree] = learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)
        margins += leaves[tree, nodes]
    return BoostedTrees(features, thresholds, leaves, prior)


def _bin_features(samples: np.ndarray, num_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the upper bin edges and each sample's bin index, per feature.

    Half of the edges are quantiles. The rest are evenly spaced, so that an edge falls in the gap
    between the bulk of the documents and a small class of outliers.
    """
    edges = np.full((samples.shape[1], num_bins), np.inf)
    if len(samples):
        steps = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
        uniform_edges = samples.min(axis=0) + np.outer(steps, np.ptp(samples, axis=0))
        inner_edges = np.sort(
            np.concatenate([np.quantile(samples, steps, axis=0), uniform_edges]), axis=0
        )
        edges[:, : len(inner_edges)] = inner_edges.T
    return edges, np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
    )


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    num_bins: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    flat_bins = binned + nodes * num_bins

    def build_cumulative_hist(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(bins, weights, width * num_bins).reshape(width, -1)
            for bins in flat_bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2, dtype=float)

    left_residual = build_cumulative_hist(residuals)
    left_hessian = build_cumulative_hist(hessians)
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    scores = left_residual**2 / (left_hessian + _L2_PENALTY) + right_residual**2 / (
        right_hessian + _L2_PENALTY
    )
    gains = (scores - scores[..., -1:]) * (
        np.minimum(left_hessian, right_hessian) >= _MIN_HESSIAN
    )

    best_feature = gains.max(axis=2).argmax(axis=1)
    bin_gains = gains[np.arange(width), best_feature]
    # Empty bins tie on gain. Pick the middle one to maximise the margin to samples on both sides.
    tie_counts = (bin_gains == bin_gains.max(axis=1, keepdims=True)).cumsum(axis=1)
    middle_bin = (2 * tie_counts >= tie_counts[:, -1:]).argmax(axis=1)
    return best_feature, np.where(bin_gains.max(axis=1) > 0, middle_bin, num_bins - 1)
