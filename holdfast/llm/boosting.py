"""Gradient-boosted trees for binary classification, with isotonic calibration of their margins."""

from dataclasses import dataclass

import numpy as np

from holdfast.llm.network import sigmoid

BINS = 32
LEARNING_RATE = 0.25
L2_REGULARIZATION = 1.0
# Minimum gain required to split a node. Prevents overfitting on nodes with few samples.
MIN_GAIN = 6.0
CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth in heap layout: node i has children 2i and 2i + 1."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        n_trees, n_leaves = self.leaves.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(samples), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[trees, nodes])
        return self.prior + self.leaves[trees, nodes - n_leaves].sum(axis=1)


@dataclass(frozen=True)
class CalibratedTrees:
    trees: BoostedTrees
    margins: np.ndarray
    levels: np.ndarray

    @property
    def is_informed(self) -> bool:
        """Whether the training data contained both classes."""
        return len(self.trees.leaves) > 0

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return np.interp(self.trees.margins(samples), self.margins, self.levels)


def fit_calibrated_trees(
    samples: np.ndarray, labels: np.ndarray, n_trees: int = 40, depth: int = 3
) -> CalibratedTrees:
    """Fit boosted trees on all samples and calibrate them on out-of-fold margins.

    If either class is missing, return a constant model that predicts the smoothed positive rate.
    """
    if len(np.unique(labels)) < 2:
        constant_model = fit_trees(samples, labels, 0, depth)
        return CalibratedTrees(
            constant_model, np.zeros(1), sigmoid(np.array([constant_model.prior]))
        )
    folds = np.argsort(np.argsort(labels, kind="stable")) % CALIBRATION_FOLDS
    margins = np.zeros(len(labels))
    for fold in range(CALIBRATION_FOLDS):
        holdout = folds == fold
        margins[holdout] = fit_trees(
            samples[~holdout], labels[~holdout], n_trees, depth
        ).margins(samples[holdout])
    return CalibratedTrees(
        fit_trees(samples, labels, n_trees, depth), *fit_isotonic(margins, labels)
    )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, growing each level with histogram-based splits."""
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, samples.T, strict=True)
        ]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (n_trees, 2**depth)
    model = BoostedTrees(
        prior, np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape)
    )
    margins = np.full(len(labels), prior)
    for tree in range(n_trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(labels), np.int64)
        for n_nodes in (2**level for level in range(depth)):
            features, bins = _find_best_splits(
                binned + nodes * BINS, residuals, hessians, n_nodes
            )
            model.features[tree, n_nodes : 2 * n_nodes] = features
            model.thresholds[tree, n_nodes : 2 * n_nodes] = bin_edges[features, bins]
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(nodes))] > bins[nodes]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes, values, 2**depth) for values in (residuals, hessians)
        )
        model.leaves[tree] = (
            LEARNING_RATE * residual_sum / (hessian_sum + L2_REGULARIZATION)
        )
        margins += model.leaves[tree, nodes]
    return model


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm and return its breakpoints."""
    values, inverse = np.unique(margins, return_inverse=True)
    pools = []
    for value, positives, size in zip(
        values, np.bincount(inverse, labels), np.bincount(inverse), strict=True
    ):
        start = value
        while pools and pools[-1][2] * size >= positives * pools[-1][3]:
            start, _, prev_positives, prev_size = pools.pop()
            positives = positives + prev_positives
            size = size + prev_size
        pools.append((start, value, positives, size))
    pool_stats = np.array(pools)
    return pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Select evenly spaced midpoints between distinct values as bin edges, padded to ``BINS`` with infinity."""
    values = np.unique(column).astype(np.float64)
    midpoints = (values[:-1] + values[1:]) / 2
    edges = midpoints[
        np.linspace(0, len(midpoints) - 1, min(BINS - 1, len(midpoints))).astype(int)
    ]
    return np.concatenate([edges, np.full(BINS - len(edges), np.inf)])


def _find_best_splits(
    bin_ids: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, ...]:
    """Return the best feature and the left child's last bin for each node in a level. The final bin means no split."""
    cum_residual, cum_hessian = (
        np.array([np.bincount(row, values, n_nodes * BINS) for row in bin_ids])
        .reshape(-1, n_nodes, BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gains = cum_residual**2 / (cum_hessian + L2_REGULARIZATION) + (
        cum_residual[..., -1:] - cum_residual
    ) ** 2 / (cum_hessian[..., -1:] - cum_hessian + L2_REGULARIZATION)
    gains[..., -1] += MIN_GAIN
    return np.divmod(gains.transpose(1, 0, 2).reshape(n_nodes, -1).argmax(axis=1), BINS)
