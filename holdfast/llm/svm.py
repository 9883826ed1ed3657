"""Linear support vector machines on sparse rows, fitted by dual coordinate descent (Hsieh et al., 2008)."""

from dataclasses import dataclass

import numpy as np

from holdfast.llm.words import lengths_to_offsets, segment_sums

TOLERANCE = 0.02
PLATT_SLOPE_GRID = np.geomspace(0.25, 64, 65)


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``, with no duplicate column indices."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    width: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights.take(self.columns) * self.values, self.offsets)

    def where(self, row_mask: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.offsets)
        entry_mask = np.repeat(row_mask, lengths)
        return SparseRows(
            self.columns[entry_mask],
            self.values[entry_mask],
            lengths_to_offsets(lengths[row_mask]),
            self.width,
        )


def fit_svm(rows: SparseRows, is_positive: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Return the weights that minimise half their squared L2 norm plus ``cost`` times the squared hinge loss.

    Both classes must be present, and class weights are balanced. No intercept is fitted. Each pass visits
    only the rows that violate the KKT conditions, and few of those remain after the first passes.
    """
    signs = np.where(is_positive, 1.0, -1.0)
    ridge_terms = (
        np.where(is_positive, is_positive.mean(), 1 - is_positive.mean()) / cost
    )
    hessian_diag = segment_sums(rows.values**2, rows.offsets) + ridge_terms
    weights = np.zeros(rows.width, np.float32)
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    while True:
        gradients = signs * rows.dot(weights) - 1 + ridge_terms * duals
        violators = np.flatnonzero(
            (gradients < -TOLERANCE) | ((gradients > TOLERANCE) & (duals > 0))
        )
        if not len(violators):
            return weights
        for i in rng.permutation(violators):
            row_slice = slice(rows.offsets[i], rows.offsets[i + 1])
            columns = rows.columns[row_slice].astype(np.intp)
            values = rows.values[row_slice]
            gradient = (
                signs[i] * (weights[columns] @ values) - 1 + ridge_terms[i] * duals[i]
            )
            if step := max(-gradient / hessian_diag[i], -duals[i]):
                duals[i] += step
                weights[columns] += np.float32(step * signs[i]) * values


def apply_platt_scaling(
    weights: np.ndarray, rows: SparseRows, is_positive: np.ndarray
) -> np.ndarray:
    """Scale the weights so that margins are log-odds, using Platt's smoothed targets to regularise small classes."""
    margins = np.where(is_positive, 1, -1) * rows.dot(weights)
    smoothing = 1 / (np.where(is_positive, is_positive.sum(), (~is_positive).sum()) + 2)
    losses = [
        (np.logaddexp(0, -slope * margins) + smoothing * slope * margins).sum()
        for slope in PLATT_SLOPE_GRID
    ]
    return weights * np.float32(PLATT_SLOPE_GRID[np.argmin(losses)])
