"""Linear support vector machines for small, sparse training sets."""

from itertools import pairwise

import numpy as np

from postlens.llm.batches import lengths_to_offsets
from postlens.llm.block_max import take_vectors
from postlens.llm.calibration import Sigmoid
from postlens.models.batches import SparseBatch

_MAX_EPOCHS = 30
_TOLERANCE = 0.02

# Hold out every fifth example to calibrate the margins.
_CALIBRATION_STRIDE = 5


def fit_svm(
    examples: SparseBatch, labels: np.ndarray, n_features: int, cost: float
) -> np.ndarray:
    """Fit weights that minimize the squared hinge loss using dual coordinate descent."""
    rows = [
        (examples.indices[start:end], label * examples.values[start:end])
        for label, (start, end) in zip(
            labels, pairwise(lengths_to_offsets(examples.lengths)), strict=True
        )
    ]
    regularization = 0.5 / cost
    hessian_diag = examples.row_sums(examples.values**2) + regularization
    weights = np.zeros(n_features)
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            features, values = rows[i]
            gradient = weights[features] @ values - 1 + regularization * duals[i]
            step = max(-gradient / hessian_diag[i], -duals[i])
            if step:
                duals[i] += step
                weights[features] += step * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def fit_calibrated_svm(
    examples: SparseBatch, labels: np.ndarray, n_features: int, cost: float
) -> np.ndarray:
    """Like `fit_svm`, but scaled so that a margin estimates the log-odds of the positive class."""
    held_out = np.arange(examples.size) % _CALIBRATION_STRIDE == 0
    weights = fit_svm(
        take_vectors(examples, np.flatnonzero(~held_out)),
        labels[~held_out],
        n_features,
        cost,
    )
    margins = (labels * examples.row_sums(weights[examples.indices] * examples.values))[
        held_out
    ]
    # Mirror the margins so that the sigmoid equals 0.5 at the decision boundary.
    targets = np.repeat([1.0, 0.0], len(margins))
    sigmoid = Sigmoid.fit(np.concatenate((margins, -margins)), targets, 1 - targets)
    return max(sigmoid.slope, 1.0) * fit_svm(examples, labels, n_features, cost)
