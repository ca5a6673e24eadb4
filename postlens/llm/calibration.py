"""Probability calibration for raw classifier scores."""

from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 50
_RIDGE = 1e-3


class Sigmoid(NamedTuple):
    """The logistic function 1 / (1 + exp(-slope * x - intercept))."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((self.slope * scores + self.intercept) / 2)

    @classmethod
    def fit(
        cls, scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
    ) -> "Sigmoid":
        """Fit Platt scaling from the positive and negative example counts for each score.

        Targets are smoothed away from 0 and 1 so the parameters stay finite for separable classes.
        """
        n_positive = positives.sum()
        n_negative = negatives.sum()
        targets = positives * (n_positive + 1) / (n_positive + 2) + negatives / (
            n_negative + 2
        )
        trials = positives + negatives
        design = np.column_stack((scores, np.ones(len(scores))))
        params = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = cls(*params)(scores)
            gradient = design.T @ (trials * probs - targets) + _RIDGE * params
            hessian = (
                design.T * (trials * probs * (1 - probs))
            ) @ design + _RIDGE * np.eye(2)
            params -= np.linalg.solve(hessian, gradient)
        return cls(*params.tolist())
