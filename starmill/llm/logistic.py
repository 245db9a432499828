"""L2-regularised logistic regression on a bounded training sample."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseMatrix:
    """A COO sparse matrix: the ``rows``, ``columns`` and ``values`` of its non-zero entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    # Make NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    penalty: float | np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Fit weights that minimise the log loss on soft ``targets`` plus ``penalty * w ** 2 / 2``.

    The loss is strictly convex. Newton's method runs with a backtracking line search until the
    predicted decrease in loss no longer exceeds ``tolerance``.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum() + (
            penalty * weights**2
        ).sum() / 2

    def compute_newton_step(weights: np.ndarray) -> tuple[np.ndarray, float]:
        probs = sigmoid(features @ weights)
        gradient = (probs - targets) @ features + penalty * weights
        variances = probs * (1 - probs)
        step = _solve_conjugate_gradient(
            lambda v: (variances * (features @ v)) @ features + penalty * v, gradient
        )
        return step, step @ gradient

    weights = np.zeros(features.shape[1])
    while True:
        step, predicted_decrease = compute_newton_step(weights)
        if not predicted_decrease > tolerance:
            return weights
        step_size = 1.0
        current_loss = compute_loss(weights)
        while (
            compute_loss(weights - step_size * step)
            > current_loss - step_size * predicted_decrease / 4
        ):
            step_size /= 2
        weights = weights - step_size * step


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients, to a relative residual of one percent."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > 1e-4 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
