"""Regularised logistic regression on a sparse sample that fits in memory."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in COO format: ``rows``, ``columns`` and ``values`` of nonzero entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, dense: np.ndarray) -> SparseRows:
        """Build a sparse matrix from a dense array."""
        rows, columns = np.nonzero(dense)
        return cls(rows, columns, dense[rows, columns], dense.shape)

    def beside(self, right: SparseRows) -> SparseRows:
        """Concatenate this matrix and ``right`` horizontally."""
        return SparseRows(
            np.concatenate([self.rows, right.rows]),
            np.concatenate([self.columns, right.columns + self.shape[1]]),
            np.concatenate([self.values, right.values]),
            (self.shape[0], self.shape[1] + right.shape[1]),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply this matrix by ``vector``."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transpose of this matrix by ``vector``."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit weights that minimise the log loss, weighted by ``sample_weights``, plus an L2 penalty of
    half their squared distance from ``prior``. Return the prior if there are no rows.

    Uses Newton's method with conjugate gradients (Newton-CG). The objective is strongly convex and
    a backtracking line search halves each step until the loss decreases, so the loop terminates.
    """

    def compute_loss(weights: np.ndarray) -> float:
        margins = features.times(weights)
        log_loss = sample_weights @ (np.logaddexp(0, margins) - labels * margins)
        return log_loss + 0.5 * np.sum((weights - prior) ** 2)

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        return direction + features.transposed_times(
            variances * features.times(direction)
        )

    weights = prior.astype(float)
    while True:
        probs = sigmoid(features.times(weights))
        current_loss = compute_loss(weights)
        variances = sample_weights * probs * (1 - probs)
        gradient = (
            weights
            - prior
            + features.transposed_times(sample_weights * (probs - labels))
        )
        step = _solve_approximately(apply_hessian, -gradient)
        if -gradient @ step <= 1e-7 * (1 + current_loss):
            return weights
        while compute_loss(weights + step) > current_loss + 1e-4 * gradient @ step:
            step /= 2
        weights = weights + step


def _solve_approximately(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (squared_norm := residual @ residual) > 1e-4 * (rhs @ rhs):
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution
