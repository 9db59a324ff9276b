"""Fitting linear models to a bounded sample."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallycast.llm.ragged import Ragged

FEATURE_SCHEMA = pa.schema(
    {"columns": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    dim: int,
    max_iter: int = 300,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS (Nocedal 1980). ``objective`` returns its value and gradient."""
    x, history = np.zeros(dim), deque(maxlen=8)
    value, gradient = objective(x)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff / (grad_diff @ grad_diff))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        for step_size in 0.5 ** np.arange(40):
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        if value - new_value <= 1e-6 * abs(value):
            break
        history.append((step_size * direction, new_gradient - gradient))
        x = x + step_size * direction
        value = new_value
        gradient = new_gradient
    return x


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "SparseRows":
        """Build the matrix from a table's ``FEATURE_SCHEMA`` columns."""
        columns, values = (
            Ragged.from_arrow(table[name].combine_chunks())
            for name in FEATURE_SCHEMA.names
        )
        return cls(columns.owners(), columns.values, values.values, len(table))

    def to_arrow(self) -> list[pa.Array]:
        """Convert the matrix to Arrow arrays matching ``FEATURE_SCHEMA``."""
        offsets = np.searchsorted(self.rows, np.arange(self.height + 1))
        fields = self.columns.astype(np.int32), self.values.astype(np.float32)
        return [Ragged(field, offsets).to_arrow() for field in fields]

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the linear score of each row. The last element of ``weights`` is the intercept."""
        return (
            np.bincount(
                self.rows, self.values * weights.take(self.columns), self.height
            )
            + weights[-1]
        )


def fit_linear(
    features: SparseRows,
    width: int,
    loss_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    penalty: float,
) -> np.ndarray:
    """Fit ``width`` weights and an intercept, with L2 regularization of strength ``penalty``.

    ``loss_fn`` returns each row's loss and its derivative with respect to the margin.
    """
    active_cols = np.flatnonzero(np.bincount(features.columns, minlength=width))
    compact = SparseRows(
        features.rows,
        np.searchsorted(active_cols, features.columns),
        features.values,
        features.height,
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        losses, margin_grads = loss_fn(compact.margins(weights))
        gradient = np.bincount(
            compact.columns,
            compact.values * margin_grads.take(compact.rows),
            len(active_cols),
        )
        return (
            losses.sum() + penalty * (weights @ weights) / 2,
            np.append(gradient, margin_grads.sum()) + penalty * weights,
        )

    weights = np.zeros(width + 1)
    weights[np.append(active_cols, width)] = minimize(objective, len(active_cols) + 1)
    return weights


def fit_logistic(
    features: SparseRows, width: int, soft_labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a logistic regression to soft (probabilistic) labels."""

    def log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.logaddexp(0, margins) - soft_labels * margins,
            sigmoid(margins) - soft_labels,
        )

    return fit_linear(features, width, log_loss, penalty)


def fit_svm(
    features: SparseRows, width: int, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss to labels of 1 and -1."""

    def squared_hinge_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slack = np.maximum(1 - labels * margins, 0)
        return slack**2, -2 * labels * slack

    return fit_linear(features, width, squared_hinge_loss, penalty)
