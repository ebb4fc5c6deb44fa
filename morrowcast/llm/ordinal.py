"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

``P(grade <= g) = sigmoid(thresholds[g] - score)``, where the score's weights are shared across all grades.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-9


class SparseRows(NamedTuple):
    """A sparse matrix with ``count`` rows in COO format: the row, column and value of each non-zero entry."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedances(self, features: SparseRows) -> np.ndarray:
        """Return ``P(grade > g)`` for each row and grade ``g``. Each row sums to its expected grade."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, num_features: int, penalty: float
) -> OrdinalModel:
    """Fit zero-based grades by maximum likelihood, with a ridge penalty on the ``num_features`` weights.

    Thresholds are parameterised as the first threshold and the log gaps between them, which keeps them ordered.
    A small penalty on those parameters keeps them finite when a grade has no examples.
    """
    num_thresholds = int(grades.max(initial=0))
    if not num_thresholds:
        return OrdinalModel(np.zeros(num_features), np.zeros(0))
    penalties = np.repeat([penalty, 0.01], [num_features, num_thresholds])

    def build_model(params: np.ndarray) -> OrdinalModel:
        return OrdinalModel(
            params[:num_features],
            np.cumsum([params[num_features], *np.exp(params[num_features + 1 :])]),
        )

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = build_model(params)
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        scores = features.times(weights)
        upper = cutpoints[grades + 1] - scores
        lower = cutpoints[grades] - scores
        gap_factor = -np.expm1(lower - upper)
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_upper = 1 - 1 / gap_factor - _sigmoid(-upper)
        grad_lower = _sigmoid(lower) + 1 / gap_factor - 1
        grad_weights = np.bincount(
            features.columns,
            -(grad_upper + grad_lower)[features.rows] * features.values,
            num_features,
        )
        grad_thresholds = (
            np.bincount(grades, grad_upper)[:-1] + np.bincount(grades, grad_lower)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        return (
            loss + _dot(penalties, params**2) / 2,
            np.append(grad_weights, grad_gaps) + penalties * params,
        )

    return build_model(
        _minimise(compute_loss_and_grad, np.zeros(num_features + num_thresholds))
    )


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product. BLAS would use all cores, and the overhead far outweighs the gain."""
    return np.einsum("i,i", left, right)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the loss converges. A step changes no parameter by more than 1."""
    (loss, grad), history = objective(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(_dot(param_delta, step) / _dot(param_delta, grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            step *= _dot(*history[-1]) / _dot(history[-1][1], history[-1][1])
        for param_delta, grad_delta in history:
            step += (
                alphas.pop() - _dot(grad_delta, step) / _dot(param_delta, grad_delta)
            ) * param_delta
        step /= max(np.abs(step).max(), 1)
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(grad, step):
            step /= 2
        if loss - trial[0] <= _TOLERANCE * (1 + loss):
            return params + step
        if _dot(step, trial[1] - grad) > 0:
            history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
