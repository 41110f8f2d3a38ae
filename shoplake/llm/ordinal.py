"""Ordinal regression with a cumulative logit link.

See McCullagh, "Regression Models for Ordinal Data" (1980). All grades share one linear score, and
P(grade >= k) = sigmoid(score - threshold[k]). Thresholds increase, so tail probabilities never cross.
"""

import logging
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from shoplake.llm.arrays import segment_reduce

log = logging.getLogger(__name__)

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_MAX_ITERATIONS = 1_000
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6
_SUFFICIENT_DECREASE = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format: indices in `columns`, data in `values`, row offsets in `bounds`."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return segment_reduce(weights.take(self.columns) * self.values, self.bounds)

    def transposed_times(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        terms = np.repeat(row_weights, np.diff(self.bounds)) * self.values
        return np.bincount(self.columns, terms, minlength=width)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending `grades`, a threshold for each but the lowest, and shared `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, features: SparseRows) -> np.ndarray:
        """Return the tail probability P(grade >= k) for each row and each grade k."""
        tail_probs = _sigmoid(features.times(self.weights)[:, None] - self.thresholds)
        return np.pad(tail_probs, [(0, 0), (1, 0)], constant_values=1)


def fit_ordinal(
    features: SparseRows, ratings: np.ndarray, width: int, penalty: float
) -> OrdinalModel:
    """Fit the ratings by maximum likelihood with the L2 penalty `penalty * ||weights||^2 / 2`."""
    grades, ranks = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(
            grades if len(grades) else np.zeros(1), np.zeros(0), np.zeros(width)
        )

    # The feature means act as an intercept that is confounded with the thresholds, which slows
    # convergence. Mean-centre the scores during optimisation to avoid this.
    feature_means = features.transposed_times(
        np.full(len(ranks), 1 / len(ranks)), width
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, spacing = np.split(params, [width])
        cutpoints = np.concatenate([[-np.inf], _thresholds(spacing), [np.inf]])
        scores = features.times(weights) - feature_means @ weights
        lower_margin = scores - cutpoints[ranks]
        upper_margin = cutpoints[ranks + 1] - scores
        # Factor the probability between two cutpoints to keep it numerically stable in the tails.
        gap_factor = -np.expm1(-np.diff(cutpoints))[ranks]
        loss = np.sum(
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        )
        grad_lower = _sigmoid(-lower_margin) + (1 - gap_factor) / gap_factor
        grad_upper = -_sigmoid(-upper_margin) - (1 - gap_factor) / gap_factor
        grad_thresholds = (
            np.bincount(ranks, grad_lower)[1:] + np.bincount(ranks, grad_upper)[:-1]
        )
        grad_spacing = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, _sigmoid(spacing[1:])
        )
        grad_scores = -grad_lower - grad_upper
        grad_weights = (
            features.transposed_times(grad_scores - grad_scores.mean(), width)
            + penalty * weights
        )
        return loss + penalty * weights @ weights / 2, np.append(
            grad_weights, grad_spacing
        )

    weights, spacing = np.split(
        _minimise(objective, np.zeros(width + len(grades) - 1)), [width]
    )
    return OrdinalModel(grades, _thresholds(spacing) + feature_means @ weights, weights)


def _thresholds(spacing: np.ndarray) -> np.ndarray:
    """Build thresholds from the first one and unconstrained gaps. Softplus keeps them increasing."""
    return np.cumsum(np.append(spacing[0], np.logaddexp(0, spacing[1:])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise(objective: Objective, params: np.ndarray) -> np.ndarray:
    """Minimise the objective using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_inverse_hessian_times(gradient, history)
        next_loss, next_gradient = objective(params + step)
        while not next_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
            step /= 2
            next_loss, next_gradient = objective(params + step)
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        improvement = loss - next_loss
        params = params + step
        loss = next_loss
        gradient = next_gradient
        if improvement <= _TOLERANCE * loss:
            return params
    log.warning("The fit has not converged in %s steps.", _MAX_ITERATIONS)
    return params


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
