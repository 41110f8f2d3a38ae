"""Reference churn model, solved to machine precision by Newton's method to validate Spark's fit."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np

from shoplake.ml.features import NUMERIC_FEATURES, TEXT_FEATURES


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    num_below, num_at_or_below = (
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    )
    return float((num_below + num_at_or_below).mean() / 2 / len(negatives))


def get_labels(rows: Sequence[Mapping]) -> np.ndarray:
    return np.array([row["churn"] for row in rows])


class ReferenceModel:
    def __init__(self, rows: Sequence[Mapping], c: float = 1.0):
        self.c = c
        self.fills = {
            name: np.median([row[name] for row in rows if is_finite(row[name])])
            for name in NUMERIC_FEATURES
        }
        self.terms = [("intercept", None), *((name, None) for name in NUMERIC_FEATURES)]
        for name in TEXT_FEATURES:
            counts = Counter(sorted(row[name] for row in rows if row[name] is not None))
            self.fills[name] = counts.most_common(1)[0][0]
            self.terms += [(name, category) for category in counts]
        self.design = self._encode(rows)
        self.labels = get_labels(rows)
        self.weights = self._solve()

    def log_odds(self, rows: Sequence[Mapping]) -> np.ndarray:
        return self._encode(rows) @ self.weights

    def probabilities(self, rows: Sequence[Mapping]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(rows)))

    def objective(self, weights: np.ndarray) -> float:
        margins = self.design @ weights
        loss = np.logaddexp(0, margins) - self.labels * margins
        return self.c * loss.sum() + weights[1:] @ weights[1:] / 2

    def _encode(self, rows: Sequence[Mapping]) -> np.ndarray:
        def encode_feature(row: Mapping, name: str, category: str | None) -> float:
            if name in TEXT_FEATURES:
                return category == (
                    self.fills[name] if row[name] is None else row[name]
                )
            return row[name] if is_finite(row[name]) else self.fills[name]

        return np.array(
            [
                [1.0, *(encode_feature(row, *term) for term in self.terms[1:])]
                for row in rows
            ]
        )

    def _solve(self) -> np.ndarray:
        weights = np.zeros(len(self.terms))
        penalty = np.diag([0.0] + [1.0] * (len(self.terms) - 1))
        for _ in range(40):
            probs = np.exp(-np.logaddexp(0, -self.design @ weights))
            gradient = (
                self.c * self.design.T @ (probs - self.labels) + penalty @ weights
            )
            hessian = (
                self.c * (self.design.T * (probs * (1 - probs))) @ self.design + penalty
            )
            weights = weights - np.linalg.solve(hessian, gradient)
            if np.abs(gradient).max() < 1e-5:
                break
        assert np.abs(gradient).max() < 1e-3
        return weights
