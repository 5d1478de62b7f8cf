"""Logistic regression over hashed features, trained by follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class FtrlLogistic:
    """Per-coordinate follow-the-regularised-leader learner for sparse rows.

    ``l1`` keeps the weights of rare buckets at exactly zero; ``l2`` bounds the
    others. The last weight is the intercept, which is not held back by ``l1``.
    """

    def __init__(self, size: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(size + 1)
        self.n = np.zeros(size + 1)

    def _weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        held = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -held / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update with one row."""
        at, x = np.append(buckets, len(self.z) - 1), np.append(values, 1.0)
        w = self._weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
        squares = gradient * gradient
        self.z[at] += gradient - (np.sqrt(self.n[at] + squares) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += squares

    def fit(self, rows: Sequence[tuple[np.ndarray, np.ndarray, int]], updates: int, seed: int = 0) -> np.ndarray:
        """Learn from rows of both classes in turn, each class in random order again and again.

        Returns the weights, the intercept last; all are 0 unless both classes have rows.
        """
        order = np.random.default_rng(seed)
        classes = [[row for row in rows if row[2] == label] for label in (0, 1)]
        if all(classes):
            turns = [np.concatenate([order.permutation(len(c)) for _ in range(updates // 2 // len(c) + 1)]) for c in classes]
            for step in range(updates):
                self.learn(*classes[step % 2][turns[step % 2][step // 2]])
        return self._weights(slice(None))


def probability(margin: np.ndarray | float) -> np.ndarray | float:
    """Logistic function."""
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
