"""Gradient-boosted trees for a yes-or-no question over a few thousand rows."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Small regression trees on the gradient of the logistic loss.

    fit() takes a matrix of features and labels 0 and 1; score() returns
    probabilities, calibrated on the fifth of the rows that no tree has seen.
    """

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, least_rows: int = 5):
        self.trees, self.depth, self.rate, self.least_rows = trees, depth, rate, least_rows
        self.grown: list = []
        self.start, self.scale, self.shift = 0.0, 1.0, 0.0

    def _grow(self, x: np.ndarray, residual: np.ndarray, weight: np.ndarray, depth: int):
        value = residual.sum() / (weight.sum() + 1)
        if not depth or len(x) < 2 * self.least_rows:
            return value
        best = (1e-6, None, None)
        for feature in range(x.shape[1]):
            for cut in np.unique(np.quantile(x[:, feature], np.linspace(0.05, 0.95, 16), method="lower")):
                left = x[:, feature] <= cut
                n = np.count_nonzero(left)
                if min(n, len(x) - n) < self.least_rows:
                    continue
                a, b = residual[left].sum(), residual[~left].sum()
                gain = a * a / (weight[left].sum() + 1) + b * b / (weight[~left].sum() + 1) - (a + b) ** 2 / (weight.sum() + 1)
                if gain > best[0]:
                    best = (gain, feature, cut)
        _, feature, cut = best
        if feature is None:
            return value
        left = x[:, feature] <= cut
        return feature, cut, self._grow(x[left], residual[left], weight[left], depth - 1), self._grow(x[~left], residual[~left], weight[~left], depth - 1)

    def _values(self, tree, x: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(x), tree)
        feature, cut, low, high = tree
        return np.where(x[:, feature] <= cut, self._values(low, x), self._values(high, x))

    def _margin(self, x: np.ndarray) -> np.ndarray:
        return self.start + self.rate * sum((self._values(t, x) for t in self.grown), np.zeros(len(x)))

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        apart = np.arange(len(y)) % 5 == 4
        share = (y[~apart].sum() + 1) / (np.count_nonzero(~apart) + 2)
        self.start = float(np.log(share / (1 - share)))
        margin = np.full(np.count_nonzero(~apart), self.start)
        for _ in range(self.trees if 0 < y[~apart].sum() < len(margin) else 0):
            p = 1 / (1 + np.exp(-margin))
            self.grown.append(self._grow(x[~apart], y[~apart] - p, p * (1 - p), self.depth))
            margin += self.rate * self._values(self.grown[-1], x[~apart])
        held, truth = self._margin(x[apart]), y[apart]
        for _ in range(200 if len(truth) else 0):
            error = truth - 1 / (1 + np.exp(-(self.scale * held + self.shift)))
            self.scale += 0.05 * float((error * held).mean()) - 0.001 * (self.scale - 1)
            self.shift += 0.05 * float(error.mean())
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * self._margin(x) + self.shift))) if len(x) else np.zeros(0)
