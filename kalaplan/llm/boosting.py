"""Gradient-boosted decision trees for training sets with few different rows (NumPy only)."""

from __future__ import annotations

import numpy as np

BINS = 32


def _grow(binned: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int) -> list[tuple]:
    """One tree as (feature, bin, leaf value) nodes in heap order; feature -1 marks a leaf."""
    nodes: list[tuple] = [(-1, 0, 0.0)] * (2 ** (depth + 1))
    at = np.ones(len(binned), np.int64)
    for node in range(1, 2 ** (depth + 1)):
        rows = np.flatnonzero(at == node)
        if not len(rows):
            continue
        g, h = gradient[rows], weight[rows]
        nodes[node] = (-1, 0, float(g.sum() / (h.sum() + 1.0)))
        if node >= 2 ** depth:
            continue
        best = (1e-6, -1, 0)
        for f in range(binned.shape[1]):
            b = binned[rows, f]
            left_g = np.cumsum(np.bincount(b, g, BINS))[:-1]
            left_h = np.cumsum(np.bincount(b, h, BINS))[:-1]
            gain = left_g ** 2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1) \
                - g.sum() ** 2 / (h.sum() + 1)
            k = int(gain.argmax())
            if gain[k] > best[0]:
                best = (float(gain[k]), f, k)
        if best[1] >= 0:
            nodes[node] = (best[1], best[2], nodes[node][2])
            at[rows] = 2 * node + (binned[rows, best[1]] > best[2])
    return nodes


class BoostedTrees:
    """A binary classifier: logistic loss, depth-limited trees on binned features."""

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.3):
        self.rounds, self.depth, self.rate = rounds, depth, rate

    def fit(self, x: np.ndarray, y: np.ndarray, count: np.ndarray | None = None) -> BoostedTrees:
        """Learn from the rows of ``x`` with labels ``y``, each standing for ``count`` equal ones (1 by default)."""
        n = np.ones(len(y)) if count is None else count.astype(float)
        self.edges = [self._quantiles(column, n) for column in x.T]
        self.start = float(np.log(((n * y).sum() + 1) / ((n * (1 - y)).sum() + 1)))
        self.trees: list[list[tuple]] = []
        binned, score = self._binned(x), np.full(len(y), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            self.trees.append(_grow(binned, n * (y - p), n * p * (1 - p), self.depth))
            score += self.rate * self._leaves(self.trees[-1], binned)
        return self

    @staticmethod
    def _quantiles(column: np.ndarray, n: np.ndarray) -> np.ndarray:
        order = np.argsort(column, kind="stable")
        below = np.cumsum(n[order])
        return np.unique(column[order][np.searchsorted(below, below[-1] * np.arange(1, BINS) / BINS)])

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "left") for e, c in zip(self.edges, x.T)], axis=1)

    def _leaves(self, tree: list[tuple], binned: np.ndarray) -> np.ndarray:
        feature, cut, value = (np.array(c) for c in zip(*tree))
        at = np.ones(len(binned), np.int64)
        for _ in range(self.depth):
            f = feature[at]
            right = binned[np.arange(len(at)), np.maximum(f, 0)] > cut[at]
            at = np.where(f >= 0, 2 * at + right, at)
        return value[at]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of the positive class for each row."""
        binned = self._binned(x)
        score = self.start + self.rate * sum(self._leaves(t, binned) for t in self.trees)
        return 1 / (1 + np.exp(-score))
