"""Gradient-boosted decision trees for two classes, on binned features."""

from __future__ import annotations

import numpy as np

TREES, DEPTH, BINS, RATE, SMOOTHING = 40, 4, 32, 0.3, 1.0


class BoostedTrees:
    """Trees of equal depth, each node with a feature and the bin above which to go right."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
        binned = self.bins(x)
        prior = np.clip(y.mean(), 0.01, 0.99)
        self.start = float(np.log(prior / (1 - prior)))
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        margin = np.full(len(y), self.start)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-margin))
            self.trees.append(self._grow(binned, y - p, p * (1 - p)))
            margin += self._leaf(self.trees[-1], binned)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c) for e, c in zip(self.edges, x.T)], axis=1)

    def _grow(self, x: np.ndarray, slope: np.ndarray, curve: np.ndarray):
        inner = 2**DEPTH - 1
        feature, cut = np.zeros(inner, int), np.full(inner, BINS)  # above no bin: all go left
        node = np.zeros(len(x), int)
        for level in range(DEPTH):
            first, n = 2**level - 1, 2**level
            gain, best = np.full(n, 1e-9), np.arange(first, first + n)
            for f in range(x.shape[1]):
                at = (node - first) * BINS + x[:, f]
                g, h = (np.bincount(at, v, n * BINS).reshape(n, BINS).cumsum(axis=1)
                        for v in (slope, curve))
                gr, hr = g[:, -1:] - g, h[:, -1:] - h
                worth = (g**2 / (h + SMOOTHING) + gr**2 / (hr + SMOOTHING)
                         - g[:, -1:]**2 / (h[:, -1:] + SMOOTHING))
                top = worth.argmax(axis=1)
                better = worth[np.arange(n), top] > gain
                gain = np.where(better, worth[np.arange(n), top], gain)
                feature[best[better]], cut[best[better]] = f, top[better]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, 2**DEPTH), np.bincount(leaf, curve, 2**DEPTH)
        return feature, cut, RATE * g / (h + SMOOTHING)

    @staticmethod
    def _leaf(tree, x: np.ndarray) -> np.ndarray:
        feature, cut, value = tree
        node, rows = np.zeros(len(x), int), np.arange(len(x))
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
        return value[node - len(feature)]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        binned = self.bins(x)
        return self.start + sum(self._leaf(tree, binned) for tree in self.trees)
