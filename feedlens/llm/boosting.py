"""Gradient-boosted trees in numpy: logistic loss, binned splits, monotonic constraints, flat node arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete binary trees of one depth. Node n's children are 2n + 1 (value <= threshold) and 2n + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        rows, total, inner = np.arange(len(x)), np.full(len(x), self.start), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def train(
    x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, l2: float = 1.0
) -> Trees:
    """Fit trees to labels 0 and 1. ``monotone`` holds, per feature, 1 (rising), -1 (falling) or 0 (free).

    A constrained feature only splits where the children's values are in order, and
    each child keeps to its own side of their midpoint further down, so the whole
    tree, and with it the sum, is monotonic. With one class only, every score is
    that class's smoothed share.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) if len(column) else np.zeros(1) for column in x.T]
    codes = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)], axis=1)
    share = (y.sum() + 1) / (len(y) + 2)
    start, inner = float(np.log(share / (1 - share))), 2**depth - 1
    total, grown = np.full(len(y), start), []
    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(y), np.int64)
        for n in range(inner):
            own = np.flatnonzero(node == n)
            best = 1e-6
            low[2 * n + 1 : 2 * n + 3], high[2 * n + 1 : 2 * n + 3] = low[n], high[n]
            for f, direction in enumerate(monotone):
                g = np.cumsum(np.bincount(codes[own, f], gradient[own], len(edges[f]) + 1))
                h = np.cumsum(np.bincount(codes[own, f], weight[own], len(edges[f]) + 1))
                left, right = (np.clip(a / (b + l2), low[n], high[n]) for a, b in ((g[:-1], h[:-1]), (g[-1] - g[:-1], h[-1] - h[:-1])))
                gain = g[:-1] ** 2 / (h[:-1] + l2) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + l2) - g[-1] ** 2 / (h[-1] + l2)
                gain[(direction * (right - left) < 0) | (np.minimum(h[:-1], h[-1] - h[:-1]) < 1e-3)] = 0
                if len(gain) and gain.max() > best:
                    k = int(gain.argmax())
                    best, feature[n], threshold[n] = gain[k], f, edges[f][k]
                    middle = (left[k] + right[k]) / 2
                    low[2 * n + 1 : 2 * n + 3], high[2 * n + 1 : 2 * n + 3] = low[n], high[n]
                    if direction:
                        upper, lower = (2 * n + 2, 2 * n + 1) if direction > 0 else (2 * n + 1, 2 * n + 2)
                        low[upper], high[lower] = middle, middle
            node[own] = 2 * n + 1 + (x[own, feature[n]] > threshold[n])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (gradient, weight))
        leaf = rate * np.clip(g / (h + l2), low[inner:], high[inner:])
        total += leaf[node - inner]
        grown.append((feature, threshold, leaf))
    if not grown:
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    return Trees(*(np.stack(part) for part in zip(*grown, strict=True)), start)
