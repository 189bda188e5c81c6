"""Gradient-boosted trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH, TREES, RATE, BINS = 3, 60, 0.3, 32


@dataclass
class Trees:
    """Complete trees of one depth: the feature and limit of every inner node and a value a leaf."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, row = np.zeros(len(x)), np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[row, feature[node]] > limit[node])
            out += value[node - len(feature)]
        return out


def train(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fits ``y`` (0 or 1) to the columns of ``x``, each cut at its quantiles."""
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(np.unique(c), v) for c, v in zip(cuts.T, x.T)], 1)
    inner = 2**DEPTH - 1
    feature, limit, value = (np.zeros((TREES, n), t) for n, t in ((inner, np.int64), (inner, float), (inner + 1, float)))
    odds = np.zeros(len(x))
    for t in range(TREES):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = y - chance, chance * (1 - chance)
        node = np.zeros(len(x), np.int64)
        for k in range(inner):
            own = np.flatnonzero(node == k)
            best = 0.0
            limit[t, k] = np.inf
            for f in range(x.shape[1]) if len(own) > 1 else ():
                g, h = (np.cumsum(np.bincount(binned[own, f], w[own], BINS + 1)) for w in (slope, bend))
                gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                at = int(gain[:-1].argmax())
                if gain[at] > best and at < len(np.unique(cuts[:, f])):
                    best, feature[t, k], limit[t, k] = gain[at], f, np.unique(cuts[:, f])[at]
            node[own] = 2 * k + 1 + (x[own, feature[t, k]] > limit[t, k])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, bend))
        value[t] = RATE * g / (h + 1)
        odds += value[t][node - inner]
    return Trees(feature, limit, value)
