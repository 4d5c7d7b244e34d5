"""Gradient-boosted trees for a probability, as flat NumPy arrays.

Every tree is complete: node i has the children 2i + 1 and 2i + 2, so a tree is
one row of features, one of thresholds and one of leaf values, and all texts
walk down a tree at once. A node that is not split sends everything to its
left child. For chosen features the probability may only fall (or rise) as the
feature grows: a split that would turn that around is not made, and both sides
stay on their side of the middle between them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 64


class Trees(NamedTuple):
    """Inner nodes' features and thresholds and the leaves' values, a row a tree; ``base`` is the log-odds before any tree."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(len(value).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def train(x: np.ndarray, y: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
          ridge: float = 1.0, least: int = 10) -> Trees:
    """Fit labels 0 and 1; ``direction`` is -1, 0 or 1 for each feature.

    Thresholds are quantiles of the features. A leaf holds ``least`` rows or more.
    Without rows the result is a probability of one half for everything.
    """
    inner = (1 << depth) - 1
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)),
                  float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    if not len(y):
        return model
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower")
    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts.T, x.T)], 1)
    slot = bins + np.arange(x.shape[1]) * BINS
    total = np.full(len(y), model.base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        members, bounds = {0: np.arange(len(y))}, {0: (-np.inf, np.inf)}
        for node in range(inner):
            if node not in members:
                continue
            rows, (low, high) = members[node], bounds[node]
            found = best_split(slot[rows], slope[rows], curve[rows], direction, low, high, ridge, least)
            left, right = 2 * node + 1, 2 * node + 2
            members[left], bounds[left] = rows, (low, high)
            if found is None:
                continue
            feature, cut, a, b = found
            model.feature[tree, node], model.threshold[tree, node] = feature, cuts[cut, feature]
            goes_left = bins[rows, feature] <= cut
            members[left], members[right] = rows[goes_left], rows[~goes_left]
            middle = (a + b) / 2
            bounds[right] = (low, high)
            if direction[feature]:
                below, above = (left, right) if direction[feature] > 0 else (right, left)
                bounds[below], bounds[above] = (low, middle), (middle, high)
        for leaf in range(inner, 2 * inner + 1):
            if leaf in members:
                rows = members[leaf]
                value = rate * np.clip(slope[rows].sum() / (curve[rows].sum() + ridge), *bounds[leaf])
                model.value[tree, leaf - inner] = value
                total[rows] += value
    return model


def best_split(slot: np.ndarray, slope: np.ndarray, curve: np.ndarray, direction: np.ndarray, low: float, high: float,
               ridge: float, least: int) -> tuple[int, int, float, float] | None:
    """Feature, bin and both sides' values of the most useful allowed split of some rows, if any helps."""
    size = len(direction) * BINS
    sums = [np.bincount(slot.ravel(), np.repeat(v, len(direction)), size).reshape(-1, BINS).cumsum(1)
            for v in (slope, curve, np.ones(len(slope)))]
    g, h, n = (s[:, :-1] for s in sums)
    g_all, h_all, n_all = (s[:, -1:] for s in sums)
    a, b = np.clip(g / (h + ridge), low, high), np.clip((g_all - g) / (h_all - h + ridge), low, high)
    whole = np.clip(g_all / (h_all + ridge), low, high)
    gain = lambda v, g, h: 2 * g * v - (h + ridge) * v * v
    better = gain(a, g, h) + gain(b, g_all - g, h_all - h) - gain(whole, g_all, h_all)
    allowed = (n >= least) & (n_all - n >= least) & ((b - a) * direction[:, None] >= 0)
    better = np.where(allowed, better, 0)
    feature, cut = np.unravel_index(better.argmax(), better.shape)
    if better[feature, cut] <= 1e-9:
        return None
    return int(feature), int(cut), float(a[feature, cut]), float(b[feature, cut])
