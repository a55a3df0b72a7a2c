"""Histogram gradient-boosted trees for two classes, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth: node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # larger values go right
    leaf: np.ndarray  # trees x leaves, in log-odds
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row, all rows walking down a tree together."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            at = np.zeros(len(x), np.int64)
            while len(at) and at[0] < inner:
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            total += leaf[at - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        least: float = 2.0, smooth: float = 1.0) -> Trees:
    """Fit to rows ``x`` and labels ``y`` (0 or 1).

    Each feature is cut into ``BINS`` bins by quantiles, and splits are chosen
    from sums of gradients per bin. ``least`` is the smallest second-order
    weight of a side, ``smooth`` shrinks leaves. Without rows, or with one
    class only, the score is the same for every row.
    """
    inner, leaves = 2**depth - 1, 2**depth
    mean = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(mean / (1 - mean)))
    features = x.shape[1]
    if len(np.unique(y)) < 2:
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)), start)
    cuts = np.quantile(x, np.arange(1, BINS) / BINS, axis=0, method="lower").T  # features x (BINS - 1)
    binned = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    cells = binned + np.arange(features) * BINS
    logit, found = np.full(len(y), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-logit))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        at = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            where = ((at - first) * features * BINS)[:, None] + cells
            size = width * features * BINS
            g, h = (np.bincount(where.ravel(), np.repeat(v, features), size).reshape(width, features, BINS).cumsum(axis=2)
                    for v in (gradient, weight))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
            gain[(h < least) | (all_h - h < least)] = 0
            gain[:, :, -1] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            f, b = best // BINS, best % BINS
            useful = gain.reshape(width, -1).max(axis=1) > 1e-9
            feature[first:first + width] = f
            threshold[first:first + width] = np.where(useful, cuts[f, np.minimum(b, BINS - 2)], np.inf)
            at = 2 * at + 1 + (x[np.arange(len(y)), feature[at]] > threshold[at])
        at -= inner
        leaf = rate * np.bincount(at, gradient, leaves) / (np.bincount(at, weight, leaves) + smooth)
        logit += leaf[at]
        found.append((feature, threshold, leaf))
    return Trees(*(np.stack(part) for part in zip(*found)), start)
