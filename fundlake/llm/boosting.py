"""Gradient-boosted trees for two classes, small enough to fit on the driver and ship to tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth: features and cuts by inner node, values by leaf."""

    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of class 1 for each row of features."""
        total, at = np.zeros(len(rows)), np.arange(len(rows))
        inner = self.features.shape[1]
        for features, cuts, values in zip(self.features, self.cuts, self.values, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, features[node]] > cuts[node])
            total += values[node - inner] if len(node) else 0
        return total


def fit_trees(rows: np.ndarray, classes: np.ndarray, trees: int = 30, depth: int = 4, rate: float = 0.3,
              ridge: float = 1.0) -> BoostedTrees:
    """Fit each tree to the slope of the logistic loss left by the trees before it.

    Cuts are chosen among ``BINS`` quantiles of a feature by the gain in loss.
    """
    borders = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(borders[:, f], rows[:, f], "left") for f in range(rows.shape[1])], axis=1)
    score, inner = np.zeros(len(rows)), 2 ** depth - 1
    features, cuts, values = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = classes - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for split in range(inner):
            mine = np.flatnonzero(node == split)
            best = 1e-6
            for f in range(rows.shape[1]):
                left_slope = np.cumsum(np.bincount(binned[mine, f], slope[mine], BINS))
                left_bend = np.cumsum(np.bincount(binned[mine, f], bend[mine], BINS))
                whole = left_slope[-1] ** 2 / (left_bend[-1] + ridge)
                gain = (left_slope ** 2 / (left_bend + ridge)
                        + (left_slope[-1] - left_slope) ** 2 / (left_bend[-1] - left_bend + ridge) - whole)[:-1]
                if gain.max() > best:
                    best, features[tree, split], cuts[tree, split] = gain.max(), f, borders[gain.argmax(), f]
            node[mine] = 2 * split + 1 + (rows[mine, features[tree, split]] > cuts[tree, split])
        leaf = node - inner
        values[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        score += values[tree][leaf]
    return BoostedTrees(features, cuts, values)
