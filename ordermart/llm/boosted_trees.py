"""Histogram gradient-boosted trees for a binary target, as flat arrays.

All trees have the same depth and lie in heaps: the children of node ``i`` are
``2 * i + 1`` and ``2 * i + 2``.  Scoring thus walks all trees for all rows of a batch with a few numpy
operations a level, and a model is a handful of arrays that any task can hold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # rows with a larger value go right
    leaf: np.ndarray  # trees x leaves
    start: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(values), len(tree)), np.int64)
        rows = np.arange(len(values))[:, None]
        inner = self.feature.shape[1]
        while len(tree) and node.size and node[0, 0] < inner:
            node = 2 * node + 1 + (values[rows, self.feature[tree, node]] > self.threshold[tree, node])
        total = self.leaf[tree, node - inner].sum(axis=1) if len(tree) else np.zeros(len(values))
        return 1 / (1 + np.exp(-(self.start + total)))


def fit_trees(values: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, least: float = 1.0) -> Trees:
    """Fit by Newton steps on the logistic loss.

    Each feature is cut into at most ``BINS`` bins at its quantiles, and splits are found on sums
    by bin.  ``least`` is added to the weight of both sides of a split, against leaves
    of few rows.  Without rows of both labels, every score is near the only one.
    """
    n, width = values.shape
    mean = (labels.sum() + 0.5) / (n + 1)
    start = float(np.log(mean / (1 - mean)))
    if not n:
        return Trees(np.zeros((0, 2**depth - 1), np.int64), np.zeros((0, 2**depth - 1)), np.zeros((0, 2**depth)), start)
    edges = np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], values[:, f]) for f in range(width)], axis=1)
    cell = binned + BINS * np.arange(width)
    inner = 2**depth - 1
    features, thresholds, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    raw = np.full(n, start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-raw))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            nodes = 2**level
            places = (node[:, None] * (BINS * width) + cell).ravel()
            g, h = (
                np.bincount(places, np.repeat(x, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2)
                for x in (slope, curve)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + least) + (all_g - g) ** 2 / (all_h - h + least) - all_g**2 / (all_h + least)
            gain = gain[:, :, :-1].reshape(nodes, -1)
            best = gain.argmax(axis=1)
            feature, cut = np.divmod(best, BINS - 1)
            cut = np.where(gain[np.arange(nodes), best] > 1e-6, cut, BINS)  # no gain: all rows go left
            at = nodes - 1 + np.arange(nodes)
            features[t, at] = feature
            thresholds[t, at] = np.where(cut < BINS, edges[np.minimum(cut, BINS - 2), feature], np.inf)
            node = 2 * node + (binned[np.arange(n), feature[node]] > cut[node])
        sums = [np.bincount(node, x, inner + 1) for x in (slope, curve)]
        leaves[t] = rate * sums[0] / (sums[1] + least)
        raw += leaves[t][node]
    return Trees(features, thresholds, leaves, start)
