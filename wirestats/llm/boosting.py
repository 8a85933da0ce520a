"""Gradient-boosted trees over binned features, for two classes.

Every tree has the same depth, so all of them lie in three arrays and a row
finds its leaves by arithmetic on their indexes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """``feature`` and ``threshold`` of node n of each tree, whose children are
    2n+1 and 2n+2, and the ``value`` of each leaf.  A row goes right if its
    feature exceeds the threshold."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of features."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(tree)), np.int64)
        while self.feature.size and node.size and node[0, 0] < self.feature.shape[1]:
            right = np.take_along_axis(rows, self.feature[tree, node], axis=1) > self.threshold[tree, node]
            node = 2 * node + 1 + right
        total = self.start + self.value[tree, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
          smoothing: float = 1.0) -> BoostedTrees:
    """Fit trees one after another, each to what the ones before it miss.

    Without rows, or with rows of one class, there are no trees, and every row
    gets the share of class 1 among the labels, drawn towards a half.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    start, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    if len(np.unique(labels)) < 2:
        return BoostedTrees(start, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    count, width = rows.shape
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(edges[:, k], rows[:, k], side="left") for k in range(width)], axis=1)
    cell = bins + np.arange(width) * BINS
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value, total = np.zeros((trees, inner + 1)), np.full(count, start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            nodes, first = 2 ** level, 2 ** level - 1
            places = ((node - first)[:, None] * width * BINS + cell).ravel()
            slopes, weights = (np.bincount(places, np.repeat(x, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2)
                               for x in (slope, weight))
            all_slopes, all_weights = slopes[:, :, -1:], weights[:, :, -1:]
            gain = slopes ** 2 / (weights + smoothing) + (all_slopes - slopes) ** 2 / (all_weights - weights + smoothing)
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
            feature[tree, first:first + nodes], cut = np.divmod(best, BINS - 1)
            threshold[tree, first:first + nodes] = edges[cut, feature[tree, first:first + nodes]]
            node = 2 * node + 1 + (rows[np.arange(count), feature[tree, node]] > threshold[tree, node])
        leaf = node - inner
        value[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + smoothing)
        total += value[tree, leaf]
    return BoostedTrees(start, feature, threshold, value)
