"""Small gradient-boosted trees and isotonic calibration for dense features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Trees of equal depth fitted to the logistic loss.

    A tree is a feature and a threshold for each inner node, level by level, and a value
    for each leaf.
    """

    trees: int = 60
    depth: int = 3
    rate: float = 0.2
    smoothing: float = 1.0
    base: float = 0.0
    fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        rows, features = x.shape
        edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        binned = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(features)], axis=1)
        mean = (y.sum() + 0.5) / (rows + 1)
        self.base = float(np.log(mean / (1 - mean)))
        margin = np.full(rows, self.base)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-margin))
            pull, weight = y - p, p * (1 - p)
            node, splits, limits = np.zeros(rows, np.int64), [], []
            for level in range(self.depth):
                cell = (node[:, None] * features + np.arange(features)) * BINS + binned
                shape = (1 << level, features, BINS)
                g, h = (np.bincount(cell.ravel(), np.repeat(v, features), np.prod(shape)).reshape(shape).cumsum(axis=2) for v in (pull, weight))
                gain = g ** 2 / (h + self.smoothing) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + self.smoothing)
                best = gain[..., :-1].reshape(1 << level, -1).argmax(axis=1)
                feature, at = best // (BINS - 1), best % (BINS - 1)
                splits.append(feature)
                limits.append(edges[at, feature])
                node = 2 * node + (binned[np.arange(rows), feature[node]] > at[node])
            leaves = 1 << self.depth
            value = self.rate * np.bincount(node, pull, leaves) / (np.bincount(node, weight, leaves) + self.smoothing)
            margin += value[node]
            self.fitted.append((np.concatenate(splits), np.concatenate(limits), value))
        return self

    def margin(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, limit, value in self.fitted:
            node = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                inner = node + (1 << level) - 1
                node = 2 * node + (x[rows, feature[inner]] > limit[inner])
            total += value[node]
        return total


def isotonic(score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve from scores to probabilities that fits ``y`` best."""
    order = np.argsort(score, kind="stable")
    blocks: list[list[float]] = []  # sum of y, rows, sum of scores
    for s, label in zip(score[order], y[order]):
        blocks.append([label, 1, s])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    hits, rows, scores = np.array(blocks).T
    return scores / rows, hits / rows
