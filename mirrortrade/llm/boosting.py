"""Gradient boosted trees for small tables of features, in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A complete binary tree: a feature and cut for each inner node, a value for each leaf."""

    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        for _ in range(int(np.log2(len(self.values)))):
            node = 2 * node + 1 + (x[np.arange(len(x)), self.features[node]] > self.cuts[node])
        return self.values[node - len(self.features)]


def _grow(x: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int, ridge: float) -> Tree:
    inner = 2**depth - 1
    features, cuts, values = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
    members = {0: np.arange(len(x))}
    for node in range(inner):
        rows = members.pop(node)
        best, total, weight = 1e-9, slope[rows].sum(), bend[rows].sum()
        for f in range(x.shape[1]):
            order = rows[np.argsort(x[rows, f], kind="stable")]
            sorted_x = x[order, f]
            ends = np.flatnonzero(np.diff(sorted_x) > 0)
            if not len(ends):
                continue
            left, under = np.cumsum(slope[order])[ends], np.cumsum(bend[order])[ends]
            gain = left**2 / (under + ridge) + (total - left) ** 2 / (weight - under + ridge) - total**2 / (weight + ridge)
            if gain.max() > best:
                best, at = gain.max(), ends[np.argmax(gain)]
                features[node], cuts[node] = f, (sorted_x[at] + sorted_x[at + 1]) / 2
        right = x[rows, features[node]] > cuts[node]
        members[2 * node + 1], members[2 * node + 2] = rows[~right], rows[right]
    for leaf in range(inner + 1):
        rows = members[inner + leaf]
        values[leaf] = slope[rows].sum() / (bend[rows].sum() + ridge)
    return Tree(features, cuts, values)


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    rate: float
    trees: list[Tree]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        score = np.full(len(x), self.base)
        for tree in self.trees:
            score += self.rate * tree.predict(x)
        return 1 / (1 + np.exp(-score))


def fit_boosted_trees(x: np.ndarray, label: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3, ridge: float = 1.0) -> BoostedTrees:
    """Boost regression trees on the log loss by Newton steps."""
    share = (label.sum() + 0.5) / (len(label) + 1)
    base = float(np.log(share / (1 - share)))
    score, trees = np.full(len(label), base), []
    for _ in range(rounds if len(label) else 0):
        p = 1 / (1 + np.exp(-score))
        trees.append(_grow(x, label - p, p * (1 - p), depth, ridge))
        score += rate * trees[-1].predict(x)
    return BoostedTrees(base, rate, trees)
