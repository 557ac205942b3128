"""Least-squares effects of two groupings of the same rows, such as exporters and importers.

A value is explained as the sum of an effect of the row's left code and one of
its right code.  Spark reduces the rows to count, mean and spread per pair of
codes; everything that follows depends on these alone.  There are as many pairs
as countries squared, however many rows the table has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PairMoments:
    """Rows, mean and sum of squared distances from the mean of every pair that has rows."""

    left: list
    right: list
    i: np.ndarray  # place in ``left`` of each pair
    j: np.ndarray
    n: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


def pair_moments(rows: DataFrame, left: str, right: str, value: str) -> PairMoments:
    """One aggregation; rows without a code on either side or without a value do not count."""
    found = (
        rows.where(F.col(left).isNotNull() & F.col(right).isNotNull() & F.col(value).isNotNull())
        .groupBy(F.col(left).alias("l"), F.col(right).alias("r"))
        .agg(F.count("*").alias("n"), F.avg(value).alias("mean"), F.var_pop(value).alias("var"))
        .collect()  # a row per pair of countries
    )
    lefts, rights = sorted({r.l for r in found}), sorted({r.r for r in found})
    place_l, place_r = {c: k for k, c in enumerate(lefts)}, {c: k for k, c in enumerate(rights)}
    n = np.array([r.n for r in found], dtype=float)
    return PairMoments(
        lefts, rights, np.array([place_l[r.l] for r in found], int), np.array([place_r[r.r] for r in found], int),
        n, np.array([r.mean for r in found], float), n * np.array([r["var"] for r in found], float),
    )


def _components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each node over the edges a-b."""
    label = np.arange(size)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        if (label == before).all():
            return label


def two_way_effects(pairs: PairMoments) -> tuple[np.ndarray, np.ndarray]:
    """Effects of the left and right codes; of all least-squares solutions the one with the smallest sum of squares.

    Within a set of codes that rows connect, adding a constant on the left and
    taking it off on the right changes nothing.  That direction is fixed while
    solving and taken out of the solution.
    """
    left, size = len(pairs.left), len(pairs.left) + len(pairs.right)
    if not size:
        return np.zeros(0), np.zeros(0)
    a, b = pairs.i, pairs.j + left
    normal = np.zeros((size, size))
    np.add.at(normal, (a, b), pairs.n)
    normal += normal.T
    rows = normal.sum(axis=1)
    normal[np.diag_indices(size)] = rows
    total = np.zeros(size)
    np.add.at(total, a, pairs.n * pairs.mean)
    np.add.at(total, b, pairs.n * pairs.mean)
    scale = 1 / np.sqrt(rows)
    label, sign = _components(size, a, b), np.where(np.arange(size) < left, 1.0, -1.0)
    free = [np.where(label == k, sign, 0.0) for k in np.unique(label)]
    scaled = normal * np.outer(scale, scale)
    for z in free:
        z = z / scale
        scaled += np.outer(z, z) / (z @ z)
    effects = np.zeros(size)
    for _ in range(3):  # solve, then take out what rounding left
        effects += scale * np.linalg.solve(scaled, scale * (total - normal @ effects))
    for z in free:
        effects -= z * (z @ effects) / (z @ z)
    return effects[:left], effects[left:]


def effects_of_sums(left: Iterable, right: Iterable, n: Iterable, mean: Iterable) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """For the left and then the right side of pairs given by count and mean: codes, effects and numbers of rows."""
    lefts, i = np.unique(np.asarray(left, dtype=object), return_inverse=True)
    rights, j = np.unique(np.asarray(right, dtype=object), return_inverse=True)
    n = np.asarray(n, dtype=float)
    pairs = PairMoments(list(lefts), list(rights), i, j, n, np.asarray(mean, dtype=float), np.zeros(len(n)))
    for codes, at, effects in zip((pairs.left, pairs.right), (i, j), two_way_effects(pairs)):
        yield codes, effects, np.bincount(at, weights=n, minlength=len(codes))


def squared_residuals(pairs: PairMoments, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum of squared residuals of each pair's rows."""
    return pairs.spread + pairs.n * (pairs.mean - left[pairs.i] - right[pairs.j]) ** 2
