"""Whiten vectors: uncorrelated components of unit variance, largest variance first.

The covariance is summed by Spark over the distinct vectors.  Its components
come from spectral divide and conquer: the polar factor of the covariance minus
a shift tells the directions above the shift from those below, and each side is
split again until single components are left.  The polar factors are found by
dynamically weighted Halley steps (QDWH), which need only QR factorisations.
The components are then broadcast and applied to every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrortrade.llm.components import stored

_EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, for which it is the matrix sign."""
    x = matrix / np.linalg.norm(matrix)
    size, least = len(x), _EPS  # ``least``: a lower bound of x's singular values
    for _ in range(12):
        square = least * least
        root = np.cbrt(4 * (1 - square) / (square * square))
        a = np.sqrt(1 + root) + 0.5 * np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root)))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        after = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        after = (after + after.T) / 2
        least = min(1.0, least * (a + b * square) / (1 + c * square))
        moved, x = np.linalg.norm(after - x), after
        if moved <= 4 * _EPS * size and 1 - least <= 4 * _EPS:
            break
        least = min(least, 1 - _EPS)
    return x


def _halves(matrix: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the directions above and below the mean eigenvalue, or None if all are equal up to rounding."""
    size = len(matrix)
    middle = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - middle * np.eye(size))
    for nudge in (0.0, 0.11, -0.13, 0.05, -0.07):  # another shift where an eigenvalue lies on this one
        sign = polar_factor(matrix - (middle + nudge * spread / size) * np.eye(size))
        above = (sign + np.eye(size)) / 2
        rank = int(round(np.trace(above)))
        if not 0 < rank < size:
            continue
        basis = rng.standard_normal((size, rank))
        for _ in range(2):
            basis, _ = np.linalg.qr(above @ basis)
        whole, _ = np.linalg.qr(basis, mode="complete")
        top, rest = whole[:, :rank], whole[:, rank:]
        if np.linalg.norm(rest.T @ matrix @ top) <= 64 * _EPS * size * np.linalg.norm(matrix):
            return top, rest
    return None


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Halves that hold only smaller components are not split any further.
    """
    rounding, rng = 4 * _EPS * np.linalg.norm(matrix), np.random.default_rng(5)
    values: list[float] = []
    vectors: list[np.ndarray] = []
    waiting = [np.eye(len(matrix))]  # bases of invariant subspaces, the one with the largest eigenvalues last
    while waiting and len(values) < count:
        basis = waiting.pop()
        part = basis.T @ matrix @ basis
        part = (part + part.T) / 2
        size = len(part)
        halves = None
        if size > 1 and np.linalg.norm(part - np.trace(part) / size * np.eye(size)) > rounding * np.sqrt(size):
            halves = _halves(part, rng)
        if halves is None:
            values += list(np.diag(part))
            vectors += list(basis.T)
        else:
            waiting += [basis @ halves[1], basis @ halves[0]]
    order = np.argsort(-np.array(values), kind="stable")[:count]
    return np.array(values)[order], np.array(vectors).reshape(-1, len(matrix))[order].T


@dataclass(frozen=True)
class Whitening:
    """``sums`` holds each dimension's sum over the ``count`` distinct vectors; whole numbers stay exact."""

    count: int
    sums: list[float]
    axes: np.ndarray  # dimensions x components, each divided by the root of its variance
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([float(s) / max(1, self.count) for s in self.sums])


def usable(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    flat = vectors.combine_chunks().flatten() if isinstance(vectors, pa.ChunkedArray) else vectors.flatten()
    return flat.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def covariance(vectors: DataFrame, mean: np.ndarray, count: int) -> np.ndarray:
    """Covariance of the only column of ``vectors``, with divisor ``count``; every vector is centred before it is multiplied."""
    size = len(mean)
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch.column(0), size) - mean
            total += centred.T @ centred
        yield pa.record_batch({"cell": pa.array(np.arange(len(upper[0])), pa.int32()), "part": pa.array(total[upper])})

    cells = vectors.mapInArrow(products, "cell int, part double").groupBy("cell").agg(F.sum("part").alias("part")).collect()
    out = np.zeros((size, size))
    for row in cells:  # one for each pair of dimensions
        i, j = upper[0][row.cell], upper[1][row.cell]
        out[i, j] = out[j, i] = row.part / count
    return out


def fit_whitening(rows: DataFrame, components: int = 16, vector: str = "embedding") -> tuple[Whitening, float]:
    """Fit on the distinct usable vectors, and measure the fit on them.

    Returns the model and the largest absolute entry of the whitened vectors'
    covariance minus the identity.  Vectors of another than the most frequent
    length are left out (of equally frequent lengths the smallest counts).
    Components without variance are left out, so equal vectors, or none, give a
    model without components.
    """
    found = rows.where(usable(vector)).select(F.col(vector).alias("v"))
    lengths = found.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if not lengths or not lengths.d:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0)), 0.0
    distinct = stored(found.where(F.size("v") == lengths.d).distinct(), "distinct-vectors")
    count = distinct.count()
    sums = [r.s for r in distinct.select(F.posexplode("v")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()]
    mean = np.array([float(s) / count for s in sums])
    spread = covariance(distinct, mean, count)
    values, axes = leading_components(spread, components)
    real = values > 16 * _EPS * len(mean) * max(np.trace(spread), 0)
    values, axes = values[real], axes[:, real]
    model = Whitening(count, sums, axes / np.sqrt(values), values / np.trace(spread) if len(values) else values)
    if not len(values):
        return model, 0.0
    check = covariance(whiten(distinct, model, "v").select("whitened"), np.zeros(len(values)), count)
    return model, float(np.abs(check - np.eye(len(values))).max())


def whiten(rows: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Add ``whitened``, one number for each component; NULL for a vector that is not usable or of another length."""
    mean, size = model.mean, len(model.sums)
    shared = rows.sparkSession.sparkContext.broadcast((mean, model.axes))  # bounded by the square of a vector's length

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        centre, axes = shared.value
        out = np.full((len(vectors), axes.shape[1]), np.nan)
        there = np.asarray(vectors.is_valid())
        out[there] = (_matrix(vectors.drop_null(), size) - centre) @ axes
        edges = pa.array(np.arange(len(out) + 1) * axes.shape[1], pa.int32())
        return pa.ListArray.from_arrays(edges, pa.array(out.ravel()))

    fits = usable(vector) & (F.size(vector) == size)
    return rows.withColumn("whitened", F.when(fits, project(F.when(fits, F.col(vector))))) if size else rows.withColumn("whitened", F.lit(None).cast("array<double>"))
