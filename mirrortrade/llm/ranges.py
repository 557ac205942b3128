"""Split a table into contiguous key ranges that fit a task.

The range edges are explicit values, so every pass over the table, and every
retry of a lost task, puts a row into the same range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_edges(keys: DataFrame, key: str, size: str, ranges: int) -> list[int]:
    """Values that cut the integer column ``key`` into about ``ranges`` parts of equal ``size``.

    Quantiles count rows, so a row counts once and once more for each average
    size it holds.  That is at most two for each row in all, and keeps a part
    from holding more than about twice its share and one row, wherever long
    texts lie.
    """
    if ranges < 2:
        return []
    mean = keys.agg(F.avg(size)).first()[0] or 1.0
    times = 1 + F.floor(F.coalesce(size, F.lit(0)) / F.lit(float(mean))).cast("int")
    marks = [i / ranges for i in range(1, ranges)]
    counted = keys.select(F.explode(F.array_repeat(F.col(key), times)).alias(key))
    found = counted.agg(F.percentile_approx(key, marks, max(10_000, 20 * ranges)).alias("edges")).first().edges
    return sorted(set(found or []))


def range_of(column: Column, edges: list[int]) -> Column:
    """Number of the range that holds a key: how many edges are at or below it.  NULL keys are in range 0.

    Looks first among the first edges of blocks and then within one block, so
    that a row meets few edges even where there are thousands.
    """
    if not edges:
        return F.lit(0)
    width = math.isqrt(len(edges) - 1) + 1
    blocks = [edges[i : i + width] for i in range(0, len(edges), width)]
    below = lambda some: F.size(F.filter(some, lambda edge: edge <= column))
    block = below(F.lit([b[0] for b in blocks]))
    within = F.get(F.array(*[F.lit(b) for b in blocks]), block - 1)
    return F.when(column.isNull() | (block == 0), 0).otherwise((block - 1) * width + below(within)).cast("int")


def ranges_for(total_bytes: int | None, bytes_each: int) -> int:
    """How many ranges of about ``bytes_each`` a table needs."""
    return max(1, math.ceil((total_bytes or 0) / bytes_each))
