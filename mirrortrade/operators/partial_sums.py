"""Sums of arrays over all rows of a table, added up first within each task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def numbers(batch: pa.RecordBatch) -> np.ndarray:
    """A batch of numeric columns as a matrix, NULL as NaN."""
    return np.column_stack([c.cast(pa.float64()).to_numpy(zero_copy_only=False) for c in batch.columns]) if batch.num_columns else np.empty((0, 0))


def sum_arrays(rows: DataFrame, sums_of: Callable[[np.ndarray], np.ndarray], size: int, at_once: int = 1) -> np.ndarray:
    """The sum of ``sums_of(matrix)`` over all batches; each result has ``size`` numbers.

    Batches are put together until they have ``at_once`` rows, for sums that gain from many rows.

    A task sends one set of sums, whatever its rows, and Spark adds the sets by
    place, so neither a task nor the driver holds more than a few of them.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        waiting: list[np.ndarray] = []
        for batch in batches:
            if batch.num_rows:
                waiting.append(numbers(batch))
            if sum(map(len, waiting)) >= at_once:
                total += sums_of(np.concatenate(waiting))
                waiting = []
        if waiting:
            total += sums_of(np.concatenate(waiting))
        place = np.flatnonzero(total)
        yield pa.record_batch({"place": pa.array(place, pa.int32()), "part": pa.array(total[place])})

    found = rows.mapInArrow(partial, "place int, part double").groupBy("place").agg(F.sum("part").alias("part")).toArrow()
    out = np.zeros(size)
    out[found["place"].to_numpy()] = found["part"].to_numpy()
    return out
