"""Trimming a regression by its influential rows without storing what is left after each round.

Whether a row is still in is worked out anew from the earlier fits whenever the
rows are read.  A task does so for whole batches of rows, so a round costs one
pass that copies nothing, and only sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from mirrortrade.operators.partial_sums import numbers, sum_arrays
from mirrortrade.operators.regression import (
    INTERCEPT, UNIT_LEVERAGE_TOLERANCE, Fit, centred_moments, influence_thresholds, solve_fit,
)

#: Diagnostics of the last trim that :func:`kept_rows` adds.
TRIM_DIAGNOSTICS = ["trim_leverage", "trim_student_resid", "trim_cooks_d"]


def _columns(fit: Fit) -> list[str]:
    return ["year", fit.response, *fit.covariates, *([fit.weight] if fit.weight else [])]


def _influence(fit: Fit, rows: np.ndarray) -> np.ndarray:
    """Leverage, studentized residual and Cook's distance of rows with the columns of :func:`_columns`; NaN where undefined.

    The definitions are those of :func:`mirrortrade.operators.regression.diagnostics`.
    """
    if not fit.n:
        return np.full((3, len(rows)), np.nan)
    kept = [fit.covariates.index(c) for c in fit.kept_covariates]
    year, y, x = rows[:, 0], rows[:, 1], rows[:, 2 : 2 + len(fit.covariates)][:, kept]
    w = rows[:, -1] if fit.weight else np.ones(len(rows))
    at = np.minimum(np.searchsorted(fit.years, year), len(fit.years) - 1)
    of_year = lambda values: np.array([values[t] for t in fit.years], dtype=float)[at]
    u = x - np.array([fit.cov_means[c] for c in fit.kept_covariates])
    resid = y - (fit.estimate[INTERCEPT] + of_year(fit.year_effect) + x @ np.array([fit.estimate[c] for c in fit.kept_covariates]))
    h = w * (1 / fit.total_weight + of_year(fit.year_constant) + ((2 * of_year(fit.year_linear) + u @ fit.a_xx) * u).sum(axis=1))
    h[(h >= 1 - UNIT_LEVERAGE_TOLERANCE) | (np.array(fit.years)[at] != year)] = np.nan  # such rows fail every test
    free = fit.n - fit.rank
    with np.errstate(invalid="ignore", divide="ignore"):
        r = np.sqrt(w) * resid / np.sqrt(fit.s2 * (1 - h))
        slack = free - r * r
        student = np.where((slack > 0) & (free > 1), r * np.sqrt(max(free - 1, 0) / slack), np.nan)
        return np.array([h, student, r * r * h / (fit.rank * (1 - h))])


def _failed(fit: Fit, influence: np.ndarray) -> np.ndarray:
    """The tests that each row fails, one bit each: residual 1, Cook's distance 2, leverage 4.  NaN fails."""
    most_cook, most_leverage = (np.nan if bound is None else bound for bound in influence_thresholds(fit))
    h, student, cook = influence
    return ~(student < 2) + 2 * ~(cook < most_cook) + 4 * ~(h < most_leverage)


def _still_in(fits: list[Fit], rows: np.ndarray) -> np.ndarray:
    """The places of the rows that the trims by all ``fits`` keep."""
    places = np.arange(len(rows))
    for fit in fits:
        places = places[_failed(fit, _influence(fit, rows[places])) == 0]
    return places


def refit(sample: DataFrame, fits: list[Fit]) -> tuple[Fit, tuple[int, ...]]:
    """The next fit after the trims by all ``fits``, and what the last of these trims did.

    ``sample`` holds the rows of the first fit.  The counts are the rows before
    the last trim, those it removed, those failing the residual, Cook's distance
    and leverage test, and those failing several.
    """
    last, years = fits[-1], fits[0].years
    shift = np.array(last.means or [0.0] * (len(last.covariates) + 1))
    size = len(shift)
    i, j = np.triu_indices(size)
    cells = 2 + size + len(i)

    def sums(rows: np.ndarray) -> np.ndarray:
        rows = rows[_still_in(fits[:-1], rows)]
        failed = _failed(last, _influence(last, rows))
        rows, moments = rows[failed == 0], np.zeros((len(years), cells))
        for t in np.unique(rows[:, 0]):
            part = rows[rows[:, 0] == t]
            w = part[:, -1] if last.weight else np.ones(len(part))
            u = np.column_stack([part[:, 2 : 1 + size], part[:, 1]]) - shift
            weighted = w[:, None] * u
            moments[years.index(t)] = [len(part), w.sum(), *weighted.sum(axis=0), *(weighted.T @ u)[i, j]]
        return np.concatenate([np.bincount(failed, minlength=8), moments.ravel()])

    found = sum_arrays(sample.select(*_columns(last)), sums, 8 + len(years) * cells)
    by_year = {}
    for year, row in zip(years, found[8:].reshape(len(years), cells)):
        if row[0]:
            squares = np.zeros((size, size))
            squares[i, j] = squares[j, i] = row[2 + size :]
            by_year[year] = {"n": int(row[0]), "W": row[1], "s": row[2 : 2 + size], "m2": squares, "shift": shift}
    count = lambda holds: int(sum(n for failed, n in enumerate(found[:8]) if holds(failed)))
    counts = (
        count(lambda failed: True), count(lambda failed: failed > 0), *[count(lambda failed: failed & bit) for bit in (1, 2, 4)],
        count(lambda failed: failed.bit_count() > 1),
    )
    return solve_fit(centred_moments(by_year), last.response, last.weight, last.covariates), counts


def kept_rows(sample: DataFrame, fits: list[Fit]) -> DataFrame:
    """The rows that the trims by all ``fits`` keep, with the diagnostics of the last trim (NULL without any)."""
    schema = T.StructType([*sample.schema, *[T.StructField(c, T.DoubleType()) for c in TRIM_DIAGNOSTICS]])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            influence = np.full((3, batch.num_rows), np.nan)
            if fits and batch.num_rows:
                rows = numbers(batch.select(_columns(fits[-1])))
                places = _still_in(fits, rows)
                batch, influence = batch.take(pa.array(places)), _influence(fits[-1], rows[places])
            added = [pa.array(values, from_pandas=True) for values in influence]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=schema.names)

    return sample.mapInArrow(keep, schema)
