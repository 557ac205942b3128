"""Standard errors of a trimmed regression by resampling whole clusters of rows.

Every resample draws clusters with replacement and runs the whole procedure:
fit, trim, refit.  A row takes part in a resample as often as its cluster was
drawn, and no rows are copied: one pass over the table adds up the moments of
all resamples at once.  Whether earlier rounds removed a row from a resample is
worked out again from the fits of these rounds, so nothing is stored per row.
The resamples' fits lie close together, so bounds on all of them settle most rows
at once; only rows near a threshold are tested for every resample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrortrade.operators.partial_sums import sum_arrays
from mirrortrade.operators.regression import (
    INTERCEPT, UNIT_LEVERAGE_TOLERANCE, Fit, centred_moments, column_means, influence_thresholds, solve_fit,
)


#: Rows that a task sorts by cluster together, and rows that it works out at once.
SORTED_ROWS, BLOCK_ROWS = 500_000, 2_000


@dataclass(frozen=True)
class _Round:
    """What decides whether a fit keeps a row, for all resamples: (year, term, resample) and (bound, resample)."""

    fitted: np.ndarray
    leverage: np.ndarray  # as a share of the most that the resample keeps
    bounds: np.ndarray  # of w e^2 / (1 - h) above and below the fit, of w e^2 h / (1 - h)^2 by that share, and of h
    fitted_span: list[tuple[np.ndarray, np.ndarray]]  # see _span, by year
    leverage_span: list[tuple[np.ndarray, np.ndarray]]


def _span(polynomials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean of many polynomials (columns) and a matrix S: at a row x, none is further than |x S| from the mean."""
    middle = polynomials.mean(axis=1)
    if not np.isfinite(middle).all():
        return middle, np.full((len(middle), 1), np.nan)
    axes, length, place = np.linalg.svd(polynomials - middle[:, None], full_matrices=False)
    return middle, axes * length * np.sqrt((place * place).sum(axis=0).max())


def _range(terms: np.ndarray, span: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of all resamples' values at each row, a little wider than rounding can move them."""
    middle = terms @ span[0]
    reach = np.sqrt(np.square(terms @ span[1]).sum(axis=1)) + 1e-9 * (1 + np.abs(middle))
    return middle - reach, middle + reach


def _products(u: np.ndarray) -> np.ndarray:
    """Products of all pairs of columns, each pair once."""
    i, j = np.triu_indices(u.shape[1])
    return u[:, i] * u[:, j]


def _round_of(fits: list[Fit], years: list[int], covariates: list[str], centre: np.ndarray) -> _Round:
    """The fits as polynomials in the covariates minus ``centre``; a year that a fit has no rows of keeps none."""
    q = len(covariates)
    i, j = np.triu_indices(q)
    fitted = np.full((len(years), 1 + q, len(fits)), np.nan)
    leverage = np.full((len(years), 1 + q + len(i), len(fits)), np.nan)
    bounds = np.full((4, len(fits)), np.nan)
    for b, fit in enumerate(fits):
        if not fit.n:
            continue
        at = [covariates.index(c) for c in fit.kept_covariates]
        slopes, shift, a = np.zeros(q), np.zeros(q), np.zeros((q, q))
        slopes[at] = [fit.estimate[c] for c in fit.kept_covariates]
        shift[at] = [centre[k] - fit.cov_means[covariates[k]] for k in at]
        a[np.ix_(at, at)] = fit.a_xx
        for y in fit.years:
            line = np.zeros(q)
            line[at] = fit.year_linear[y]
            t = years.index(y)
            fitted[t, :, b] = [fit.estimate[INTERCEPT] + fit.year_effect[y] + slopes @ centre, *slopes]
            constant = 1 / fit.total_weight + fit.year_constant[y] + 2 * line @ shift + shift @ a @ shift
            leverage[t, :, b] = [constant, *(2 * (line + a @ shift)), *np.where(i == j, 1, 2) * a[i, j]]
        most_cook, most_leverage = [np.nan if bound is None else bound for bound in influence_thresholds(fit)]
        free = fit.n - fit.rank
        # The externally studentized residual is below 2 where the square of the internal one is below 4 free / (free + 3).
        bounds[:, b] = [fit.s2 * min(free, 4 * free / (free + 3)), fit.s2 * free, fit.s2 * fit.rank * most_cook / most_leverage, most_leverage]
        leverage[:, :, b] /= most_leverage
    return _Round(fitted, leverage, bounds, [_span(f) for f in fitted], [_span(h) for h in leverage])


def _kept(done: _Round, t: int, w: np.ndarray, y: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Rows of one year that pass the three influence tests, by resample."""
    above, below, most_cook, most_leverage = done.bounds
    share = (w[:, None] * terms) @ done.leverage[t]
    root = np.sqrt(w)[:, None]
    residual = root * y[:, None] - (root * terms[:, : done.fitted.shape[1]]) @ done.fitted[t]
    room = 1 - share * most_leverage
    square = residual * residual
    kept = (share < 1) & (room > UNIT_LEVERAGE_TOLERANCE) & (square < below * room) & (square * share < most_cook * room * room)
    return kept & ((residual <= 0) | (square < above * room))


def _settled(done: _Round, t: int, w: np.ndarray, y: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of one year that every resample keeps, and rows that every resample removes; the others need :func:`_kept`."""
    low, high = _range(terms[:, : done.fitted.shape[1]], done.fitted_span[t])
    least, most = y - high, y - low  # residuals
    low, high = _range(terms, done.leverage_span[t])
    low, high = w * np.maximum(low, 0), w * high
    (above, below, cook, leverage), (most_above, _, most_cook, most_leverage) = done.bounds.min(axis=1), done.bounds.max(axis=1)
    room, most_room = 1 - high * most_leverage, 1 - low * leverage
    up, down = w * np.square(np.maximum(most, 0)), w * np.square(np.minimum(least, 0))
    kept = (high < 1) & (room > UNIT_LEVERAGE_TOLERANCE) & (up < above * room) & (np.maximum(up, down) < below * room)
    kept &= np.maximum(up, down) * high < cook * room * room
    up, down = w * np.square(np.maximum(least, 0)), w * np.square(np.minimum(most, 0))
    removed = (low > 1) | (up > most_above * most_room) | (np.maximum(up, down) * low > most_cook * most_room * most_room)
    return kept, removed


def bootstrap_trimmed(sample: DataFrame, response: str, weight: str | None, covariates: list[str], cluster: list[str],
                      trims: int, resamples: int = 400, seed: int = 1) -> tuple[Fit, list[Fit]]:
    """The last fit of the trimmed regression, and that of every resample.

    The clusters are drawn by a seeded generator over their sorted list, which
    the driver holds with the draws, so reruns draw the same; ``cluster`` should
    be a grouping of bounded size, such as pairs of countries.
    """
    spark = sample.sparkSession
    groups = sorted(tuple(r) for r in sample.select(*cluster).distinct().collect())
    years = sorted(r[0] for r in sample.select("year").distinct().collect())
    numbered = spark.createDataFrame([(*g, k) for k, g in enumerate(groups)], ", ".join(f"_g{i} string" for i in range(len(cluster))) + ", _group int")
    same = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(cluster)]
    columns = [F.col(weight) if weight else F.lit(1.0), F.col(response), F.col("year"), F.col("_group"), *map(F.col, covariates)]
    rows = sample.join(numbered, same).select(*[c.cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    rng, size = np.random.default_rng(seed), max(1, len(groups))
    drawn = np.ones((size, resamples + 1), np.uint16)  # the first takes every cluster once: the model itself
    for b in range(1, resamples + 1):
        drawn[:, b] = rng.multinomial(size, np.full(size, 1 / size))
    centre = np.array(column_means(sample, [*covariates, response], weight))
    q = len(covariates)
    cells = 2 + (q + 1) + (q + 1) * (q + 2) // 2
    shape = (len(years), cells, resamples + 1)
    rounds: list[_Round] = []
    for trim in range(trims + 1):
        shared = spark.sparkContext.broadcast((drawn, rounds))

        def moments(matrix: np.ndarray) -> np.ndarray:
            times, done = shared.value
            out = np.zeros(shape)
            matrix = matrix[np.lexsort((matrix[:, 3], matrix[:, 2]))]
            edges = np.searchsorted(matrix[:, 2], [*years, np.inf])
            for t, first in [(t, k) for t in range(len(years)) for k in range(edges[t], edges[t + 1], BLOCK_ROWS)]:
                w, y, _, group, *x = matrix[first : min(first + BLOCK_ROWS, edges[t + 1])].T
                u = np.column_stack([*x, y]) - centre
                terms = np.column_stack([np.ones(len(w)), u[:, :q], _products(u[:, :q])])
                sums = np.column_stack([np.ones(len(w)), w, w[:, None] * u, w[:, None] * _products(u)])
                group = group.astype(int)
                everywhere, left = np.ones(len(w), bool), np.ones(len(w), bool)
                open_rows = []  # by fit, the rows that only some resamples keep
                for fits in done:
                    kept, removed = _settled(fits, t, w, y, terms)
                    everywhere &= kept
                    left &= ~removed
                    open_rows.append(~kept)
                if everywhere.any():  # the rows of a cluster are drawn together, so they are added up first
                    drawn_groups, starts = np.unique(group[everywhere], return_index=True)
                    out[t] += np.add.reduceat(sums[everywhere], starts).T @ times[drawn_groups].astype(float)
                some = np.flatnonzero(left & ~everywhere)
                times_in = times[group[some]].astype(float)
                for fits, unsettled in zip(done, open_rows):
                    at = np.flatnonzero(unsettled[some])
                    rows_at = some[at]
                    times_in[at] *= _kept(fits, t, w[rows_at], y[rows_at], terms[rows_at])
                out[t] += sums[some].T @ times_in
            return out.ravel()

        sums = sum_arrays(rows, moments, int(np.prod(shape)), SORTED_ROWS).reshape(shape)
        fits = [_fit(sums[:, :, b], years, response, weight, covariates, centre) for b in range(resamples + 1)]
        shared.unpersist()
        rounds.append(_round_of(fits, years, covariates, centre[:q]))
    return fits[0], fits[1:]


def _fit(sums: np.ndarray, years: list[int], response: str, weight: str | None, covariates: list[str], centre: np.ndarray) -> Fit:
    """Solve one resample's fit from its moments by year."""
    size = len(centre)
    i, j = np.triu_indices(size)
    moments = {}
    for year, row in zip(years, sums):
        if row[0] > 0:
            squares = np.zeros((size, size))
            squares[i, j] = squares[j, i] = row[2 + size :]
            moments[year] = {"n": int(round(row[0])), "W": row[1], "s": row[2 : 2 + size], "m2": squares, "shift": centre}
    return solve_fit(centred_moments(moments), response, weight, covariates)
