"""Regression to the median: coefficients with the least sum of absolute residuals.

The sum has a kink at every row, so it is first smoothed: residuals below a
width count by their square.  Newton steps on the smooth sum need one pass over
the rows each, and the width shrinks until few rows lie near zero.  All others
then keep the sign of their residual, so they enter as one linear term, and the
few near ones are solved exactly.  A last pass makes sure that no sign changed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrortrade.operators.partial_sums import numbers, sum_arrays
from mirrortrade.operators.regression import INTERCEPT, fit_least_squares, year_term

#: Rows near zero that are solved together in the end.
NEAR_ROWS = 2000
#: Rows within this many widths of zero may still change their sign.
_BAND = 3


@dataclass(frozen=True)
class Design:
    """How a row's columns (weight, response, year, covariates) become terms: intercept, scaled covariates, year dummies."""

    terms: list[str]
    centre: np.ndarray
    scale: np.ndarray
    years: np.ndarray

    def split(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        dummies = rows[:, 2][:, None] == self.years
        return rows[:, 0], rows[:, 1], np.column_stack([np.ones(len(rows)), (rows[:, 3:] - self.centre) / self.scale, dummies])

    def plain(self, b: np.ndarray) -> dict[str, float]:
        """Coefficients of the unscaled terms."""
        k = len(self.centre)
        slopes = b[1 : k + 1] / self.scale
        return dict(zip(self.terms, [b[0] - slopes @ self.centre, *slopes, *b[k + 1 :]]))


def _smooth_sums(rows: np.ndarray, design: Design, candidates: np.ndarray, width: float) -> np.ndarray:
    """For each candidate: absolute and smoothed sum, rows near zero, slope and curvature."""
    w, y, x = design.split(rows)
    out = []
    for b in candidates:
        r = y - x @ b
        size = np.abs(r)
        near = size < width
        smooth = np.where(near, r * r / (2 * width), size - width / 2)
        inner = x[near] * np.sqrt(w[near] / width)[:, None]
        out += [w @ size, w @ smooth, (size < _BAND * width).sum(), *-(w * np.clip(r / width, -1, 1) @ x), *(inner.T @ inner).ravel()]
    return np.array(out, dtype=float)


def _linear_sums(rows: np.ndarray, design: Design, start: np.ndarray, b: np.ndarray, band: float) -> np.ndarray:
    """Absolute sum at ``b``, sum of signed terms outside the band around ``start``, and rows there whose sign ``b`` changes."""
    w, y, x = design.split(rows)
    before, after = y - x @ start, y - x @ b
    outside = np.abs(before) >= band
    return np.array([w @ np.abs(after), (outside & (before * after < 0)).sum(), *((w * np.sign(before) * outside) @ x)], dtype=float)


def exact_median_fit(w: np.ndarray, y: np.ndarray, x: np.ndarray, pull: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Minimise sum(w |y - x b|) - pull.b by a primal-dual interior-point method, from a point near the solution."""
    b, a, s = start.copy(), w.copy(), w.copy()  # a: signed weight of a row, moved to lie between 0 and 2 w
    r = y - x @ b
    margin = max(np.abs(r).mean(), 1e-12)
    v, z = np.maximum(r, 0) + margin, np.maximum(-r, 0) + margin
    goal = x.T @ w - pull
    for _ in range(200):
        gap = (a @ z + s @ v) / (2 * len(w))
        off = goal - x.T @ a
        if gap * len(w) <= 1e-13 * max(w @ np.abs(y - x @ b), 1e-300) and np.abs(off).max() <= 1e-9 * w.sum():
            break
        mu = 0.1 * gap
        t = mu / s - v - mu / a + z
        d = 1 / (v / s + z / a)
        rest = y - x @ b - v + z - t
        step = np.linalg.lstsq((x * d[:, None]).T @ x, x.T @ (d * rest) - off, rcond=1e-15)[0]
        da = d * (rest - x @ step)
        dz, dv = mu / a - z - z / a * da, mu / s - v + v / s * da
        room = lambda value, change: min(1.0, 0.995 / max(1e-300, (-change / value).max()))
        first, second = min(room(a, da), room(s, -da)), min(room(z, dz), room(v, dv))
        a, s = a + first * da, s - first * da
        b, z, v = b + second * step, z + second * dz, v + second * dv
    return b


def fit_median(sample: DataFrame, response: str, weight: str | None, covariates: list[str]) -> tuple[dict[str, float | None], float]:
    """Coefficients by term, None for aliased ones, and the sum of weighted absolute residuals they leave.

    ``sample`` is the sample of a least-squares fit (see :func:`model_sample`).
    """
    ols = fit_least_squares(sample, response, weight, covariates)
    estimates: dict[str, float | None] = dict.fromkeys(ols.terms)
    if not ols.n:
        return estimates, 0.0
    kept = ols.kept_covariates
    w = F.col(weight) if weight else F.lit(1.0)
    rows = sample.select(w.cast("double").alias("w"), F.col(response).cast("double").alias("y"), *[F.col(c).cast("double") for c in ("year", *kept)])
    spread = rows.select(*[F.stddev_pop(c).alias(c) for c in kept]).first() if kept else []
    years = [y for y in ols.years if year_term(y) in ols.kept_terms]
    design = Design([INTERCEPT, *kept, *map(year_term, years)], np.array([ols.cov_means[c] for c in kept]), np.array([s or 1.0 for s in spread]), np.array(years, float))

    slopes = [ols.estimate[c] for c in kept]
    b = np.array([ols.estimate[INTERCEPT] + np.dot(slopes, design.centre), *(slopes * design.scale), *[ols.estimate[year_term(y)] for y in years]], float)
    k = len(b)
    sums = lambda points, width: sum_arrays(rows, partial(_smooth_sums, design=design, candidates=np.array(points), width=width), len(points) * (3 + k + k * k)).reshape(len(points), -1)
    width = max(np.sqrt(max(ols.residual_squares, 0) / ols.total_weight), 1e-12)
    least = 1e-9 * width
    now = sums([b], width)[0]
    while True:
        slope, curvature = now[3 : 3 + k], now[3 + k :].reshape(k, k)
        ridge = 1e-12 * np.trace(curvature) * np.eye(k)
        step = np.linalg.lstsq(curvature + ridge, slope, rcond=None)[0]
        tried = [b - share * step for share in (1.0, 0.4, 0.1)]
        found = sums(tried, width)
        best = int(np.argmin(found[:, 1]))
        gain = now[1] - found[best, 1]
        if gain > 0:
            b, now = tried[best], found[best]
        if gain <= 1e-12 * now[0]:  # the smooth sum is at its least
            if now[2] <= NEAR_ROWS or width <= least:
                break
            width /= 4
            now = sums([b], width)[0]

    band, answer, loss = _BAND * width, b, now[0]
    linear = lambda point, band: sum_arrays(rows, partial(_linear_sums, design=design, start=b, b=point, band=band), 2 + k)
    while width > least:
        near = _near_rows(rows, design, b, band)
        exact = exact_median_fit(*design.split(near), linear(b, band)[2:], b)
        after = linear(exact, band)
        if after[0] < loss:
            answer, loss = exact, after[0]
        if not after[1]:
            break
        band *= 2  # a row outside changed its sign: let more of them do so
    estimates.update({t: float(v) for t, v in design.plain(answer).items()})
    return estimates, float(loss)


def _near_rows(rows: DataFrame, design: Design, b: np.ndarray, band: float) -> np.ndarray:
    """Rows whose residual lies within the band; equal ones as one row with their total weight."""

    def pick(batches):
        for batch in batches:
            _, y, x = design.split(numbers(batch))
            yield batch.filter(np.abs(y - x @ b) < band)

    names = [f"c{i}" for i in range(len(rows.columns))]
    found = rows.toDF(*names).mapInArrow(pick, ", ".join(f"{n} double" for n in names))
    found = found.groupBy(*names[1:]).agg(F.sum("c0").alias("c0")).select(*names).collect()  # bounded by the width
    return np.array([tuple(r) for r in found], float).reshape(-1, len(names))
