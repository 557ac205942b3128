"""What a trade agreement changes: a gravity model of trade between countries.

Trade of a pair in a year is expected to be exp(exporter effect + importer effect
+ terms of the pair), with effects for every country and year, and is fitted by
Poisson likelihood, so pairs without trade count too.  The effects of one year
touch no other, so each Newton step solves every year in a task of its own and
only sums over the few terms reach the driver.  A year has as many rows as there
are pairs of countries, whatever the number of reports.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrortrade.functions.arith import is_finite
from mirrortrade.functions.codes import unordered_pair
from mirrortrade.operators.regression import kept_in_order
from mirrortrade.schemas import PANEL_YEARS
from mirrortrade.sources.store import stored

TERMS = ["log_dist", "contig", "colony", "comlang_off", "rta"]
EFFECT_SCHEMA = "term string, estimate double, std_error double"


def trade_by_pair(reconciled: DataFrame, pairs_clean: DataFrame, agreements: DataFrame, years: Iterable[int] = PANEL_YEARS) -> DataFrame:
    """Every ordered pair of different countries and year, with its trade (0 if none) and terms.

    Pairs whose rows contradict each other, lack the colonial link or have no
    distance above 0 are left out.
    """
    attributes = ["dist", "contig", "colony", "comlang_off"]
    pairs = pairs_clean.where("iso_o <> iso_d").groupBy("iso_o", "iso_d").agg(
        *[F.max(c).alias(c) for c in attributes], F.greatest(*[F.countDistinct(c) for c in attributes]).alias("values")
    ).where("values = 1 AND colony IS NOT NULL AND dist > 0")
    trade = reconciled.where(is_finite("value_usd")).groupBy("year", "exporter_iso", "importer_iso").agg(F.sum("value_usd").alias("trade"))
    rows = pairs.select(F.explode(F.array(*[F.lit(y) for y in years])).alias("year"), F.col("iso_o").alias("exporter_iso"), F.col("iso_d").alias("importer_iso"), *attributes)
    low, high = unordered_pair("exporter_iso", "importer_iso")
    rows = rows.join(trade, ["year", "exporter_iso", "importer_iso"], "left").withColumns({"country1": low, "country2": high})
    rows = rows.join(agreements.select("year", "country1", "country2", "rta"), ["year", "country1", "country2"], "left")
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return rows.select(
        "year", "exporter_iso", "importer_iso", F.greatest(number("trade"), F.lit(0.0)).alias("trade"),
        F.log("dist").alias("log_dist"), *[number(c).alias(c) for c in TERMS[1:]],
    )


class _Year:
    """One year's trade as a matrix of exporters and importers, without countries that have none."""

    def __init__(self, rows: pd.DataFrame, terms: list[str]):
        for side in ("exporter_iso", "importer_iso"):
            rows = rows[rows.groupby(side)["trade"].transform("sum") > 0]
        self.rows = rows
        i, self.exporters = pd.factorize(rows["exporter_iso"])
        j, self.importers = pd.factorize(rows["importer_iso"])
        self.at = i, j
        shape = len(self.exporters), len(self.importers)
        self.trade, self.there, self.z = np.zeros(shape), np.zeros(shape), np.zeros((*shape, len(terms)))
        self.trade[i, j], self.there[i, j], self.z[i, j] = rows["trade"], 1, rows[terms].to_numpy(float)

    def expected(self, c: np.ndarray) -> np.ndarray:
        """Expected trade under the best effects for these coefficients: both totals of every country are met."""
        base = np.exp(self.z @ c - (self.z @ c).max(initial=0)) * self.there
        out, into = self.trade.sum(axis=1), self.trade.sum(axis=0)
        b = np.ones(len(into))
        for _ in range(20_000):
            a = out / (base @ b)
            after = into / (a @ base)
            moved = np.abs(after / b - 1).max(initial=0)
            b = after
            if moved < 1e-13:
                break
        return a[:, None] * base * b if len(out) else base

    def apart(self, f: np.ndarray) -> np.ndarray:
        """The terms minus their fit on the country effects, weighted by ``f``."""
        n, size = len(f), sum(f.shape)
        normal = np.zeros((size, size))
        normal[:n, n:], normal[n:, :n] = f, f.T
        normal[np.diag_indices(size)] = scale = np.concatenate([f.sum(axis=1), f.sum(axis=0)])
        totals = np.concatenate([np.einsum("ij,ijk->ik", f, self.z), np.einsum("ij,ijk->jk", f, self.z)])
        root = np.sqrt(scale)
        effects = np.linalg.lstsq(normal / np.outer(root, root), totals / root[:, None], rcond=1e-13)[0] / root[:, None]
        return self.z - effects[:n, None] - effects[None, n:]


def _step_sums(rows: pd.DataFrame, terms: list[str], c: np.ndarray) -> list[float]:
    """Log likelihood, its slope and curvature, and the terms' weighted squares, of one year."""
    year = _Year(rows, terms)
    if not len(year.rows):
        return [0.0] * (1 + 2 * len(terms) + len(terms) ** 2)
    f = year.expected(c)
    u = year.apart(f)
    seen = year.there > 0
    likelihood = (year.trade[seen] * np.log(f[seen]) - f[seen]).sum()
    slope = np.einsum("ij,ijk->k", year.trade - f, year.z)
    return [likelihood, *slope, *np.einsum("ij,ijk,ijl->kl", f, u, u).ravel(), *np.einsum("ij,ijk->k", f, year.z**2)]


def _by_year(rows: DataFrame, terms: list[str], c: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    solve = lambda group: pd.DataFrame({"sums": [_step_sums(group, terms, c)]})
    total = np.sum([r.sums for r in rows.groupBy("year").applyInPandas(solve, "sums array<double>").collect()], axis=0)
    k = len(terms)
    return total[0], total[1 : 1 + k], total[1 + k : 1 + k + k * k].reshape(k, k), total[-k:]


def agreement_effect(rows: DataFrame, terms: list[str] = TERMS) -> DataFrame:
    """Coefficient of every term and its standard error, which allows for errors of a pair that last over the years.

    Terms that country effects and earlier terms determine are NULL.
    """
    spark, rows = rows.sparkSession, stored(rows, "pair-trade")
    found: dict[str, tuple[float | None, float | None]] = dict.fromkeys(terms, (None, None))
    if rows.where("trade > 0").isEmpty():
        return spark.createDataFrame([(t, *found[t]) for t in terms], EFFECT_SCHEMA)
    _, _, curvature, squares = _by_year(rows, terms, np.zeros(len(terms)))
    terms_kept = [terms[i] for i in kept_in_order(curvature, 1e-10 * squares)]
    c = np.zeros(len(terms_kept))
    now = _by_year(rows, terms_kept, c)
    for _ in range(60):
        step, share = np.linalg.solve(now[2], now[1]), 1.0
        after = _by_year(rows, terms_kept, c + step)
        while after[0] < now[0] - 1e-12 * abs(now[0]) and share > 1e-4:
            share /= 4
            after = _by_year(rows, terms_kept, c + share * step)
        c, now = c + share * step, after
        if np.abs(share * step).max() < 1e-10:
            break

    def scores(group: pd.DataFrame) -> pd.DataFrame:
        year = _Year(group, terms_kept)
        out = year.rows[["exporter_iso", "importer_iso"]].reset_index(drop=True)
        if len(out):
            f = year.expected(c)
            out["s"] = list(((year.trade - f)[:, :, None] * year.apart(f))[year.at])
        return out.reindex(columns=["exporter_iso", "importer_iso", "s"])

    k = len(terms_kept)
    by_pair = rows.groupBy("year").applyInPandas(scores, "exporter_iso string, importer_iso string, s array<double>").groupBy("exporter_iso", "importer_iso")
    sums = by_pair.agg(*[F.sum(F.col("s")[i]).alias(f"s{i}") for i in range(k)])
    products = sums.agg(*[F.sum(F.col(f"s{i}") * F.col(f"s{j}")) for i in range(k) for j in range(k)]).first()
    inverse = np.linalg.inv(now[2])
    errors = np.sqrt(np.diag(inverse @ np.array(products, float).reshape(k, k) @ inverse))
    found.update({t: (float(b), float(e)) for t, b, e in zip(terms_kept, c, errors)})
    return spark.createDataFrame([(t, *found[t]) for t in terms], EFFECT_SCHEMA)
