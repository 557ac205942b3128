"""Median regression, bootstrap errors, the gravity model and estimates of one-sided flows, on numbers made up for these tests."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrortrade.operators import bootstrap, median_regression
from mirrortrade.operators.bootstrap import bootstrap_trimmed
from mirrortrade.operators.regression import COVARIATES
from mirrortrade.plans.estimates import estimate_errors, mirror_estimates
from mirrortrade.plans.gravity import TERMS, agreement_effect, trade_by_pair
from mirrortrade.plans.models import ModelSpec, fit_trimmed


def _line(spark, seed, n, weights=False):
    rng = np.random.default_rng(seed)
    x, w = rng.normal(size=n), rng.uniform(0.1, 1, n) if weights else np.ones(n)
    y = 1 + 2 * x + rng.standard_t(2, n)
    year = 2000 + np.arange(n) % 2
    rows = spark.createDataFrame([(int(a), float(b), 3.0, float(c), float(d)) for a, b, c, d in zip(year, x, y, w)], "year int, log_x double, log_same double, y double, w double")
    return rows, np.column_stack([np.ones(n), x, year == 2001]), y, w


def test_median_regression_against_all_interpolating_lines(spark):
    rows, x, y, w = _line(spark, 1, 14, weights=True)
    least = min(
        (w * np.abs(y - x @ np.linalg.solve(x[list(c)], y[list(c)]))).sum()
        for c in itertools.combinations(range(14), 3) if abs(np.linalg.det(x[list(c)])) > 1e-9
    )
    estimates, loss = median_regression.fit_median(rows, "y", "w", ["log_x", "log_same"])
    assert loss == pytest.approx(least, rel=1e-9) and estimates["log_same"] is None
    b = [estimates[t] for t in ("(Intercept)", "log_x", "year2001")]
    assert (w * np.abs(y - x @ b)).sum() == pytest.approx(loss, rel=1e-9)


def test_median_regression_when_most_rows_stay_with_spark(spark, monkeypatch):
    rows, x, y, w = _line(spark, 2, 3000)
    whole = median_regression.exact_median_fit(w, y, x, np.zeros(3), np.linalg.lstsq(x, y, rcond=None)[0])
    monkeypatch.setattr(median_regression, "NEAR_ROWS", 60)
    estimates, loss = median_regression.fit_median(rows, "y", None, ["log_x"])
    assert loss == pytest.approx(np.abs(y - x @ whole).sum(), rel=1e-9)
    assert median_regression.fit_median(rows.limit(0), "y", None, ["log_x"])[1] == 0


def test_resamples_equal_trimmed_fits_on_copied_rows(spark):
    rng = np.random.default_rng(3)
    rows = []
    for k in range(500):
        dist, uv = rng.normal(8, 1), rng.normal()
        y = 0.1 + 0.02 * dist + 0.05 * uv + rng.standard_t(3) * 0.1
        rows.append((1990 + k % 3, f"e{k % 5}", f"m{k % 7}", str(k), float(y), float(rng.uniform(0.2, 1)), float(dist), float(dist * dist), float(uv), int(k % 4 == 0), int(k % 5 == 0), 0))
    names = "year int, exporter_iso string, importer_iso string, commodity_code string, y double, w double"
    sample = spark.createDataFrame(rows, names + "".join(f", {c} {'double' if c.startswith('log') else 'int'}" for c in COVARIATES))
    own, fits = bootstrap_trimmed(sample, "y", "w", COVARIATES, ["exporter_iso", "importer_iso"], 3, resamples=2, seed=8)
    pairs = sorted({(r[1], r[2]) for r in rows})
    draws = np.random.default_rng(8)
    times = [np.ones(len(pairs), int)] + [draws.multinomial(len(pairs), np.full(len(pairs), 1 / len(pairs))) for _ in range(2)]
    for fit, drawn in zip([own, *fits], times):
        copies = F.create_map(*[F.lit(v) for (e, m), n in zip(pairs, drawn) for v in (e + m, int(n))])
        copied = sample.withColumn("_n", F.explode(F.sequence(F.lit(0), copies[F.concat("exporter_iso", "importer_iso")]))).where("_n > 0").drop("_n")
        want = fit_trimmed(copied, ModelSpec(0, "y", "w")).final
        assert fit.n == want.n and fit.terms == want.terms
        assert all(fit.estimate[t] == pytest.approx(want.estimate[t], rel=1e-7, abs=1e-9) if want.estimate[t] is not None else fit.estimate[t] is None for t in want.terms)


def test_most_rows_are_settled_for_all_resamples_at_once(spark):
    rng = np.random.default_rng(4)
    n = 6000
    x = np.column_stack([rng.normal(8, 1, n), rng.normal(3, 1, n), rng.normal(0, 1, n), *(rng.random((3, n)) < 0.3)]).astype(float)
    w, y = rng.uniform(0.2, 1, n), 0.1 + 0.02 * x[:, 0] + 0.05 * x[:, 2] + rng.standard_t(3, n) * 0.1
    rows = [(1990, f"e{k % 40}", f"m{k % 37}", float(y[k]), float(w[k]), *map(float, x[k])) for k in range(n)]
    sample = spark.createDataFrame(rows, "year int, exporter_iso string, importer_iso string, y double, w double" + "".join(f", {c} double" for c in COVARIATES))
    own, fits = bootstrap_trimmed(sample, "y", "w", COVARIATES, ["exporter_iso", "importer_iso"], 0, resamples=60)
    centre = x.mean(axis=0)
    done = bootstrap._round_of([own, *fits], [1990], COVARIATES, centre)
    terms = np.column_stack([np.ones(n), x - centre, bootstrap._products(x - centre)])
    each = bootstrap._kept(done, 0, w, y, terms)
    kept, removed = bootstrap._settled(done, 0, w, y, terms)
    assert each[kept].all() and not each[removed].any()
    assert (kept | removed).mean() > 0.75 and removed.any()


def _poisson(y, x):
    """Coefficients and fitted values by iterated least squares on all dummies."""
    b = np.zeros(x.shape[1])
    mu = y + y.mean()
    for _ in range(200):
        z = np.log(mu) + (y - mu) / mu
        b = np.linalg.lstsq(x * np.sqrt(mu)[:, None], z * np.sqrt(mu), rcond=1e-12)[0]
        mu = np.exp(x @ b)
    return b, mu


def test_gravity_model_matches_dummies(spark):
    rng = np.random.default_rng(5)
    codes, years = list("abcdefg"), [1990, 1991]
    pairs = [(o, d, float(rng.uniform(100, 9000)), int(rng.random() < 0.3), int(rng.random() < 0.3), 1) for o in codes for d in codes]
    agreements = [(1991, o, d, 1) for o in codes for d in codes if o < d and rng.random() < 0.5]
    flows = [(y, o, d, float(rng.lognormal(5)) * (rng.random() < 0.8)) for y in years for o, d, *_ in pairs if o != "g"] + [(1990, "a", "b", float("inf")), (1990, "a", "b", None)]
    rows = trade_by_pair(
        spark.createDataFrame(flows, "year int, exporter_iso string, importer_iso string, value_usd double"),
        spark.createDataFrame(pairs + [("a", "b", 1.0, 0, 0, 1), ("b", "c", *pairs[codes.index("b") * 7 + 2][2:4], None, 1)], "iso_o string, iso_d string, dist double, contig int, colony int, comlang_off int"),
        spark.createDataFrame(agreements, "year int, country1 string, country2 string, rta int"), years,
    )
    table = rows.toPandas()
    assert len(table) == 2 * (7 * 6 - 1) and not ((table.exporter_iso == "a") & (table.importer_iso == "b")).any()
    got = {r.term: (r.estimate, r.std_error) for r in agreement_effect(rows).collect()}
    used = table[table.exporter_iso != "g"]
    effects = [(used.year == y) & (used[side] == c) for y in years for side in ("exporter_iso", "importer_iso") for c in codes]
    dummies = np.column_stack([e.astype(float) for e in effects])
    kept = [t for t in TERMS if t != "comlang_off"]
    b, mu = _poisson(used.trade.to_numpy(), np.column_stack([used[kept].to_numpy(float), dummies]))
    root = np.sqrt(mu)[:, None]
    z = used[kept].to_numpy(float)
    u = z - dummies @ np.linalg.lstsq(dummies * root, z * root, rcond=None)[0]
    inverse = np.linalg.inv((u * mu[:, None]).T @ u)
    s = (u * (used.trade.to_numpy() - mu)[:, None])
    by_pair = np.array([s[rows].sum(axis=0) for rows in used.reset_index().groupby(["exporter_iso", "importer_iso"]).indices.values()])
    errors = np.sqrt(np.diag(inverse @ by_pair.T @ by_pair @ inverse))
    assert got["comlang_off"] == (None, None)
    assert np.allclose([got[t] for t in kept], np.column_stack([b[: len(kept)], errors]), rtol=1e-6)


SIDES = "year int, exporter_iso string, importer_iso string, commodity_code string, exporter_value_usd double, importer_value_usd double"


def test_estimates_never_use_the_figure_they_stand_for(spark):
    rng = np.random.default_rng(6)
    rows = []
    for k in range(800):
        own = float(rng.lognormal(9))
        rows.append((1990 + k % 2, f"e{k % 6}", f"m{k % 5}", f"p{k % 4}", own, own * float(np.exp(0.1 * (k % 4) + 0.05 * (k % 6) + rng.normal(0, 0.05)))))
    rows = [(y, e, m, f"{p}-{k}" if k < 3 else p, a, b) for k, (y, e, m, p, a, b) in enumerate(rows)]
    odd = [(1990, "e1", "m1", "one", 50.0, None), (1990, "e1", None, None, None, 50.0), (1990, "e1", "m1", "zero", 0.0, 70.0), (1990, "e1", "m1", "inf", float("inf"), -1.0)]
    found = {r.commodity_code: r for r in mirror_estimates(spark.createDataFrame(rows[:3] + rows[3:] + odd, SIDES)).where("commodity_code RLIKE '-|one|zero|inf'").collect()}
    changed = [(*rows[0][:4], rows[0][4] * 40, rows[0][5]), *rows[1:]]
    again = {r.commodity_code: r for r in mirror_estimates(spark.createDataFrame(changed + odd, SIDES)).where("commodity_code RLIKE '-'").collect()}
    assert again["p0-0"].exporter_estimate_usd == pytest.approx(found["p0-0"].exporter_estimate_usd, rel=1e-12)
    assert found["one"].exporter_estimate_usd is None and found["one"].importer_estimate_usd > 50
    assert found["zero"].exporter_estimate_usd > 0 and found["zero"].importer_estimate_usd is None
    assert found["inf"].exporter_estimate_usd is None and found["inf"].importer_estimate_usd is None
    errors = estimate_errors(mirror_estimates(spark.createDataFrame(rows, SIDES))).collect()
    assert {r.year for r in errors} == {1990, 1991} and all(r.exporter_error < 0.07 < r.mirror_gap for r in errors)
