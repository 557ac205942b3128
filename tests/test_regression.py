import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrortrade.operators.regression import COVARIATES, diagnostics, fit_least_squares, model_sample, not_influential
from mirrortrade.plans.models import MODELS, fit_trimmed, trimming_reasons


def _data(rng, n=400, years=(1990, 1991, 1992, 1993), contig_zero=False):
    year = rng.choice(years, size=n)
    log_dist = rng.uniform(5, 10, n)
    uv = rng.normal(1.5, 0.6, n)
    contig = np.zeros(n, int) if contig_zero else (rng.random(n) < 0.2).astype(int)
    ll_r = (rng.random(n) < 0.3).astype(int)
    ll_p = (rng.random(n) < 0.3).astype(int)
    y = 0.5 - 0.2 * log_dist + 0.012 * log_dist ** 2 + 0.05 * uv - 0.1 * contig + 0.05 * ll_r + (year - 1990) * 0.01
    y = y + rng.normal(0, 0.3, n)
    w = rng.uniform(0.05, 1.0, n)
    return [
        (int(year[i]), f"e{i}", f"i{i}", "010110", float(y[i]), float(log_dist[i]), float(log_dist[i] ** 2),
         float(uv[i]), int(contig[i]), int(ll_r[i]), int(ll_p[i]), float(w[i]))
        for i in range(n)
    ]


SCHEMA = ("year int, exporter_iso string, importer_iso string, commodity_code string, y double, log_dist double, "
          "log_dist_sq double, log_uv_exp double, contig int, landlocked_reporter int, landlocked_partner int, "
          "w double")


def _numpy_fit(rows, weighted):
    years = sorted({r[0] for r in rows})
    covs = [c for c in range(6) if len({r[5 + c] for r in rows}) > 1]
    X = np.array([[1.0] + [r[5 + c] for c in covs] + [float(r[0] == y) for y in years[1:]] for r in rows])
    y = np.array([r[4] for r in rows])
    w = np.array([r[11] for r in rows]) if weighted else np.ones(len(rows))
    sw = np.sqrt(w)
    q, rr = np.linalg.qr(X * sw[:, None])
    b = np.linalg.solve(rr, q.T @ (y * sw))
    e = y - X @ b
    n, k = X.shape
    s2 = (w * e * e).sum() / (n - k)
    a = np.linalg.inv(rr.T @ rr)
    h = (q * q).sum(1)
    return b, np.sqrt(s2 * np.diag(a)), h, covs


@pytest.mark.parametrize("weighted", [False, True])
def test_fit_matches_qr(spark, weighted):
    rows = _data(np.random.default_rng(1))
    df = spark.createDataFrame(rows, SCHEMA)
    fit = fit_least_squares(df, "y", "w" if weighted else None)
    b, se, h, _ = _numpy_fit(rows, weighted)
    est = np.array([fit.estimate[t] for t in fit.terms])
    ses = np.array([fit.std_error[t] for t in fit.terms])
    assert np.allclose(est, b, rtol=1e-9, atol=1e-10)
    assert np.allclose(ses, se, rtol=1e-8)
    diag = diagnostics(df, fit).orderBy("exporter_iso").toPandas()
    order = np.argsort([f"e{i}" for i in range(len(rows))])
    assert np.allclose(diag["leverage"].values, h[order], atol=1e-10)
    assert diag["leverage"].sum() == pytest.approx(fit.rank)
    # Residuals are orthogonal to the design: they sum to zero within each year.
    resid = diag.assign(we=diag["resid"] * (np.array([r[11] for r in rows])[order] if weighted else 1.0))
    assert np.allclose(resid.groupby("year")["we"].sum().values, 0, atol=1e-8)


def test_studentized_residual_equals_leave_one_out(spark):
    rows = _data(np.random.default_rng(2), n=120)
    df = spark.createDataFrame(rows, SCHEMA)
    fit = fit_least_squares(df, "y")
    diag = {r["exporter_iso"]: r for r in diagnostics(df, fit).collect()}
    for i in (0, 7, 33):
        rest = rows[:i] + rows[i + 1:]
        b, _, _, _ = _numpy_fit(rest, False)
        years = sorted({r[0] for r in rest})
        x = np.array([1.0] + [rows[i][5 + c] for c in range(6)] + [float(rows[i][0] == y) for y in years[1:]])
        X = np.array([[1.0] + [r[5 + c] for c in range(6)] + [float(r[0] == y) for y in years[1:]] for r in rest])
        e = np.array([r[4] for r in rest]) - X @ b
        s2 = (e @ e) / (len(rest) - X.shape[1])
        pred_var = s2 * (1 + x @ np.linalg.inv(X.T @ X) @ x)
        t = (rows[i][4] - x @ b) / np.sqrt(pred_var)
        assert diag[f"e{i}"]["student_resid"] == pytest.approx(t, rel=1e-8)


def test_constant_covariate_is_aliased(spark):
    rows = _data(np.random.default_rng(3), contig_zero=True)
    fit = fit_least_squares(spark.createDataFrame(rows, SCHEMA), "y")
    assert fit.estimate["contig"] is None and fit.std_error["contig"] is None
    assert fit.rank == fit.p - 1
    b, _, _, covs = _numpy_fit(rows, False)
    kept = [t for t in fit.terms if fit.estimate[t] is not None]
    assert np.allclose([fit.estimate[t] for t in kept], b, rtol=1e-9, atol=1e-10)
    assert len(covs) == 5


def test_single_row_year_has_unit_leverage_and_is_trimmed(spark):
    rows = _data(np.random.default_rng(4), n=200, years=(1990, 1991))
    rows.append((1995, "solo", "solo", "010110", 0.3, 7.0, 49.0, 1.0, 0, 0, 0, 1.0))
    df = spark.createDataFrame(rows, SCHEMA)
    fit = fit_least_squares(df, "y")
    solo = diagnostics(df, fit).where("exporter_iso = 'solo'").first()
    assert solo["leverage"] == 1.0
    assert solo["student_resid"] is None and solo["cooks_d"] is None and solo["std_resid"] is None


def test_unit_weights_reproduce_ols(spark):
    rows = [r[:11] + (1.0,) for r in _data(np.random.default_rng(5))]
    df = spark.createDataFrame(rows, SCHEMA)
    a, b = fit_least_squares(df, "y"), fit_least_squares(df, "y", "w")
    for t in a.terms:
        assert a.estimate[t] == pytest.approx(b.estimate[t], rel=1e-10)


def test_sample_excludes_non_finite_and_non_positive_weight(spark):
    rows = _data(np.random.default_rng(6), n=50)
    rows.append((1990, "bad", "x", "010110", float("inf"), 7.0, 49.0, 1.0, 0, 0, 0, 1.0))
    rows.append((1990, "zero", "x", "010110", 0.1, 7.0, 49.0, 1.0, 0, 0, 0, 0.0))
    rows.append((1990, "flag", "x", "010110", 0.1, 7.0, 49.0, 1.0, 2, 0, 0, 1.0))
    df = spark.createDataFrame(rows, SCHEMA)
    assert model_sample(df, "y").count() == 51
    assert model_sample(df, "y", "w").count() == 50


def test_trimming_rounds_match_numpy(spark):
    rows = _data(np.random.default_rng(8), n=600)
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("y", "log_unit_ratio")
    model = fit_trimmed(df, MODELS[1])
    kept = rows
    counts = []
    reasons = []
    for rnd in range(4):
        counts.append(len(kept))
        b, _, h, covs = _numpy_fit(kept, False)
        years = sorted({r[0] for r in kept})
        X = np.array([[1.0] + [r[5 + c] for c in covs] + [float(r[0] == y) for y in years[1:]] for r in kept])
        e = np.array([r[4] for r in kept]) - X @ b
        n, k = X.shape
        p = 7 + len(years) - 1
        s2 = e @ e / (n - k)
        r = e / np.sqrt(s2 * (1 - h))
        t = r * np.sqrt((n - k - 1) / (n - k - r * r))
        d = r * r * h / (k * (1 - h))
        tests = np.array([t < 2, d < 4 / (n - p - 1), h < 2 * p / n])
        keep = tests.all(axis=0)
        if rnd < 3:
            fails = (~tests).sum(axis=0)
            reasons.append((1, rnd + 1, n, int((fails > 0).sum()), *[int(v) for v in (~tests).sum(axis=1)],
                            int((fails > 1).sum())))
        kept = [row for row, ok in zip(kept, keep) if ok]
    assert [f.n for f in model.fits] == counts
    got = [tuple(r) for r in trimming_reasons(spark, model).orderBy("round").collect()]
    assert got == reasons
    assert all(r[3] > 0 for r in reasons)
    assert COVARIATES[0] == "log_dist"


def test_outlier_count_uses_the_internally_studentized_residual(spark):
    from mirrortrade.plans.models import count_outliers

    rows = _data(np.random.default_rng(9), n=500)
    # Made-up gross errors so that the residual test has rows to catch.
    rows = [r[:4] + (r[4] + (3.0 if i % 37 == 0 else 0.0),) + r[5:] for i, r in enumerate(rows)]
    df = spark.createDataFrame(rows, SCHEMA)
    fit = fit_least_squares(df, "y")
    b, _, h, covs = _numpy_fit(rows, False)
    years = sorted({r[0] for r in rows})
    X = np.array([[1.0] + [r[5 + c] for c in covs] + [float(r[0] == y) for y in years[1:]] for r in rows])
    e = np.array([r[4] for r in rows]) - X @ b
    n, k = X.shape
    p = 7 + len(years) - 1
    r = e / np.sqrt(e @ e / (n - k) * (1 - h))
    d = r * r * h / (k * (1 - h))
    want = int((~((r < 2) & (d < 4 / (n - p - 1)) & (h < 2 * p / n))).sum())
    assert count_outliers(df, fit) == want
    assert want > 0


def test_model_store_reads_back_what_was_fitted(spark, scratch):
    from mirrortrade.plans import models as md
    from mirrortrade.plans import stored as st

    rows = _data(np.random.default_rng(10), n=400)
    features = (
        spark.createDataFrame(rows, SCHEMA)
        .withColumnRenamed("y", "log_unit_ratio")
        .withColumnRenamed("w", "cif_fob_weights")
        .withColumn("log_value_ratio", F.col("log_unit_ratio") * 2)
    )
    spec = MODELS[2]
    folder = st.store_model(spark, scratch, features, spec)
    assert st.store_model(spark, scratch, features, spec) == folder
    model = fit_trimmed(features, spec)
    coef = {r["term"]: r for r in st.stored_coefficients(spark, folder).collect()}
    assert set(coef) == set(model.final.terms)
    for term in model.final.terms:
        assert coef[term]["model"] == 2
        assert coef[term]["estimate"] == pytest.approx(model.final.estimate[term], rel=1e-9)
    stats = sorted(tuple(r) for r in st.stored_statistics(spark, folder).collect())
    assert [s[2] for s in stats] == [f.n for f in model.fits]
    reasons = sorted(tuple(r) for r in st.stored_reasons(spark, folder).collect())
    assert [r[2] - r[3] for r in reasons] == [f.n for f in model.fits[1:]]
    sample = st.stored_sample(spark, folder)
    want = md.diagnostics(model.samples[-1], model.final).select(
        F.lit(2).alias("model"), "year", "exporter_iso", "importer_iso", "commodity_code", *md.DIAGNOSTIC_COLUMNS
    )
    assert sample.count() == model.final.n
    got = {r["exporter_iso"]: r for r in sample.collect()}
    for r in want.collect():
        assert got[r["exporter_iso"]]["cooks_d"] == pytest.approx(r["cooks_d"], rel=1e-9)


def test_fit_summary_matches_numpy(spark):
    import numpy as np
    from pyspark.sql import functions as F

    from mirrortrade.operators.regression import fit_least_squares, model_sample
    from mirrortrade.plans.models import fit_summary

    rng = np.random.default_rng(4)
    x, w = rng.normal(size=60), rng.uniform(0.2, 1, 60)
    y = 1 + 2 * x + rng.normal(size=60)
    rows = spark.createDataFrame([(2000, float(a), float(b), float(c)) for a, b, c in zip(x, y, w)], "year int, log_x double, y0 double, w0 double")
    sample = model_sample(rows, "y0", "w0", ["log_x"])
    got = fit_summary(spark, fit_least_squares(sample, "y0", "w0", ["log_x"])).first()
    design = np.column_stack([np.ones(60), x]) * np.sqrt(w)[:, None]
    beta = np.linalg.lstsq(design, y * np.sqrt(w), rcond=None)[0]
    residual = y - beta[0] - beta[1] * x
    want = 1 - (w * residual**2).sum() / (w * (y - np.average(y, weights=w)) ** 2).sum()
    assert got.df_residual == 58 and abs(got.r_squared - want) < 1e-9
    assert abs(got.adj_r_squared - (1 - (1 - want) * 59 / 58)) < 1e-9


def test_samples_too_small_for_the_tests_give_null(spark):
    from mirrortrade.operators.regression import diagnostics, fit_least_squares, not_influential

    for n in (0, 1, 2, 3):
        rows = spark.createDataFrame([(2000, float(i), float(i * i)) for i in range(n)], "year int, log_x double, y0 double")
        fit = fit_least_squares(rows, "y0", None, ["log_x"])
        table = diagnostics(rows, fit)
        assert table.count() == n and len(table.where(not_influential(fit)).collect()) == 0


@pytest.mark.parametrize("weighted", [False, True])
def test_covariance_and_clustered_errors_match_numpy(spark, weighted):
    from mirrortrade.operators.regression import clustered_errors

    rows = [(*r[:1], f"e{i % 9}", f"i{i % 4}", *r[3:]) for i, r in enumerate(_data(np.random.default_rng(11), contig_zero=True))]
    df = spark.createDataFrame(rows, SCHEMA)
    fit = fit_least_squares(df, "y", "w" if weighted else None)
    b, _, _, covs = _numpy_fit(rows, weighted)
    years = sorted({r[0] for r in rows})
    X = np.array([[1.0] + [r[5 + c] for c in covs] + [float(r[0] == y) for y in years[1:]] for r in rows])
    w = np.array([r[11] for r in rows]) if weighted else np.ones(len(rows))
    e = np.array([r[4] for r in rows]) - X @ b
    A = np.linalg.inv(X.T @ (X * w[:, None]))
    n, k = X.shape
    kept = [t for t in fit.terms if fit.estimate[t] is not None]
    got = {(a, b): v for a, b, v in fit.covariance_rows()}
    want = (w * e * e).sum() / (n - k) * A
    assert np.allclose([[got[a, b] for b in kept] for a in kept], want, rtol=1e-6, atol=1e-12)
    assert len(got) == len(fit.terms) ** 2 and got["contig", "log_dist"] is None is got["contig", "contig"]

    names = [r[1:3] for r in rows]
    M = sum(np.outer(s, s) for c in set(names) for s in [(X * (w * e)[:, None])[[x == c for x in names]].sum(axis=0)])
    groups = len(set(names))
    errors, found = clustered_errors(df, fit, ["exporter_iso", "importer_iso"])
    want = np.sqrt(np.diag(A @ M @ A) * groups / (groups - 1) * (n - 1) / (n - k))
    assert found == groups == 36 and set(errors) == set(kept)
    assert np.allclose([errors[t] for t in kept], want, rtol=1e-6)
    assert clustered_errors(df, fit, ["commodity_code"]) == ({}, 1)


def test_outliers_are_counted_without_copies_of_the_diagnostics(spark):
    from mirrortrade.plans.models import outlier_count

    df = spark.createDataFrame(_data(np.random.default_rng(3)), SCHEMA)
    fit = fit_least_squares(df, "y", "w")
    counted = outlier_count(df, fit)
    filtered = diagnostics(df, fit).where(~not_influential(fit, "std_resid"))
    roots = lambda rows: rows._jdf.queryExecution().optimizedPlan().toString().count("SQRT(")
    assert 0 < roots(counted) < roots(filtered)
    assert counted.first()["outliers"] == filtered.count()


def test_trimming_keeps_no_copy_of_the_rows(spark):
    df = spark.createDataFrame(_data(np.random.default_rng(11), n=300), SCHEMA).withColumnRenamed("y", "log_unit_ratio")
    cached = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before = cached()
    model = fit_trimmed(df, MODELS[1])
    assert cached() == before
    assert [rows.count() for rows in model.samples] == [fit.n for fit in model.fits]


def test_kept_rows_are_those_of_the_diagnostics(spark):
    from mirrortrade.operators.trimming import TRIM_DIAGNOSTICS, kept_rows

    df = spark.createDataFrame(_data(np.random.default_rng(12), n=300), SCHEMA)
    fit = fit_least_squares(df, "y", "w")
    want = diagnostics(df, fit).where(not_influential(fit)).select("exporter_iso", "leverage", "student_resid", "cooks_d")
    got = kept_rows(df, [fit]).select("exporter_iso", *TRIM_DIAGNOSTICS)
    want, got = (sorted(tuple(r) for r in rows.collect()) for rows in (want, got))
    assert 0 < len(want) < 300 and [r[0] for r in got] == [r[0] for r in want]
    assert np.allclose([r[1:] for r in got], [r[1:] for r in want], rtol=1e-8)
