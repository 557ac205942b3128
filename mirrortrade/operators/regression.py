"""Distributed least squares with year effects and influence diagnostics.

The model is ``y ~ 1 + covariates + year`` with one dummy per year present in
the sample but the earliest, optionally with row weights ``w``.  Only sums
travel to the driver:

1. one ``groupBy("year")`` aggregation per fit computes, for each year, the
   row count, the total weight and the weighted moments of the covariates and
   the response around a shift (the previous fit's year means, or the exact
   year means from a first pass).  That is a few dozen numbers per year, so
   the driver's share is independent of the number of rows;
2. the driver assembles the cross-product matrix with the intercept projected
   out.  Every entry is built from centred moments, which keeps the near
   collinearity of log distance and its square harmless.  Terms are checked
   for aliasing in formula order, as R's pivoting QR does, and the kept block
   is solved by Cholesky;
3. leverage, fitted values, residuals, studentized residuals and Cook's
   distance are plain column expressions over per-year constants, evaluated
   on the executors inside whole-stage code generation.

Definitions (``k`` the rank, ``p`` the number of terms including aliased ones)::

    A = (X'WX)^-1       b = A X'Wy       e = y - x'b
    s2 = sum(w e^2) / (n - k)            h = w x'Ax
    r = sqrt(w) e / sqrt(s2 (1 - h))     t = r sqrt((n-k-1) / (n-k-r^2))
    D = r^2 h / (k (1 - h))              sigma_loo = sqrt(s2 (n-k-r^2) / (n-k-1))

A row whose leverage is 1 (within rounding) has NULL r, t, D and sigma_loo.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrortrade.functions.arith import is_finite

COVARIATES = ["log_dist", "log_dist_sq", "log_uv_exp", "contig", "landlocked_reporter", "landlocked_partner"]
INTERCEPT = "(Intercept)"

# A term is aliased when the squared norm of what is left of it after
# projecting out the earlier terms falls below this share of its own centred
# squared norm (a relative residual norm of 1e-5).  Real covariates sit many
# orders of magnitude above it; exact collinearity sits at rounding level.
ALIAS_TOLERANCE = 1e-10
# A covariate whose centred sum of squares is below this share of the sum of
# squares of its raw values is constant up to rounding.
CONSTANT_TOLERANCE = 1e-9
# Leverages within this distance of 1 are exactly 1 up to rounding.
UNIT_LEVERAGE_TOLERANCE = 1e-9


def year_term(year: int) -> str:
    return f"year{year}"


@dataclass
class Fit:
    """A fitted model: coefficients, statistics and the constants of its diagnostics."""

    response: str
    weight: str | None
    covariates: list[str]
    years: list[int]
    terms: list[str]
    estimate: dict[str, float | None]
    std_error: dict[str, float | None]
    n: int
    p: int
    rank: int
    s2: float
    total_weight: float
    # Weighted sums of squares: left over by the fit, and around the mean response.
    residual_squares: float = float("nan")
    total_squares: float = float("nan")
    # (X'WX)^-1 over the terms that are not aliased.
    kept_terms: list[str] = field(default_factory=list)
    inverse: np.ndarray | None = None
    # Diagnostics constants.
    kept_covariates: list[str] = field(default_factory=list)
    cov_means: dict[str, float] = field(default_factory=dict)
    a_xx: np.ndarray | None = None
    year_linear: dict[int, list[float]] = field(default_factory=dict)
    year_constant: dict[int, float] = field(default_factory=dict)
    year_effect: dict[int, float] = field(default_factory=dict)
    year_means: dict[int, list[float]] = field(default_factory=dict)
    means: list[float] = field(default_factory=list)

    @property
    def sigma(self) -> float | None:
        """Residual standard error; None where the fit has no residual degrees of freedom."""
        return float(np.sqrt(self.s2)) if self.s2 >= 0 else None

    def coefficient_rows(self) -> list[tuple[str, float | None, float | None]]:
        def plain(v):
            return None if v is None else float(v)

        return [(t, plain(self.estimate[t]), plain(self.std_error[t])) for t in self.terms]

    def covariance_rows(self) -> list[tuple[str, str, float | None]]:
        """Covariance of every ordered pair of coefficients; NULL with an aliased term or without residual freedom."""
        at = {t: i for i, t in enumerate(self.kept_terms)} if self.n > self.rank else {}
        return [
            (a, b, float(self.s2 * self.inverse[at[a], at[b]]) if a in at and b in at else None)
            for a in self.terms for b in self.terms
        ]


def model_sample(panel_features: DataFrame, response: str, weight: str | None = None,
                 covariates: list[str] = COVARIATES) -> DataFrame:
    """Rows a fit can use: finite response and covariates, 0/1 flags, positive weight."""
    cond = is_finite(response)
    for c in covariates:
        if c.startswith("log_"):
            cond = cond & is_finite(c)
        else:
            cond = cond & F.col(c).isin(0, 1)
    if weight is not None:
        cond = cond & is_finite(weight) & (F.col(weight) > 0)
    return panel_features.where(F.coalesce(cond, F.lit(False)))


def _weight(weight: str | None) -> Column:
    return F.col(weight).cast("double") if weight else F.lit(1.0)


def _by_year(values: dict[int, float], default: float | None = None) -> Column:
    """A per-year constant as a CASE expression (years are few; no join needed)."""
    expr = None
    for y, v in values.items():
        lit = F.lit(float(v))
        expr = F.when(F.col("year") == y, lit) if expr is None else expr.when(F.col("year") == y, lit)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def _moments(sample: DataFrame, y: str, w: str | None, xs: list[str],
             shift: list[float] | None) -> dict[int, dict]:
    """Per-year count, weight and moments of [xs..., y] around a constant shift.

    The shift (one constant per column, ideally near the column's mean) keeps
    the sums of squares free of cancellation; it is a literal, so the
    aggregate stays a short stretch of generated code.
    """
    cols = xs + [y]
    q = len(cols)
    base = np.zeros(q) if shift is None else np.asarray(shift, dtype=float)
    centred_rows = sample.select(
        "year",
        _weight(w).alias("_w"),
        *[(F.col(c).cast("double") - F.lit(float(base[i]))).alias(f"_u{i}") for i, c in enumerate(cols)],
    )
    wt = F.col("_w")
    u = [F.col(f"_u{i}") for i in range(q)]
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(wt).alias("W")]
    for i in range(q):
        aggs.append(F.sum(wt * u[i]).alias(f"s{i}"))
    for i in range(q):
        wu = wt * u[i]
        for j in range(i, q):
            aggs.append(F.sum(wu * u[j]).alias(f"q{i}_{j}"))
    out = {}
    for row in _collect_wide_aggregate(centred_rows.groupBy("year").agg(*aggs)):
        d = row.asDict()
        s = np.array([d[f"s{i}"] for i in range(q)], dtype=float)
        m2 = np.zeros((q, q))
        for i in range(q):
            for j in range(i, q):
                m2[i, j] = m2[j, i] = d[f"q{i}_{j}"]
        out[int(d["year"])] = {"n": int(d["n"]), "W": float(d["W"]), "s": s, "m2": m2, "shift": base}
    return out


def column_means(sample: DataFrame, cols: list[str], w: str | None = None) -> list[float]:
    """Weighted means of columns over the whole sample (one small aggregation)."""
    wt = _weight(w)
    row = sample.agg(F.sum(wt).alias("W"), *[F.sum(wt * F.col(c)).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    if not row["W"]:
        return [0.0] * len(cols)
    return [float(row[f"m{i}"]) / float(row["W"]) for i in range(len(cols))]


# Spark's two-level fast hash map generates code per aggregate buffer; with
# three dozen sums that code passes the JVM's 64 KB method limit and the stage
# falls back to interpreted execution after a slow failed compile.  The plain
# hash map compiles and is as fast for a handful of year keys.
_FAST_HASH_MAP = "spark.sql.codegen.aggregate.map.twolevel.enabled"


def _collect_wide_aggregate(agg: DataFrame) -> list:
    conf = agg.sparkSession.conf
    before = conf.get(_FAST_HASH_MAP, None)
    conf.set(_FAST_HASH_MAP, "false")
    try:
        return agg.collect()
    finally:
        if before is None:
            conf.unset(_FAST_HASH_MAP)
        else:
            conf.set(_FAST_HASH_MAP, before)


def centred_moments(mom: dict[int, dict]) -> dict[int, dict]:
    """Year means and centred cross-products from shifted moments."""
    out = {}
    for yr, m in mom.items():
        W = m["W"]
        delta = m["s"] / W
        cross = m["m2"] - W * np.outer(delta, delta)
        # Magnitude of the raw values behind each centred sum of squares:
        # rounding in the centring is relative to this, not to the result.
        scale = np.diag(m["m2"]) + W * m["shift"] ** 2
        out[yr] = {"n": m["n"], "W": W, "mean": m["shift"] + delta, "cross": cross, "scale": scale}
    return out


def fit_least_squares(sample: DataFrame, response: str, weight: str | None = None,
                      covariates: list[str] = COVARIATES,
                      shift: list[float] | None = None) -> Fit:
    """Fit ``response ~ 1 + covariates + year`` on ``sample``.

    ``shift`` holds a value near the mean of each covariate and the response
    (the previous fit's means when trimming); without it a first small pass
    computes the means.
    """
    if shift is None:
        shift = column_means(sample, list(covariates) + [response], weight)
    stats = centred_moments(_moments(sample, response, weight, covariates, shift))
    return solve_fit(stats, response, weight, covariates)


def solve_fit(stats: dict[int, dict], response: str, weight: str | None, covariates: list[str]) -> Fit:
    """Solve the normal equations from per-year centred moments."""
    years = sorted(stats)
    ncov = len(covariates)
    terms = [INTERCEPT] + list(covariates) + [year_term(y) for y in years[1:]]
    n = sum(stats[y]["n"] for y in years)
    p = len(terms)
    if n == 0:
        return Fit(response, weight, covariates, years, terms, {t: None for t in terms}, {t: None for t in terms},
                   0, p, 0, float("nan"), 0.0)
    W = sum(stats[y]["W"] for y in years)
    grand = sum(stats[y]["W"] * stats[y]["mean"] for y in years) / W  # covariates..., y
    dummies = years[1:]
    share = {y: stats[y]["W"] / W for y in years}
    q = ncov + len(dummies)
    G = np.zeros((q, q))
    g = np.zeros(q)
    syy = 0.0
    for y in years:
        dm = stats[y]["mean"] - grand
        c = stats[y]["cross"] + stats[y]["W"] * np.outer(dm, dm)
        G[:ncov, :ncov] += c[:ncov, :ncov]
        g[:ncov] += c[:ncov, ncov]
        syy += c[ncov, ncov]
    for a, z in enumerate(dummies):
        ia = ncov + a
        dmz = stats[z]["mean"] - grand
        G[:ncov, ia] = G[ia, :ncov] = stats[z]["W"] * dmz[:ncov]
        g[ia] = stats[z]["W"] * dmz[ncov]
        for b, z2 in enumerate(dummies):
            G[ia, ncov + b] = (stats[z]["W"] if z == z2 else 0.0) - stats[z]["W"] * stats[z2]["W"] / W

    # A column whose centred sum of squares is at rounding level relative to
    # the raw values is constant over the sample; the dummies are exact.
    noise = np.zeros(q)
    noise[:ncov] = CONSTANT_TOLERANCE * sum(stats[y]["scale"][:ncov] for y in years)
    kept = kept_in_order(G, noise)
    est = {t: None for t in terms}
    se = {t: None for t in terms}
    k = 1 + len(kept)
    Gk = G[np.ix_(kept, kept)]
    A = np.linalg.inv(Gk) if kept else np.zeros((0, 0))
    A = (A + A.T) / 2
    beta = A @ g[kept] if kept else np.zeros(0)
    rss = max(syy - float(g[kept] @ beta), 0.0) if kept else max(syy, 0.0)
    dof = n - k
    s2 = rss / dof if dof > 0 else float("nan")
    col_means = np.concatenate([grand[:ncov], np.array([share[z] for z in dummies])])
    cbar = col_means[kept]
    b0 = grand[ncov] - float(cbar @ beta)
    est[INTERCEPT] = float(b0)
    var_b0 = 1.0 / W + float(cbar @ A @ cbar)
    se[INTERCEPT] = float(np.sqrt(s2 * var_b0)) if dof > 0 else None
    inverse = np.empty((k, k))
    inverse[0, 0], inverse[1:, 1:] = var_b0, A
    inverse[0, 1:] = inverse[1:, 0] = -(cbar @ A)
    for pos, j in enumerate(kept):
        t = terms[1 + j]
        est[t] = float(beta[pos])
        se[t] = float(np.sqrt(s2 * A[pos, pos])) if dof > 0 else None

    kept_cov = [j for j in kept if j < ncov]
    kept_dum = [j for j in kept if j >= ncov]
    pos_of = {j: i for i, j in enumerate(kept)}
    ix_x = [pos_of[j] for j in kept_cov]
    ix_d = [pos_of[j] for j in kept_dum]
    a_xx = A[np.ix_(ix_x, ix_x)]
    a_xd = A[np.ix_(ix_x, ix_d)]
    a_dd = A[np.ix_(ix_d, ix_d)]
    year_linear, year_constant, year_effect = {}, {}, {}
    for y in years:
        d = np.array([(1.0 if dummies[j - ncov] == y else 0.0) - share[dummies[j - ncov]] for j in kept_dum])
        year_linear[y] = list(a_xd @ d) if len(ix_x) else []
        year_constant[y] = float(d @ a_dd @ d) if len(ix_d) else 0.0
        effect = est.get(year_term(y)) if y != years[0] else None
        year_effect[y] = effect if effect is not None else 0.0
    return Fit(
        response=response, weight=weight, covariates=list(covariates), years=years, terms=terms,
        estimate=est, std_error=se, n=n, p=p, rank=k, s2=s2, total_weight=W, residual_squares=float(rss), total_squares=float(syy),
        kept_terms=[INTERCEPT] + [terms[1 + j] for j in kept], inverse=inverse,
        kept_covariates=[covariates[j] for j in kept_cov],
        cov_means={covariates[j]: float(grand[j]) for j in kept_cov},
        a_xx=a_xx, year_linear=year_linear, year_constant=year_constant, year_effect=year_effect,
        year_means={y: list(stats[y]["mean"]) for y in years},
        means=[float(v) for v in grand],
    )


def kept_in_order(G: np.ndarray, noise: np.ndarray) -> list[int]:
    """Indices of terms kept when aliased terms are dropped in formula order."""
    kept: list[int] = []
    L = np.zeros((0, 0))
    for j in range(G.shape[0]):
        gjj = G[j, j]
        if not gjj > noise[j]:
            continue
        if kept:
            v = np.linalg.solve(L, G[kept, j])
            d = gjj - float(v @ v)
        else:
            v = np.zeros(0)
            d = gjj
        if d <= max(ALIAS_TOLERANCE * gjj, noise[j]):
            continue
        size = len(kept)
        L2 = np.zeros((size + 1, size + 1))
        L2[:size, :size] = L
        L2[size, :size] = v
        L2[size, size] = np.sqrt(d)
        L = L2
        kept.append(j)
    return kept


def year_constants(spark, fit: Fit) -> DataFrame:
    """One row per year of the fit: the year effect and the year's leverage terms.

    Its size is the number of years in the fit, so it is broadcast.
    """
    nx = len(fit.kept_covariates)
    fields = ["year int", "_effect double", "_lev_c double"] + [f"_lev_l{i} double" for i in range(nx)]
    rows = [
        (int(y), float(fit.year_effect.get(y, 0.0)), float(fit.year_constant.get(y, 0.0)),
         *[float(2 * v) for v in fit.year_linear.get(y, [0.0] * nx)])
        for y in fit.years
    ]
    return F.broadcast(spark.createDataFrame(rows, ", ".join(fields)))


def fitted_value(fit: Fit) -> Column:
    """x'b for a row joined with :func:`year_constants` (aliased terms contribute 0)."""
    expr = F.lit(fit.estimate[INTERCEPT]) + F.col("_effect")
    for c in fit.kept_covariates:
        expr = expr + F.lit(fit.estimate[c]) * F.col(c).cast("double")
    return expr


def _known(value: float | None) -> Column:
    """A number, or NULL where it is 0 or missing, so that dividing by it gives NULL."""
    return F.lit(float(value) if value else None).cast("double")


def leverage(fit: Fit) -> Column:
    """h = w (1/W + u'A u) for a row joined with :func:`year_constants`."""
    u = [F.col(c).cast("double") - F.lit(fit.cov_means[c]) for c in fit.kept_covariates]
    quad = _known(1.0 / fit.total_weight if fit.total_weight else None) + F.col("_lev_c")
    a = fit.a_xx
    for i in range(len(u)):
        row = F.col(f"_lev_l{i}") + F.lit(float(a[i, i])) * u[i]
        for j in range(i + 1, len(u)):
            row = row + F.lit(float(2 * a[i, j])) * u[j]
        quad = quad + row * u[i]
    h = _weight(fit.weight) * quad
    return F.when(h >= 1 - UNIT_LEVERAGE_TOLERANCE, F.lit(1.0)).otherwise(h)


def diagnostics(sample: DataFrame, fit: Fit) -> DataFrame:
    """The sample plus y, fitted, resid, leverage, std_resid, student_resid, cooks_d, sigma_loo.

    Rows of years the fit did not see get NULL diagnostics.
    """
    n, k, s2 = fit.n, fit.rank, fit.s2
    consts = year_constants(sample.sparkSession, fit)
    df = sample.join(consts, "year", "left")
    df = df.withColumns({"y": F.col(fit.response).cast("double"), "fitted": fitted_value(fit)})
    df = df.withColumn("resid", F.col("y") - F.col("fitted")).withColumn("leverage", leverage(fit))
    h = F.col("leverage")
    interior = h < 1
    r = F.when(interior, F.sqrt(_weight(fit.weight)) * F.col("resid") / F.sqrt(_known(s2) * (1 - h)))
    df = df.withColumn("std_resid", r)
    r = F.col("std_resid")
    slack = F.lit(float(n - k)) - r * r
    df = df.withColumns(
        {
            "student_resid": F.when(slack > 0, r * F.sqrt(_known(max(n - k - 1, 0)) / slack)),
            "cooks_d": r * r * h / (_known(k) * (1 - h)),
            "sigma_loo": F.when(slack >= 0, F.sqrt(F.lit(s2) * slack / _known(max(n - k - 1, 0)))),
        }
    )
    return df.drop("_effect", "_lev_c", *[f"_lev_l{i}" for i in range(len(fit.kept_covariates))])


def influence_thresholds(fit: Fit) -> tuple[float | None, float | None]:
    """Cook's distance bound 4/(n-p-1) and leverage bound 2p/n; None where a divisor is not positive."""
    n, p = fit.n, fit.p
    return 4.0 / (n - p - 1) if n > p + 1 else None, 2.0 * p / n if n else None


def not_influential(fit: Fit, resid_col: str = "student_resid") -> Column:
    """t < 2 and D < 4/(n-p-1) and h < 2p/n; a NULL fails.  One-sided in the residual."""
    d_max, h_max = influence_thresholds(fit)
    cond = (F.col(resid_col) < 2) & (F.col("cooks_d") < F.lit(d_max).cast("double")) & (F.col("leverage") < F.lit(h_max).cast("double"))
    return F.coalesce(cond, F.lit(False))


def clustered_errors(sample: DataFrame, fit: Fit, cluster: list[str]) -> tuple[dict[str, float], int]:
    """Standard errors that allow for correlated errors within clusters, and the number of clusters.

    With ``s`` the sum of w e x over a cluster, the variance of coefficient j is
    the sum over clusters of (row j of A times s) squared, times
    ``G/(G-1) (n-1)/(n-k)`` for ``G`` clusters.  Rows are first reduced to one
    ``s`` per cluster, so only these are multiplied by A, and one number per
    term reaches the driver.  Aliased terms are absent; with one cluster or
    ``n = k`` all are.
    """
    if not fit.n:
        return {}, 0
    year_of = {year_term(y): y for y in fit.years}
    value = {INTERCEPT: F.lit(1.0), **{c: F.col(c).cast("double") for c in fit.kept_covariates}}
    value |= {t: (F.col("year") == year_of[t]).cast("double") for t in fit.kept_terms if t in year_of}
    error = _weight(fit.weight) * (F.col(fit.response).cast("double") - fitted_value(fit))
    scores = (
        sample.join(year_constants(sample.sparkSession, fit), "year").withColumn("_we", error)
        .groupBy(*cluster)
        .agg(*[F.sum(F.col("_we") * value[t]).alias(f"_s{i}") for i, t in enumerate(fit.kept_terms)])
    )
    rows = F.array(*[
        F.struct(F.lit(t).alias("term"), F.array(*[F.lit(float(v)) for v in fit.inverse[i]]).alias("row"))
        for i, t in enumerate(fit.kept_terms)
    ])
    shift = F.aggregate(F.zip_with("score", "t.row", lambda s, a: s * a), F.lit(0.0), lambda total, v: total + v)
    sums = (
        scores.select(F.array(*[f"_s{i}" for i in range(fit.rank)]).alias("score"), F.explode(rows).alias("t"))
        .select("t.term", shift.alias("shift"))
        .groupBy("term").agg(F.sum(F.col("shift") * F.col("shift")).alias("v"), F.count("*").alias("clusters"))
        .collect()
    )
    n, k, groups = fit.n, fit.rank, sums[0].clusters
    if groups == 1 or n <= k:
        return {}, groups
    scale = groups / (groups - 1) * (n - 1) / (n - k)
    return {r.term: float(np.sqrt(scale * r.v)) for r in sums}, groups
