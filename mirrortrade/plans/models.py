"""The four CIF/FOB margin models, their trimming rounds and the model suite.

Each model regresses a log CIF/FOB ratio on log distance, its square, the log
median exporter unit value, contiguity, both landlocked flags and year
effects.  A model is fitted four times: after each of the first three fits
the influential rows are removed (studentized residual at least 2, Cook's
distance at least ``4/(n-p-1)`` or leverage at least ``2p/n``) and the model is
refitted on what remains.

The feature table is computed once and persisted; every fit is one grouped
aggregation over it, so a model costs five passes over the features whatever
their size.  No round's rows are stored: a pass works out again which rows the
earlier fits removed (see :mod:`mirrortrade.operators.trimming`), which costs far
less than keeping a copy of the rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrortrade.functions.arith import safe_log
from mirrortrade.operators.bootstrap import bootstrap_trimmed
from mirrortrade.operators.median_regression import fit_median
from mirrortrade.operators.regression import (
    COVARIATES,
    Fit,
    clustered_errors,
    diagnostics,
    fit_least_squares,
    influence_thresholds,
    model_sample,
    not_influential,
)
from mirrortrade.operators.trimming import TRIM_DIAGNOSTICS, kept_rows, refit
from mirrortrade.schemas import FLOW_KEY
from mirrortrade.session import ship_package

FEATURE_COLUMNS = FLOW_KEY + ["log_unit_ratio", "log_value_ratio", "log_dist", "log_dist_sq", "log_uv_exp"]
DIAGNOSTIC_COLUMNS = ["y", "fitted", "resid", "leverage", "std_resid", "student_resid", "cooks_d"]

# What a trimming pass keeps of a row's diagnostics.
TRIM_COLUMNS = ["y", "leverage", "student_resid", "cooks_d"]

TRIM_ROUNDS = 3


@dataclass(frozen=True)
class ModelSpec:
    number: int
    response: str
    weight: str | None


MODELS = {
    1: ModelSpec(1, "log_unit_ratio", None),
    2: ModelSpec(2, "log_unit_ratio", "cif_fob_weights"),
    3: ModelSpec(3, "log_value_ratio", None),
    4: ModelSpec(4, "log_value_ratio", "cif_fob_weights"),
}


def add_log_features(panel: DataFrame) -> DataFrame:
    """Panel rows plus the log response and covariate columns.

    The square is taken after the log: ``(ln dist)^2``, not ``ln(dist^2)``.
    """
    log_dist = safe_log("dist")
    return panel.withColumns(
        {
            "log_unit_ratio": safe_log("cif_fob_unit_ratio"),
            "log_value_ratio": safe_log("cif_fob_ratio"),
            "log_dist": log_dist,
            "log_dist_sq": log_dist * log_dist,
            "log_uv_exp": safe_log("uv_exp"),
        }
    )


def log_features(panel: DataFrame) -> DataFrame:
    """Keys and log features of each panel row."""
    return add_log_features(panel).select(*FEATURE_COLUMNS)


def model_features(panel: DataFrame) -> DataFrame:
    """The columns every model needs, persisted once for all fits."""
    cols = FLOW_KEY + ["log_unit_ratio", "log_value_ratio", "cif_fob_weights"] + COVARIATES
    return add_log_features(panel).select(*cols).persist(StorageLevel.MEMORY_AND_DISK)


@dataclass
class TrimmedModel:
    spec: ModelSpec
    # The rows of the first fit.
    sample: DataFrame
    fits: list[Fit]
    # reasons[r]: rows, removed, by_residual, by_cooks_distance, by_leverage and
    # by_several of trimming round r + 1 (see :func:`trimming_reasons`).
    reasons: list[tuple[int, ...]] = field(default_factory=list)

    @property
    def final(self) -> Fit:
        return self.fits[-1]

    @property
    def samples(self) -> list[DataFrame]:
        """The rows of every fit."""
        return [kept_rows(self.sample, self.fits[:r]).select(*self.sample.columns) for r in range(len(self.fits))]


def fit_trimmed(features: DataFrame, spec: ModelSpec, rounds: int = TRIM_ROUNDS) -> TrimmedModel:
    """Fit, trim, refit: ``rounds`` trims and ``rounds + 1`` fits.

    One pass trims by the latest fit, counts what each test removed and adds up
    the moments of the rows that are left, from which the next fit is solved.
    """
    ship_package(features.sparkSession)
    sample = model_sample(features, spec.response, spec.weight)
    model = TrimmedModel(spec, sample, [fit_least_squares(sample, spec.response, spec.weight, COVARIATES)])
    for _ in range(rounds):
        fit, counts = refit(sample, model.fits)
        model.fits.append(fit)
        model.reasons.append(counts)
    return model


def final_rows(model: TrimmedModel) -> DataFrame:
    """The rows of the last fit: what it used, its diagnostics, and as ``trim_`` columns those of the last trim."""
    used = [*FLOW_KEY, *COVARIATES, *([model.spec.weight] if model.spec.weight else [])]
    rows = kept_rows(model.sample.select(*used, model.spec.response), model.fits[:-1])
    return diagnostics(rows, model.final).select(F.lit(model.spec.number).alias("model"), *used, *DIAGNOSTIC_COLUMNS, *TRIM_DIAGNOSTICS)


REASONS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("removed", T.LongType()),
        T.StructField("by_residual", T.LongType()),
        T.StructField("by_cooks_distance", T.LongType()),
        T.StructField("by_leverage", T.LongType()),
        T.StructField("by_several", T.LongType()),
    ]
)


def trimming_reasons(spark: SparkSession, model: TrimmedModel) -> DataFrame:
    """Per trimming round: rows tested, rows removed, rows failing each test and rows failing several.

    The counts come from the pass that trims the model; the per-test counts overlap, ``by_several`` counts the rows
    behind the overlap.
    """
    rows = [(model.spec.number, r, *counts) for r, counts in enumerate(model.reasons, start=1)]
    return spark.createDataFrame(rows, REASONS_SCHEMA)


def first_fit(features: DataFrame, spec: ModelSpec) -> tuple[Fit, DataFrame]:
    """The untrimmed fit and its sample."""
    sample = model_sample(features, spec.response, spec.weight)
    return fit_least_squares(sample, spec.response, spec.weight), sample


COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
    ]
)


def coefficients(spark: SparkSession, fit: Fit) -> DataFrame:
    """One row per term: estimate and standard error, NULL for aliased terms."""
    return spark.createDataFrame(fit.coefficient_rows(), COEFFICIENT_SCHEMA)


def coefficient_covariance(spark: SparkSession, fit: Fit) -> DataFrame:
    """Covariance of every ordered pair of terms; NULL with an aliased term."""
    return spark.createDataFrame(fit.covariance_rows(), "term_1 string, term_2 string, covariance double")


def pair_clustered_errors(sample: DataFrame, fit: Fit) -> DataFrame:
    """Coefficients with standard errors clustered by directed country pair, and the number of pairs."""
    errors, pairs = clustered_errors(sample, fit, ["exporter_iso", "importer_iso"])
    rows = [(*row, errors.get(row[0]), pairs) for row in fit.coefficient_rows()]
    return sample.sparkSession.createDataFrame(
        rows, "term string, estimate double, std_error double, clustered_std_error double, clusters long"
    )


def diagnostics_table(sample: DataFrame, fit: Fit) -> DataFrame:
    """Keys plus y, fitted, resid, leverage, sigma_loo, cooks_d, std_resid, student_resid."""
    return diagnostics(sample, fit).select(
        *FLOW_KEY, "y", "fitted", "resid", "leverage", "sigma_loo", "cooks_d", "std_resid", "student_resid"
    )


def trim_pass(sample: DataFrame, fit: Fit) -> DataFrame:
    """Rows kept by one trimming pass, with the diagnostics that kept them."""
    return diagnostics(sample, fit).where(not_influential(fit)).select(*FLOW_KEY, *TRIM_COLUMNS)


def outlier_count(sample: DataFrame, fit: Fit) -> DataFrame:
    """One row with the number of rows that fail the influence test with the internally studentized residual.

    The test is counted, not filtered on: a filter would be moved below the
    diagnostics, with a copy of their expressions for every use of them.
    """
    return diagnostics(sample, fit).agg(F.count_if(~not_influential(fit, "std_resid")).alias("outliers"))


def count_outliers(sample: DataFrame, fit: Fit) -> int:
    """The number of :func:`outlier_count`."""
    return outlier_count(sample, fit).first()["outliers"]


def year_levels(sample: DataFrame) -> DataFrame:
    """Years of a sample with their row counts and dummy names (NULL for the baseline)."""
    counts = sample.groupBy("year").agg(F.count(F.lit(1)).alias("rows")).persist(StorageLevel.MEMORY_AND_DISK)
    base = counts.agg(F.min("year")).first()[0]
    return counts.select(
        F.col("year").cast("int"),
        F.when(F.col("year") != F.lit(base), F.concat(F.lit("year"), F.col("year").cast("string"))).alias("term"),
        F.col("rows").cast("long"),
    )


STATS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("p", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("sigma", T.DoubleType()),
        T.StructField("excluded", T.LongType()),
        T.StructField("outliers", T.LongType()),
    ]
)


def fit_statistics_rows(model: TrimmedModel, excluded: int, outliers: int) -> list[tuple]:
    rows = []
    last = len(model.fits)
    for r, fit in enumerate(model.fits, start=1):
        rows.append((model.spec.number, r, fit.n, fit.p, fit.rank, fit.sigma, excluded,
                     outliers if r == last else None))
    return rows


def fit_summary(spark: SparkSession, fit: Fit) -> DataFrame:
    """One row: residual degrees of freedom, R squared and adjusted R squared, from the sums that the fit has made.

    R squared is NULL where the response does not vary, and the adjusted one
    also where no degrees of freedom are left.
    """
    df = max(fit.n - fit.rank, 0)
    r_squared = 1 - fit.residual_squares / fit.total_squares if fit.total_squares > 0 else None
    adjusted = 1 - (1 - r_squared) * (fit.n - 1) / df if df and r_squared is not None else None
    return spark.createDataFrame([(df, r_squared, adjusted)], "df_residual long, r_squared double, adj_r_squared double")


def median_models(features: DataFrame) -> DataFrame:
    """Every model fitted to the median of its untrimmed sample: estimates, and the absolute residuals they leave."""
    rows = []
    for number, spec in MODELS.items():
        estimates, loss = fit_median(model_sample(features, spec.response, spec.weight), spec.response, spec.weight, COVARIATES)
        rows += [(number, term, estimate, loss) for term, estimate in estimates.items()]
    return features.sparkSession.createDataFrame(rows, "model int, term string, estimate double, loss double")


def bootstrap_errors(features: DataFrame, resamples: int = 400) -> DataFrame:
    """Standard deviation of every covariate's coefficient when pairs of countries are drawn anew and the model is trimmed anew.

    NULL where the model itself gives no estimate.
    """
    rows = []
    for number, spec in MODELS.items():
        sample = model_sample(features, spec.response, spec.weight)
        own, fits = bootstrap_trimmed(sample, spec.response, spec.weight, COVARIATES, ["exporter_iso", "importer_iso"], TRIM_ROUNDS, resamples)
        for term in COVARIATES:
            found = [fit.estimate[term] for fit in fits if fit.estimate[term] is not None]
            rows.append((number, term, float(np.std(found)) if found and own.estimate[term] is not None else None))
    return features.sparkSession.createDataFrame(rows, "model int, term string, bootstrap_std_error double")
