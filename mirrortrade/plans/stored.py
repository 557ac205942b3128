"""Build-once stores of the panel, the retention table, the slim extract and the models.

Each function takes the store folder as an argument and returns the folder
of the complete version it used, building and publishing one if none exists
(see :mod:`mirrortrade.sources.store`).  Models read the stored panel, so a
model run never recomputes the reconciliation and its lineage starts at a
Parquet scan, which also makes recovery from a lost executor cheap.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrortrade.operators.geography import add_gravity
from mirrortrade.operators.ratios import COMPARED_COLUMNS, MEDIAN_GROUP, compute_ratios, median_unit_values, row_measures
from mirrortrade.operators.regression import not_influential
from mirrortrade.plans import models as md
from mirrortrade.plans.panel import comparable_rows, retention_by_year, slim_extract
from mirrortrade.schemas import FLOW_KEY, MEDIAN_COLUMNS, PANEL_YEARS, RETENTION_SCHEMA
from mirrortrade.sources.store import complete_versions, materialize_once, read_panel, stored, write_panel, write_table


def store_panel(spark: SparkSession, store: str, reports: DataFrame, pairs: DataFrame, geo: DataFrame,
                years: Iterable[int] = PANEL_YEARS, refresh: bool = False) -> tuple[str, bool]:
    """Panel (partitioned by year), median unit values and retention table, built once, or anew with ``refresh``."""
    years = list(years)

    def build(folder: str) -> None:
        comparable = stored(comparable_rows(reports, years).select(*COMPARED_COLUMNS), "comparable-rows")
        write_table(median_unit_values(row_measures(comparable)), f"{folder}/medians")
        write_panel(add_gravity(compute_ratios(comparable, stored_medians(spark, folder)), pairs, geo), f"{folder}/panel")
        write_table(retention_by_year(reports, years).coalesce(1), f"{folder}/retention")

    return materialize_once(spark, store, build, refresh)


def stored_panel(spark: SparkSession, folder: str, years: list[int] | None = None) -> DataFrame:
    return read_panel(spark, f"{folder}/panel", years)


def stored_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Median unit values per year and product over all comparable rows, also those that the panel loses."""
    return spark.read.parquet(f"{folder}/medians").select(*MEDIAN_GROUP, *MEDIAN_COLUMNS)


def stored_retention(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RETENTION_SCHEMA).parquet(f"{folder}/retention").select(*RETENTION_SCHEMA.names)


def store_slim_extract(spark: SparkSession, store: str, panel: DataFrame) -> str:
    """The eleven-column extract as Parquet, skipped when a complete one exists."""
    folder, _ = materialize_once(spark, store, lambda f: write_table(slim_extract(panel), f"{f}/extract"))
    return folder


def write_model(folder: str, features: DataFrame, spec: md.ModelSpec) -> None:
    """Fit one trimmed model and write its coefficients, statistics and final sample under ``folder``."""
    spark = features.sparkSession
    model = md.fit_trimmed(features, spec)
    final = model.final
    # Written first: what follows reads the diagnostics back instead of working them out again.
    write_table(md.final_rows(model), f"{folder}/sample")
    sample = _final_rows(spark, folder).withColumn(spec.response, F.col("y"))
    excluded = features.count() - model.fits[0].n
    outliers = sample.agg(F.count_if(~not_influential(final, "std_resid"))).first()[0]
    tables = {
        "coefficients": md.coefficients(spark, final),
        "summary": md.fit_summary(spark, final),
        "covariance": md.coefficient_covariance(spark, final),
        "clustered": md.pair_clustered_errors(sample, final),
    }
    for name, table in tables.items():
        write_table(table.select(F.lit(spec.number).alias("model"), "*").coalesce(1), f"{folder}/{name}")
    stats = spark.createDataFrame(md.fit_statistics_rows(model, excluded, outliers), md.STATS_SCHEMA)
    write_table(stats.coalesce(1), f"{folder}/statistics")
    write_table(md.trimming_reasons(spark, model).coalesce(1), f"{folder}/reasons")


def store_model(spark: SparkSession, store: str, features: DataFrame, spec: md.ModelSpec) -> str:
    """The complete store of one trimmed model, fitted if there is none."""
    folder, _ = materialize_once(spark, store, lambda f: write_model(f, features, spec))
    return folder


def store_release(spark: SparkSession, store: str, panel: DataFrame, retention: DataFrame) -> str:
    """A new version of all results that follow from a panel, beside the earlier ones.

    Writes the panel, its retention table, the slim extract and the four models
    fitted on the panel as stored, and marks the version complete last.  The
    panel may come from a full build or from a store kept current by batches or
    a stream.
    """

    def build(folder: str) -> None:
        write_panel(panel, f"{folder}/panel")
        write_table(retention.coalesce(1), f"{folder}/retention")
        kept = stored_panel(spark, folder)
        write_table(slim_extract(kept), f"{folder}/extract")
        features = md.model_features(kept)
        for number, spec in md.MODELS.items():
            write_model(f"{folder}/model-{number}", features, spec)
        features.unpersist()

    folder, _ = materialize_once(spark, store, build, refresh=True)
    return folder


def released_coefficients(spark: SparkSession, store: str) -> DataFrame:
    """Coefficients of the four models in every complete version of a release store, numbered from 1 by age."""
    out = spark.createDataFrame([], "version int, model int, term string, estimate double, std_error double")
    for number, version in enumerate(complete_versions(spark, store), start=1):
        found = spark.read.parquet(*[f"{store}/{version}/model-{m}/coefficients" for m in md.MODELS])
        out = out.unionByName(found.select(F.lit(number).alias("version"), "model", "term", "estimate", "std_error"))
    return out


def stored_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/coefficients").select("model", "term", "estimate", "std_error")


def stored_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(md.STATS_SCHEMA).parquet(f"{folder}/statistics").select(*md.STATS_SCHEMA.names)


def stored_summary(spark: SparkSession, folder: str) -> DataFrame:
    """t values per term with the fit's degrees of freedom and R squared."""
    estimates = spark.read.parquet(f"{folder}/coefficients")
    return estimates.join(F.broadcast(spark.read.parquet(f"{folder}/summary")), "model").select(
        "model", "term", "estimate", "std_error", (F.col("estimate") / F.nullif("std_error", F.lit(0.0))).alias("t_value"),
        "df_residual", "r_squared", "adj_r_squared",
    )


def stored_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(md.REASONS_SCHEMA).parquet(f"{folder}/reasons").select(*md.REASONS_SCHEMA.names)


def _final_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of :func:`mirrortrade.plans.models.final_rows` as stored."""
    return spark.read.parquet(f"{folder}/sample")


def stored_sample(spark: SparkSession, folder: str) -> DataFrame:
    return _final_rows(spark, folder).select("model", *FLOW_KEY, *md.DIAGNOSTIC_COLUMNS)


def stored_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept by a model's last trim, with the diagnostics that kept them."""
    trims = [F.col("y" if c == "y" else f"trim_{c}").alias(c) for c in md.TRIM_COLUMNS]
    return _final_rows(spark, folder).select(*FLOW_KEY, *trims)


def stored_covariance(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/covariance").select("model", "term_1", "term_2", "covariance")


def stored_clustered_errors(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/clustered").select("model", "term", "estimate", "std_error", "clustered_std_error", "clusters")
