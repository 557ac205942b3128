"""Ready-to-run jobs over a folder of tables.

Each job takes a Spark session and the folder that holds the Parquet tables
``trade_reports``, ``country_pairs``, ``country_geo`` and
``trade_agreements``, and returns a DataFrame.  Jobs that store results write
under the session's work folder (``spark.checkpoint.dir``), in a sub-folder
derived from the input folder so that different inputs never share a store.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrortrade import __version__
from mirrortrade.operators import flows as fl
from mirrortrade.operators import geography as geo_ops
from mirrortrade.operators import quality as qa
from mirrortrade.operators import ratios as rt
from mirrortrade.operators.median import approx_grouped_median
from mirrortrade.plans import estimates as es
from mirrortrade.plans import fob
from mirrortrade.plans import gravity as gv
from mirrortrade.plans import models as md
from mirrortrade.plans import origins as og
from mirrortrade.plans import panel as pn
from mirrortrade.plans import quantities as qt
from mirrortrade.plans import reliability as rl
from mirrortrade.plans import stored as st
from mirrortrade.plans import vintages as vt
from mirrortrade.schemas import FLOW_KEY, IMPORT, PANEL_YEARS, REPORT_COLUMNS, SLIM_COLUMNS
from mirrortrade.session import apply_recommended_conf, fresh_folder, ship_package, work_root
from mirrortrade.sources.buckets import join_flow_buckets, open_flow_buckets, write_flow_buckets
from mirrortrade.sources.deliveries import follow_source, source_state
from mirrortrade.sources.dimensions import read_agreements, read_country_geo, read_country_pairs
from mirrortrade.sources.reports import read_reports
from mirrortrade.sources.store import stored, write_by_year, write_table


def _table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_recommended_conf(spark)
    return read_reports(spark, _table(data_dir, "trade_reports"))


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_country_pairs(spark, _table(data_dir, "country_pairs"))


def geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_country_geo(spark, _table(data_dir, "country_geo"))


def agreements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_agreements(spark, _table(data_dir, "trade_agreements"))


def store_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable store location for one input folder, library version and kind of result."""
    digest = hashlib.sha1(f"{__version__}:{data_dir.rstrip('/')}".encode()).hexdigest()[:12]
    return f"{work_root(spark)}/mirrortrade-{digest}/{name}"


def _comparable(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.comparable_rows(reports(spark, data_dir))


def _measured(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.row_measures(_comparable(spark, data_dir))


def _ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.ratio_rows(reports(spark, data_dir))


# Scans, slices and the mirror table -------------------------------------------------


def flow_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import reports of 1989-2004 at six-digit level, all columns."""
    return fl.flow_slice(reports(spark, data_dir), PANEL_YEARS, IMPORT)


def drop_pseudo_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports without world totals or unspecified parties on either side."""
    return fl.drop_pseudo_countries(reports(spark, data_dir)).select(*REPORT_COLUMNS)


def filter_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-digit reports of 1989-2004 between real countries, mirror-join columns only."""
    return fl.filter_flow(reports(spark, data_dir))


def mirror_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports fully joined with mirror imports on the flow key."""
    return fl.mirror_join(fl.filter_flow(reports(spark, data_dir)))


def reexport_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror pairs with the exporter's re-exports attached."""
    flows = fl.filter_flow(reports(spark, data_dir))
    return fl.reexport_join(fl.mirror_join(flows), flows)


def reimport_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror pairs with re-exports and the importer's re-imports attached."""
    flows = fl.filter_flow(reports(spark, data_dir))
    return fl.reimport_join(fl.reexport_join(fl.mirror_join(flows), flows), flows)


def join_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17-column mirror table with the reporting status."""
    return pn.mirror_table(reports(spark, data_dir))


def bucketed_mirror_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mirror table of ``join_flows`` from reports stored in buckets by flow, joined without a shuffle."""
    folder = fresh_folder(spark, "flow-buckets")
    write_flow_buckets(reports(spark, data_dir), folder, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return join_flow_buckets(open_flow_buckets(spark, folder))


def reported_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror rows per year and reporting status."""
    return fl.reported_by_counts(fl.filter_flow(reports(spark, data_dir)))


def filter_kg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror rows whose two reports are comparable kilogram figures."""
    return _comparable(spark, data_dir)


def distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity units of four-digit import reports, with report counts."""
    return fl.distinct_units(reports(spark, data_dir))


def retention_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each panel year's mirror rows kept by the comparability filter."""
    return pn.retention_by_year(reports(spark, data_dir))


def comparability_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel year, mirror rows by the first comparability test they fail, or kept."""
    return pn.comparability_failures(reports(spark, data_dir))


# Ratios and medians --------------------------------------------------------------


def fill_reflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparable rows with missing re-flows as zero."""
    return rt.fill_reflows(_comparable(spark, data_dir))


def net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net values and quantities per side of comparable rows."""
    out = rt.net_flows(rt.fill_reflows(_comparable(spark, data_dir)))
    return out.select(*FLOW_KEY, *rt.NET_COLUMNS)


def unit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and net unit values of comparable rows."""
    return _measured(spark, data_dir).select(*FLOW_KEY, *rt.UNIT_VALUE_COLUMNS)


def cif_fob_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """CIF/FOB ratios of comparable rows."""
    return _measured(spark, data_dir).select(
        *FLOW_KEY, "cif_fob_unit_ratio", "cif_fob_ratio", "cif_fob_unit_ratio_net", "cif_fob_ratio_net"
    )


def quantity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity-agreement weights of comparable rows."""
    return _measured(spark, data_dir).select(*FLOW_KEY, "cif_fob_weights", "cif_fob_weights_net")


def median_unit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians of the four unit values per year and product."""
    return rt.median_unit_values(rt.row_measures(stored(_comparable(spark, data_dir), "comparable-rows")))


def compute_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparable rows with medians, ratios and weights (15 columns)."""
    return pn.select_by_prefix(_ratios(spark, data_dir), FLOW_KEY, ["uv_", "cif_fob_"], ["reported_by"])


def median_ratio_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, comparable pairs and their exact median CIF/FOB unit-value ratio."""
    return pn.median_ratio_by_year(reports(spark, data_dir))


def reporter_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and country, the median log CIF/FOB unit-value ratio as exporter and as importer."""
    return pn.reporter_asymmetry(reports(spark, data_dir))


def approx_median_unit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median exporter unit value per year and product (rank error under 1%)."""
    out = approx_grouped_median(_measured(spark, data_dir), ["year", "commodity_code"], "unit_value_exp",
                                "uv_exp_approx", rank_error=0.01)
    return out.select("year", "commodity_code", F.col("n").cast("long"), "uv_exp_approx")


# Geography and the panel ---------------------------------------------------------


def fix_iso_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw dimension code with the report form it maps to."""
    return geo_ops.code_mapping(pairs(spark, data_dir), geo(spark, data_dir))


def country_pairs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-pair attributes with codes in report form."""
    return geo_ops.country_pairs_clean(pairs(spark, data_dir))


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landlocked flags per code in report form."""
    return geo_ops.distinct_countries(geo(spark, data_dir))


def pair_attributes_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparable rows with pair attributes; unknown pairs dropped."""
    return geo_ops.pair_attributes_join(_ratios(spark, data_dir), pairs(spark, data_dir))


def landlocked_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparable rows with both landlocked flags; unknown countries dropped."""
    return geo_ops.landlocked_join(_ratios(spark, data_dir), geo(spark, data_dir))


def add_gravity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21-column panel."""
    return geo_ops.add_gravity(_ratios(spark, data_dir), pairs(spark, data_dir), geo(spark, data_dir))


def add_gravity_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with unmatched rows kept and NULL attributes."""
    return geo_ops.add_gravity_left(_ratios(spark, data_dir), pairs(spark, data_dir), geo(spark, data_dir))


def unmatched_gravity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparable rows the panel loses, with the reason, written to a quarantine table and read back."""
    lost = geo_ops.unmatched_gravity(_ratios(spark, data_dir), pairs(spark, data_dir), geo(spark, data_dir))
    return stored(lost, "unmatched-gravity")


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimation panel of 1989-2004, computed (not stored)."""
    return pn.build_panel(reports(spark, data_dir), pairs(spark, data_dir), geo(spark, data_dir))


def reconcile_year(spark: SparkSession, data_dir: str, year: int = 1995) -> DataFrame:
    """Panel rows of one year, from that year's reports alone."""
    return pn.reconcile_year(reports(spark, data_dir), pairs(spark, data_dir), geo(spark, data_dir), year)


def stack_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panels built one year at a time, stacked."""
    r, p, g = reports(spark, data_dir), pairs(spark, data_dir), geo(spark, data_dir)
    return pn.stack_years(pn.reconcile_year(r, p, g, y) for y in PANEL_YEARS)


def unordered_pair_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction-free pair key of each panel row."""
    return geo_ops.unordered_pair_key(build_panel(spark, data_dir))


def trade_agreement_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows flagged with a regional trade agreement in force."""
    return geo_ops.trade_agreement_flag(build_panel(spark, data_dir), agreements(spark, data_dir))


def preview_columns(spark: SparkSession, data_dir: str, pattern: str = "dist") -> DataFrame:
    """First ten panel rows in key order, columns matching a pattern."""
    return pn.preview_columns(build_panel(spark, data_dir), pattern)


# Stored panel, extract and models ------------------------------------------------

_FEATURES: dict[tuple[int, str], DataFrame] = {}


def stored_panel_folder(spark: SparkSession, data_dir: str, refresh: bool = False) -> str:
    """The complete stored panel of this input, built on first use or anew on request.

    The extract and the models are stored per panel version, so they follow a new panel.
    """
    folder, _ = st.store_panel(
        spark, store_folder(spark, data_dir, "panel"), reports(spark, data_dir), pairs(spark, data_dir),
        geo(spark, data_dir), refresh=refresh,
    )
    return folder


def build_panel(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Reconcile 1989-2004 into the stored panel and return it as read back; ``refresh`` builds a new version."""
    return st.stored_panel(spark, stored_panel_folder(spark, data_dir, refresh))


def materialize_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored panel: reused when a complete one exists, else built, stored and marked."""
    return st.stored_panel(spark, stored_panel_folder(spark, data_dir))


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored, year-partitioned panel read back with its declared schema."""
    return st.stored_panel(spark, stored_panel_folder(spark, data_dir))


def stored_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retention table stored with the panel."""
    return st.stored_retention(spark, stored_panel_folder(spark, data_dir))


def slim_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored eleven-column extract of the panel."""
    panel_folder = stored_panel_folder(spark, data_dir)
    store = f"{store_folder(spark, data_dir, 'slim')}/{panel_folder.rsplit('/', 1)[-1]}"
    folder = st.store_slim_extract(spark, store, st.stored_panel(spark, panel_folder))
    return spark.read.parquet(f"{folder}/extract").select(*SLIM_COLUMNS)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of the stored panel, persisted once per session and panel."""
    folder = stored_panel_folder(spark, data_dir)
    key = (id(spark), folder)
    if key not in _FEATURES:
        store = folder.rsplit("/", 1)[0]
        for old in [k for k in _FEATURES if k[0] == id(spark) and k[1].rsplit("/", 1)[0] == store]:
            _FEATURES.pop(old).unpersist()  # features of an earlier version of this panel
        _FEATURES[key] = md.model_features(st.stored_panel(spark, folder))
    return _FEATURES[key]


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and log features of every panel row."""
    return md.log_features(st.stored_panel(spark, stored_panel_folder(spark, data_dir)))


def model_folder(spark: SparkSession, data_dir: str, number: int) -> str:
    """The complete store of one trimmed model, fitted on first use."""
    panel_folder = stored_panel_folder(spark, data_dir)
    store = f"{store_folder(spark, data_dir, f'model-{number}')}/{panel_folder.rsplit('/', 1)[-1]}"
    return st.store_model(spark, store, features(spark, data_dir), md.MODELS[number])


def _model_coefficients(spark: SparkSession, data_dir: str, number: int) -> DataFrame:
    return st.stored_coefficients(spark, model_folder(spark, data_dir, number)).select("term", "estimate", "std_error")


def model_1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed least squares of the log unit-value ratio."""
    return _model_coefficients(spark, data_dir, 1)


def model_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed weighted least squares of the log unit-value ratio."""
    return _model_coefficients(spark, data_dir, 2)


def model_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed least squares of the log value ratio."""
    return _model_coefficients(spark, data_dir, 3)


def model_4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed weighted least squares of the log value ratio."""
    return _model_coefficients(spark, data_dir, 4)


def _of_all_models(spark: SparkSession, data_dir: str, read: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [read(spark, model_folder(spark, data_dir, number)) for number in md.MODELS])


def model_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics of every round of the four models."""
    return _of_all_models(spark, data_dir, st.stored_statistics)


def trimming_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and trimming round, rows removed by each influence test, read back from the store."""
    return _of_all_models(spark, data_dir, st.stored_reasons)


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored coefficients of the four models, read back."""
    return _of_all_models(spark, data_dir, st.stored_coefficients)


def fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored summary of the four trimmed models: t values, degrees of freedom and R squared."""
    return _of_all_models(spark, data_dir, st.stored_summary)


def coefficient_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored covariance matrix of each trimmed model's coefficients, one row per ordered pair of terms."""
    return _of_all_models(spark, data_dir, st.stored_covariance)


def clustered_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the four trimmed models with standard errors clustered by directed country pair."""
    return _of_all_models(spark, data_dir, st.stored_clustered_errors)


def compare_with_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the four models beside published ones, with their distance in standard errors.

    Terms that only one side has are kept with NULLs on the other.
    """
    ours = model_store(spark, data_dir)
    theirs = spark.read.parquet(_table(data_dir, "published_estimates")).select(
        F.col("model").cast("int").alias("model"), "term", F.col("estimate").alias("published"), F.col("std_error").alias("published_error")
    )
    error = F.sqrt(F.col("std_error") ** 2 + F.coalesce("published_error", F.lit(0.0)) ** 2)
    return ours.join(theirs, ["model", "term"], "full").withColumn("difference", F.col("estimate") - F.col("published")).withColumn(
        "standard_errors", F.col("difference") / F.nullif(error, F.lit(0.0))
    )


def final_fit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's fourth-fit sample with its diagnostics, read back from the store."""
    return _of_all_models(spark, data_dir, st.stored_sample)


def median_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four models fitted to the median on their untrimmed samples."""
    ship_package(spark)
    return md.median_models(features(spark, data_dir))


def bootstrap_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard errors of the four trimmed models over resampled country pairs."""
    ship_package(spark)
    return md.bootstrap_errors(features(spark, data_dir))


def _first_fit(spark: SparkSession, data_dir: str, number: int = 1):
    return md.first_fit(features(spark, data_dir), md.MODELS[number])


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untrimmed least squares of the log unit-value ratio."""
    fit, _ = _first_fit(spark, data_dir, 1)
    return md.coefficients(spark, fit)


def wls_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untrimmed weighted least squares of the log unit-value ratio."""
    fit, _ = _first_fit(spark, data_dir, 2)
    return md.coefficients(spark, fit)


def augment_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The untrimmed fit's sample with fitted values, residuals and all diagnostics."""
    fit, sample = _first_fit(spark, data_dir, 1)
    return md.diagnostics_table(sample, fit)


def leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leverage of every row of the untrimmed fit."""
    fit, sample = _first_fit(spark, data_dir, 1)
    return md.diagnostics_table(sample, fit).select(*FLOW_KEY, "leverage")


def studentized_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Externally studentized residual of every row of the untrimmed fit."""
    fit, sample = _first_fit(spark, data_dir, 1)
    return md.diagnostics_table(sample, fit).select(*FLOW_KEY, "student_resid")


def cooks_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cook's distance of every row of the untrimmed fit."""
    fit, sample = _first_fit(spark, data_dir, 1)
    return md.diagnostics_table(sample, fit).select(*FLOW_KEY, "cooks_d")


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by one trimming pass on the untrimmed fit."""
    fit, sample = _first_fit(spark, data_dir, 1)
    return md.trim_pass(sample, fit)


def trimmed_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by the third trim of model 1, with the third fit's diagnostics, read back from the store."""
    return st.stored_trimmed(spark, model_folder(spark, data_dir, 1))


def year_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years of model 1's full sample, their row counts and dummy names."""
    _, sample = _first_fit(spark, data_dir, 1)
    return md.year_levels(sample)


def count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influential rows of each model's untrimmed fit, by the internally studentized test."""
    rows = []
    for number, spec in md.MODELS.items():
        fit, sample = md.first_fit(features(spark, data_dir), spec)
        rows.append((number, fit.n, md.count_outliers(sample, fit)))
    return spark.createDataFrame(rows, "model int, n bigint, outliers bigint")


# Estimated FOB values ---------------------------------------------------------------


def _margin(spark: SparkSession, data_dir: str, number: int = 1) -> tuple[dict[str, float | None], int | None]:
    """A stored model's coefficients by term, and its baseline year."""
    folder = model_folder(spark, data_dir, number)
    estimates = {r["term"]: r["estimate"] for r in st.stored_coefficients(spark, folder).collect()}
    return estimates, st.stored_sample(spark, folder).agg(F.min("year")).first()[0]


def _dimensions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return geo_ops.country_pairs_clean(pairs(spark, data_dir)), geo_ops.distinct_countries(geo(spark, data_dir))


def predict_fob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import reports with FOB values estimated from model 1's trimmed coefficients."""
    imports = fl.flow_role(fl.filter_flow(reports(spark, data_dir)), IMPORT, "imp").select(
        *FLOW_KEY, F.col("trade_value_usd_imp").alias("trade_value_usd")
    )
    panel = st.stored_panel(spark, stored_panel_folder(spark, data_dir))
    medians = stored(panel.select("year", "commodity_code", "uv_exp").distinct(), "panel-medians")
    return fob.predict_fob(imports, medians, *_dimensions(spark, data_dir), *_margin(spark, data_dir))


def reconciled_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """One FOB value per trade flow from both sides' latest reports, stored by year and read back."""
    medians = st.stored_medians(spark, stored_panel_folder(spark, data_dir))
    flows = fob.reconcile_values(
        fob.latest_values(reports(spark, data_dir)), medians, *_dimensions(spark, data_dir), *_margin(spark, data_dir)
    )
    return fob.write_reconciled(flows, fresh_folder(spark, "reconciled-trade"))


def reporter_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and role, how far and how erratically its declared values differ from its partners'."""
    return rl.reporter_quality(reconciled_trade(spark, data_dir))


def quantities_in_kg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides' quantities of every flow in kilograms."""
    return qt.quantities_in_kg(reports(spark, data_dir))


def harmonised_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value and one weight per flow, by how reliably each side reports; stored by year and read back."""
    flows = reconciled_trade(spark, data_dir)
    folder = fresh_folder(spark, "harmonised-trade")
    write_by_year(rl.harmonise(flows, quantities_in_kg(spark, data_dir), rl.reporter_quality(flows)), folder)
    names = [field.split()[0] for field in rl.HARMONISED_SCHEMA.split(", ")]
    return spark.read.schema(rl.HARMONISED_SCHEMA).parquet(folder).select(*names)


def unit_value_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series of reports, the year in which the price per kilogram shifts most."""
    return qt.unit_value_breaks(reports(spark, data_dir))


def trade_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and import totals of every country as they were known at each New Year from 1990 to 2010."""
    spans = stored(vt.figure_spans(reports(spark, data_dir)), "figure-spans")
    return vt.totals_as_of(spans)


def reexport_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every country's imports were made, re-exported goods followed back to their origin."""
    rows = reports(spark, data_dir)
    ship_package(spark)
    return og.reexport_origins(rows)


def mirror_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each side of every flow would have declared, judged by the other; stored with the error of flows left out of the fit."""
    folder = fresh_folder(spark, "mirror-estimates")
    write_table(es.mirror_estimates(reconciled_trade(spark, data_dir)), f"{folder}/estimates")
    found = spark.read.parquet(f"{folder}/estimates")
    write_table(es.estimate_errors(found).coalesce(1), f"{folder}/errors")
    return found


def estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the estimates of both sides, per year."""
    return es.estimate_errors(mirror_estimates(spark, data_dir))


def agreement_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much trade agreements, distance, borders and shared history change trade between two countries."""
    flows, links = reconciled_trade(spark, data_dir), geo_ops.country_pairs_clean(pairs(spark, data_dir))
    ship_package(spark)
    return gv.agreement_effect(gv.trade_by_pair(flows, links, agreements(spark, data_dir)))


def fob_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and year, the median log gap between both sides' values before and after taking out the margin."""
    panel = st.stored_panel(spark, stored_panel_folder(spark, data_dir))
    return fob.fob_accuracy(panel, {number: _margin(spark, data_dir, number) for number in md.MODELS})


# Report quality and the partitioned report store ---------------------------------


def validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report with the first broken rule; valid and rejected rows stored apart."""
    folder = fresh_folder(spark, "validated")
    qa.write_validated(qa.validate_reports(reports(spark, data_dir)), folder)
    return spark.read.parquet(folder).select(*REPORT_COLUMNS, "reason")


def latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest release of every report key."""
    return qa.latest_reports(reports(spark, data_dir))


def scan_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports ingested into a store partitioned by level, flow, year and reporter, read back.

    Files that changed since the last run are taken in as a new delivery.
    """
    path = _table(data_dir, "trade_reports")
    return follow_source(spark, store_folder(spark, data_dir, "report-deliveries"), reports(spark, data_dir), source_state(spark, path))
