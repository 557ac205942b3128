"""Every job with reference SQL returns the same rows as the SQL, on the smallest tables."""

import pytest
from oracle_compare import compare
from pyspark.sql import functions as F

from mirrortrade import jobs
from mirrortrade.oracles import oracle_queries

# Jobs whose SQL is checked here; the stored and streaming variants share their SQL
# with build_panel and retention_by_year and are checked by their own tests.
CHECKED = [
    "flow_slice", "drop_pseudo_countries", "filter_flow", "mirror_join", "reexport_join", "reimport_join",
    "join_flows", "reported_by", "filter_kg", "distinct_units", "retention_by_year", "comparability_failures",
    "fill_reflows",
    "net_flows", "unit_values", "cif_fob_ratios", "quantity_weights", "median_unit_values", "compute_ratios",
    "median_ratio_by_year", "reporter_asymmetry", "fix_iso_codes", "country_pairs_clean", "distinct_countries",
    "pair_attributes_join", "landlocked_join", "add_gravity", "add_gravity_left", "unmatched_gravity",
    "unordered_pair_key", "trade_agreement_flag", "reconcile_year", "slim_extract", "preview_columns",
    "log_features", "year_fixed_effects", "validate_reports", "build_panel", "read_panel",
    "quantities_in_kg", "unit_value_breaks",
]


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, small_dir, name):
    job = getattr(jobs, name)
    res = compare(job(spark, small_dir), oracle_queries()[name], small_dir)
    assert res["spark_columns"] == res["sql_columns"]
    assert not res["missing"] and not res["extra"], res


def test_reporter_asymmetry_on_the_large_group_path(spark, small_dir):
    """Every country's group above the hot threshold: the rank-selection medians still match the SQL."""
    from mirrortrade.plans.panel import reporter_asymmetry

    job = reporter_asymmetry(jobs.reports(spark, small_dir))
    res = compare(job, oracle_queries()["reporter_asymmetry"], small_dir)
    assert not res["missing"] and not res["extra"], res


def test_vintages_match_reference_sql(spark, small_dir):
    """Totals in whole cents: sums of many values differ in their last digits with the order of adding."""
    job = jobs.trade_vintages(spark, small_dir).withColumn("value_usd", F.round("value_usd", 2))
    sql = f"SELECT * REPLACE (round(value_usd, 2) AS value_usd) FROM ({oracle_queries()['trade_vintages']})"
    res = compare(job, sql, small_dir)
    assert res["spark_columns"] == res["sql_columns"]
    assert not res["missing"] and not res["extra"], res
