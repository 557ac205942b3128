"""Figures kept by flow key and reports stored in buckets, against the same figures from all reports at once."""

import glob

from builders import HAND_WORKED, report, reports_df
from pyspark.sql import functions as F

from mirrortrade import jobs
from mirrortrade.operators.flows import filter_flow, join_flows
from mirrortrade.operators.ratios import median_unit_values, row_measures
from mirrortrade.plans.panel import comparable_rows, retention_by_year
from mirrortrade.schemas import PANEL_YEARS
from mirrortrade.sources.buckets import join_flow_buckets, open_flow_buckets, write_flow_buckets
from mirrortrade.streaming import keyed

ODD = [report("export", "arg", None, 5.0, 1.0), report("import", "bra", "", 5.0, 1.0, product=None), report("export", "arg", "bra", 10000.0, 5000.0), report("import", None, "arg", 7.0, 1.0)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_mirror_table_from_buckets_needs_no_exchange(spark, scratch):
    reports = reports_df(spark, HAND_WORKED + ODD)
    write_flow_buckets(reports, scratch, 4)
    mirror = join_flow_buckets(open_flow_buckets(spark, scratch))
    assert "Exchange" not in mirror._jdf.queryExecution().executedPlan().toString()
    assert _same(mirror, join_flows(filter_flow(reports)))


def test_batches_add_up_to_the_whole(spark, small_dir, scratch):
    reports = jobs.reports(spark, small_dir).where("year IN (1994, 1995, 1996)")
    late = reports.where("released_at >= '1998-01-01'").cache()
    batches = [reports.where("released_at < '1997-01-01'"), reports.where("released_at >= '1997-01-01' AND released_at < '1998-01-01'"), late]
    for number, batch in enumerate(batches):
        keyed.receive(spark, scratch, batch, str(number))
    keyed.receive(spark, scratch, late, "2")  # a batch that comes again
    assert _same(keyed.current_retention(spark, scratch), retention_by_year(reports, PANEL_YEARS))
    want = {(r.year, r.commodity_code): tuple(r)[2:] for r in median_unit_values(row_measures(comparable_rows(reports))).collect()}
    got = {(r.year, r.commodity_code): tuple(r)[2:] for r in keyed.current_medians(spark, scratch).collect()}
    assert got == want
    some = keyed.changed_groups(spark, scratch, "2")
    assert {k: v for k, v in want.items() if k in {tuple(r) for r in some.collect()}} == {(r.year, r.commodity_code): tuple(r)[2:] for r in keyed.current_medians(spark, scratch, some).collect()}


def test_a_late_report_moves_only_its_own_product_and_year(spark, scratch):
    keyed.receive(spark, scratch, reports_df(spark, HAND_WORKED), "first")
    keyed.receive(spark, scratch, reports_df(spark, [report("import", "bra", "arg", 12000.0, 4000.0)]), "late")
    assert [tuple(r) for r in keyed.changed_groups(spark, scratch, "late").collect()] == [(1995, "010110")]
    assert len(glob.glob(f"{scratch}/reports/slot=*/batch=late")) == 1
    row = keyed.current_retention(spark, scratch).where("year = 1995").first()
    assert (row.rows_before, row.rows_after) == (10, 5)
    assert keyed.current_retention(spark, f"{scratch}/none").agg(F.sum("rows_before")).first()[0] == 0
