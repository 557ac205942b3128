import datetime as dt
import os

from builders import HAND_WORKED, geo_df, pairs_df, report, reports_df

from mirrortrade.plans import panel as pn
from mirrortrade.session import local_path
from mirrortrade.sources.reports import clean_reports, read_report_store, write_report_store
from mirrortrade.sources.store import materialize_once, read_panel, write_panel
from mirrortrade.streaming import incremental as inc


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_report_store_round_trip_and_pruning(spark, scratch):
    rows = HAND_WORKED + [report("export", "a b", "bra", 1.0, 1.0), report("export", "x=y/z", "bra", 2.0, 2.0)]
    df = clean_reports(reports_df(spark, rows))
    write_report_store(df, scratch)
    back = read_report_store(spark, scratch)
    assert _same(back, df)
    assert back.schema == df.schema
    pruned = back.where("trade_flow = 'import'")
    assert _same(pruned, df.where("trade_flow = 'import'"))


def test_panel_round_trip_keeps_year_first(spark, scratch):
    panel = pn.build_panel(clean_reports(reports_df(spark, HAND_WORKED)), pairs_df(spark), geo_df(spark), [1995])
    write_panel(panel, scratch)
    back = read_panel(spark, scratch)
    assert back.columns[0] == "year" and _same(back, panel)
    assert read_panel(spark, scratch, [1996]).count() == 0


def test_materialize_once_reuses_and_rebuilds_unmarked(spark, scratch):
    calls = []

    def build(folder):
        calls.append(folder)
        spark.range(3).write.parquet(f"{folder}/t")

    first, built = materialize_once(spark, scratch, build)
    again, rebuilt = materialize_once(spark, scratch, build)
    assert built and not rebuilt and first == again and len(calls) == 1
    # A build stopped before its mark leaves a folder that readers never see.
    store2 = scratch + "-2"
    spark.range(1).write.parquet(f"{store2}/vhalf/t")
    folder, built = materialize_once(spark, store2, build)
    assert built and folder != f"{store2}/vhalf"
    assert spark.read.parquet(f"{folder}/t").count() == 3


def test_upsert_equals_full_build_and_replay_is_idempotent(spark, scratch):
    base = HAND_WORKED + [report(r[1], r[3], r[4], r[6], r[8], year=1996) for r in HAND_WORKED]
    late = [report("import", "bra", "usa", 5600.0, 2600.0, released=dt.datetime(2001, 1, 1))]
    p, g = pairs_df(spark), geo_df(spark)
    inc.upsert_batch(spark, scratch, reports_df(spark, base), "0", p, g)
    inc.upsert_batch(spark, scratch, reports_df(spark, late), "1", p, g)
    inc.upsert_batch(spark, scratch, reports_df(spark, late), "1", p, g)
    full = pn.build_panel(clean_reports(reports_df(spark, base + late)), p, g)
    assert _same(inc.stored_panel(spark, scratch), full)
    ret = {r["year"]: r for r in inc.stored_retention(spark, scratch).collect()}
    assert ret[1995]["rows_after"] == 5 and ret[1990]["prop_rows_after_filtering"] is None


def test_stream_resumes_from_checkpoint(spark, scratch):
    p, g = pairs_df(spark), geo_df(spark)
    source = f"{scratch}/arrivals"
    store = f"{scratch}/store"
    first = HAND_WORKED[:10]
    second = HAND_WORKED[10:]
    reports_df(spark, first).coalesce(1).write.parquet(f"{source}/part-0")
    inc.start_panel_stream(spark, f"{source}/*", store, f"{store}/checkpoint", p, g).awaitTermination()
    reports_df(spark, second).coalesce(1).write.parquet(f"{source}/part-1")
    inc.start_panel_stream(spark, f"{source}/*", store, f"{store}/checkpoint", p, g).awaitTermination()
    full = pn.build_panel(clean_reports(reports_df(spark, HAND_WORKED)), p, g)
    assert _same(inc.stored_panel(spark, store), full)
    batches = [n for n in os.listdir(local_path(inc.received_path(store))) if n.startswith("batch=")]
    assert len(batches) == 2


def test_panel_from_the_report_store_equals_the_flat_table(spark, scratch):
    from mirrortrade.sources.reports import read_reports

    flat = clean_reports(reports_df(spark, HAND_WORKED))
    write_report_store(flat, scratch)
    stored = read_reports(spark, scratch)
    years = [1995]
    assert _same(pn.build_panel(stored, pairs_df(spark), geo_df(spark), years),
                 pn.build_panel(flat, pairs_df(spark), geo_df(spark), years))
    plan = pn.mirror_table(stored, years)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(aggregate_level" in plan


def test_new_report_files_show_up_in_the_next_build_and_nothing_stays_cached(spark, scratch):
    from builders import HAND_WORKED, geo_df, pairs_df, reports_df

    from mirrortrade.plans.panel import build_panel
    from mirrortrade.sources.reports import read_reports

    reports_df(spark, HAND_WORKED).write.parquet(scratch)
    cached = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before = cached()
    build = lambda: build_panel(read_reports(spark, scratch), pairs_df(spark), geo_df(spark), [1995]).count()
    first = build()
    reports_df(spark, HAND_WORKED).write.mode("append").parquet(scratch)
    assert first > 0 and build() > first
    assert cached() == before


def test_empty_codes_survive_the_report_store(spark, scratch):
    from builders import HAND_WORKED, reports_df
    from pyspark.sql import functions as F

    from mirrortrade.sources.reports import read_report_store, write_report_store

    for code in ("", "=", "a/b=c"):
        odd = reports_df(spark, HAND_WORKED).withColumn("reporter_iso", F.lit(code))
        write_report_store(odd, f"{scratch}/{len(code)}")
        assert {r[0] for r in read_report_store(spark, f"{scratch}/{len(code)}").select("reporter_iso").collect()} == {code}


def test_a_job_leaves_the_overwrite_mode_alone(spark, small_dir):
    from mirrortrade import jobs

    name = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(name)
    jobs.reported_by(spark, small_dir).count()
    assert spark.conf.get(name) == before == "STATIC"


def test_releases_keep_earlier_versions(spark, scratch):
    """Models fitted on a panel that batches keep current; a new version leaves the one before as it was."""
    from mirrortrade.plans.stored import released_coefficients, store_release, stored_panel

    p, g, folders = pairs_df(spark), geo_df(spark), []
    received, store = f"{scratch}/received", f"{scratch}/releases"
    later = [report(r[1], r[3], r[4], r[6], r[8], year=1996) for r in HAND_WORKED]
    first = None
    for name, rows in (("a", HAND_WORKED), ("b", later)):
        inc.upsert_batch(spark, received, reports_df(spark, rows), name, p, g)
        folders.append(store_release(spark, store, inc.stored_panel(spark, received), inc.stored_retention(spark, received)))
        got = released_coefficients(spark, store).toPandas()
        first = got if first is None else first
    assert len(got[got["version"] == 1]) == len(first) and set(got["version"]) == {1, 2} and set(got["model"]) == {1, 2, 3, 4}
    assert 0 < 2 * stored_panel(spark, folders[0]).count() == stored_panel(spark, folders[1]).count()


def test_retention_alone_needs_no_dimensions(spark, scratch):
    inc.upsert_batch(spark, scratch, reports_df(spark, HAND_WORKED), "0")
    kept = {r.year: r.rows_after for r in inc.stored_retention(spark, scratch).collect()}
    assert kept[1995] == 4 and not os.path.exists(local_path(inc.panel_path(scratch)))


def test_the_panel_store_keeps_the_medians_of_all_comparable_rows(spark, scratch):
    from mirrortrade.operators.ratios import median_unit_values, row_measures
    from mirrortrade.plans.stored import store_panel, stored_medians

    reports = clean_reports(reports_df(spark, HAND_WORKED))
    folder, _ = store_panel(spark, scratch, reports, pairs_df(spark), geo_df(spark), [1995])
    kept = stored_medians(spark, folder)
    assert kept.count() > 0 and _same(kept, median_unit_values(row_measures(pn.comparable_rows(reports, [1995]))))
