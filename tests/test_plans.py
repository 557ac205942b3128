"""The physical plans have the shape the design relies on."""

from builders import HAND_WORKED, geo_df, pairs_df, report, reports_df
from pyspark.sql import functions as F

from mirrortrade.operators import flows as fl
from mirrortrade.plans import panel as pn
from mirrortrade.sources.reports import read_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filters_reach_the_scan(spark, small_dir):
    df = fl.filter_flow(read_reports(spark, f"{small_dir}/trade_reports.parquet"))
    scan = [line for line in _plan(df).splitlines() if "FileScan parquet" in line][0]
    assert "DataFilters: [isnotnull(aggregate_level" in scan and "(aggregate_level#" in scan
    # Column pruning: the release time is never read for the mirror join.
    assert "released_at" not in scan


def test_panel_joins_dimensions_by_broadcast_and_uses_no_python(spark):
    df = pn.build_panel(reports_df(spark, HAND_WORKED), pairs_df(spark), geo_df(spark), [1995])
    df.collect()
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") >= 4
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_mirror_join_becomes_inner_under_the_comparability_filter(spark, small_dir):
    df = pn.comparable_rows(read_reports(spark, f"{small_dir}/trade_reports.parquet"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "FullOuter" not in plan


def test_failure_counts_never_build_the_mirror_table(spark, small_dir):
    df = pn.comparability_failures(read_reports(spark, f"{small_dir}/trade_reports.parquet"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in optimized
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1


def test_mirror_table_scans_and_shuffles_each_report_side_once(spark, small_dir):
    df = pn.mirror_table(read_reports(spark, f"{small_dir}/trade_reports.parquet"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df.write.format("noop").mode("overwrite").save()
        final = _plan(df).split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    # Exports and imports for the left join, imports and export keys for the
    # anti join, re-exports, re-imports; the mirror rows keep the partitioning
    # of K, so the re-flow joins shuffle nothing else.
    assert final.count("FileScan parquet") == 6
    assert final.count("Exchange hashpartitioning") == 6


def test_mirror_join_sorts_by_a_number_and_the_panel_stores_no_units(spark, small_dir):
    reports = read_reports(spark, f"{small_dir}/trade_reports.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sorts = [line.split("Sort [")[1] for line in _plan(pn.comparable_rows(reports)).splitlines() if "Sort [" in line]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorts and all("xxhash64" in line.split(" ASC")[0] for line in sorts)
    assert "qty_unit_exp" not in _plan(pn.ratio_rows(reports))


def test_flows_with_the_same_packed_key_stay_apart(spark):
    codes = [(f"x{i:04d}", "bra", 1995, "010110") for i in range(2000)]
    flows = spark.createDataFrame(codes, "exporter_iso string, importer_iso string, year int, commodity_code string").alias("f")
    shared = flows.groupBy(fl._packed("f").alias("k")).agg(F.collect_list("exporter_iso").alias("codes")).where("size(codes) > 1")
    one, other = shared.first()["codes"][:2]
    rows = reports_df(spark, [report("export", one, "bra", 1.0, 1.0), report("import", "bra", other, 2.0, 1.0)])
    assert {r.reported_by for r in pn.mirror_table(rows, [1995]).collect()} == {"exporter only", "importer only"}


def test_a_dominant_key_is_split_over_several_tasks(spark):
    one_of_each = [report("import", "bra", "arg", 11.0, 4.0), report("re-export", "arg", "bra", 1.0, 5.0), report("re-import", "bra", "arg", 2.0, 1.0)]
    others = [report("export", "arg", "bra", 5.0, 5.0, product=f"{i:06d}") for i in range(50)]
    copies = reports_df(spark, [report("export", "arg", "bra", 0.0, 5000.0)]).crossJoin(spark.range(0, 40_000, 1, 8))
    hot = copies.withColumn("trade_value_usd", F.rand(1)).drop("id")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        df = fl.join_flows(hot.unionByName(reports_df(spark, one_of_each + others)))
        assert len(df.collect()) == 40_050
        final = _plan(df).split("== Initial Plan ==")[0]
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert final.count("skew=true") >= 3
