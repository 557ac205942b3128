import math

import pytest
from builders import HAND_WORKED, geo_df, pairs_df, report, reports_df

from mirrortrade.operators import flows as fl
from mirrortrade.operators import ratios as rt
from mirrortrade.plans import panel as pn
from mirrortrade.sources.reports import clean_reports


@pytest.fixture(scope="module")
def hand(spark):
    return clean_reports(reports_df(spark, HAND_WORKED))


def by_exporter(rows):
    return {r["exporter_iso"]: r for r in rows}


def test_mirror_table_statuses(hand):
    mirror = pn.mirror_table(hand).collect()
    assert len(mirror) == 9
    status = sorted((r["reported_by"] or "") for r in mirror)
    assert status.count("both parties") == 6
    assert status.count("exporter only") == 1
    assert status.count("importer only") == 1
    assert status.count("") == 1


def test_comparability_and_retention(hand):
    assert pn.comparable_rows(hand, [1995]).count() == 4
    ret = {r["year"]: r for r in pn.retention_by_year(hand, [1995, 1996]).collect()}
    assert ret[1995]["rows_before"] == 9 and ret[1995]["rows_after"] == 4
    assert ret[1995]["prop_rows_after_filtering"] == pytest.approx(4 / 9)
    # A requested year without reports has a NULL share.
    assert ret[1996]["prop_rows_after_filtering"] is None and ret[1996]["rows_before"] == 0


def test_medians_ratios_and_weights(hand):
    rows = by_exporter(pn.ratio_rows(hand, [1995]).collect())
    assert set(rows) == {"arg", "chl", "bol", "zzz"}
    first = rows["arg"]
    assert (first["uv_exp"], first["uv_netexp"], first["uv_imp"], first["uv_netimp"]) == (5.0, 10.0, 5.5, 5.5)
    arg, chl, bol = rows["arg"], rows["chl"], rows["bol"]
    assert arg["cif_fob_unit_ratio"] == pytest.approx(1.375)
    assert arg["cif_fob_ratio"] == pytest.approx(1.1)
    assert arg["cif_fob_weights"] == pytest.approx(0.8)
    assert arg["cif_fob_unit_ratio_net"] == pytest.approx(1.5)
    assert arg["cif_fob_ratio_net"] == pytest.approx(1.0)
    assert arg["cif_fob_weights_net"] == pytest.approx(2 / 3)
    assert chl["cif_fob_unit_ratio_net"] == 0.0 and chl["cif_fob_ratio_net"] == pytest.approx(2.5)
    assert chl["cif_fob_weights_net"] == 0.0
    assert bol["cif_fob_unit_ratio_net"] is None
    assert math.isinf(bol["cif_fob_ratio_net"]) and bol["cif_fob_weights_net"] == 0.0


def test_panel_drops_unknown_countries(spark, hand):
    panel = pn.build_panel(hand, pairs_df(spark), geo_df(spark), [1995]).collect()
    assert sorted(r["exporter_iso"] for r in panel) == ["arg", "bol", "chl"]
    assert all(r["uv_exp"] == 5.0 for r in panel)
    assert {r["exporter_iso"]: r["landlocked_reporter"] for r in panel}["bol"] == 1


def test_null_partner_kept_and_null_keys_match(spark):
    # Made-up reports: a NULL partner survives the pseudo-country filter, and
    # NULL product codes on both sides pair with each other.
    rows = [
        report("export", "arg", None, 5000.0, 3000.0),
        report("export", "arg", "bra", 5000.0, 3000.0, product=None),
        report("import", "bra", "arg", 6000.0, 3000.0, product=None),
    ]
    df = clean_reports(reports_df(spark, rows))
    assert fl.drop_pseudo_countries(df).count() == 3
    mirror = pn.mirror_table(df, [1995]).collect()
    null_product = [r for r in mirror if r["commodity_code"] is None]
    assert len(null_product) == 1 and null_product[0]["reported_by"] == "both parties"


def test_repeated_reports_multiply(spark):
    rows = [report("export", "arg", "bra", 5000.0, 3000.0)] * 2 + [report("import", "bra", "arg", 6000.0, 3000.0)] * 2
    df = clean_reports(reports_df(spark, rows))
    assert pn.mirror_table(df, [1995]).count() == 4


def test_nan_counts_as_missing(spark):
    rows = [report("export", "arg", "bra", float("nan"), 3000.0), report("import", "bra", "arg", 6000.0, float("nan"))]
    df = clean_reports(reports_df(spark, rows))
    row = pn.mirror_table(df, [1995]).first()
    assert row["trade_value_usd_exp"] is None and row["qty_imp"] is None
    assert row["reported_by"] == "importer only"


def test_years_never_pair_across(spark):
    rows = [report("export", "arg", "bra", 5000.0, 3000.0, year=1995),
            report("import", "bra", "arg", 6000.0, 3000.0, year=1996)]
    df = clean_reports(reports_df(spark, rows))
    assert sorted((r["year"], r["reported_by"]) for r in pn.mirror_table(df).collect()) == [
        (1995, "exporter only"), (1996, "importer only")]


def test_all_years_equal_stacked_years(spark, hand):
    rows = HAND_WORKED + [report(r[1], r[3], r[4], r[6], r[8], year=1996) for r in HAND_WORKED[:10]]
    df = clean_reports(reports_df(spark, rows))
    p, g = pairs_df(spark), geo_df(spark)
    together = pn.build_panel(df, p, g, [1995, 1996])
    stacked = pn.stack_years(pn.reconcile_year(df, p, g, y) for y in (1995, 1996))
    assert together.exceptAll(stacked).count() == 0 and stacked.exceptAll(together).count() == 0


def test_unit_value_division_rules(spark):
    from mirrortrade.functions.arith import safe_divide

    df = spark.createDataFrame(
        [(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (float("inf"), float("inf")), (1.0, float("inf")), (None, 1.0)],
        "a double, b double",
    )
    got = [r[0] for r in df.select(safe_divide("a", "b")).collect()]
    assert got[0] == float("inf") and got[1] == float("-inf")
    assert got[2] is None and got[3] is None and got[4] == 0.0 and got[5] is None


def test_filter_kg_bounds_are_strict(spark):
    rows = [
        report("export", "arg", "bra", 10.0, 5000.0), report("import", "bra", "arg", 500.0, 5000.0),
        report("export", "chl", "bra", 9000.0, 2000.0), report("import", "bra", "chl", 9900.0, 2500.0),
        report("export", "bol", "bra", 9000.0, 2001.0), report("import", "bra", "bol", 10.5, 2500.0),
    ]
    df = clean_reports(reports_df(spark, rows))
    assert [r["exporter_iso"] for r in pn.comparable_rows(df, [1995]).collect()] == ["bol"]


def test_distinct_units_counts(spark):
    rows = [report("import", "arg", "bra", 1.0, 1.0, level=4, unit=u) for u in ("a", "a", "b", None)]
    df = clean_reports(reports_df(spark, rows))
    got = {r["qty_unit"]: r["rows"] for r in fl.distinct_units(df).collect()}
    assert got == {"a": 2, "b": 1, None: 1}


def test_quantity_weights_rules(spark):
    df = spark.createDataFrame(
        [(None, 5.0, None, None), (0.0, 5.0, None, None), (0.0, 0.0, None, None), (4.0, 5.0, None, None)],
        "qty_imp double, qty_exp double, qty_netimp double, qty_netexp double",
    )
    got = [r["cif_fob_weights"] for r in rt.quantity_weights(df).collect()]
    assert got == [1.0, 0.0, None, pytest.approx(0.8)]


def test_prefix_selection_and_partition_text(spark):
    from mirrortrade.functions.codes import decode_partition_value

    df = spark.createDataFrame([("year=1995", 1.0, 2.0, 3.0, "x")], "k string, uv_a double, cif_b double, z double, r string")
    out = pn.select_by_prefix(df, ["k"], ["uv_", "cif_"], ["r"])
    assert out.columns == ["k", "uv_a", "cif_b", "r"]
    assert out.select(decode_partition_value("k")).first()[0] == "1995"


def test_status_counts_without_the_mirror_table(hand):
    counts = {r["reported_by"]: r["rows"] for r in fl.reported_by_counts(fl.filter_flow(hand)).collect()}
    assert counts == {"both parties": 6, "exporter only": 1, "importer only": 1, None: 1}


def _first_failed_in_mirror_table(mirror):
    """The first failed comparability test of each built mirror row (brute force)."""
    from pyspark.sql import functions as F

    kg = "weight in kilograms"

    def both(a, b):
        return F.coalesce(a & b, F.lit(False))

    reason = (
        F.when(F.col("trade_value_usd_exp").isNull() | F.col("trade_value_usd_imp").isNull(), "not both parties")
        .when(~both(F.col("qty_unit_exp") == kg, F.col("qty_unit_imp") == kg), "unit")
        .when(~both(F.col("trade_value_usd_exp") > 10, F.col("trade_value_usd_imp") > 10), "value")
        .when(~both(F.col("qty_exp") > 2000, F.col("qty_imp") > 2000), "quantity")
        .otherwise("kept")
    )
    return {(r["year"], r["reason"]): r["count"] for r in mirror.groupBy("year", reason.alias("reason")).count().collect()}


def test_comparability_failures_count_what_the_mirror_table_holds(spark, hand):
    # Made-up repeats on both sides of one flow, re-flows, a NULL value, a NULL
    # product and a second year, added to the hand-worked reports.
    extra = [
        report("export", "arg", "bra", 500.0, 3000.0, product="020220"),
        report("export", "arg", "bra", 500.0, 3000.0, product="020220"),
        report("export", "arg", "bra", 5.0, 3000.0, product="020220"),
        report("import", "bra", "arg", 600.0, 3100.0, product="020220"),
        report("import", "bra", "arg", 600.0, 1500.0, product="020220"),
        report("import", "bra", "arg", 600.0, 3100.0, product="020220", unit="number of items"),
        report("re-export", "arg", "bra", 50.0, 100.0, product="020220"),
        report("re-export", "arg", "bra", 40.0, 100.0, product="020220"),
        report("re-import", "bra", "arg", 40.0, 100.0, product="020220"),
        report("export", "chl", "arg", None, 3000.0, product=None),
        report("import", "arg", "chl", 700.0, 3000.0, product=None),
        report("import", "arg", "chl", 700.0, None, product=None),
        report("export", "usa", "mex", 900.0, 2500.0, year=1996),
        report("import", "mex", "usa", 990.0, 2600.0, year=1996),
    ]
    reports = clean_reports(reports_df(spark, HAND_WORKED + extra))
    got = {(r["year"], r["reason"]): r for r in pn.comparability_failures(reports).collect()}
    want = _first_failed_in_mirror_table(pn.mirror_table(reports))
    assert {k: r["rows"] for k, r in got.items()} == want
    for year in {y for y, _ in want}:
        assert sum(r["share"] for (y, _), r in got.items() if y == year) == pytest.approx(1.0)
    kept = sum(n for (_, reason), n in want.items() if reason == "kept")
    assert kept == pn.comparable_rows(reports).count() and kept > 0
    assert {reason for _, reason in want} == {"not both parties", "unit", "value", "quantity", "kept"}
