import datetime as dt

from builders import agreements_df, geo_df, pairs_df, report, reports_df

from mirrortrade.operators import geography as geo_ops
from mirrortrade.operators import quality as qa
from mirrortrade.sources.reports import clean_reports


def _rows(spark, codes):
    return spark.createDataFrame(
        [(1995, e, i, "010110", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "both parties") for e, i in codes],
        "year int, exporter_iso string, importer_iso string, commodity_code string, uv_exp double, "
        "uv_netexp double, uv_imp double, uv_netimp double, cif_fob_unit_ratio double, cif_fob_ratio double, "
        "cif_fob_unit_ratio_net double, cif_fob_ratio_net double, cif_fob_weights double, "
        "cif_fob_weights_net double, reported_by string",
    )


def test_legacy_codes_recoded_on_dimensions_only(spark):
    pairs = pairs_df(spark, ["rom", "bra"])
    geo = geo_df(spark, ["rom", "bra"])
    rows = _rows(spark, [("rou", "bra"), ("rom", "bra")])
    panel = geo_ops.add_gravity(rows, pairs, geo).collect()
    assert [r["exporter_iso"] for r in panel] == ["rou"]
    left = geo_ops.add_gravity_left(rows, pairs, geo).collect()
    legacy = [r for r in left if r["exporter_iso"] == "rom"][0]
    assert legacy["dist"] is None and legacy["landlocked_reporter"] is None
    reasons = {r["exporter_iso"]: r["reason"] for r in geo_ops.unmatched_gravity(rows, pairs, geo).collect()}
    assert reasons == {"rom": "pair"}


def test_conflicting_landlocked_flags_double_rows(spark):
    geo = geo_df(spark, ["arg", "bra"], extra=[("ARG", 1), ("ARG", 0)])
    assert geo_ops.distinct_countries(geo).where("iso = 'arg'").count() == 2
    rows = _rows(spark, [("arg", "bra")])
    assert geo_ops.add_gravity(rows, pairs_df(spark, ["arg", "bra"]), geo).count() == 2


def test_code_mapping_whole_values_only(spark):
    pairs = pairs_df(spark, ["rom"], extra=[(" ROM", "ZAR", 1.0, 0, 0, 0)])
    mapping = {r["raw_code"]: r["iso"] for r in geo_ops.code_mapping(pairs, geo_df(spark, ["yug"])).collect()}
    assert mapping == {"ROM": "rou", " ROM": " rom", "ZAR": "cod", "YUG": "scg"}


def test_agreement_flag_is_direction_free(spark):
    panel = _rows(spark, [("bra", "arg"), ("arg", "bra"), ("arg", "chl")])
    agreements = agreements_df(spark, [(1995, "arg", "bra", 1), (1994, "arg", "chl", 1)])
    got = {(r["exporter_iso"], r["importer_iso"]): (r["country1"], r["rta"])
           for r in geo_ops.trade_agreement_flag(panel, agreements).collect()}
    assert got == {("bra", "arg"): ("arg", 1), ("arg", "bra"): ("arg", 1), ("arg", "chl"): ("arg", 0)}


def test_validation_reasons_in_rule_order(spark):
    # Made-up reports, each breaking one rule (or none).
    rows = [
        report("export", "arg", "bra", 1.0, 1.0),
        report("export", "arg", "bra", 1.0, 1.0, level=5),
        report("transit", "arg", "bra", 1.0, 1.0),
        report("export", "ARG", "bra", 1.0, 1.0),
        report("export", "arg", "br", 1.0, 1.0),
        report("export", "arg", None, 1.0, 1.0),
        report("export", "arg", "wld", 1.0, 1.0, product="0101"),
        report("export", "arg", "bra", 1.0, 1.0, unit="tons"),
        report("export", "arg", "bra", -1.0, 1.0),
        report("export", "arg", "bra", 1.0, 1.0, level=4, product="0101"),
    ]
    got = [r["reason"] for r in qa.validate_reports(reports_df(spark, rows)).collect()]
    assert got == [None, "level", "flow", "reporter", "partner", None, "product", "unit", "value", None]


def test_valid_and_rejected_reports_are_stored_apart(spark, scratch):
    # Made-up reports: two valid, two rejected.
    rows = [
        report("export", "arg", "bra", 1.0, 1.0),
        report("export", "arg", "bra", 2.0, 1.0),
        report("transit", "arg", "bra", 1.0, 1.0),
        report("export", "arg", "bra", -1.0, 1.0),
    ]
    valid, quarantine = qa.write_validated(qa.validate_reports(reports_df(spark, rows)), scratch)
    assert sorted(r["trade_value_usd"] for r in spark.read.parquet(valid).collect()) == [1.0, 2.0]
    assert spark.read.parquet(valid).where("reason IS NOT NULL").count() == 0
    assert sorted(r["reason"] for r in spark.read.parquet(quarantine).collect()) == ["flow", "value"]
    # Without rejected rows there is no quarantine folder; the valid table is complete.
    valid, _ = qa.write_validated(qa.validate_reports(reports_df(spark, rows[:2])), scratch + "-clean")
    assert spark.read.parquet(valid).count() == 2


def test_latest_release_wins_and_copies_collapse(spark):
    early, late = dt.datetime(1996, 1, 1), dt.datetime(1999, 1, 1)
    rows = [
        report("export", "arg", "bra", 1.0, 1.0, released=early),
        report("export", "arg", "bra", 1.0, 1.0, released=early),
        report("export", "arg", "bra", 2.0, 1.0, released=late),
        report("export", "arg", None, 3.0, 1.0, released=early),
        report("export", "arg", None, 4.0, 1.0, released=late),
    ]
    got = {r["partner_iso"]: r["trade_value_usd"] for r in qa.latest_reports(clean_reports(reports_df(spark, rows))).collect()}
    assert got == {"bra": 2.0, None: 4.0}
