"""Reporter reliability, harmonised figures and origins of re-exports, on numbers made up for these tests."""

import math

import numpy as np
import pytest
from builders import report, reports_df

from mirrortrade.operators.effects import pair_moments, two_way_effects
from mirrortrade.plans.origins import made_by_origin, reexport_origins
from mirrortrade.plans.reliability import harmonise, reporter_quality

FLOWS = "year int, exporter_iso string, importer_iso string, commodity_code string, exporter_value_usd double, importer_fob_usd double"


def _flows(seed=1, countries=9, rows=300):
    """Two groups of countries that never trade with each other, and rows without usable values."""
    rng = np.random.default_rng(seed)
    out = []
    for k in range(rows):
        group = k % 2
        i, j = rng.integers(0, countries, 2)
        own = float(np.exp(rng.normal(9, 1)))
        out.append((1995, f"e{group}{i}", f"m{group}{j}", str(k), own, own * float(np.exp(rng.normal(0.1 * i - 0.05 * j, 0.1 + 0.05 * i)))))
    return out + [(1995, "e00", "m00", "x", 10.0, 50.0), (1995, "e99", "m00", "x", None, 50.0), (1995, "e00", "m99", "x", math.inf, 50.0), (1995, "e00", None, "x", 90.0, None)]


def test_quality_matches_a_regression_on_dummies(spark):
    rows = _flows()
    used = [r for r in rows if r[4] and r[5] and 10 < r[4] < math.inf]
    exporters, importers = sorted({r[1] for r in used}), sorted({r[2] for r in used})
    x = np.array([[float(r[1] == c) for c in exporters] + [float(r[2] == c) for c in importers] for r in used])
    d = np.log([r[5] / r[4] for r in used])
    effects = np.linalg.pinv(x) @ d  # the smallest of all least-squares solutions
    squares = (d - x @ effects) ** 2
    got = {(r.role, r.iso): r for r in reporter_quality(spark.createDataFrame(rows, FLOWS)).collect()}
    assert set(got) == {("exporter", c) for c in exporters} | {("importer", c) for c in importers}
    for k, key in enumerate([("exporter", c) for c in exporters] + [("importer", c) for c in importers]):
        mine = x[:, k] > 0
        assert got[key].flows == mine.sum()
        assert got[key].effect == pytest.approx(effects[k], abs=1e-10)
        assert got[key].error_variance == pytest.approx((squares[mine].sum() + squares.mean()) / (mine.sum() + 1), abs=1e-12)


def test_effects_without_rows_and_with_very_uneven_pairs(spark):
    none = spark.createDataFrame([], FLOWS)
    assert reporter_quality(none).count() == 0
    rows = spark.createDataFrame([("a", "x", 1.0)] * 3000 + [("a", "y", 2.0), ("b", "y", 4.0)], "l string, r string, v double")
    left, right = two_way_effects(pair_moments(rows, "l", "r", "v"))
    assert np.allclose([left[0] + right[0], left[0] + right[1], left[1] + right[1]], [1, 2, 4], atol=1e-12)
    assert left.sum() == pytest.approx(right.sum())


def test_harmonised_figures(spark):
    flows = [(1995, "a", "b", "p", 100.0, 200.0), (1995, "a", "b", None, 100.0, None), (1995, "a", "z", "p", 100.0, 200.0), (1995, "c", "d", "p", 0.3, 0.3), (1995, "c", "d", "q", None, None)]
    kilograms = [(1995, "a", "b", "p", 10.0, 30.0), (1995, "a", "b", None, None, 7.0)]
    quality = [("a", "exporter", 5, 0.0, 1.0), ("b", "importer", 5, 0.0, 3.0), ("c", "exporter", 1, 0.0, 0.0), ("d", "importer", 1, 0.0, 0.0)]
    got = harmonise(
        spark.createDataFrame(flows, FLOWS),
        spark.createDataFrame(kilograms, "year int, exporter_iso string, importer_iso string, commodity_code string, exporter_kg double, importer_kg double"),
        spark.createDataFrame(quality, "iso string, role string, flows long, effect double, error_variance double"),
    )
    assert {tuple(r)[1:] for r in got.collect()} == {
        ("a", "b", "p", 0.75, 125.0, 15.0), ("a", "b", None, 0.75, 100.0, 7.0), ("a", "z", "p", 0.5, 150.0, None),
        ("c", "d", "p", 0.5, 0.3, None), ("c", "d", "q", 0.5, None, None),
    }


def _followed(imports, passed_on, steps=4000):
    """Goods followed from seller to seller, one step at a time."""
    total = imports.sum(axis=1)
    made, moving = np.zeros_like(imports), imports.copy()
    for _ in range(steps):
        made += moving * (1 - passed_on)
        moving = (moving * passed_on) @ (imports / np.where(total > 0, total, 1)[:, None])
    return made


def test_origins_match_following_the_goods():
    rng = np.random.default_rng(4)
    for _ in range(20):
        imports = rng.random((7, 7)) * (rng.random((7, 7)) < 0.4)
        passed_on = np.where(imports.sum(axis=1) > 0, rng.choice([0, 0.3, 0.9, 1.0], 7), 0)
        assert np.allclose(made_by_origin(imports, passed_on), _followed(imports, passed_on), atol=1e-6)
    circle = np.array([[0, 5.0, 0], [5.0, 0, 0], [3.0, 0, 0]])
    assert made_by_origin(circle, np.array([1.0, 1.0, 0])).sum() == 0


def test_reexports_are_traced_by_product_and_year(spark):
    rows = [
        report("import", "nld", "bra", 100.0, 1.0), report("import", "deu", "nld", 80.0, 1.0),
        report("export", "nld", "deu", 60.0, 1.0), report("re-export", "nld", "deu", 45.0, 1.0),
        report("import", "deu", "nld", 10.0, 1.0, product="020202"), report("import", "deu", None, 10.0, 1.0), report("import", "deu", "fra", 0.4, 1.0),
    ]
    got = {(r.importer_iso, r.origin_iso): (r.declared_usd, r.origin_usd) for r in reexport_origins(reports_df(spark, rows)).collect()}
    assert got == {("nld", "bra"): (100.0, 100.0), ("deu", "nld"): (90.0, pytest.approx(30.0)), ("deu", "bra"): (0.0, pytest.approx(60.0))}
