import math
import random

import pytest
from pyspark.sql import functions as F

from mirrortrade.operators.median import approx_grouped_median, grouped_median, near_middle, value_counts


def _frame(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    for g in range(6):
        n = [1, 2, 57, 300, 1201, 40][g]
        for _ in range(n):
            v = rnd.choice([rnd.lognormvariate(0, 1), float(rnd.randint(0, 5)), None, float("inf")])
            w = rnd.choice([rnd.random(), None])
            rows.append((g, v, w))
    # A group of only NULLs in the first column.
    rows += [(9, None, 1.0), (9, None, 3.0)]
    return spark.createDataFrame(rows, "g int, v double, w double")


def _exact(df):
    return {r["g"]: (r["v"], r["w"]) for r in df.groupBy("g").agg(F.median("v").alias("v"), F.median("w").alias("w")).collect()}


@pytest.mark.parametrize("slices", [None, 50, 3])
def test_matches_exact_median_on_every_path(spark, slices):
    df = _frame(spark)
    got = {r["g"]: (r["v"], r["w"]) for r in grouped_median(df, ["g"], ["v", "w"], slices=slices).collect()}
    want = _exact(df)
    assert set(got) == set(want)
    for g, (v, w) in want.items():
        assert got[g][0] == (pytest.approx(v) if v is not None and v != float("inf") else v)
        assert got[g][1] == (pytest.approx(w) if w is not None else w)


def test_infinity_is_largest_and_averages_to_infinity(spark):
    df = spark.createDataFrame([(1, 1.0), (1, float("inf")), (2, float("inf")), (2, float("inf"))], "g int, v double")
    for hot in (None, 3):
        got = {r["g"]: r["v"] for r in grouped_median(df, ["g"], ["v"], slices=hot).collect()}
        assert got == {1: float("inf"), 2: float("inf")}


def test_heavy_ties_in_a_hot_group(spark):
    rows = [(1, 5.0)] * 500 + [(1, 1.0)] * 200 + [(1, 9.0)] * 301
    df = spark.createDataFrame(rows, "g int, v double")
    assert grouped_median(df, ["g"], ["v"], slices=10).first()["v"] == 5.0


@pytest.mark.parametrize("slices", [None, 5])
def test_null_group_keys_take_the_same_paths(spark, slices):
    rnd = random.Random(11)
    rows = [(None, "a", rnd.lognormvariate(0, 1)) for _ in range(301)]
    rows += [(1, None, rnd.lognormvariate(0, 1)) for _ in range(120)]
    rows += [(None, None, float(rnd.randint(0, 9))) for _ in range(64)]
    rows += [(2, "b", 3.0), (2, "b", 4.0)]
    df = spark.createDataFrame(rows, "g int, h string, v double")
    got = {(r["g"], r["h"]): r["v"] for r in grouped_median(df, ["g", "h"], ["v"], slices=slices).collect()}
    want = {(r["g"], r["h"]): r["v"] for r in df.groupBy("g", "h").agg(F.median("v").alias("v")).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_approximate_median_rank_is_within_the_stated_error(spark):
    rnd = random.Random(5)
    groups = {
        1: [4.0],
        2: [1.0, float("inf")],
        3: [rnd.choice([1.0, 2.0, 2.0, 3.0]) for _ in range(501)],
        4: [rnd.lognormvariate(0, 2) for _ in range(20000)] + [float("inf")] * 30,
        5: [float(i) for i in range(7)],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [(1, None), (6, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r for r in approx_grouped_median(df, ["g"], "v", "m", rank_error=0.01).collect()}
    assert set(got) == set(groups)
    for g, vs in groups.items():
        vs = sorted(vs)
        n = len(vs)
        assert got[g]["n"] == n
        m = got[g]["m"]
        assert m in vs
        # 1-based ranks the value occupies (ties occupy a run of ranks).
        first, last = vs.index(m) + 1, n - vs[::-1].index(m)
        bound = math.ceil(0.01 * n)
        assert first - bound <= n / 2 <= last + bound, (g, m, first, last)
    assert got[1]["m"] == 4.0


def test_approximate_unit_value_medians_of_the_tables(spark, small_dir):
    from collections import defaultdict

    from oracle_compare import duckdb_rows

    from mirrortrade import jobs
    from mirrortrade.oracles import oracle_queries

    cols, rows = duckdb_rows(oracle_queries()["unit_values"], small_dir)
    year, product, uv = cols.index("year"), cols.index("commodity_code"), cols.index("unit_value_exp")
    groups = defaultdict(list)
    for r in rows:
        if r[uv] is not None:
            groups[(r[year], r[product])].append(r[uv])
    got = {(r["year"], r["commodity_code"]): r for r in jobs.approx_median_unit_values(spark, small_dir).collect()}
    assert set(got) == set(groups)
    for key, vs in groups.items():
        vs = sorted(vs)
        n, m = len(vs), got[key]["uv_exp_approx"]
        assert got[key]["n"] == n and m in vs
        first, last = vs.index(m) + 1, n - vs[::-1].index(m)
        assert first - math.ceil(0.01 * n) <= n / 2 <= last + math.ceil(0.01 * n)


def test_repeats_that_begin_below_the_median(spark):
    rows = [(1, float(i)) for i in range(500)] + [(1, 499.5)] * 501 + [(None, 2.0), (None, float("inf"))]
    got = {r["g"]: r["v"] for r in grouped_median(spark.createDataFrame(rows, "g int, v double"), ["g"], ["v"], slices=7).collect()}
    assert got == {1: 499.5, None: float("inf")}


def test_only_values_near_the_middle_are_ordered(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.choice([-1, 1, 1]) * rnd.lognormvariate(0, 2)) for g in (None, 1) for _ in range(3000)]
    rows += [(2, v) for v in (-math.inf, -5e-324, 0.0, 5e-324, math.inf, math.nan)] + [(3, -2.0), (3, 1e300)]
    df = spark.createDataFrame(rows, "g int, v double")
    left = near_middle(value_counts(df, ["g"], ["v"]), ["g", "measure"])
    assert left.count() < 600 and left.agg(F.sum("copies")).first()[0] == len(rows)
    got = {r["g"]: r["v"] for r in grouped_median(df, ["g"], ["v"]).collect()}
    assert got == {r["g"]: pytest.approx(r["v"], abs=0) for r in df.groupBy("g").agg(F.median("v").alias("v")).collect()}
