"""Small hand-built tables for tests.  Every row is made up for the tests."""

from __future__ import annotations

import datetime as dt

from mirrortrade.schemas import AGREEMENTS_SCHEMA, COUNTRY_GEO_SCHEMA, COUNTRY_PAIRS_SCHEMA, REPORT_SCHEMA

KG = "weight in kilograms"
RELEASED = dt.datetime(1997, 6, 1)


def report(flow, reporter, partner, value, qty, year=1995, product="010110", unit=KG, level=6, released=RELEASED):
    return (level, flow, year, reporter, partner, product, value, unit, qty, released)


def reports_df(spark, rows):
    return spark.createDataFrame(rows, REPORT_SCHEMA)


# The hand-worked case: one product and year, every country but zzz and wld known.
HAND_WORKED = [
    report("export", "arg", "bra", 10000.0, 5000.0),
    report("import", "bra", "arg", 11000.0, 4000.0),
    report("re-export", "arg", "bra", 1000.0, 500.0),
    report("re-import", "bra", "arg", 2000.0, 1000.0),
    report("export", "chl", "bra", 12000.0, 3000.0),
    report("import", "bra", "chl", 15000.0, 3000.0),
    report("re-export", "chl", "bra", 6000.0, 3000.0),
    report("export", "bol", "bra", 24000.0, 4000.0),
    report("import", "bra", "bol", 30000.0, 5000.0),
    report("re-export", "bol", "bra", 48000.0, 4000.0),
    report("export", "zzz", "bra", 40000.0, 4000.0),
    report("import", "bra", "zzz", 44000.0, 4000.0),
    report("export", "can", "bra", 10.0, 5000.0),
    report("import", "bra", "can", 500.0, 5000.0),
    report("export", "deu", "bra", 9000.0, 2000.0),
    report("import", "bra", "deu", 9900.0, 2500.0),
    report("export", "usa", "bra", 5000.0, 2500.0),
    report("import", "bra", "mex", 7000.0, 3500.0),
    report("export", "fra", "bra", None, 3000.0),
    report("export", "arg", "wld", 99999.0, 9999.0),
]

KNOWN = ["arg", "bra", "chl", "bol", "can", "deu", "usa", "mex", "fra"]


def pairs_df(spark, codes=KNOWN, extra=()):
    rows = [(a.upper(), b.upper(), 1000.0 + 10 * i + j, int(i == j + 1), 0, 0)
            for i, a in enumerate(codes) for j, b in enumerate(codes)]
    return spark.createDataFrame(rows + list(extra), COUNTRY_PAIRS_SCHEMA)


def geo_df(spark, codes=KNOWN, extra=()):
    rows = [(c.upper(), int(c in ("bol",))) for c in codes]
    return spark.createDataFrame(rows + list(extra), COUNTRY_GEO_SCHEMA)


def agreements_df(spark, rows):
    return spark.createDataFrame(rows, AGREEMENTS_SCHEMA)
