"""Compare a Spark job's rows with its reference SQL run in DuckDB.

Rows are compared as multisets.  Doubles are compared to nine significant
digits, NaN counts as NULL, and timestamps are compared as naive UTC.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["trade_reports", "country_pairs", "country_geo", "trade_agreements"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, sql: str, data_dir: str) -> dict:
    """Differences between the job and the SQL; empty 'missing'/'extra' means equal."""
    cols, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r) for r in spark_df.collect()]
    g, e = normalize(got), normalize(expected)
    return {
        "spark_columns": spark_df.columns,
        "sql_columns": cols,
        "rows": (sum(g.values()), sum(e.values())),
        "missing": list((e - g).elements())[:5],
        "extra": list((g - e).elements())[:5],
    }
