"""Country code expressions for the dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrortrade.schemas import LEGACY_CODES


def fix_iso_code(c: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Replace a legacy country code by today's code; whole-value matches only."""
    x = F.col(c) if isinstance(c, str) else c
    mapping = LEGACY_CODES if mapping is None else mapping
    expr = None
    for old, new in mapping.items():
        expr = (F.when(x == old, F.lit(new)) if expr is None else expr.when(x == old, F.lit(new)))
    return x if expr is None else expr.otherwise(x)


def report_form(c: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """A dimension code in the form reports use: lowercased, then recoded."""
    x = F.col(c) if isinstance(c, str) else c
    return fix_iso_code(F.lower(x), mapping)


def lowercase_strings(df: DataFrame) -> DataFrame:
    """Lowercase every string column of a table."""
    strings = {f.name: F.lower(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(strings) if strings else df


def unordered_pair(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    """Direction-free pair of codes: (smaller, larger) in binary string order."""
    x = F.col(a) if isinstance(a, str) else a
    y = F.col(b) if isinstance(b, str) else b
    return F.least(x, y), F.greatest(x, y)


def decode_partition_value(c: Column | str) -> Column:
    """The value of a ``key=value`` folder name kept as text: everything after the last '='."""
    x = F.col(c) if isinstance(c, str) else c
    return F.substring_index(x, "=", -1)
