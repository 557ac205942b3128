"""Reading and ingesting trade reports.

Reports are read with a declared schema, never inferred.  NaN in a value or
quantity counts as a missing figure and becomes NULL at the source, so that no
later comparison or aggregate can treat it as a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrortrade.functions.arith import nan_to_null
from mirrortrade.schemas import REPORT_COLUMNS, REPORT_PARTITIONS, REPORT_SCHEMA


def clean_reports(df: DataFrame) -> DataFrame:
    """Declared column order and types, with NaN figures as NULL."""
    casts = {f.name: F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMA.fields}
    out = df.withColumns(casts).select(*REPORT_COLUMNS)
    return out.withColumns({c: nan_to_null(c) for c in ("trade_value_usd", "qty")})


def _folder_value(name: str) -> Column:
    """A text as a folder value: an empty one would be read back as NULL, so it gets a sign."""
    return F.when(F.col(name).rlike("^=*$"), F.concat(F.lit("="), F.col(name))).otherwise(F.col(name)).alias(name)


def _original_value(name: str) -> Column:
    return F.when(F.col(name).rlike("^=+$"), F.substring(F.col(name), 2, 1 << 20)).otherwise(F.col(name)).alias(name)


_TEXT_FOLDERS = ("trade_flow", "reporter_iso")


def folder_values(rows: DataFrame) -> DataFrame:
    """Text partition columns as they are named in the store's folders."""
    return rows.withColumns({c: _folder_value(c) for c in _TEXT_FOLDERS})


def original_values(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: _original_value(c) for c in _TEXT_FOLDERS})


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Open a report table (a Parquet file or folder) with the declared schema.

    Works for flat files and for stores partitioned by ``REPORT_PARTITIONS``:
    partition discovery restores the partition columns with the declared types,
    and filters on them prune folders before any file is opened.
    """
    raw = spark.read.schema(REPORT_SCHEMA).parquet(path)
    return clean_reports(raw)


def write_report_store(reports: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store reports partitioned like the source layout: level, flow, year, reporter.

    Rows are rebalanced by the partition columns, so each folder is written
    by few tasks; adaptive execution splits a folder that holds a large share
    of the rows (a dominant reporter) over several tasks and merges small ones.
    """
    (
        folder_values(reports)
        .hint("rebalance", *REPORT_PARTITIONS)
        .sortWithinPartitions(*REPORT_PARTITIONS)
        .write.mode(mode)
        .partitionBy(*REPORT_PARTITIONS)
        .parquet(path)
    )


def read_report_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store written by :func:`write_report_store` back in declared form, empty codes included."""
    return original_values(read_reports(spark, path))
