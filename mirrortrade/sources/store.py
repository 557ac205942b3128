"""Stored results that later runs reuse: build once, publish with a completion mark.

A store is a folder.  Each build writes into a fresh version sub-folder and,
only when every table of the build is written, appends one row to the
store's ``marks`` table naming that version.  Readers take the newest marked
version.  A run stopped midway leaves an unmarked version that no reader ever
sees, so the next run simply builds again; nothing is deleted, and a reader
never mixes rows of two builds.

Tables that are refreshed in place (the panel under incremental updates) are
partitioned by year and rewritten with dynamic partition overwrite, so only
the partitions a batch touches are replaced.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrortrade.schemas import PANEL_COLUMNS, PANEL_SCHEMA
from mirrortrade.session import fresh_folder

MARK_SCHEMA = T.StructType(
    [T.StructField("version", T.StringType()), T.StructField("finished_at", T.TimestampType())]
)


def complete_versions(spark: SparkSession, store: str) -> list[str]:
    """The versions of ``store`` marked complete, oldest first."""
    try:
        marks = spark.read.schema(MARK_SCHEMA).parquet(f"{store}/marks")
        return [r.version for r in marks.orderBy("finished_at", "version").collect()]  # one row per build
    except AnalysisException:
        return []


def latest_version(spark: SparkSession, store: str) -> str | None:
    """The newest version of ``store`` marked complete, or None."""
    return next(reversed(complete_versions(spark, store)), None)


def mark_complete(spark: SparkSession, store: str, version: str) -> None:
    """Publish ``version``: the last write of a build."""
    row = [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, MARK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/marks")


def new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("v%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def materialize_once(spark: SparkSession, store: str, build: Callable[[str], None], refresh: bool = False) -> tuple[str, bool]:
    """Reuse the newest complete version of ``store``, or build and publish one.

    ``build(folder)`` must write every table of the result under ``folder``.
    ``refresh`` builds a new version beside the old ones, for changed input.
    Returns the version folder and whether it was built by this call.
    """
    version = None if refresh else latest_version(spark, store)
    if version is not None:
        return f"{store}/{version}", False
    version = new_version()
    folder = f"{store}/{version}"
    build(folder)
    mark_complete(spark, store, version)
    return folder, True


def write_panel(panel: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the panel as Parquet, one folder per year.

    Rows are rebalanced by year, so each year is written by few tasks;
    adaptive execution splits a year that holds a large share of the rows over
    several tasks and merges small ones.
    """
    (
        panel.select(*PANEL_COLUMNS)
        .hint("rebalance", "year")
        .sortWithinPartitions("year")
        .write.mode(mode)
        .partitionBy("year")
        .parquet(path)
    )


def read_panel(spark: SparkSession, path: str, years: list[int] | None = None) -> DataFrame:
    """Read a year-partitioned panel back with the declared schema, year first.

    A filter on ``years`` prunes partitions before any file is opened.
    """
    df = spark.read.schema(PANEL_SCHEMA).parquet(path)
    if years is not None:
        df = df.where(F.col("year").isin(list(years)))
    return df.select(*PANEL_COLUMNS)


def write_by_year(rows: DataFrame, path: str) -> None:
    """Write a new table with one folder per year, each written by few tasks."""
    rows.hint("rebalance", "year").write.partitionBy("year").parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)



def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder under the work root and read them back.

    Cuts the lineage without a cache: nothing stays in the session, a lost
    executor costs no recomputation, and the result has a known size.
    """
    spark = rows.sparkSession
    folder = fresh_folder(spark, name)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
