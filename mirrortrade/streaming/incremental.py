"""Keep the stored panel and retention table current as reports arrive.

Reports arrive late, sometimes years after the trade they describe, and a late
report changes the medians and mirror pairs of its own year only: every join
of the reconciliation carries the year in its key and medians are taken per
year and product.  So an arriving batch is handled by

1. storing the batch under its own batch id in the store of received reports
   (partitioned by year, so a rebuild reads only the years it needs);
2. finding the years the batch touches;
3. rebuilding those years from every report received so far and replacing
   just their partitions of the panel and of the retention table (dynamic
   partition overwrite).

Writing a batch under its id makes a replayed batch overwrite itself instead
of adding its rows twice, so the stream below is exactly-once together with
its checkpoint: after a restart Structured Streaming replays the unfinished
batch and continues where the checkpoint left off.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mirrortrade.plans.panel import build_panel, retention_by_year
from mirrortrade.schemas import (
    PANEL_COLUMNS,
    PANEL_SCHEMA,
    PANEL_YEARS,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    RETENTION_SCHEMA,
)
from mirrortrade.sources.reports import clean_reports
from mirrortrade.sources.store import read_panel


def received_path(store: str) -> str:
    return f"{store}/received"


def panel_path(store: str) -> str:
    return f"{store}/panel"


def retention_path(store: str) -> str:
    return f"{store}/retention"


def receive_batch(batch: DataFrame, store: str, batch_id: str) -> None:
    """Store one batch of reports under its id, partitioned by year."""
    (
        clean_reports(batch)
        .sortWithinPartitions("year")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(f"{received_path(store)}/batch={batch_id}")
    )


def received_reports(spark: SparkSession, store: str, years: Iterable[int] | None = None) -> DataFrame:
    """Every report received so far; a year filter prunes partitions."""
    schema = T.StructType(REPORT_SCHEMA.fields + [T.StructField("batch", T.StringType())])
    try:
        df = spark.read.schema(schema).option("basePath", received_path(store)).parquet(received_path(store))
    except AnalysisException:
        return spark.createDataFrame([], REPORT_SCHEMA)
    if years is not None:
        df = df.where(F.col("year").isin([int(y) for y in years]))
    return df.select(*REPORT_COLUMNS)


def stored_retention(spark: SparkSession, store: str, years: Iterable[int] = PANEL_YEARS) -> DataFrame:
    """The retention table with a row for every requested year (NULL share when empty)."""
    years = [int(y) for y in years]
    try:
        stored = spark.read.schema(RETENTION_SCHEMA).parquet(retention_path(store))
    except AnalysisException:
        stored = spark.createDataFrame([], RETENTION_SCHEMA)
    all_years = spark.createDataFrame([(y,) for y in years], "year int")
    out = all_years.join(stored, "year", "left")
    return out.select(
        "year",
        F.col("prop_rows_after_filtering"),
        F.coalesce(F.col("rows_before"), F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce(F.col("rows_after"), F.lit(0)).cast("long").alias("rows_after"),
    )


def stored_panel(spark: SparkSession, store: str) -> DataFrame:
    """The maintained panel; empty before the first batch."""
    try:
        return read_panel(spark, panel_path(store))
    except AnalysisException:
        return spark.createDataFrame([], PANEL_SCHEMA)


def refresh_years(spark: SparkSession, store: str, years: Iterable[int], pairs: DataFrame | None, geo: DataFrame | None,
                  panel_years: Iterable[int] = PANEL_YEARS) -> None:
    """Rebuild the given years of the panel and retention table from all received reports.

    Without the dimensions ``pairs`` and ``geo`` only the retention table is kept.
    """
    wanted = sorted({int(y) for y in years} & {int(y) for y in panel_years})
    if not wanted:
        return
    reports = received_reports(spark, store, wanted)
    tables = {retention_path(store): retention_by_year(reports, wanted).coalesce(1)}
    if pairs is not None and geo is not None:
        tables[panel_path(store)] = build_panel(reports, pairs, geo, wanted).select(*PANEL_COLUMNS).hint("rebalance", "year")
    for path, rows in tables.items():
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)


def upsert_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: str, pairs: DataFrame | None = None,
                 geo: DataFrame | None = None, panel_years: Iterable[int] = PANEL_YEARS) -> list[int]:
    """Receive one batch and refresh the years it touches (see :func:`refresh_years`); returns those years."""
    receive_batch(batch, store, batch_id)
    # A table the caller cached from the received store no longer describes it.
    spark.catalog.refreshByPath(received_path(store))
    arrived = spark.read.schema(REPORT_SCHEMA).parquet(f"{received_path(store)}/batch={batch_id}")
    years = [r[0] for r in arrived.select("year").distinct().collect() if r[0] is not None]
    refresh_years(spark, store, years, pairs, geo, panel_years)
    return sorted(years)


def start_panel_stream(spark: SparkSession, source: str, store: str, checkpoint: str, pairs: DataFrame | None = None,
                       geo: DataFrame | None = None, files_per_batch: int = 1, available_now: bool = True,
                       panel_years: Iterable[int] = PANEL_YEARS) -> StreamingQuery:
    """Stream report files from ``source`` into the stored panel and retention table.

    Files are taken oldest first, ``files_per_batch`` per micro-batch; every
    micro-batch is upserted as above.  ``checkpoint`` holds the stream's
    progress, so a restarted stream resumes after the last finished batch.
    """
    panel_years = list(panel_years)
    stream = (
        spark.readStream.schema(REPORT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.sparkSession, store, batch, str(batch_id), pairs, geo, panel_years)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
