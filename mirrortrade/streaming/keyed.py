"""Retention shares and medians kept current by flow key as reports arrive.

A report changes only the mirror rows of its own flow.  So for the flows of an
arriving batch, and no others, the mirror rows are worked out without and with
the batch.  The difference is stored under the batch's id: rows before and after
the comparability filter by year, and how often each unit value occurs by year
and product.  Differences add up, so the current figures are sums of what the
batches left, and a replayed batch replaces its own part.

    store/reports/slot=.../batch=...    received reports; a flow lies in one slot
    store/retention/batch=...
    store/values/batch=...
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mirrortrade.operators.median import median_of_counts, value_counts
from mirrortrade.operators.ratios import MEDIAN_GROUP, row_measures
from mirrortrade.plans.panel import comparable_rows, flow_keyed, retention_by_year
from mirrortrade.schemas import FLOW_KEY, MEDIAN_COLUMNS, PANEL_YEARS, PRODUCT_LEVEL, REPORT_COLUMNS, REPORT_SCHEMA, RETENTION_SCHEMA
from mirrortrade.sources.reports import clean_reports
from mirrortrade.sources.store import stored

#: Parts that the received reports are filed in; a batch reads those that its flows fall into.
SLOTS = 256
UNIT_VALUES = ["unit_value_exp", "unit_value_netexp", "unit_value_imp", "unit_value_netimp"]
_RETENTION = "year int, rows_before long, rows_after long"
_VALUES = "year int, commodity_code string, measure string, value double, copies long"


def _filed(reports: DataFrame) -> DataFrame:
    """Reports with their flow as ``flow_id`` and its slot."""
    keyed = flow_keyed(reports, *[F.col(c).alias(f"_{c}") for c in REPORT_COLUMNS])
    keyed = keyed.withColumn("flow_id", F.xxhash64(*FLOW_KEY))
    return keyed.select(*[F.col(f"_{c}").alias(c) for c in REPORT_COLUMNS], "flow_id", F.pmod("flow_id", F.lit(SLOTS)).cast("int").alias("slot"))


def _received(spark: SparkSession, store: str) -> DataFrame | None:
    schema = ", ".join([*[f"{f.name} {f.dataType.simpleString()}" for f in REPORT_SCHEMA], "flow_id long", "slot int", "batch string"])
    try:
        return spark.read.schema(schema).parquet(f"{store}/reports")
    except AnalysisException:
        return None


def receive(spark: SparkSession, store: str, reports: DataFrame, batch: str, years: Iterable[int] = PANEL_YEARS) -> None:
    """Take in one batch of reports; a batch that comes again under its id replaces itself.

    Flows are told apart by a 64-bit hash.  Two flows that share one are worked
    out together, which changes nothing: both differences are right.
    """
    years = list(years)
    relevant = (F.col("aggregate_level") == PRODUCT_LEVEL) & F.col("year").isin(years)
    new = stored(_filed(clean_reports(reports).where(relevant)).withColumn("batch", F.lit(batch)), "arrived")
    slots = [r.slot for r in new.select("slot").distinct().collect()]  # at most SLOTS
    earlier = _received(spark, store)
    if earlier is None:
        earlier = new.limit(0)
    # The slots are partitions: only their folders are read.
    earlier = earlier.where(F.col("slot").isin(slots) & (F.col("batch") != batch)).join(new.select("flow_id").distinct(), "flow_id", "left_semi")
    touched = stored(earlier.select(*new.columns).unionByName(new), "touched-flows")
    before, after = touched.where(F.col("batch") != batch), touched

    signed = lambda table, sign: table.withColumn("sign", F.lit(sign))
    counts = signed(retention_by_year(after, years), 1).unionByName(signed(retention_by_year(before, years), -1))
    changes = counts.groupBy("year").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in ("rows_before", "rows_after")])
    values = [signed(value_counts(row_measures(comparable_rows(rows, years)), MEDIAN_GROUP, UNIT_VALUES, MEDIAN_COLUMNS), sign) for rows, sign in ((after, 1), (before, -1))]
    moved = values[0].unionByName(values[1]).groupBy(*MEDIAN_GROUP, "measure", "value").agg(F.sum(F.col("copies") * F.col("sign")).alias("copies"))

    changes.where("rows_before <> 0 OR rows_after <> 0").coalesce(1).write.mode("overwrite").parquet(f"{store}/retention/batch={batch}")
    moved.where("copies <> 0").write.mode("overwrite").parquet(f"{store}/values/batch={batch}")
    # Last, so that a batch that failed on the way is worked out from the same reports when it comes again.
    filed = new.hint("rebalance", "slot").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    filed.partitionBy("slot", "batch").parquet(f"{store}/reports")


def _parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def current_retention(spark: SparkSession, store: str, years: Iterable[int] = PANEL_YEARS) -> DataFrame:
    """The retention table over all reports received, with a row for every year."""
    sums = _parts(spark, f"{store}/retention", _RETENTION).groupBy("year").agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))
    rows = spark.createDataFrame([(int(y),) for y in years], "year int").join(sums, "year", "left").fillna(0, ["rows_before", "rows_after"])
    share = F.when(F.col("rows_before") > 0, F.col("rows_after") / F.col("rows_before"))
    return rows.withColumn("prop_rows_after_filtering", share).select(*RETENTION_SCHEMA.names)


def current_medians(spark: SparkSession, store: str, groups: DataFrame | None = None) -> DataFrame:
    """The exact median unit values per year and product over all reports received, or of some (year, product) ``groups`` only."""
    values = _parts(spark, f"{store}/values", _VALUES)
    if groups is not None:
        same = [F.col(f"v.{k}").eqNullSafe(F.col(f"g.{k}")) for k in MEDIAN_GROUP]
        values = values.alias("v").join(groups.alias("g"), same, "left_semi")
    return median_of_counts(values, MEDIAN_GROUP, MEDIAN_COLUMNS, MEDIAN_COLUMNS)


def changed_groups(spark: SparkSession, store: str, batch: str) -> DataFrame:
    """The years and products whose medians a batch may have moved."""
    return _parts(spark, f"{store}/values/batch={batch}", _VALUES).select(*MEDIAN_GROUP).distinct()


def start_keyed_stream(spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int = 1,
                       years: Iterable[int] = PANEL_YEARS) -> StreamingQuery:
    """Take in report files from ``source`` until none is left; a restarted stream goes on where ``checkpoint`` says."""
    years = list(years)
    stream = spark.readStream.schema(REPORT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    handle = lambda batch, number: receive(batch.sparkSession, store, batch, str(number), years)
    return stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
