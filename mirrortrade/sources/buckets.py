"""Reports stored by flow key, so that the mirror table needs no shuffle.

Each of the four directions is a table of its own, cut into the same number of
buckets by the flow key.  The reports of a flow then lie in buckets of one
number, and Spark joins them bucket by bucket.  The work of sorting reports by
flow is done once, when they are stored.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrortrade.operators.flows import MEASURE_TYPES, MEASURES, filter_flow, flow_role, reported_by
from mirrortrade.schemas import EXPORT, FLOW_KEY, FLOWS, IMPORT, MIRROR_COLUMNS, REEXPORT, REIMPORT, ROLE_SUFFIX

_CODES = FLOW_KEY[1:]


def _filled(c: str) -> Column:
    """A code that is never NULL, since only plain equality keeps to the buckets: NULL is empty, and an empty text gets a sign."""
    return F.coalesce(F.when(F.col(c).rlike("^=*$"), F.concat(F.lit("="), F.col(c))).otherwise(F.col(c)), F.lit("")).alias(c)


def _code(c: str) -> Column:
    return F.when(F.col(c) == "", None).when(F.col(c).rlike("^=+$"), F.substring(c, 2, 1 << 20)).otherwise(F.col(c)).alias(c)


def write_flow_buckets(reports: DataFrame, folder: str, buckets: int) -> None:
    """Store the reports of the panel years between real countries under ``folder``, one table per direction.

    ``buckets`` should leave each bucket of the largest direction at some 100 MB to 1 GB.
    """
    flows = filter_flow(reports)
    for flow in FLOWS:
        rows = flow_role(flows, flow, ROLE_SUFFIX[flow])
        rows = rows.select("year", *map(_filled, _CODES), *[f"{m}_{ROLE_SUFFIX[flow]}" for m in MEASURES])
        name = _table(folder, flow)
        writer = rows.repartition(buckets, *FLOW_KEY).write.bucketBy(buckets, *FLOW_KEY).sortBy(*FLOW_KEY)
        writer.option("path", f"{folder}/{flow}").saveAsTable(name)
    reports.sparkSession.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(f"{folder}/layout")


def _table(folder: str, flow: str) -> str:
    """The table's name in the session's catalogue, which differs by folder."""
    return f"flows_{zlib.crc32(folder.encode()):08x}_{flow.replace('-', '')}"


def open_flow_buckets(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The stored tables by direction, also in a session that did not write them."""
    buckets = spark.read.parquet(f"{folder}/layout").first().buckets
    for flow in FLOWS:
        fields = ["year INT", *[f"{c} STRING" for c in _CODES], *[f"{m}_{ROLE_SUFFIX[flow]} {t}" for m, t in zip(MEASURES, MEASURE_TYPES)]]
        key = ", ".join(FLOW_KEY)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_table(folder, flow)} ({', '.join(fields)}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{folder}/{flow}'"
        )
    return {flow: spark.table(_table(folder, flow)) for flow in FLOWS}


def join_flow_buckets(tables: dict[str, DataFrame]) -> DataFrame:
    """The mirror table of :func:`mirrortrade.operators.flows.join_flows`, without an exchange.

    Exports with what the other tables have, and imports that no export meets.
    Re-flows are joined in both parts, because a union has no buckets.
    """
    exports, imports = tables[EXPORT], tables[IMPORT]
    parts = [exports.join(imports.hint("merge"), FLOW_KEY, "left"), imports.join(exports.select(*FLOW_KEY).hint("merge"), FLOW_KEY, "left_anti")]
    found = []
    for part in parts:
        for flow in (REEXPORT, REIMPORT):
            part = part.join(tables[flow].hint("merge"), FLOW_KEY, "left")
        missing = {f"{m}_exp": F.lit(None).cast(t) for m, t in zip(MEASURES, MEASURE_TYPES) if f"{m}_exp" not in part.columns}
        part = part.withColumns(missing) if missing else part
        found.append(part.withColumn("reported_by", reported_by()).select("year", *map(_code, _CODES), *MIRROR_COLUMNS[len(FLOW_KEY):]))
    return found[0].unionByName(found[1])
