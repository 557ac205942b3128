"""Contiguous shards of equal byte size from a distributed prefix sum.

The key order is cut into ranges that fit a task.  Range totals give each range
its place in the global order of bytes, a running sum inside the range places
each document, and equal steps of the global sum become the shards.  No task
sees more than one range and the driver holds only one total per range.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrortrade.llm.ranges import range_edges, range_of, ranges_for

#: Bytes of documents placed by one task.
RANGE_BYTES = 64 << 20


def stored_size(text: str = "text", overhead: int = 8) -> Column:
    """UTF-8 bytes of a text plus a fixed overhead for each document.  NULL has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(overhead)


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", size: Column | None = None) -> DataFrame:
    """Put every row into one of ``shards`` contiguous key ranges of nearly equal bytes.

    Adds ``size``, ``shard`` (0 to shards - 1) and ``slot`` (position in the
    shard, without gaps).  A shard differs from the equal share by less than two
    documents.  Rows with equal keys are ordered by size, so repeated rows are
    placed alike in every run; NULL keys come first.  With fewer documents than
    shards some shards stay empty; an empty table gives an empty result.
    """
    docs = docs.drop("shard", "slot").withColumn("size", stored_size(text) if size is None else size)
    narrow = docs.select(key, "size")
    total = narrow.agg(F.sum("size").alias("bytes")).first().bytes or 0
    edges = range_edges(narrow, key, "size", ranges_for(total, RANGE_BYTES))
    sums = {r._range: r.bytes for r in narrow.groupBy(range_of(F.col(key), edges).alias("_range")).agg(F.sum("size").alias("bytes")).collect()}
    starts = [0, *accumulate(sums.get(i, 0) for i in range(len(edges) + 1))]
    spark = docs.sparkSession
    offsets = spark.createDataFrame([(i, starts[i]) for i in range(len(edges) + 1)], "_range int, _before long")

    def placed(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("_range").orderBy(F.col(key).asc_nulls_first(), "size")
        running = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        middle = 2 * (F.col("_before") + F.col("_running")) - F.col("size")
        return (
            rows.withColumn("_range", range_of(F.col(key), edges))
            .join(F.broadcast(offsets), "_range")  # one row for each range
            .withColumn("_running", running)
            .withColumn("_share", middle * shards)
            .withColumn("shard", F.least(F.lit(shards - 1), F.expr(f"int(_share div {max(1, 2 * total)})")))
        )

    counts = placed(narrow).groupBy("shard", "_range").count().orderBy("shard", "_range").collect()
    carried, before = [], {}
    for row in counts:  # at most one row for each range and cut
        carried.append((row.shard, row._range, before.get(row.shard, 0)))
        before[row.shard] = before.get(row.shard, 0) + row["count"]
    carry = spark.createDataFrame(carried, "shard int, _range int, _earlier long")
    within = Window.partitionBy("_range", "shard").orderBy(F.col(key).asc_nulls_first(), "size")
    return (
        placed(docs)
        .join(F.broadcast(carry), ["_range", "shard"])
        .withColumn("slot", F.col("_earlier") + F.row_number().over(within) - 1)
        .select(*[c for c in docs.columns], "shard", "slot")
    )
