"""Connected components of a large graph, by alternating star operations.

Each step links the neighbours of every node to the smallest of them.  The
number of steps grows with the logarithm of the graph's size, and each is
written to the shared work folder, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrortrade.session import fresh_folder


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder that all executors share, and read them back."""
    spark, folder = rows.sparkSession, fresh_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    linked = down.join(least, "a")
    return linked.select("a", F.col("m").alias("b")).unionAll(linked.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the edges (``a``, ``b``) that is not the smallest of its component."""
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    mark = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "edges")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = after
