"""Key ranges of about equal size."""

from pyspark.sql import functions as F

from mirrortrade.llm.ranges import range_edges, range_of


def test_long_texts_at_one_end_are_spread(spark):
    rows = spark.range(10_100).select(F.col("id").alias("doc_id"), F.when(F.col("id") >= 10_000, 1_000_000).otherwise(500).alias("bytes"))
    edges = range_edges(rows, "doc_id", "bytes", 10)
    sums = rows.groupBy(range_of(F.col("doc_id"), edges).alias("r")).agg(F.sum("bytes").alias("bytes")).collect()
    share = 105_000_000 / 10
    assert len(sums) >= 8 and max(r.bytes for r in sums) <= 2 * share + 1_000_000


def test_keys_fall_into_the_range_after_their_edge(spark):
    rows = spark.createDataFrame([(None,), (-5,), (3,), (4,), (9,)], "k long")
    assert [r[0] for r in rows.select(range_of(F.col("k"), [3, 9])).collect()] == [0, 0, 1, 1, 2]
    assert [r[0] for r in rows.select(range_of(F.col("k"), [])).collect()] == [0] * 5
    assert range_edges(rows.limit(0), "k", "k", 5) == []
    for count in (1, 2, 5, 90):
        edges = [3 * i for i in range(count)]
        got = spark.range(-2, 3 * count + 2).select("id", range_of(F.col("id"), edges).alias("r")).collect()
        assert all(r.r == sum(e <= r.id for e in edges) for r in got)
