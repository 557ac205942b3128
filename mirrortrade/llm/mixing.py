"""Mix document sources to target weights by repeating or thinning documents.

Only DataFrame functions are used.  Sizes are summed per source before any
shuffle, so a source that holds most documents costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrortrade.llm.components import stored

#: Draws tried for each source; the one whose words come nearest to the target is taken.
DRAWS = 16
#: Words are separated by white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, source: str, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target size of every source, from rows of (``source``, ``source_size``).

    Sources in code point order, NULL last, take the ``weights`` in turn and
    split ``share`` times the total size by them.  No source gets more than
    ``most`` times its own size; what is above goes to the others by weight.
    The sorted ratio of ceiling to weight tells which sources end at their
    ceiling, so no iteration is needed.  The windows here hold one row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col(source).asc_nulls_last())
    by_ratio = Window.orderBy("_ratio").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    full = F.col("_full_weight")
    return (
        sizes.withColumn("_weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("_ceiling", F.col("source_size") * F.lit(float(most)))
        .withColumn("_ratio", F.col("_ceiling") / F.col("_weight"))
        .withColumn("_wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_full_weight", F.sum("_weight").over(everything) - F.sum("_weight").over(by_ratio))
        .withColumn("_at_ceiling", F.sum("_ceiling").over(by_ratio) + F.col("_ratio") * full <= F.col("_wanted"))
        .withColumn("_taken", F.coalesce(F.sum(F.when(F.col("_at_ceiling"), F.col("_ceiling"))).over(everything), F.lit(0.0)))
        .withColumn("_open", F.sum(F.when(~F.col("_at_ceiling"), F.col("_weight"))).over(everything))
        .withColumn(
            "target",
            F.when(F.col("_at_ceiling"), F.col("_ceiling"))
            .otherwise(F.least("_ceiling", (F.col("_wanted") - F.col("_taken")) * F.col("_weight") / F.col("_open"))),
        )
        .select(source, "source_size", "target")
    )


def copy_counts(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size`` and ``target``, and the ``copies`` the mix takes.

    A source's rate is its target over its size.  Each document is taken
    floor(rate) times, and once more with the probability of the fraction,
    drawn from a hash of its key and a seed: reruns agree, and rows that repeat
    a key are taken alike.  Small sources could miss their target by chance, so
    the totals of ``DRAWS`` seeds are added up and each source takes its best.
    NULL text and text without words count as no words; such documents are taken
    at the same rate, and a source without any word has target 0 and is not taken.
    An empty table gives an empty one.
    """
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    name, size = F.col(f"doc.{source}"), F.col("doc.size")
    docs = docs.select(*own, word_count(text).alias("size"))
    # Stored, so that Spark knows the size of these tables when it picks the join.
    targets = stored(source_targets(docs.groupBy(source).agg(F.sum("size").alias("source_size")), source, weights, share, most), "source-targets")
    rate = F.when(F.col("of.source_size") > 0, F.col("of.target") / F.col("of.source_size")).otherwise(F.lit(0.0))
    again = lambda draw: F.shiftrightunsigned(F.xxhash64(F.col(f"doc.{key}"), draw), 11) < (rate - F.floor(rate)) * F.lit(float(1 << 53))
    joined = lambda table: docs.alias("doc").join(table.alias("of"), name.eqNullSafe(F.col(f"of.{source}")))

    extra = [F.sum(F.when(again(F.lit(seed + i)), size).otherwise(0)).alias(f"draw{i}") for i in range(DRAWS)]
    totals = joined(targets).groupBy(F.col(f"of.{source}").alias(source)).agg(F.max("of.source_size").alias("source_size"), F.max("of.target").alias("target"), *extra)
    wanted = F.when(F.col("source_size") > 0, F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")).otherwise(F.lit(0.0))
    best = F.least(*[F.struct(F.abs(F.col(f"draw{i}") - wanted).alias("miss"), F.lit(seed + i).alias("draw")) for i in range(DRAWS)])
    chosen = stored(totals.select(source, "source_size", "target", best.draw.alias("draw")), "source-draws")
    copies = (F.floor(rate) + again(F.col("of.draw")).cast("long")).cast("int")
    return joined(chosen).select("doc.*", "of.source_size", "of.target", copies.alias("copies"))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The mixed corpus: every document as often as ``copy_counts`` says, with its own columns, whatever their names."""
    whole = docs.select(F.struct("*").alias("document"), F.col(key).alias("doc_id"), F.col(source).alias("source"), F.col(text).alias("text"))
    taken = copy_counts(whole, **options).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("document.*")
