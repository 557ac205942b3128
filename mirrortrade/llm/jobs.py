"""Corpus jobs over a folder of tables.

Each job takes a Spark session and the folder holding the Parquet tables
``documents``, ``labels``, ``benchmark`` and ``pages``, applies one operation
to the whole table it is meant for, and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrortrade.llm.conversations import repair, summarise
from mirrortrade.llm.decontamination import covered_words, find_matches
from mirrortrade.llm.fingerprints import edit_check
from mirrortrade.llm.langid import fit_languages, identify
from mirrortrade.llm.mixing import copy_counts
from mirrortrade.llm.near_duplicates import Shingling, near_duplicates
from mirrortrade.llm.private_data import KINDS, find_spans, fit_spans, span_list
from mirrortrade.llm.quality import fit_quality, score_quality
from mirrortrade.llm.repeats import remove_repeats
from mirrortrade.llm.sharding import assign_shards, stored_size
from mirrortrade.llm.toxicity import fit_toxicity, score_documents
from mirrortrade.llm.warc import read_archives, write_archives
from mirrortrade.llm.whitening import fit_whitening, whiten
from mirrortrade.session import fresh_folder, ship_package

#: Shards of a training run's input.
SHARDS = 24


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """A stable fold of each document: the CRC-32 of its id in decimal digits, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard and its slot there; shards are contiguous and nearly equal in bytes."""
    docs = _table(spark, tables, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs, SHARDS, size=F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the training mix takes from every document, repeats counted."""
    docs = _table(spark, tables, "documents").select("doc_id", "source", "text")
    return copy_counts(docs).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def web_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages as WARC files and return each page's record as read back from them."""
    folder = fresh_folder(spark, "warc")
    write_archives(_table(spark, tables, "pages"), folder)
    number = lambda name: F.regexp_extract(name, "page:(-?[0-9]+)", 1).try_cast("long")
    return read_archives(spark, folder).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        number("refers_to").alias("refers_to"),
        "complete",
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(fold(4) != 2))
    return identify(docs.drop("lang"), model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return edit_check(_table(spark, tables, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and the items they come from."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    items = F.array_sort(F.array_distinct("matches.item"))
    return find_matches(docs, _table(spark, tables, "benchmark")).select(
        "doc_id",
        "n_words",
        covered_words().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        "matches",
    )


def private_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and digest of the plain cases, and all spans."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    counts = [F.expr(f"bigint(size(filter(plain, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in KINDS]
    return find_spans(docs, fit_spans(docs)).select("doc_id", *counts, F.sha2(span_list("plain"), 256).alias("base_sha256"), span_list("spans").alias("spans"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What every document keeps once passages seen earlier in the corpus are removed."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _table(spark, tables, "labels").where(fold(5) != 0))
    return score_documents(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of near duplicates (four-word shingles, similarity 0.8) and whether it is kept."""
    return near_duplicates(_table(spark, tables, "documents").select("doc_id", "text"), Shingling(words=4))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from the labels of two of three folds."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    model = fit_quality(docs, _table(spark, tables, "labels").where(fold(3) != 1))
    return score_quality(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text of every conversation in a table of turns."""
    ship_package(turns.sparkSession)
    return summarise(repair(turns))


def whitened_components(rows: DataFrame, vector: str) -> DataFrame:
    """Whitened value of every row and component, for vectors of whole numbers.

    ``deviation`` is the squared distance of the row's vector from the mean of
    the ``n`` distinct ones, times the square of ``n``: a whole number without
    rounding, or NULL where it does not fit 64 bits.
    """
    ship_package(rows.sparkSession)
    model, error = fit_whitening(rows, vector=vector)
    n = F.lit(model.count).cast("long")
    gaps = F.zip_with(vector, F.lit(model.sums).cast("array<long>"), lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: F.try_add(total, F.try_multiply(gap, gap)))
    explained = F.lit([float(v) for v in model.explained]).cast("array<double>")
    return (
        whiten(rows, model, vector)
        .select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
            F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
        )
    )
