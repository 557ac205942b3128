"""From raw documents to the shards of a training run.

``run`` applies the stages in order.  Each stage takes what the one before
kept, and its result is written to the shared work folder and read again, so a
later failure never repeats earlier work.  All stages but the last return the
columns of the documents they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirrortrade.llm.components import stored
from mirrortrade.llm.decontamination import decontaminate
from mirrortrade.llm.jobs import SHARDS
from mirrortrade.llm.langid import fit_languages, identify
from mirrortrade.llm.mixing import mix_sources
from mirrortrade.llm.near_duplicates import deduplicate
from mirrortrade.llm.sharding import assign_shards
from mirrortrade.session import ship_package


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with."""
    return identify(docs, fit_languages(docs)).where("NOT rejected").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return deduplicate(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return decontaminate(docs, spark.read.parquet(f"{tables.rstrip('/')}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or thinned so that the sources reach their target weights."""
    return mix_sources(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with their shard and slot."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    ship_package(spark)
    docs = spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
