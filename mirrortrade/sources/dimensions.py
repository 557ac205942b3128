"""Country dimensions: pair attributes, landlocked status and trade agreements.

These tables have one row per country or country pair, so their size is fixed
by the number of countries, not by the volume of reports.  Spark knows that
size from the files and broadcasts them while it is below the session's threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrortrade.schemas import AGREEMENTS_SCHEMA, COUNTRY_GEO_SCHEMA, COUNTRY_PAIRS_SCHEMA


def _declared(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_country_pairs(spark: SparkSession, path: str) -> DataFrame:
    return _declared(spark.read.parquet(path), COUNTRY_PAIRS_SCHEMA)


def read_country_geo(spark: SparkSession, path: str) -> DataFrame:
    return _declared(spark.read.parquet(path), COUNTRY_GEO_SCHEMA)


def read_agreements(spark: SparkSession, path: str) -> DataFrame:
    return _declared(spark.read.parquet(path), AGREEMENTS_SCHEMA)
