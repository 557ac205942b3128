"""Geographic attributes: pair distances and links, landlocked status, trade agreements.

Dimension codes are lowercased and legacy codes recoded; report codes are
compared exactly as stored and never recoded, so a report filed under a legacy
code finds no dimension row.  Dimension rows are not de-duplicated beyond what
R's ``distinct()`` did: a repeated country pair, or a country with two
landlocked flags, multiplies the matching panel rows.

The dimensions have one row per country or pair.  Spark broadcasts them while
their size is below the session's threshold, and then the large side is not
shuffled for these joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrortrade.functions.codes import report_form, unordered_pair
from mirrortrade.schemas import FLOW_KEY, PAIR_ATTRIBUTES, PANEL_COLUMNS, RATIOS_COLUMNS


def country_pairs_clean(pairs: DataFrame) -> DataFrame:
    """Pair attributes with both codes in report form; directed, repeats kept."""
    return pairs.select(
        report_form("iso_o").alias("iso_o"),
        report_form("iso_d").alias("iso_d"),
        "dist", "contig", "colony", "comlang_off",
    )


def distinct_countries(geo: DataFrame) -> DataFrame:
    """Distinct (code in report form, landlocked flag); conflicting flags both stay."""
    return geo.select(report_form("iso3").alias("iso"), F.col("landlocked").cast("int").alias("landlocked")).distinct()


def code_mapping(pairs: DataFrame, geo: DataFrame) -> DataFrame:
    """Every distinct raw dimension code with the report form it maps to."""
    raw = (
        geo.select(F.col("iso3").alias("raw_code"))
        .union(pairs.select(F.col("iso_o").alias("raw_code")))
        .union(pairs.select(F.col("iso_d").alias("raw_code")))
        .distinct()
    )
    return raw.select("raw_code", report_form("raw_code").alias("iso"))


def pair_attributes_join(rows: DataFrame, pairs: DataFrame, how: str = "inner") -> DataFrame:
    """Attach distance, contiguity, colony and language to rows by (exporter, importer)."""
    dim = country_pairs_clean(pairs).alias("p")
    cond = [F.col("x.exporter_iso") == F.col("p.iso_o"), F.col("x.importer_iso") == F.col("p.iso_d")]
    return rows.alias("x").join(dim, cond, how).select("x.*", *[F.col(f"p.{c}") for c in PAIR_ATTRIBUTES])


def landlocked_join(rows: DataFrame, geo: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the exporter's and the importer's landlocked flags."""
    countries = distinct_countries(geo)
    rep = countries.select(F.col("iso").alias("_iso_r"), F.col("landlocked").alias("landlocked_reporter"))
    par = countries.select(F.col("iso").alias("_iso_p"), F.col("landlocked").alias("landlocked_partner"))
    out = rows.join(rep, F.col("exporter_iso") == F.col("_iso_r"), how).drop("_iso_r")
    out = out.join(par, F.col("importer_iso") == F.col("_iso_p"), how).drop("_iso_p")
    return out


def add_gravity(rows: DataFrame, pairs: DataFrame, geo: DataFrame) -> DataFrame:
    """The 21-column panel: rows with pair attributes and both landlocked flags."""
    return landlocked_join(pair_attributes_join(rows, pairs), geo).select(*PANEL_COLUMNS)


def add_gravity_left(rows: DataFrame, pairs: DataFrame, geo: DataFrame) -> DataFrame:
    """As :func:`add_gravity`, but rows without a known pair or country stay, with NULLs."""
    return landlocked_join(pair_attributes_join(rows, pairs, "left"), geo, "left").select(*PANEL_COLUMNS)


def unmatched_gravity(rows: DataFrame, pairs: DataFrame, geo: DataFrame) -> DataFrame:
    """Rows the panel loses to an unknown pair or country, with the first reason.

    Reason is 'pair' when the pair is unknown, else 'exporter' or 'importer'.
    The membership tests are semi-joins against de-duplicated code lists, so
    the rows are never multiplied here.
    """
    pair_keys = country_pairs_clean(pairs).select("iso_o", "iso_d").distinct()
    codes = distinct_countries(geo).select("iso").distinct()
    flagged = (
        rows.select(*FLOW_KEY)
        .join(pair_keys.withColumn("_pair", F.lit(True)),
              (F.col("exporter_iso") == F.col("iso_o")) & (F.col("importer_iso") == F.col("iso_d")), "left")
        .join(codes.select(F.col("iso").alias("_e"), F.lit(True).alias("_exp")),
              F.col("exporter_iso") == F.col("_e"), "left")
        .join(codes.select(F.col("iso").alias("_i"), F.lit(True).alias("_imp")),
              F.col("importer_iso") == F.col("_i"), "left")
    )
    reason = (
        F.when(F.col("_pair").isNull(), F.lit("pair"))
        .when(F.col("_exp").isNull(), F.lit("exporter"))
        .when(F.col("_imp").isNull(), F.lit("importer"))
    )
    return flagged.select(*FLOW_KEY, reason.alias("reason")).where(F.col("reason").isNotNull())


def unordered_pair_key(panel: DataFrame) -> DataFrame:
    """Keys plus the direction-free pair (country1 <= country2)."""
    c1, c2 = unordered_pair("exporter_iso", "importer_iso")
    return panel.select(*FLOW_KEY, c1.alias("country1"), c2.alias("country2"))


def trade_agreement_flag(panel: DataFrame, agreements: DataFrame) -> DataFrame:
    """Keys, pair key and rta: 1 when an agreement links the pair that year, else 0.

    Agreements are reduced to distinct keys first, so that a repeated agreement
    row can never multiply panel rows.
    """
    keyed = unordered_pair_key(panel)
    rta = agreements.groupBy("year", "country1", "country2").agg(F.max("rta").alias("rta")).alias("a")
    joined = keyed.alias("k").join(
        rta,
        (F.col("k.year") == F.col("a.year"))
        & (F.col("k.country1") == F.col("a.country1"))
        & (F.col("k.country2") == F.col("a.country2")),
        "left",
    )
    return joined.select(
        *[F.col(f"k.{c}") for c in FLOW_KEY + ["country1", "country2"]],
        F.coalesce(F.col("a.rta"), F.lit(0)).cast("int").alias("rta"),
    )
