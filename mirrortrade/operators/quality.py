"""Checks on raw reports: domain validation and the latest release of each report.

Validation is one projection: a CASE expression names the first rule a row
breaks.  Choosing the latest release is an aggregate (``max_by`` over the
release time) that combines map-side, so a report key repeated millions of
times is reduced on every executor before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrortrade.schemas import FLOWS, PSEUDO_COUNTRIES, QUANTITY_UNITS, REPORT_COLUMNS

REPORT_KEY = ["aggregate_level", "trade_flow", "year", "reporter_iso", "partner_iso", "commodity_code"]

# Whole-value patterns; \z anchors at the very end, so a trailing newline fails.
THREE_LETTERS = r"^[a-z]{3}\z"
SIX_DIGITS = r"^[0-9]{6}\z"
FOUR_DIGITS = r"^[0-9]{4}\z"


def _fails(ok: Column) -> Column:
    # A rule that cannot be evaluated (NULL) counts as broken.
    return ~F.coalesce(ok, F.lit(False))


def rejection_reason(
    units: list[str] = QUANTITY_UNITS,
    flows: list[str] = FLOWS,
) -> Column:
    """Name of the first broken rule, or NULL for a valid report.

    Rules in order: level (4 or 6), flow (one of the four directions), reporter
    (three lower-case letters), partner (NULL, three lower-case letters, or a
    pseudo-country label), product (six digits at level 6, four at level 4),
    unit (one of the known labels), value (not negative).  Comparisons are
    exact: case and white space matter.
    """
    level, code = F.col("aggregate_level"), F.col("commodity_code")
    partner = F.col("partner_iso")
    product_ok = F.when(level == 6, code.rlike(SIX_DIGITS)).when(level == 4, code.rlike(FOUR_DIGITS))
    return (
        F.when(_fails(level.isin(4, 6)), F.lit("level"))
        .when(_fails(F.col("trade_flow").isin(flows)), F.lit("flow"))
        .when(_fails(F.col("reporter_iso").rlike(THREE_LETTERS)), F.lit("reporter"))
        .when(
            _fails(partner.isNull() | partner.rlike(THREE_LETTERS) | partner.isin(PSEUDO_COUNTRIES)),
            F.lit("partner"),
        )
        .when(_fails(product_ok), F.lit("product"))
        .when(_fails(F.col("qty_unit").isin(units)), F.lit("unit"))
        .when(F.coalesce(F.col("trade_value_usd") < 0, F.lit(False)), F.lit("value"))
    )


def validate_reports(reports: DataFrame) -> DataFrame:
    """Every report with ``reason``: NULL when valid, else the first broken rule."""
    return reports.select(*REPORT_COLUMNS, rejection_reason().alias("reason"))


VALID = "valid"
QUARANTINE = "quarantine"


def write_validated(validated: DataFrame, folder: str) -> tuple[str, str]:
    """Valid reports and rejected ones with their reason, stored apart in one pass.

    One write partitioned by status puts valid rows under
    ``folder/status=valid`` and rejected rows under ``folder/status=quarantine``,
    so the reports are read and checked once, not once per table.  Each status
    folder is a table of its own (a status with no rows has no folder); the
    valid table's ``reason`` is always NULL.  Returns the two table paths.
    """
    status = F.when(F.col("reason").isNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINE))
    validated.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(folder)
    return f"{folder}/status={VALID}", f"{folder}/status={QUARANTINE}"


def latest_reports(reports: DataFrame) -> DataFrame:
    """One row per report key: the row with the latest ``released_at``.

    Key parts that are NULL group together.  Among rows that share the latest
    release time any one is returned.
    """
    others = [c for c in REPORT_COLUMNS if c not in REPORT_KEY]
    latest = reports.groupBy(*REPORT_KEY).agg(
        F.max_by(F.struct(*others), F.col("released_at")).alias("_row")
    )
    return latest.select(*REPORT_KEY, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*REPORT_COLUMNS)
