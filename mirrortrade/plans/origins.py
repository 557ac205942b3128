"""Where imports were made, with re-exported goods followed back through the countries they passed.

For one product and year, goods bought from a country were made there, but for
the share that it re-exports: those have the origins of its own imports.  That
is a walk from country to country which ends where the goods were made.  Each
product and year is a small system of equations over the countries, at most as
large as the number of countries squared, and is solved in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrortrade.functions.arith import is_finite
from mirrortrade.plans.quantities import chosen_reports
from mirrortrade.schemas import EXPORT, IMPORT, PANEL_YEARS, REEXPORT
from mirrortrade.sources.store import stored


def made_by_origin(imports: np.ndarray, passed_on: np.ndarray) -> np.ndarray:
    """Imports by importer (row) and country of origin.

    ``imports`` holds each importer's purchases by seller, and ``passed_on`` the
    share of a seller's deliveries that are re-exports.  Goods that only circle
    between countries that make nothing have no origin and are left out.
    """
    total = imports.sum(axis=1)
    moves = passed_on[:, None] * imports / np.where(total > 0, total, 1)[:, None]  # from a seller to its own sellers
    ends = passed_on < 1
    while True:  # countries whose goods can be followed to where they were made
        grown = ends | ((moves > 0) & ends).any(axis=1)
        if (grown == ends).all():
            break
        ends = grown
    walk = moves[np.ix_(ends, ends)]
    out = np.zeros_like(imports)
    made = np.linalg.solve(np.eye(len(walk)) - walk.T, imports[:, ends].T).T  # goods that pass each country
    out[:, ends] = made * (1 - passed_on[ends])
    return out


def _origins(rows: pd.DataFrame) -> pd.DataFrame:
    """Origins of one product's imports in one year; ``rows`` are imports with the seller's re-exported share."""
    countries, at = np.unique(np.concatenate([rows["importer_iso"], rows["exporter_iso"]]).astype(str), return_inverse=True)
    buyer, seller = at[: len(rows)], at[len(rows):]
    imports, passed_on = np.zeros((len(countries),) * 2), np.zeros(len(countries))
    np.add.at(imports, (buyer, seller), rows["value"])
    passed_on[seller] = rows["passed_on"]
    passed_on[imports.sum(axis=1) == 0] = 0
    found = made_by_origin(imports, passed_on)
    i, j = np.nonzero(found > 0)
    return pd.DataFrame({"year": rows["year"].iloc[0], "importer_iso": countries[i], "origin_iso": countries[j], "origin_usd": found[i, j]})


def reexport_origins(reports: DataFrame, years: Iterable[int] = PANEL_YEARS, least: float = 1.0) -> DataFrame:
    """Per year, importer and origin: declared imports from there, and imports made there, over all products.

    A country passes on the ratio of its re-exports to its exports, at most all;
    all where it reports re-exports but no exports; nothing without imports of
    its own.  Rows with both values under ``least`` are left out.
    """
    value = F.col("trade_value_usd")
    rows = chosen_reports(reports, years, [EXPORT, IMPORT, REEXPORT]).where(
        is_finite(value) & (value > 0) & F.col("partner_iso").isNotNull() & F.col("commodity_code").isNotNull() & F.col("reporter_iso").isNotNull()
    )
    rows = stored(rows.select("trade_flow", "year", "reporter_iso", "partner_iso", "commodity_code", value.alias("value")), "origin-reports")
    of = lambda flow: F.coalesce(F.sum(F.when(F.col("trade_flow") == flow, F.col("value"))), F.lit(0.0))
    shares = rows.where(F.col("trade_flow") != IMPORT).groupBy("year", "commodity_code", "reporter_iso").agg(of(REEXPORT).alias("re"), of(EXPORT).alias("ex"))
    passed_on = F.when(F.col("ex") == 0, 1.0).otherwise(F.least(F.col("re") / F.col("ex"), F.lit(1.0)))
    shares = shares.where("re > 0").select("year", "commodity_code", F.col("reporter_iso").alias("exporter_iso"), passed_on.alias("passed_on"))
    imports = rows.where(F.col("trade_flow") == IMPORT).select(
        "year", "commodity_code", F.col("reporter_iso").alias("importer_iso"), F.col("partner_iso").alias("exporter_iso"), "value"
    )
    known = imports.join(shares, ["year", "commodity_code", "exporter_iso"], "left").fillna(0.0, ["passed_on"])
    made = known.groupBy("year", "commodity_code").applyInPandas(_origins, "year int, importer_iso string, origin_iso string, origin_usd double")
    declared = imports.select("year", "importer_iso", F.col("exporter_iso").alias("origin_iso"), F.col("value").alias("declared_usd"), F.lit(0.0).alias("origin_usd"))
    both = declared.unionByName(made.withColumn("declared_usd", F.lit(0.0)))
    return (
        both.groupBy("year", "importer_iso", "origin_iso").agg(F.sum("declared_usd").alias("declared_usd"), F.sum("origin_usd").alias("origin_usd"))
        .where((F.col("declared_usd") >= least) | (F.col("origin_usd") >= least))
    )
