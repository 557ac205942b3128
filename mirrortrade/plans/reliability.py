"""How reliably countries report, and the trade figures that follow from it.

Exporter and importer rarely declare the same value.  The log gap between them,
with transport costs taken out, is split into what is typical of the exporting
country and what is typical of the importing one.  A country whose gaps scatter
widely around that is less reliable, and its figure counts less when both sides
are made into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import numpy as np

from mirrortrade.functions.arith import is_finite
from mirrortrade.operators.effects import pair_moments, squared_residuals, two_way_effects
from mirrortrade.operators.flows import same_flow
from mirrortrade.schemas import FLOW_KEY

EXPORTER, IMPORTER = "exporter", "importer"
QUALITY_SCHEMA = "iso string, role string, flows bigint, effect double, error_variance double"
HARMONISED_SCHEMA = (
    "year int, exporter_iso string, importer_iso string, commodity_code string, "
    "exporter_weight double, value_usd double, quantity_kg double"
)


def mirror_gap(least: float = 10.0) -> Column:
    """Log of the importer's value without transport costs over the exporter's; NULL unless both are finite and above ``least``."""
    own, other = F.col("exporter_value_usd"), F.col("importer_fob_usd")
    return F.when(is_finite(own) & is_finite(other) & (own > least) & (other > least), F.log(other / own))


def reporter_quality(reconciled: DataFrame) -> DataFrame:
    """Per country and role: flows, effect on the log gap, and variance of what the effects leave unexplained.

    The variance is drawn towards that of all rows as if by one more flow, so
    countries with few flows stay near the average.
    """
    spark = reconciled.sparkSession
    pairs = pair_moments(reconciled.select("exporter_iso", "importer_iso", mirror_gap().alias("gap")), "exporter_iso", "importer_iso", "gap")
    effects = two_way_effects(pairs)
    squares = squared_residuals(pairs, *effects)
    overall = squares.sum() / max(1.0, pairs.n.sum())
    rows = []
    for role, codes, at, effect in ((EXPORTER, pairs.left, pairs.i, effects[0]), (IMPORTER, pairs.right, pairs.j, effects[1])):
        flows = np.bincount(at, weights=pairs.n, minlength=len(codes))
        variance = (np.bincount(at, weights=squares, minlength=len(codes)) + overall) / (flows + 1)
        rows += [(code, role, int(n), float(e), float(v)) for code, n, e, v in zip(codes, flows, effect, variance)]
    return spark.createDataFrame(rows, QUALITY_SCHEMA)


def _weighted(own: str, other: str) -> Column:
    """Both figures by weight, kept between them against rounding; the one present where the other is missing."""
    a, b, w = F.col(own), F.col(other), F.col("exporter_weight")
    mean = F.greatest(F.least(w * a + (1 - w) * b, F.greatest(a, b)), F.least(a, b))
    return F.when(a == b, a).when(a.isNotNull() & b.isNotNull(), mean).otherwise(F.coalesce(a, b))


def harmonise(reconciled: DataFrame, quantities: DataFrame, quality: DataFrame) -> DataFrame:
    """One value and one weight in kilograms per flow, each side's figure by how reliably its country reports.

    The exporter's weight is the importer's variance over the sum of both, and a
    half where either is unknown or both are zero.
    """
    side = lambda role, name: quality.where(F.col("role") == role).select(F.col("iso").alias(f"_{name}"), F.col("error_variance").alias(name))
    same = same_flow("r", "q")
    rows = (
        reconciled.alias("r").join(quantities.alias("q"), same, "left").select("r.*", "q.exporter_kg", "q.importer_kg")
        .join(side(EXPORTER, "x"), F.col("exporter_iso") == F.col("_x"), "left")
        .join(side(IMPORTER, "m"), F.col("importer_iso") == F.col("_m"), "left")
    )
    weight = F.coalesce(F.col("m") / F.nullif(F.col("x") + F.col("m"), F.lit(0.0)), F.lit(0.5))
    return rows.withColumn("exporter_weight", weight).select(
        *FLOW_KEY, "exporter_weight", _weighted("exporter_value_usd", "importer_fob_usd").alias("value_usd"),
        _weighted("exporter_kg", "importer_kg").alias("quantity_kg"),
    )
