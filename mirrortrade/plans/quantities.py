"""Quantities in one unit, and shifts in the price per kilogram that give wrong units away."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrortrade.functions.arith import is_finite
from mirrortrade.operators.flows import filter_flow
from mirrortrade.operators.median import grouped_median
from mirrortrade.plans.panel import flow_keyed
from mirrortrade.schemas import EXPORT, FLOW_KEY, IMPORT, KILOGRAMS, PANEL_YEARS
from mirrortrade.sources.store import stored

REPORTED = ["trade_flow", "year", "reporter_iso", "partner_iso", "commodity_code"]
NO_QUANTITY = "no quantity"


def chosen_reports(reports: DataFrame, years: Iterable[int] = PANEL_YEARS, flows: Iterable[str] = (EXPORT, IMPORT)) -> DataFrame:
    """One report per flow, year, reporter, partner and product: the last released.

    Reports released together are decided by the greatest value, then the
    greatest quantity, then the unit first in byte order; NULL comes last.
    Spark keeps one row per key before it shuffles, so repeats stay cheap.
    """
    rows = filter_flow(reports, years, extra=["released_at"]).where(F.col("trade_flow").isin(list(flows)))
    order = [F.desc_nulls_last(c) for c in ("released_at", "trade_value_usd", "qty")] + [F.asc_nulls_last("qty_unit")]
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*REPORTED).orderBy(*order)))
    return ranked.where("_rank = 1").drop("_rank", "released_at")


def _usable(qty: Column) -> Column:
    return is_finite(qty) & (qty > 0)


def unit_factors(sides: DataFrame) -> DataFrame:
    """Kilograms per unit by product: the exact median over flows where one side gives kilograms and the other that unit.

    A missing product or unit and the label for no quantity have no factor.
    """
    pair = lambda kg, other: F.struct(
        F.col(f"unit_{other}").alias("unit"),
        F.when(F.col(f"unit_{kg}") == KILOGRAMS, F.col(f"qty_{kg}") / F.col(f"qty_{other}")).alias("factor"),
    )
    both = sides.where(F.col("commodity_code").isNotNull() & _usable(F.col("qty_exp")) & _usable(F.col("qty_imp")))
    seen = both.select("commodity_code", F.inline(F.array(pair("exp", "imp"), pair("imp", "exp"))))
    seen = seen.where(F.col("factor").isNotNull() & ~F.col("unit").isin(KILOGRAMS, NO_QUANTITY))
    return grouped_median(seen, ["commodity_code", "unit"], ["factor"])


def quantities_in_kg(reports: DataFrame, years: Iterable[int] = PANEL_YEARS) -> DataFrame:
    """One row per flow that either side reports: both quantities in kilograms, NULL where they cannot be converted."""
    keyed = flow_keyed(chosen_reports(reports, years), F.col("qty"), F.col("qty_unit"))
    of = lambda flow, c: F.max(F.when(F.col("flow") == flow, F.col(c)))
    sides = keyed.groupBy(*FLOW_KEY).agg(
        of(EXPORT, "qty").alias("qty_exp"), of(EXPORT, "qty_unit").alias("unit_exp"), of(IMPORT, "qty").alias("qty_imp"), of(IMPORT, "qty_unit").alias("unit_imp")
    )
    sides = stored(sides, "quantities")
    factors = stored(unit_factors(sides), "unit-factors")  # a known size when Spark picks the join
    for side in ("exp", "imp"):
        named = factors.select(F.col("commodity_code").alias("_code"), F.col("unit").alias("_unit"), F.col("factor").alias(f"factor_{side}"))
        same = (F.col("commodity_code") == F.col("_code")) & (F.col(f"unit_{side}") == F.col("_unit"))
        sides = sides.join(named, same, "left").drop("_code", "_unit")

    def kilograms(side: str) -> Column:
        qty = F.col(f"qty_{side}")
        return F.when(_usable(qty), qty * F.when(F.col(f"unit_{side}") == KILOGRAMS, 1.0).otherwise(F.col(f"factor_{side}")))

    return sides.select(*FLOW_KEY, kilograms("exp").alias("exporter_kg"), kilograms("imp").alias("importer_kg"))


SERIES = ["trade_flow", "reporter_iso", "partner_iso", "commodity_code"]
#: Squared distances within this share of each other are equal up to rounding.
_TIE = 1e-12


def unit_value_breaks(reports: DataFrame, years: Iterable[int] = PANEL_YEARS, shortest: int = 4) -> DataFrame:
    """Per series of at least ``shortest`` years: the year from which the log price per kilogram differs most.

    A series holds one report a year, so its rows fit one sort.  The break is the
    year that leaves the smallest squared distances from the means of both
    sides, each of two years or more; the earliest of equal ones.  Running sums
    of the centred values give them all in one pass.
    """
    value, qty = F.col("trade_value_usd"), F.col("qty")
    rows = chosen_reports(reports, years).where(
        (F.col("qty_unit") == KILOGRAMS) & is_finite(value) & (value > 0) & _usable(qty) & F.col("partner_iso").isNotNull() & F.col("commodity_code").isNotNull()
    )
    series = Window.partitionBy(*SERIES)
    before = series.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(*SERIES, "year", F.log(value / qty).alias("u")).withColumns({"n": F.count("*").over(series), "mean": F.avg("u").over(series)})
    rows = rows.where(F.col("n") >= shortest).withColumn("c", F.col("u") - F.col("mean")).withColumns(
        {"total": F.sum(F.col("c") * F.col("c")).over(series), "k": F.count("*").over(before), "head": F.sum("c").over(before),
         "flat": F.min("u").over(series) == F.max("u").over(series)}
    )
    # Centred values sum to 0, so what a break explains follows from the sum before it.
    k, rest = F.col("k"), F.col("n") - F.col("k")
    gain = F.when((k >= 2) & (rest >= 2), F.col("head") * F.col("head") * (1 / k + 1 / rest))
    rows = rows.withColumn("gain", gain).withColumn("best", F.max("gain").over(series))
    first = F.min(F.when(F.col("gain") >= F.col("best") - _TIE * F.col("total"), F.struct("year", "k", "head", "gain")))
    found = rows.groupBy(*SERIES).agg(F.max("n").alias("years"), F.max("flat").alias("flat"), F.max("total").alias("total"), first.alias("b"))
    moved = lambda c: F.when(~F.col("flat"), c)
    return found.select(
        *SERIES, "years", moved(F.col("b.year")).alias("break_year"),
        moved(-F.col("b.head") * (1 / F.col("b.k") + 1 / (F.col("years") - F.col("b.k")))).alias("shift"),
        moved(F.col("b.gain") / F.col("total")).alias("explained"),
    )
