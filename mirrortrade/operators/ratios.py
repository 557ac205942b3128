"""Net flows, unit values, CIF/FOB ratios and quantity weights of comparable mirror rows.

Everything here is a row-wise projection except the product medians, which
are one grouped aggregate joined back on (year, commodity_code).  The median
table has one row per product and year and is stored first, so Spark knows its
size and broadcasts it where it is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrortrade.functions.arith import floor_at_zero, safe_divide
from mirrortrade.operators.median import grouped_median
from mirrortrade.schemas import MEDIAN_COLUMNS, MIRROR_COLUMNS, RATIOS_COLUMNS
from mirrortrade.sources.store import stored

REFLOW_COLUMNS = ["trade_value_usd_reexp", "qty_reexp", "trade_value_usd_reimp", "qty_reimp"]
UNIT_VALUE_COLUMNS = ["unit_value_exp", "unit_value_imp", "unit_value_netexp", "unit_value_netimp"]
NET_COLUMNS = ["trade_value_usd_netexp", "qty_netexp", "trade_value_usd_netimp", "qty_netimp"]
MEDIAN_GROUP = ["year", "commodity_code"]
#: What the ratios need of comparable rows, whose quantities are all in kilograms.
COMPARED_COLUMNS = [c for c in MIRROR_COLUMNS if not c.startswith("qty_unit")]


def fill_reflows(rows: DataFrame) -> DataFrame:
    """Missing re-export and re-import values and quantities count as zero."""
    return rows.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in REFLOW_COLUMNS})


def net_flows(rows: DataFrame) -> DataFrame:
    """Add net value and quantity per side: gross minus re-flow, floored at zero.

    Expects re-flows already filled; a missing gross figure gives 0.
    """
    return rows.withColumns(
        {
            "trade_value_usd_netexp": floor_at_zero(F.col("trade_value_usd_exp") - F.col("trade_value_usd_reexp")),
            "qty_netexp": floor_at_zero(F.col("qty_exp") - F.col("qty_reexp")),
            "trade_value_usd_netimp": floor_at_zero(F.col("trade_value_usd_imp") - F.col("trade_value_usd_reimp")),
            "qty_netimp": floor_at_zero(F.col("qty_imp") - F.col("qty_reimp")),
        }
    )


def unit_values(rows: DataFrame) -> DataFrame:
    """Add gross and net unit values of both sides (value / quantity)."""
    return rows.withColumns(
        {
            "unit_value_exp": safe_divide("trade_value_usd_exp", "qty_exp"),
            "unit_value_imp": safe_divide("trade_value_usd_imp", "qty_imp"),
            "unit_value_netexp": safe_divide("trade_value_usd_netexp", "qty_netexp"),
            "unit_value_netimp": safe_divide("trade_value_usd_netimp", "qty_netimp"),
        }
    )


def cif_fob_ratios(rows: DataFrame) -> DataFrame:
    """Add importer-over-exporter ratios of unit values and of values, gross and net."""
    return rows.withColumns(
        {
            "cif_fob_unit_ratio": safe_divide("unit_value_imp", "unit_value_exp"),
            "cif_fob_ratio": safe_divide("trade_value_usd_imp", "trade_value_usd_exp"),
            "cif_fob_unit_ratio_net": safe_divide("unit_value_netimp", "unit_value_netexp"),
            "cif_fob_ratio_net": safe_divide("trade_value_usd_netimp", "trade_value_usd_netexp"),
        }
    )


def quantity_weights(rows: DataFrame) -> DataFrame:
    """Add the agreement of the two quantities, smaller over larger, gross and net.

    One missing quantity gives 1 (NULL if the other is 0), one zero gives 0,
    two zeros give NULL.
    """
    return rows.withColumns(
        {
            "cif_fob_weights": safe_divide(F.least("qty_imp", "qty_exp"), F.greatest("qty_imp", "qty_exp")),
            "cif_fob_weights_net": safe_divide(
                F.least("qty_netimp", "qty_netexp"), F.greatest("qty_netimp", "qty_netexp")
            ),
        }
    )


def row_measures(comparable: DataFrame) -> DataFrame:
    """Re-flows filled, net flows, unit values, ratios and weights of each row."""
    return quantity_weights(cif_fob_ratios(unit_values(net_flows(fill_reflows(comparable)))))


def median_unit_values(measured: DataFrame) -> DataFrame:
    """Exact median of each of the four unit values per year and product."""
    sources = ["unit_value_exp", "unit_value_netexp", "unit_value_imp", "unit_value_netimp"]
    return grouped_median(measured, MEDIAN_GROUP, sources, MEDIAN_COLUMNS)


def compute_ratios(comparable: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Comparable mirror rows with product medians, ratios and weights (15 columns).

    The medians cover every row given here, including rows a later dimension
    join drops.  ``comparable`` is read more than once, so callers should pass
    a stored table.  ``medians`` are its :func:`median_unit_values` where they are stored already.
    """
    measured = row_measures(comparable.select(*COMPARED_COLUMNS))
    # Stored first, so that Spark knows the size of this table when it picks the join.
    medians = stored(median_unit_values(measured), "unit-value-medians") if medians is None else medians
    medians, rows = medians.alias("md"), measured.alias("r")
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"md.{k}")) for k in MEDIAN_GROUP]
    joined = rows.join(medians, cond, "left")
    out = [F.col(f"r.{c}") if c not in MEDIAN_COLUMNS else F.col(f"md.{c}") for c in RATIOS_COLUMNS]
    return joined.select(*out)

