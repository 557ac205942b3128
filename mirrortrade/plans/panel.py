"""End-to-end reconciliation: from raw reports to the estimation panel.

The whole multi-year panel is one lazy plan:

    pruned scans -> shuffle on K -> mirror joins -> comparability filter
    -> exact product medians (aggregate, joined back) -> broadcast dimension joins

Every join of the mirror table carries ``year`` in its key and the medians
are grouped by year and product, so building all years at once gives the same
rows as building each year alone and stacking the results.

Because the panel only keeps rows that both sides reported with comparable
figures, Catalyst turns the full outer mirror join into an inner join and
pushes the kilogram, value and quantity bounds into the Parquet scans.  The
retention shares count the full mirror table without building it: one
aggregation per flow key over the reports (see :func:`retention_by_year`).
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrortrade.functions.arith import safe_log
from mirrortrade.operators.flows import filter_flow, filter_kg, join_flows, side_comparable
from mirrortrade.operators.geography import add_gravity
from mirrortrade.operators.median import grouped_median
from mirrortrade.operators.ratios import COMPARED_COLUMNS, compute_ratios, row_measures
from mirrortrade.schemas import (
    EXPORT, FLOW_KEY, IMPORT, KILOGRAMS, PANEL_COLUMNS, PANEL_YEARS, REEXPORT, REIMPORT, SLIM_COLUMNS,
)
from mirrortrade.sources.store import stored


def mirror_table(reports: DataFrame, years: Iterable[int] = PANEL_YEARS) -> DataFrame:
    """The 17-column mirror table of the chosen years."""
    return join_flows(filter_flow(reports, years))


def comparable_rows(reports: DataFrame, years: Iterable[int] = PANEL_YEARS, ton: float = 1000.0) -> DataFrame:
    """Mirror rows that pass the kilogram comparability filter."""
    return filter_kg(mirror_table(reports, years), ton)


def ratio_rows(reports: DataFrame, years: Iterable[int] = PANEL_YEARS, ton: float = 1000.0) -> DataFrame:
    """Comparable rows with medians, ratios and weights, before geography.

    The comparable rows feed both the medians and the row output, so they are
    stored in the work folder and computed once.
    """
    comparable = stored(comparable_rows(reports, years, ton).select(*COMPARED_COLUMNS), "comparable-rows")
    return compute_ratios(comparable)


def build_panel(reports: DataFrame, pairs: DataFrame, geo: DataFrame, years: Iterable[int] = PANEL_YEARS,
                ton: float = 1000.0) -> DataFrame:
    """The 21-column estimation panel over the chosen years."""
    return add_gravity(ratio_rows(reports, years, ton), pairs, geo).select(*PANEL_COLUMNS)


def reconcile_year(reports: DataFrame, pairs: DataFrame, geo: DataFrame, year: int = 1995,
                   ton: float = 1000.0) -> DataFrame:
    """Panel rows of one year, computed from that year's reports alone."""
    return build_panel(reports, pairs, geo, [year], ton)


def stack_years(panels: Iterable[DataFrame]) -> DataFrame:
    """Stack yearly panels by column name, keeping duplicates."""
    panels = list(panels)
    out = panels[0].select(*PANEL_COLUMNS)
    for p in panels[1:]:
        out = out.unionByName(p.select(*PANEL_COLUMNS))
    return out


def years_frame(spark: SparkSession, years: Iterable[int]) -> DataFrame:
    """A one-column table of the requested years (a parameter, not data)."""
    schema = T.StructType([T.StructField("year", T.IntegerType(), False)])
    return spark.createDataFrame([(int(y),) for y in years], schema)


def flow_keyed(flows: DataFrame, *extra: Column) -> DataFrame:
    """Reports of :func:`filter_flow` keyed by K, with their flow label as ``flow``."""
    flow = F.col("trade_flow")
    exporter_side = flow.isin(EXPORT, REEXPORT)
    return flows.select(
        "year",
        F.when(exporter_side, F.col("reporter_iso")).otherwise(F.col("partner_iso")).alias("exporter_iso"),
        F.when(exporter_side, F.col("partner_iso")).otherwise(F.col("reporter_iso")).alias("importer_iso"),
        "commodity_code",
        flow.alias("flow"),
        *extra,
    )


def retention_by_year(reports: DataFrame, years: Iterable[int] = PANEL_YEARS, ton: float = 1000.0) -> DataFrame:
    """Share of each year's mirror rows that pass the comparability filter.

    Every requested year gets a row; a year without mirror rows has a NULL share.

    The mirror table is never built here.  For one flow key with ``ne``
    exports, ``ni`` imports, ``nre`` re-exports and ``nri`` re-imports, the
    joins give ``ne*ni`` rows when both sides reported (else ``ne + ni``),
    times ``max(nre, 1) * max(nri, 1)``; and because the comparability test is
    one condition on the export and one on the import, ``pe*pi`` of the pairs
    pass it, where ``pe`` and ``pi`` count the reports passing their side's
    condition.  So both counts come from one aggregation per key, which combines
    map-side, never multiplies rows, and stays small however often a report is
    repeated.
    """
    years = list(years)
    keyed = flow_keyed(filter_flow(reports, years), F.coalesce(side_comparable(ton), F.lit(False)).alias("passes"))
    per_key = keyed.groupBy(*FLOW_KEY).agg(
        F.count_if(F.col("flow") == EXPORT).alias("ne"),
        F.count_if(F.col("flow") == IMPORT).alias("ni"),
        F.count_if(F.col("flow") == REEXPORT).alias("nre"),
        F.count_if(F.col("flow") == REIMPORT).alias("nri"),
        F.count_if((F.col("flow") == EXPORT) & F.col("passes")).alias("pe"),
        F.count_if((F.col("flow") == IMPORT) & F.col("passes")).alias("pi"),
    )
    reflows = F.greatest(F.col("nre"), F.lit(1)) * F.greatest(F.col("nri"), F.lit(1))
    paired = F.when((F.col("ne") > 0) & (F.col("ni") > 0), F.col("ne") * F.col("ni")).otherwise(
        F.col("ne") + F.col("ni")
    )
    counts = per_key.groupBy("year").agg(
        F.sum(paired * reflows).alias("rows_before"),
        F.sum(F.col("pe") * F.col("pi") * reflows).alias("rows_after"),
    )
    all_years = years_frame(reports.sparkSession, years)
    joined = all_years.join(counts, "year", "left")
    before = F.coalesce(F.col("rows_before"), F.lit(0)).cast("long")
    after = F.coalesce(F.col("rows_after"), F.lit(0)).cast("long")
    return joined.select(
        F.col("year").cast("int").alias("year"),
        F.when(before > 0, after / before).cast("double").alias("prop_rows_after_filtering"),
        before.alias("rows_before"),
        after.alias("rows_after"),
    )


# The comparability tests in the order they are applied; a mirror row is
# counted under the first one it fails, or as kept.
COMPARABILITY_TESTS = ["not both parties", "unit", "value", "quantity"]
KEPT = "kept"


def first_failed_test(ton: float = 1000.0) -> Column:
    """Index in :data:`COMPARABILITY_TESTS` of the first test one report fails, or 4 when it passes all.

    A report fails "not both parties" when it has no value, "unit" when its
    unit is not kilograms, "value" unless its value is above 10, "quantity"
    unless its quantity is above two tons; a NULL fails.
    """
    value, unit, qty = F.col("trade_value_usd"), F.col("qty_unit"), F.col("qty")
    return (
        F.when(value.isNull(), 0)
        .when(~F.coalesce(unit == KILOGRAMS, F.lit(False)), 1)
        .when(~F.coalesce(value > 10, F.lit(False)), 2)
        .when(~F.coalesce(qty > 2 * ton, F.lit(False)), 3)
        .otherwise(4)
    )


def comparability_failures(reports: DataFrame, years: Iterable[int] = PANEL_YEARS, ton: float = 1000.0) -> DataFrame:
    """Per year, mirror rows by the first comparability test they fail ("kept" if none), with shares.

    A mirror row fails a test when either of its two reports does, so its
    first failed test is the earlier of its two reports' first failed tests.
    As in :func:`retention_by_year` the mirror table is never built: per flow
    key, with ``E_t`` and ``I_t`` the exports and imports whose first failed
    test is ``t`` or later, ``E_t * I_t`` pairs get past test ``t - 1``, so
    ``E_t * I_t - E_(t+1) * I_(t+1)`` pairs stop at test ``t``; a key reported
    by one side only stops every row at the first test.  One aggregation per
    key, combined map-side, whatever the number of repeated reports.
    """
    keyed = flow_keyed(filter_flow(reports, years), first_failed_test(ton).alias("stage"))
    flow, stage = F.col("flow"), F.col("stage")
    stages = range(1, len(COMPARABILITY_TESTS) + 1)
    per_key = keyed.groupBy(*FLOW_KEY).agg(
        F.count_if(flow == EXPORT).alias("ne"),
        F.count_if(flow == IMPORT).alias("ni"),
        F.count_if(flow == REEXPORT).alias("nre"),
        F.count_if(flow == REIMPORT).alias("nri"),
        *[F.count_if((flow == EXPORT) & (stage >= t)).alias(f"e{t}") for t in stages],
        *[F.count_if((flow == IMPORT) & (stage >= t)).alias(f"i{t}") for t in stages],
    )
    ne, ni = F.col("ne"), F.col("ni")
    both = (ne > 0) & (ni > 0)
    reflows = F.greatest(F.col("nre"), F.lit(1)) * F.greatest(F.col("nri"), F.lit(1))
    # past[t]: rows of the key that pass every test before t.
    past = [F.when(both, ne * ni).otherwise(ne + ni)]
    past += [F.when(both, F.col(f"e{t}") * F.col(f"i{t}")).otherwise(F.lit(0)) for t in stages]
    labels = COMPARABILITY_TESTS + [KEPT]
    stopped = F.array(
        *[
            F.struct(
                F.lit(label).alias("reason"),
                (((past[t] - past[t + 1]) if t + 1 < len(past) else past[t]) * reflows).alias("n"),
            )
            for t, label in enumerate(labels)
        ]
    )
    exploded = per_key.select("year", F.inline(stopped))
    counts = exploded.groupBy("year", "reason").agg(F.sum("n").alias("rows")).where(F.col("rows") > 0)
    # The counts hold at most five rows per year, so the year totals are a
    # window over that small table, not over the reports.
    totals = Window.partitionBy("year")
    return counts.select(
        F.col("year").cast("int"),
        "reason",
        F.col("rows").cast("long"),
        (F.col("rows") / F.sum("rows").over(totals)).cast("double").alias("share"),
    )


def median_ratio_by_year(reports: DataFrame, years: Iterable[int] = PANEL_YEARS, ton: float = 1000.0) -> DataFrame:
    """Per year: comparable pairs and the exact median CIF/FOB unit-value ratio.

    A whole year is one median group, so at scale this is the case the
    skew-safe median exists for.
    """
    rows = row_measures(comparable_rows(reports, years, ton)).select("year", "cif_fob_unit_ratio")
    rows = stored(rows, "unit-ratios")
    pairs = rows.groupBy("year").agg(F.count(F.lit(1)).alias("pairs"))
    medians = grouped_median(rows, ["year"], ["cif_fob_unit_ratio"], ["median_unit_ratio"])
    return pairs.join(medians, "year", "left").select(
        F.col("year").cast("int"), F.col("pairs").cast("long"), F.col("median_unit_ratio").cast("double")
    )


ROLES = ("exporter", "importer")


def reporter_asymmetry(reports: DataFrame, years: Iterable[int] = PANEL_YEARS, ton: float = 1000.0) -> DataFrame:
    """Per year and country: median log CIF/FOB unit-value ratio as exporter and as importer.

    Every comparable mirror pair counts once for its exporter and once for its
    importer.  A country whose exports are under-declared (or whose imports are
    over-declared) shows a high median on that side compared with its other
    side; ``gap`` is the exporter median minus the importer median.

    Each pair is turned into its two (country, role) rows by one ``inline``
    (no second scan), and the medians are exact and skew-safe: the hot
    reporter of the data is one large group, which :func:`grouped_median`
    splits instead of sending to one task.
    """
    pairs = row_measures(comparable_rows(reports, years, ton)).select(
        "year", "exporter_iso", "importer_iso", safe_log("cif_fob_unit_ratio").alias("log_ratio")
    )
    sides = F.array(
        F.struct(F.col("exporter_iso").alias("iso"), F.lit(ROLES[0]).alias("role")),
        F.struct(F.col("importer_iso").alias("iso"), F.lit(ROLES[1]).alias("role")),
    )
    long = stored(pairs.where(F.col("log_ratio").isNotNull()).select("year", "log_ratio", F.inline(sides)), "log-ratios")
    keys = ["year", "iso", "role"]
    counts = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    medians = grouped_median(long, keys, ["log_ratio"], ["median"])
    per_role = counts.alias("c").join(
        medians.alias("m"), [F.col(f"c.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys], "left"
    ).select(*[F.col(f"c.{k}") for k in keys], "c.n", "m.median")
    out = per_role.groupBy("year", "iso").agg(
        *[
            agg
            for role in ROLES
            for agg in (
                F.coalesce(F.sum(F.when(F.col("role") == role, F.col("n"))), F.lit(0)).alias(f"pairs_as_{role}"),
                F.max(F.when(F.col("role") == role, F.col("median"))).alias(f"median_log_ratio_as_{role}"),
            )
        ]
    )
    return out.select(
        F.col("year").cast("int"),
        "iso",
        F.col("pairs_as_exporter").cast("long"),
        F.col("median_log_ratio_as_exporter").cast("double"),
        F.col("pairs_as_importer").cast("long"),
        F.col("median_log_ratio_as_importer").cast("double"),
        (F.col("median_log_ratio_as_exporter") - F.col("median_log_ratio_as_importer")).alias("gap"),
    )


def select_by_prefix(df: DataFrame, keys: list[str], prefixes: list[str], tail: list[str] = ()) -> DataFrame:
    """Keys, then every column whose name starts with one of ``prefixes`` (in table order), then ``tail``."""
    chosen = [c for c in df.columns if c not in keys and any(c.startswith(p) for p in prefixes)]
    return df.select(*keys, *chosen, *[c for c in tail if c not in chosen])


def slim_extract(panel: DataFrame) -> DataFrame:
    """The eleven-column extract: keys as plain strings, year and contig as integers."""
    return panel.select(
        F.col("year").cast("int"),
        *[F.col(c).cast("string") for c in ("exporter_iso", "importer_iso", "commodity_code")],
        *[F.col(c).cast("double") for c in ("uv_exp", "cif_fob_unit_ratio", "cif_fob_ratio", "cif_fob_weights")],
        F.col("reported_by").cast("string"),
        F.col("dist").cast("double"),
        F.col("contig").cast("int"),
    ).select(*SLIM_COLUMNS)


def preview_columns(panel: DataFrame, pattern: str = "dist", rows: int = 10) -> DataFrame:
    """The first rows in key order, with only the columns whose names contain ``pattern``.

    Ties on the key are broken by the remaining columns in panel order, NULLs
    first, so the preview is deterministic.  The top-k is a bounded sort.
    """
    chosen = [c for c in panel.columns if re.search(re.escape(pattern), c)]
    order = FLOW_KEY + [c for c in panel.columns if c not in FLOW_KEY]
    top = panel.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(rows)
    return top.select(*chosen)
