"""Selecting reports and pairing the mirror reports of each flow.

A flow from exporter A to importer B in product c and year y is reported by A
as an export and by B as an import.  Every report is first turned into the
flow key ``K = (year, exporter_iso, importer_iso, commodity_code)``: the
reporter is the exporter for exports and re-exports and the importer for
imports and re-imports.  The four reports of a flow are then joined on K with
NULL-safe equality, so missing key parts match each other and repeated reports
multiply, exactly as an R ``full_join``/``left_join`` would.

All joins are shuffle joins on K.  K is fine-grained (a country pair, product
and year), so the hot reporter of the data spreads over many keys.  Key skew comes
from repeated copies of one report and from reports without a product code,
which share a key per country pair and year.  Every join is a left or anti join,
the kinds whose skewed partitions adaptive execution splits; the session settings
let it do so also where a later join reuses the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrortrade.schemas import (
    EXPORT,
    FLOW_KEY,
    IMPORT,
    KILOGRAMS,
    MIRROR_COLUMNS,
    PANEL_YEARS,
    PRODUCT_LEVEL,
    PSEUDO_COUNTRIES,
    REEXPORT,
    REIMPORT,
    REPORT_COLUMNS,
)

FILTER_FLOW_COLUMNS = [
    "trade_flow", "year", "reporter_iso", "partner_iso", "commodity_code", "trade_value_usd", "qty_unit", "qty",
]
MEASURES = ["trade_value_usd", "qty_unit", "qty"]
MEASURE_TYPES = ["double", "string", "double"]


def flow_slice(reports: DataFrame, years: Iterable[int] = PANEL_YEARS, flow: str = IMPORT,
               level: int = PRODUCT_LEVEL) -> DataFrame:
    """Reports of the chosen years and one flow at one product level, all columns.

    The filters are on the source's partition columns, so a partitioned store
    prunes whole folders; on flat files they are pushed into the Parquet scan.
    """
    return reports.where(
        (F.col("aggregate_level") == level)
        & F.col("year").isin(list(years))
        & (F.col("trade_flow") == flow)
    )


def _real_country(c: str) -> Column:
    # A missing code is kept: only the pseudo-country labels are removed.
    return F.col(c).isNull() | ~F.col(c).isin(PSEUDO_COUNTRIES)


def drop_pseudo_countries(reports: DataFrame) -> DataFrame:
    """Remove reports whose reporter or partner is a world total or unspecified."""
    return reports.where(_real_country("reporter_iso") & _real_country("partner_iso"))


def filter_flow(reports: DataFrame, years: Iterable[int] = PANEL_YEARS, level: int = PRODUCT_LEVEL,
                extra: Iterable[str] = ()) -> DataFrame:
    """Product-level reports of the panel years between real countries.

    Keeps every flow label (the mirror join picks the four it knows) and only
    the columns the mirror join needs and ``extra`` ones, so the scan reads nothing else.
    """
    sliced = reports.where((F.col("aggregate_level") == level) & F.col("year").isin(list(years)))
    return drop_pseudo_countries(sliced).select(*FILTER_FLOW_COLUMNS, *extra)


def flow_role(flows: DataFrame, flow: str, suffix: str) -> DataFrame:
    """Reports of one direction keyed by K, with the measures renamed by role."""
    exporter_reports = flow in (EXPORT, REEXPORT)
    reporter, partner = F.col("reporter_iso"), F.col("partner_iso")
    return flows.where(F.col("trade_flow") == flow).select(
        F.col("year"),
        (reporter if exporter_reports else partner).alias("exporter_iso"),
        (partner if exporter_reports else reporter).alias("importer_iso"),
        F.col("commodity_code"),
        *[F.col(m).alias(f"{m}_{suffix}") for m in MEASURES],
    )


def same_flow(left: str, right: str) -> list[Column]:
    """Whether rows of two aliased tables have the same flow key; missing parts match each other.

    A join sorts by its keys in this order.  The first one packs all parts into
    a number, so that rows are told apart by comparing numbers, and the codes only
    where these are equal.  It keeps the rows of a year and product together,
    which makes what is stored of them later smaller.
    """
    return [_packed(left) == _packed(right), *[F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in FLOW_KEY]]


def _packed(side: str) -> Column:
    """Year, product, exporter and importer of a flow in 12, 20, 16 and 16 bits; equal for equal flows, but not only for these."""
    bits = lambda c, n: F.xxhash64(f"{side}.{c}").bitwiseAND(F.lit((1 << n) - 1))
    year = F.coalesce(F.col(f"{side}.year").cast("long"), F.lit(0))
    product = F.shiftleft(bits("commodity_code", 20), 32)
    return F.shiftleft(year, 52).bitwiseOR(product).bitwiseOR(F.shiftleft(bits("exporter_iso", 16), 16)).bitwiseOR(bits("importer_iso", 16))


def mirror_join(flows: DataFrame) -> DataFrame:
    """Exports fully joined with the mirror imports on K; unmatched reports kept.

    Written as exports left-joined with imports (matched pairs and exports
    without an import) plus imports without an export (an anti join).  That is
    one scan and one shuffle per side and a key-only shuffle of the exports:
    four exchanges, where matched pairs and two anti joins take six, because
    Catalyst rewrites the anti joins' projections so that their exchanges never
    match the inner join's and cannot be reused.  Unlike a full outer join,
    both joins let adaptive execution split a skewed key of their left side
    over several tasks.  Under the comparability filter the left join becomes
    an inner join, the unmatched-import branch is empty and Catalyst drops it.
    """
    exp = flow_role(flows, EXPORT, "exp")
    imp = flow_role(flows, IMPORT, "imp")
    exp_cols = [f"{m}_exp" for m in MEASURES]
    imp_cols = [f"{m}_imp" for m in MEASURES]
    with_imports = exp.alias("e").join(imp.alias("i"), same_flow("e", "i"), "left").select(
        *[F.col(f"e.{k}").alias(k) for k in FLOW_KEY],
        *[F.col(f"e.{c}") for c in exp_cols],
        *[F.col(f"i.{c}") for c in imp_cols],
    )
    imports_only = imp.alias("i").join(exp.alias("e"), same_flow("i", "e"), "left_anti").select(
        *[F.col(f"i.{k}").alias(k) for k in FLOW_KEY],
        *[F.lit(None).cast(t).alias(c) for c, t in zip(exp_cols, MEASURE_TYPES)],
        *[F.col(f"i.{c}") for c in imp_cols],
    )
    return with_imports.unionByName(imports_only)


def _attach(left: DataFrame, flows: DataFrame, flow: str, suffix: str) -> DataFrame:
    right = flow_role(flows, flow, suffix).alias("r")
    joined = left.alias("l").join(right, same_flow("l", "r"), "left")
    return joined.select("l.*", *[F.col(f"r.{m}_{suffix}") for m in MEASURES])


def reexport_join(mirror: DataFrame, flows: DataFrame) -> DataFrame:
    """Attach the exporter's re-exports of the same K; unmatched re-exports are lost."""
    return _attach(mirror, flows, REEXPORT, "reexp")


def reimport_join(mirror: DataFrame, flows: DataFrame) -> DataFrame:
    """Attach the importer's re-imports of the same K; unmatched re-imports are lost."""
    return _attach(mirror, flows, REIMPORT, "reimp")


def reported_by(value_exp: Column | str = "trade_value_usd_exp",
                value_imp: Column | str = "trade_value_usd_imp") -> Column:
    """Which side reported a value: both parties, exporter only, importer only, or NULL."""
    e = F.col(value_exp) if isinstance(value_exp, str) else value_exp
    i = F.col(value_imp) if isinstance(value_imp, str) else value_imp
    return (
        F.when(e.isNotNull() & i.isNotNull(), F.lit("both parties"))
        .when(e.isNotNull(), F.lit("exporter only"))
        .when(i.isNotNull(), F.lit("importer only"))
    )


def join_flows(flows: DataFrame) -> DataFrame:
    """The mirror table: all four reports of each flow side by side (17 columns)."""
    mirror = reimport_join(reexport_join(mirror_join(flows), flows), flows)
    return mirror.withColumn("reported_by", reported_by()).select(*MIRROR_COLUMNS)


def comparable_weights(ton: float = 1000.0) -> Column:
    """Both reports in kilograms, values above 10 and quantities above two tons.

    Bounds are strict and a NULL in any tested figure fails the test.
    """
    return (
        (F.col("qty_unit_exp") == KILOGRAMS)
        & (F.col("qty_unit_imp") == KILOGRAMS)
        & (F.col("trade_value_usd_exp") > 10)
        & (F.col("trade_value_usd_imp") > 10)
        & (F.col("qty_exp") > 2 * ton)
        & (F.col("qty_imp") > 2 * ton)
    )


def side_comparable(ton: float = 1000.0) -> Column:
    """One report's half of the comparability test: kilograms, value above 10, quantity above two tons."""
    return (F.col("qty_unit") == KILOGRAMS) & (F.col("trade_value_usd") > 10) & (F.col("qty") > 2 * ton)


def filter_kg(mirror: DataFrame, ton: float = 1000.0) -> DataFrame:
    """Keep mirror rows whose two reports are comparable weights of meaningful size.

    A plain conjunction (a NULL drops the row): each side then has its own
    NULL-rejecting conditions, so Catalyst turns the full outer mirror join
    into an inner join and pushes the bounds into both report scans.
    """
    return mirror.where(comparable_weights(ton))


def reported_by_counts(flows: DataFrame) -> DataFrame:
    """Mirror rows per year and reporting status, counted without building the mirror table.

    ``flows`` are the reports of :func:`filter_flow`.  Per flow key, exports
    with and without a value (``ve``, ``ze``) pair with imports with and
    without one (``vi``, ``zi``): both parties ``ve*vi``, exporter only
    ``ve*zi``, importer only ``ze*vi``, neither ``ze*zi``; a side with no report
    leaves the other's reports unpaired; re-exports and re-imports multiply
    by ``max(n, 1)``.  One aggregation per key, combined map-side.
    """
    flow = F.col("trade_flow")
    exporter_side = flow.isin(EXPORT, REEXPORT)
    keyed = flows.select(
        "year",
        F.when(exporter_side, F.col("reporter_iso")).otherwise(F.col("partner_iso")).alias("exporter_iso"),
        F.when(exporter_side, F.col("partner_iso")).otherwise(F.col("reporter_iso")).alias("importer_iso"),
        "commodity_code",
        flow.alias("flow"),
        F.col("trade_value_usd").isNotNull().alias("valued"),
    )
    per_key = keyed.groupBy(*FLOW_KEY).agg(
        F.count_if((F.col("flow") == EXPORT) & F.col("valued")).alias("ve"),
        F.count_if((F.col("flow") == EXPORT) & ~F.col("valued")).alias("ze"),
        F.count_if((F.col("flow") == IMPORT) & F.col("valued")).alias("vi"),
        F.count_if((F.col("flow") == IMPORT) & ~F.col("valued")).alias("zi"),
        F.count_if(F.col("flow") == REEXPORT).alias("nre"),
        F.count_if(F.col("flow") == REIMPORT).alias("nri"),
    )
    ve, ze, vi, zi = (F.col(c) for c in ("ve", "ze", "vi", "zi"))
    has_exp, has_imp = (ve + ze) > 0, (vi + zi) > 0
    factor = F.greatest(F.col("nre"), F.lit(1)) * F.greatest(F.col("nri"), F.lit(1))
    both = F.when(has_exp & has_imp, ve * vi).otherwise(F.lit(0))
    exp_only = F.when(has_imp, ve * zi).otherwise(ve)
    imp_only = F.when(has_exp, ze * vi).otherwise(vi)
    neither = F.when(has_exp & has_imp, ze * zi).otherwise(ze + zi)
    statuses = F.array(
        F.struct(F.lit("both parties").alias("status"), (both * factor).alias("n")),
        F.struct(F.lit("exporter only").alias("status"), (exp_only * factor).alias("n")),
        F.struct(F.lit("importer only").alias("status"), (imp_only * factor).alias("n")),
        F.struct(F.lit(None).cast("string").alias("status"), (neither * factor).alias("n")),
    )
    exploded = per_key.select("year", F.inline(statuses))
    return (
        exploded.groupBy("year", F.col("status").alias("reported_by"))
        .agg(F.sum("n").alias("rows"))
        .where(F.col("rows") > 0)
        .select("year", "reported_by", F.col("rows").cast("long"))
    )


def distinct_units(reports: DataFrame, years: Iterable[int] = range(1988, 2020), level: int = 4,
                   flow: str = IMPORT) -> DataFrame:
    """Quantity units used by reports of one flow and level, with how many reports use each."""
    sliced = reports.where(
        (F.col("aggregate_level") == level) & (F.col("trade_flow") == flow) & F.col("year").isin(list(years))
    )
    return sliced.groupBy("qty_unit").agg(F.count(F.lit(1)).alias("rows"))
