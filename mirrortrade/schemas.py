"""Declared schemas, column lists and the fixed domain values of trade reports."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw report table: one row per report a country files about one product,
# year, partner and direction.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("aggregate_level", T.IntegerType()),
        T.StructField("trade_flow", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("reporter_iso", T.StringType()),
        T.StructField("partner_iso", T.StringType()),
        T.StructField("commodity_code", T.StringType()),
        T.StructField("trade_value_usd", T.DoubleType()),
        T.StructField("qty_unit", T.StringType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("released_at", T.TimestampType()),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]

# Source layout of the report store: one folder level per column, in this order.
REPORT_PARTITIONS = ["aggregate_level", "trade_flow", "year", "reporter_iso"]

COUNTRY_PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("iso_o", T.StringType()),
        T.StructField("iso_d", T.StringType()),
        T.StructField("dist", T.DoubleType()),
        T.StructField("contig", T.IntegerType()),
        T.StructField("colony", T.IntegerType()),
        T.StructField("comlang_off", T.IntegerType()),
    ]
)

COUNTRY_GEO_SCHEMA = T.StructType(
    [
        T.StructField("iso3", T.StringType()),
        T.StructField("landlocked", T.IntegerType()),
    ]
)

AGREEMENTS_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("country1", T.StringType()),
        T.StructField("country2", T.StringType()),
        T.StructField("rta", T.IntegerType()),
    ]
)

# The four directions a report can have.
EXPORT, IMPORT, REEXPORT, REIMPORT = "export", "import", "re-export", "re-import"
FLOWS = [EXPORT, IMPORT, REEXPORT, REIMPORT]

# Partner and reporter codes that are not countries: world totals and unspecified parties.
PSEUDO_COUNTRIES = ["wld", "0-unspecified"]

# Years the estimation panel covers.
PANEL_YEARS = list(range(1989, 2005))

# The six-digit product level the panel is built from.
PRODUCT_LEVEL = 6

KILOGRAMS = "weight in kilograms"

# The thirteen quantity unit labels that reports use.
QUANTITY_UNITS = [
    "no quantity",
    "number of items",
    "number of pairs",
    "area in square metres",
    "weight in kilograms",
    "length in metres",
    "volume in litres",
    "electrical energy in thousands of kilowatt-hours",
    "weight in carats",
    "volume in cubic meters",
    "thousands of items",
    "dozen of items",
    "number of packages",
]

# Legacy country codes in the dimension tables and the codes reports use today.
LEGACY_CODES = {
    "rom": "rou",  # Romania
    "yug": "scg",  # Serbia and Montenegro, for the years the panel covers
    "tmp": "tls",  # East Timor
    "zar": "cod",  # Congo, Democratic Republic
}

# Key of a reconciled flow: who exported what to whom in which year.
FLOW_KEY = ["year", "exporter_iso", "importer_iso", "commodity_code"]

# Suffixes of the four reports of one flow in the mirror table.
ROLE_SUFFIX = {EXPORT: "exp", IMPORT: "imp", REEXPORT: "reexp", REIMPORT: "reimp"}

MIRROR_COLUMNS = FLOW_KEY + [
    f"{measure}_{suffix}"
    for suffix in ("exp", "imp", "reexp", "reimp")
    for measure in ("trade_value_usd", "qty_unit", "qty")
] + ["reported_by"]

MEDIAN_COLUMNS = ["uv_exp", "uv_netexp", "uv_imp", "uv_netimp"]
RATIO_COLUMNS = ["cif_fob_unit_ratio", "cif_fob_ratio", "cif_fob_unit_ratio_net", "cif_fob_ratio_net"]
WEIGHT_COLUMNS = ["cif_fob_weights", "cif_fob_weights_net"]

RATIOS_COLUMNS = FLOW_KEY + MEDIAN_COLUMNS + RATIO_COLUMNS + WEIGHT_COLUMNS + ["reported_by"]
PAIR_ATTRIBUTES = ["dist", "contig", "colony", "comlang_off"]
LANDLOCKED_COLUMNS = ["landlocked_reporter", "landlocked_partner"]
PANEL_COLUMNS = RATIOS_COLUMNS + PAIR_ATTRIBUTES + LANDLOCKED_COLUMNS

PANEL_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) if c == "year" else T.StructField(c, T.StringType()) for c in FLOW_KEY]
    + [T.StructField(c, T.DoubleType()) for c in MEDIAN_COLUMNS + RATIO_COLUMNS + WEIGHT_COLUMNS]
    + [T.StructField("reported_by", T.StringType()), T.StructField("dist", T.DoubleType())]
    + [T.StructField(c, T.IntegerType()) for c in ["contig", "colony", "comlang_off"] + LANDLOCKED_COLUMNS]
)

RETENTION_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("prop_rows_after_filtering", T.DoubleType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("rows_after", T.LongType()),
    ]
)

SLIM_COLUMNS = [
    "year", "exporter_iso", "importer_iso", "commodity_code", "uv_exp", "cif_fob_unit_ratio",
    "cif_fob_ratio", "cif_fob_weights", "reported_by", "dist", "contig",
]
