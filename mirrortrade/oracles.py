"""Reference SQL for the reconciliation, written for DuckDB over the raw tables.

Each constant states in plain SQL what one job returns, with the tables
registered as views under their own names (``trade_reports``,
``country_pairs``, ``country_geo``, ``trade_agreements``).  They are
independent statements of the rules, used to test the Spark jobs; nothing in
the library runs them.  The CTEs build on each other in pipeline order.
"""

from __future__ import annotations


def _div(a: str, b: str) -> str:
    """Floating-point division: x/0 is +-Inf, 0/0 and Inf/Inf are NULL."""
    q = f"(({a}) / ({b}))"
    return (
        f"(CASE WHEN ({b}) <> 0 THEN (CASE WHEN isnan({q}) THEN NULL ELSE {q} END) "
        f"WHEN ({b}) = 0 AND ({a}) > 0 THEN 'inf'::DOUBLE "
        f"WHEN ({b}) = 0 AND ({a}) < 0 THEN '-inf'::DOUBLE END)"
    )


def _ln(x: str) -> str:
    return f"(CASE WHEN ({x}) > 0 THEN ln({x}) END)"


def _fix(x: str) -> str:
    # Legacy dimension codes and today's codes: rom->rou, yug->scg, tmp->tls, zar->cod.
    return (
        f"(CASE lower({x}) WHEN 'rom' THEN 'rou' WHEN 'yug' THEN 'scg' WHEN 'tmp' THEN 'tls' "
        f"WHEN 'zar' THEN 'cod' ELSE lower({x}) END)"
    )


def _same_key(a: str, b: str) -> str:
    return " AND ".join(
        f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in ("year", "exporter_iso", "importer_iso", "commodity_code")
    )


REPORTS_CTE = """
reports AS (
  SELECT aggregate_level, trade_flow, year, reporter_iso, partner_iso, commodity_code,
         CASE WHEN isnan(trade_value_usd) THEN NULL ELSE trade_value_usd END AS trade_value_usd,
         qty_unit,
         CASE WHEN isnan(qty) THEN NULL ELSE qty END AS qty,
         timezone('UTC', released_at) AS released_at
  FROM trade_reports
)"""

FLOWS_CTE = """
flows AS (
  SELECT trade_flow, year, reporter_iso, partner_iso, commodity_code, trade_value_usd, qty_unit, qty
  FROM reports
  WHERE aggregate_level = 6 AND year BETWEEN 1989 AND 2004
    AND (reporter_iso IS NULL OR reporter_iso NOT IN ('wld', '0-unspecified'))
    AND (partner_iso IS NULL OR partner_iso NOT IN ('wld', '0-unspecified'))
)"""


def _role(name: str, flow: str, suffix: str, exporter_reports: bool) -> str:
    exp, imp = ("reporter_iso", "partner_iso") if exporter_reports else ("partner_iso", "reporter_iso")
    return f"""
{name} AS (
  SELECT year, {exp} AS exporter_iso, {imp} AS importer_iso, commodity_code,
         trade_value_usd AS trade_value_usd_{suffix}, qty_unit AS qty_unit_{suffix}, qty AS qty_{suffix}
  FROM flows WHERE trade_flow = '{flow}'
)"""


ROLES_CTE = ",".join(
    [
        _role("exp_r", "export", "exp", True),
        _role("imp_r", "import", "imp", False),
        _role("reexp_r", "re-export", "reexp", True),
        _role("reimp_r", "re-import", "reimp", False),
    ]
)

MIRROR_CTE = f"""
mirror AS (
  SELECT coalesce(e.year, i.year) AS year,
         coalesce(e.exporter_iso, i.exporter_iso) AS exporter_iso,
         coalesce(e.importer_iso, i.importer_iso) AS importer_iso,
         coalesce(e.commodity_code, i.commodity_code) AS commodity_code,
         e.trade_value_usd_exp, e.qty_unit_exp, e.qty_exp,
         i.trade_value_usd_imp, i.qty_unit_imp, i.qty_imp
  FROM exp_r e FULL OUTER JOIN imp_r i ON {_same_key('e', 'i')}
),
with_reexp AS (
  SELECT m.*, r.trade_value_usd_reexp, r.qty_unit_reexp, r.qty_reexp
  FROM mirror m LEFT JOIN reexp_r r ON {_same_key('m', 'r')}
),
with_reimp AS (
  SELECT m.*, r.trade_value_usd_reimp, r.qty_unit_reimp, r.qty_reimp
  FROM with_reexp m LEFT JOIN reimp_r r ON {_same_key('m', 'r')}
),
mirror_table AS (
  SELECT *,
         CASE WHEN trade_value_usd_exp IS NOT NULL AND trade_value_usd_imp IS NOT NULL THEN 'both parties'
              WHEN trade_value_usd_exp IS NOT NULL THEN 'exporter only'
              WHEN trade_value_usd_imp IS NOT NULL THEN 'importer only' END AS reported_by
  FROM with_reimp
),
comparable AS (
  SELECT * FROM mirror_table
  WHERE qty_unit_exp = 'weight in kilograms' AND qty_unit_imp = 'weight in kilograms'
    AND trade_value_usd_exp > 10 AND trade_value_usd_imp > 10 AND qty_exp > 2000 AND qty_imp > 2000
)"""

MEASURES_CTE = f"""
filled AS (
  SELECT year, exporter_iso, importer_iso, commodity_code,
         trade_value_usd_exp, qty_unit_exp, qty_exp, trade_value_usd_imp, qty_unit_imp, qty_imp,
         coalesce(trade_value_usd_reexp, 0) AS trade_value_usd_reexp, qty_unit_reexp,
         coalesce(qty_reexp, 0) AS qty_reexp,
         coalesce(trade_value_usd_reimp, 0) AS trade_value_usd_reimp, qty_unit_reimp,
         coalesce(qty_reimp, 0) AS qty_reimp,
         reported_by
  FROM comparable
),
netted AS (
  SELECT *,
         greatest(trade_value_usd_exp - trade_value_usd_reexp, 0) AS trade_value_usd_netexp,
         greatest(qty_exp - qty_reexp, 0) AS qty_netexp,
         greatest(trade_value_usd_imp - trade_value_usd_reimp, 0) AS trade_value_usd_netimp,
         greatest(qty_imp - qty_reimp, 0) AS qty_netimp
  FROM filled
),
valued AS (
  SELECT *,
         {_div('trade_value_usd_exp', 'qty_exp')} AS unit_value_exp,
         {_div('trade_value_usd_imp', 'qty_imp')} AS unit_value_imp,
         {_div('trade_value_usd_netexp', 'qty_netexp')} AS unit_value_netexp,
         {_div('trade_value_usd_netimp', 'qty_netimp')} AS unit_value_netimp
  FROM netted
),
measured AS (
  SELECT *,
         {_div('unit_value_imp', 'unit_value_exp')} AS cif_fob_unit_ratio,
         {_div('trade_value_usd_imp', 'trade_value_usd_exp')} AS cif_fob_ratio,
         {_div('unit_value_netimp', 'unit_value_netexp')} AS cif_fob_unit_ratio_net,
         {_div('trade_value_usd_netimp', 'trade_value_usd_netexp')} AS cif_fob_ratio_net,
         {_div('least(qty_imp, qty_exp)', 'greatest(qty_imp, qty_exp)')} AS cif_fob_weights,
         {_div('least(qty_netimp, qty_netexp)', 'greatest(qty_netimp, qty_netexp)')} AS cif_fob_weights_net
  FROM valued
),
medians AS (
  SELECT year, commodity_code,
         median(unit_value_exp) AS uv_exp, median(unit_value_netexp) AS uv_netexp,
         median(unit_value_imp) AS uv_imp, median(unit_value_netimp) AS uv_netimp
  FROM measured GROUP BY year, commodity_code
),
ratios AS (
  SELECT r.year, r.exporter_iso, r.importer_iso, r.commodity_code,
         m.uv_exp, m.uv_netexp, m.uv_imp, m.uv_netimp,
         r.cif_fob_unit_ratio, r.cif_fob_ratio, r.cif_fob_unit_ratio_net, r.cif_fob_ratio_net,
         r.cif_fob_weights, r.cif_fob_weights_net, r.reported_by
  FROM measured r
  LEFT JOIN medians m ON r.year IS NOT DISTINCT FROM m.year AND r.commodity_code IS NOT DISTINCT FROM m.commodity_code
)"""

DIMENSIONS_CTE = f"""
pairs_clean AS (
  SELECT {_fix('iso_o')} AS iso_o, {_fix('iso_d')} AS iso_d, dist, contig, colony, comlang_off
  FROM country_pairs
),
countries AS (
  SELECT DISTINCT {_fix('iso3')} AS iso, landlocked FROM country_geo
)"""

PANEL_CTE = """
panel AS (
  SELECT r.*, p.dist, p.contig, p.colony, p.comlang_off,
         ce.landlocked AS landlocked_reporter, ci.landlocked AS landlocked_partner
  FROM ratios r
  JOIN pairs_clean p ON r.exporter_iso = p.iso_o AND r.importer_iso = p.iso_d
  JOIN countries ce ON r.exporter_iso = ce.iso
  JOIN countries ci ON r.importer_iso = ci.iso
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_PIPELINE = (REPORTS_CTE, FLOWS_CTE, ROLES_CTE, MIRROR_CTE)
_RATIOS = _PIPELINE + (MEASURES_CTE,)
_PANEL = _RATIOS + (DIMENSIONS_CTE, PANEL_CTE)

KEY_COLUMNS = "year, exporter_iso, importer_iso, commodity_code"
PANEL_SELECT = (
    "SELECT year, exporter_iso, importer_iso, commodity_code, uv_exp, uv_netexp, uv_imp, uv_netimp, "
    "cif_fob_unit_ratio, cif_fob_ratio, cif_fob_unit_ratio_net, cif_fob_ratio_net, cif_fob_weights, "
    "cif_fob_weights_net, reported_by, dist, contig, colony, comlang_off, landlocked_reporter, "
    "landlocked_partner FROM panel"
)
MIRROR_SELECT = (
    "SELECT year, exporter_iso, importer_iso, commodity_code, trade_value_usd_exp, qty_unit_exp, qty_exp, "
    "trade_value_usd_imp, qty_unit_imp, qty_imp, trade_value_usd_reexp, qty_unit_reexp, qty_reexp, "
    "trade_value_usd_reimp, qty_unit_reimp, qty_reimp, reported_by"
)
REPORT_SELECT = (
    "SELECT aggregate_level, trade_flow, year, reporter_iso, partner_iso, commodity_code, trade_value_usd, "
    "qty_unit, qty, released_at"
)

SCAN_TRADE_FLOWS_SQL = _with(REPORTS_CTE) + f"\n{REPORT_SELECT} FROM reports"

FLOW_SLICE_SQL = _with(REPORTS_CTE) + (
    f"\n{REPORT_SELECT} FROM reports WHERE aggregate_level = 6 AND year BETWEEN 1989 AND 2004 "
    "AND trade_flow = 'import'"
)

DROP_PSEUDO_COUNTRIES_SQL = _with(REPORTS_CTE) + (
    f"\n{REPORT_SELECT} FROM reports WHERE reporter_iso NOT IN ('wld', '0-unspecified') "
    "AND (partner_iso IS NULL OR partner_iso NOT IN ('wld', '0-unspecified'))"
)

FILTER_FLOW_SQL = _with(REPORTS_CTE, FLOWS_CTE) + "\nSELECT * FROM flows"

MIRROR_JOIN_SQL = _with(*_PIPELINE) + "\nSELECT * FROM mirror"

REEXPORT_JOIN_SQL = _with(*_PIPELINE) + "\nSELECT * FROM with_reexp"

REIMPORT_JOIN_SQL = _with(*_PIPELINE) + "\nSELECT * FROM with_reimp"

JOIN_FLOWS_SQL = _with(*_PIPELINE) + f"\n{MIRROR_SELECT} FROM mirror_table"

REPORTED_BY_SQL = _with(*_PIPELINE) + (
    "\nSELECT year, reported_by, count(*) AS rows FROM mirror_table GROUP BY year, reported_by"
)

FILTER_KG_SQL = _with(*_PIPELINE) + f"\n{MIRROR_SELECT} FROM comparable"

RETENTION_BY_YEAR_SQL = _with(*_PIPELINE) + """
SELECT y.year::INTEGER AS year,
       CASE WHEN coalesce(b.n, 0) > 0 THEN coalesce(a.n, 0)::DOUBLE / b.n END AS prop_rows_after_filtering,
       coalesce(b.n, 0)::BIGINT AS rows_before, coalesce(a.n, 0)::BIGINT AS rows_after
FROM range(1989, 2005) y(year)
LEFT JOIN (SELECT year, count(*) AS n FROM mirror_table GROUP BY year) b ON b.year = y.year
LEFT JOIN (SELECT year, count(*) AS n FROM comparable GROUP BY year) a ON a.year = y.year"""

COMPARABILITY_FAILURES_SQL = _with(*_PIPELINE) + """,
classified AS (
  SELECT year,
         CASE WHEN trade_value_usd_exp IS NULL OR trade_value_usd_imp IS NULL THEN 'not both parties'
              WHEN NOT coalesce(qty_unit_exp = 'weight in kilograms' AND qty_unit_imp = 'weight in kilograms', false)
                THEN 'unit'
              WHEN NOT coalesce(trade_value_usd_exp > 10 AND trade_value_usd_imp > 10, false) THEN 'value'
              WHEN NOT coalesce(qty_exp > 2000 AND qty_imp > 2000, false) THEN 'quantity'
              ELSE 'kept' END AS reason
  FROM mirror_table
)
SELECT year::INTEGER AS year, reason, count(*)::BIGINT AS rows,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY year) AS share
FROM classified GROUP BY year, reason"""

DISTINCT_UNITS_SQL = """
SELECT qty_unit, count(*) AS rows FROM trade_reports
WHERE aggregate_level = 4 AND trade_flow = 'import' AND year BETWEEN 1988 AND 2019
GROUP BY qty_unit"""

FILL_REFLOWS_SQL = _with(*_RATIOS) + f"\n{MIRROR_SELECT} FROM filled"

NET_FLOWS_SQL = _with(*_RATIOS) + (
    f"\nSELECT {KEY_COLUMNS}, trade_value_usd_netexp, qty_netexp, trade_value_usd_netimp, qty_netimp FROM netted"
)

UNIT_VALUES_SQL = _with(*_RATIOS) + (
    f"\nSELECT {KEY_COLUMNS}, unit_value_exp, unit_value_imp, unit_value_netexp, unit_value_netimp FROM valued"
)

CIF_FOB_RATIOS_SQL = _with(*_RATIOS) + (
    f"\nSELECT {KEY_COLUMNS}, cif_fob_unit_ratio, cif_fob_ratio, cif_fob_unit_ratio_net, cif_fob_ratio_net "
    "FROM measured"
)

QUANTITY_WEIGHTS_SQL = _with(*_RATIOS) + f"\nSELECT {KEY_COLUMNS}, cif_fob_weights, cif_fob_weights_net FROM measured"

MEDIAN_UNIT_VALUES_SQL = _with(*_RATIOS) + "\nSELECT * FROM medians"

COMPUTE_RATIOS_SQL = _with(*_RATIOS) + "\nSELECT * FROM ratios"

MEDIAN_RATIO_BY_YEAR_SQL = _with(*_RATIOS) + (
    "\nSELECT year, count(*)::BIGINT AS pairs, median(cif_fob_unit_ratio) AS median_unit_ratio "
    "FROM measured GROUP BY year"
)

REPORTER_ASYMMETRY_SQL = _with(*_RATIOS) + """,
sides AS (
  SELECT year, exporter_iso AS iso, 'exporter' AS role, ln(cif_fob_unit_ratio) AS log_ratio
  FROM measured WHERE cif_fob_unit_ratio > 0
  UNION ALL
  SELECT year, importer_iso AS iso, 'importer' AS role, ln(cif_fob_unit_ratio) AS log_ratio
  FROM measured WHERE cif_fob_unit_ratio > 0
),
per_country AS (
  SELECT year, iso,
         count(*) FILTER (WHERE role = 'exporter') AS pairs_as_exporter,
         median(log_ratio) FILTER (WHERE role = 'exporter') AS median_log_ratio_as_exporter,
         count(*) FILTER (WHERE role = 'importer') AS pairs_as_importer,
         median(log_ratio) FILTER (WHERE role = 'importer') AS median_log_ratio_as_importer
  FROM sides GROUP BY year, iso
)
SELECT year, iso, pairs_as_exporter::BIGINT AS pairs_as_exporter, median_log_ratio_as_exporter,
       pairs_as_importer::BIGINT AS pairs_as_importer, median_log_ratio_as_importer,
       median_log_ratio_as_exporter - median_log_ratio_as_importer AS gap
FROM per_country"""

FIX_ISO_CODES_SQL = f"""
SELECT raw_code, {_fix('raw_code')} AS iso FROM (
  SELECT iso3 AS raw_code FROM country_geo
  UNION SELECT iso_o FROM country_pairs
  UNION SELECT iso_d FROM country_pairs
)"""

COUNTRY_PAIRS_CLEAN_SQL = _with(DIMENSIONS_CTE) + "\nSELECT * FROM pairs_clean"

DISTINCT_COUNTRIES_SQL = _with(DIMENSIONS_CTE) + "\nSELECT * FROM countries"

PAIR_ATTRIBUTES_JOIN_SQL = _with(*_RATIOS, DIMENSIONS_CTE) + """
SELECT r.*, p.dist, p.contig, p.colony, p.comlang_off
FROM ratios r JOIN pairs_clean p ON r.exporter_iso = p.iso_o AND r.importer_iso = p.iso_d"""

LANDLOCKED_JOIN_SQL = _with(*_RATIOS, DIMENSIONS_CTE) + """
SELECT r.*, ce.landlocked AS landlocked_reporter, ci.landlocked AS landlocked_partner
FROM ratios r JOIN countries ce ON r.exporter_iso = ce.iso JOIN countries ci ON r.importer_iso = ci.iso"""

BUILD_PANEL_SQL = _with(*_PANEL) + "\n" + PANEL_SELECT

ADD_GRAVITY_LEFT_SQL = _with(*_RATIOS, DIMENSIONS_CTE) + """
SELECT r.*, p.dist, p.contig, p.colony, p.comlang_off,
       ce.landlocked AS landlocked_reporter, ci.landlocked AS landlocked_partner
FROM ratios r
LEFT JOIN pairs_clean p ON r.exporter_iso = p.iso_o AND r.importer_iso = p.iso_d
LEFT JOIN countries ce ON r.exporter_iso = ce.iso
LEFT JOIN countries ci ON r.importer_iso = ci.iso"""

UNMATCHED_GRAVITY_SQL = _with(*_RATIOS, DIMENSIONS_CTE) + f"""
SELECT {KEY_COLUMNS}, reason FROM (
  SELECT r.*,
         CASE WHEN NOT EXISTS (SELECT 1 FROM pairs_clean p WHERE p.iso_o = r.exporter_iso AND p.iso_d = r.importer_iso)
                THEN 'pair'
              WHEN NOT EXISTS (SELECT 1 FROM countries c WHERE c.iso = r.exporter_iso) THEN 'exporter'
              WHEN NOT EXISTS (SELECT 1 FROM countries c WHERE c.iso = r.importer_iso) THEN 'importer' END AS reason
  FROM ratios r
) WHERE reason IS NOT NULL"""

UNORDERED_PAIR_KEY_SQL = _with(*_PANEL) + (
    f"\nSELECT {KEY_COLUMNS}, least(exporter_iso, importer_iso) AS country1, "
    "greatest(exporter_iso, importer_iso) AS country2 FROM panel"
)

TRADE_AGREEMENT_FLAG_SQL = _with(*_PANEL) + f"""
SELECT k.year, k.exporter_iso, k.importer_iso, k.commodity_code, k.country1, k.country2,
       coalesce(a.rta, 0)::INTEGER AS rta
FROM (SELECT {KEY_COLUMNS}, least(exporter_iso, importer_iso) AS country1,
             greatest(exporter_iso, importer_iso) AS country2 FROM panel) k
LEFT JOIN (SELECT year, country1, country2, max(rta) AS rta FROM trade_agreements GROUP BY ALL) a
  ON k.year = a.year AND k.country1 = a.country1 AND k.country2 = a.country2"""

RECONCILE_YEAR_SQL = _with(*_PANEL) + "\n" + PANEL_SELECT + " WHERE year = 1995"

SLIM_EXTRACT_SQL = _with(*_PANEL) + (
    "\nSELECT year, exporter_iso, importer_iso, commodity_code, uv_exp, cif_fob_unit_ratio, cif_fob_ratio, "
    "cif_fob_weights, reported_by, dist, contig FROM panel"
)

PREVIEW_COLUMNS_SQL = _with(*_PANEL) + """
SELECT dist FROM panel
ORDER BY year NULLS FIRST, exporter_iso NULLS FIRST, importer_iso NULLS FIRST, commodity_code NULLS FIRST,
         uv_exp NULLS FIRST, uv_netexp NULLS FIRST, uv_imp NULLS FIRST, uv_netimp NULLS FIRST,
         cif_fob_unit_ratio NULLS FIRST, cif_fob_ratio NULLS FIRST, cif_fob_unit_ratio_net NULLS FIRST,
         cif_fob_ratio_net NULLS FIRST, cif_fob_weights NULLS FIRST, cif_fob_weights_net NULLS FIRST,
         reported_by NULLS FIRST, dist NULLS FIRST, contig NULLS FIRST, colony NULLS FIRST,
         comlang_off NULLS FIRST, landlocked_reporter NULLS FIRST, landlocked_partner NULLS FIRST
LIMIT 10"""

LOG_FEATURES_SQL = _with(*_PANEL) + f"""
SELECT {KEY_COLUMNS},
       {_ln('cif_fob_unit_ratio')} AS log_unit_ratio, {_ln('cif_fob_ratio')} AS log_value_ratio,
       {_ln('dist')} AS log_dist, {_ln('dist')} * {_ln('dist')} AS log_dist_sq, {_ln('uv_exp')} AS log_uv_exp
FROM panel"""

YEAR_FIXED_EFFECTS_SQL = _with(*_PANEL) + f""",
sample AS (
  SELECT year FROM panel
  WHERE isfinite({_ln('cif_fob_unit_ratio')}) AND isfinite({_ln('dist')}) AND isfinite({_ln('uv_exp')})
    AND contig IN (0, 1) AND landlocked_reporter IN (0, 1) AND landlocked_partner IN (0, 1)
)
SELECT year, CASE WHEN year <> (SELECT min(year) FROM sample) THEN 'year' || year END AS term,
       count(*)::BIGINT AS rows
FROM sample GROUP BY year"""

VALIDATE_REPORTS_SQL = _with(REPORTS_CTE) + f"""
{REPORT_SELECT},
  CASE WHEN aggregate_level IS NULL OR aggregate_level NOT IN (4, 6) THEN 'level'
       WHEN trade_flow IS NULL OR trade_flow NOT IN ('export', 'import', 're-export', 're-import') THEN 'flow'
       WHEN reporter_iso IS NULL OR NOT regexp_full_match(reporter_iso, '[a-z]{{3}}') THEN 'reporter'
       WHEN partner_iso IS NOT NULL AND NOT regexp_full_match(partner_iso, '[a-z]{{3}}')
            AND partner_iso NOT IN ('wld', '0-unspecified') THEN 'partner'
       WHEN commodity_code IS NULL
            OR NOT ((aggregate_level = 6 AND regexp_full_match(commodity_code, '[0-9]{{6}}'))
                 OR (aggregate_level = 4 AND regexp_full_match(commodity_code, '[0-9]{{4}}'))) THEN 'product'
       WHEN qty_unit IS NULL OR qty_unit NOT IN (
            'no quantity', 'number of items', 'number of pairs', 'area in square metres',
            'weight in kilograms', 'length in metres', 'volume in litres',
            'electrical energy in thousands of kilowatt-hours', 'weight in carats', 'volume in cubic meters',
            'thousands of items', 'dozen of items', 'number of packages') THEN 'unit'
       WHEN trade_value_usd < 0 THEN 'value' END AS reason
FROM reports"""

# The last released report of each flow, year, reporter, partner and product.
CHOSEN_CTE = """
chosen AS (
  SELECT trade_flow, year, reporter_iso, partner_iso, commodity_code, trade_value_usd, qty_unit, qty,
         CASE WHEN trade_flow = 'export' THEN reporter_iso ELSE partner_iso END AS exporter_iso,
         CASE WHEN trade_flow = 'export' THEN partner_iso ELSE reporter_iso END AS importer_iso
  FROM reports
  WHERE aggregate_level = 6 AND year BETWEEN 1989 AND 2004 AND trade_flow IN ('export', 'import')
    AND (reporter_iso IS NULL OR reporter_iso NOT IN ('wld', '0-unspecified'))
    AND (partner_iso IS NULL OR partner_iso NOT IN ('wld', '0-unspecified'))
  QUALIFY row_number() OVER (
    PARTITION BY trade_flow, year, reporter_iso, partner_iso, commodity_code
    ORDER BY released_at DESC NULLS LAST, trade_value_usd DESC NULLS LAST, qty DESC NULLS LAST, qty_unit NULLS LAST) = 1
)"""

QUANTITIES_IN_KG_SQL = _with(REPORTS_CTE, CHOSEN_CTE) + f""",
sides AS (
  SELECT e.year AS ey, i.year AS iy, e.commodity_code AS ec, i.commodity_code AS ic, e.exporter_iso AS ee, i.exporter_iso AS ie,
         e.importer_iso AS ei, i.importer_iso AS ii, e.qty AS qe, e.qty_unit AS ue, i.qty AS qi, i.qty_unit AS ui,
         e.trade_flow IS NOT NULL AS exported
  FROM (SELECT * FROM chosen WHERE trade_flow = 'export') e
  FULL JOIN (SELECT * FROM chosen WHERE trade_flow = 'import') i ON {_same_key('e', 'i')}
), flows_kg AS (
  SELECT CASE WHEN exported THEN ey ELSE iy END AS year, CASE WHEN exported THEN ee ELSE ie END AS exporter_iso,
         CASE WHEN exported THEN ei ELSE ii END AS importer_iso, CASE WHEN exported THEN ec ELSE ic END AS commodity_code, qe, ue, qi, ui
  FROM sides
), factors AS (
  SELECT commodity_code AS code, unit, median(f) AS factor FROM (
    SELECT commodity_code, ui AS unit, qe / qi AS f, qe, qi FROM flows_kg WHERE ue = 'weight in kilograms'
    UNION ALL SELECT commodity_code, ue, qi / qe, qe, qi FROM flows_kg WHERE ui = 'weight in kilograms')
  WHERE isfinite(qe) AND isfinite(qi) AND qe > 0 AND qi > 0 AND unit NOT IN ('no quantity', 'weight in kilograms') AND commodity_code IS NOT NULL
  GROUP BY 1, 2
)
SELECT year, exporter_iso, importer_iso, commodity_code,
       CASE WHEN isfinite(qe) AND qe > 0 THEN CASE WHEN ue = 'weight in kilograms' THEN qe ELSE qe * x.factor END END AS exporter_kg,
       CASE WHEN isfinite(qi) AND qi > 0 THEN CASE WHEN ui = 'weight in kilograms' THEN qi ELSE qi * m.factor END END AS importer_kg
FROM flows_kg LEFT JOIN factors x ON x.code = commodity_code AND x.unit = ue LEFT JOIN factors m ON m.code = commodity_code AND m.unit = ui"""

UNIT_VALUE_BREAKS_SQL = _with(REPORTS_CTE, CHOSEN_CTE) + """,
prices AS (
  SELECT trade_flow, reporter_iso, partner_iso, commodity_code, year, ln(trade_value_usd / qty) AS u
  FROM chosen
  WHERE qty_unit = 'weight in kilograms' AND isfinite(trade_value_usd) AND isfinite(qty) AND trade_value_usd > 0 AND qty > 0
    AND partner_iso IS NOT NULL AND commodity_code IS NOT NULL
), splits AS (
  SELECT a.trade_flow, a.reporter_iso, a.partner_iso, a.commodity_code, a.year AS b,
         count(*) AS n, var_pop(p.u) * count(*) AS total, min(p.u) = max(p.u) AS flat,
         count(*) FILTER (p.year < a.year) AS k, avg(p.u) FILTER (p.year < a.year) AS m1, avg(p.u) FILTER (p.year >= a.year) AS m2,
         coalesce(var_pop(p.u) FILTER (p.year < a.year) * count(*) FILTER (p.year < a.year), 0)
           + var_pop(p.u) FILTER (p.year >= a.year) * count(*) FILTER (p.year >= a.year) AS s
  FROM prices a JOIN prices p USING (trade_flow, reporter_iso, partner_iso, commodity_code) GROUP BY ALL
)
SELECT trade_flow, reporter_iso, partner_iso, commodity_code, n AS years, CASE WHEN NOT flat THEN b END AS break_year,
       CASE WHEN NOT flat THEN m2 - m1 END AS shift, CASE WHEN NOT flat THEN 1 - s / total END AS explained
FROM splits WHERE n >= 4 AND k >= 2 AND n - k >= 2
QUALIFY row_number() OVER (PARTITION BY trade_flow, reporter_iso, partner_iso, commodity_code ORDER BY round(s / nullif(total, 0), 11), b) = 1"""

TRADE_VINTAGES_SQL = _with(REPORTS_CTE) + """,
known AS (
  SELECT d.as_of, trade_flow, year, reporter_iso, partner_iso, commodity_code,
         first(trade_value_usd ORDER BY released_at DESC, trade_value_usd DESC NULLS LAST) AS v
  FROM reports, (SELECT make_date(y, 1, 1) AS as_of FROM range(1990, 2011) t(y)) d
  WHERE released_at < d.as_of AND aggregate_level = 6 AND year BETWEEN 1989 AND 2004 AND trade_flow IN ('export', 'import')
    AND reporter_iso NOT IN ('wld', '0-unspecified') AND (partner_iso IS NULL OR partner_iso NOT IN ('wld', '0-unspecified'))
  GROUP BY ALL
)
SELECT as_of, trade_flow, year, reporter_iso, count(*) AS reports, sum(v) AS value_usd FROM known GROUP BY ALL"""


def oracle_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "scan_trade_flows": SCAN_TRADE_FLOWS_SQL,
        "flow_slice": FLOW_SLICE_SQL,
        "drop_pseudo_countries": DROP_PSEUDO_COUNTRIES_SQL,
        "filter_flow": FILTER_FLOW_SQL,
        "mirror_join": MIRROR_JOIN_SQL,
        "reexport_join": REEXPORT_JOIN_SQL,
        "reimport_join": REIMPORT_JOIN_SQL,
        "join_flows": JOIN_FLOWS_SQL,
        "bucketed_mirror_table": JOIN_FLOWS_SQL,
        "reported_by": REPORTED_BY_SQL,
        "filter_kg": FILTER_KG_SQL,
        "distinct_units": DISTINCT_UNITS_SQL,
        "retention_by_year": RETENTION_BY_YEAR_SQL,
        "comparability_failures": COMPARABILITY_FAILURES_SQL,
        "fill_reflows": FILL_REFLOWS_SQL,
        "net_flows": NET_FLOWS_SQL,
        "unit_values": UNIT_VALUES_SQL,
        "cif_fob_ratios": CIF_FOB_RATIOS_SQL,
        "quantity_weights": QUANTITY_WEIGHTS_SQL,
        "median_unit_values": MEDIAN_UNIT_VALUES_SQL,
        "compute_ratios": COMPUTE_RATIOS_SQL,
        "median_ratio_by_year": MEDIAN_RATIO_BY_YEAR_SQL,
        "reporter_asymmetry": REPORTER_ASYMMETRY_SQL,
        "fix_iso_codes": FIX_ISO_CODES_SQL,
        "country_pairs_clean": COUNTRY_PAIRS_CLEAN_SQL,
        "distinct_countries": DISTINCT_COUNTRIES_SQL,
        "pair_attributes_join": PAIR_ATTRIBUTES_JOIN_SQL,
        "landlocked_join": LANDLOCKED_JOIN_SQL,
        "add_gravity": BUILD_PANEL_SQL,
        "add_gravity_left": ADD_GRAVITY_LEFT_SQL,
        "unmatched_gravity": UNMATCHED_GRAVITY_SQL,
        "unordered_pair_key": UNORDERED_PAIR_KEY_SQL,
        "trade_agreement_flag": TRADE_AGREEMENT_FLAG_SQL,
        "build_panel": BUILD_PANEL_SQL,
        "reconcile_year": RECONCILE_YEAR_SQL,
        "stack_years": BUILD_PANEL_SQL,
        "slim_extract": SLIM_EXTRACT_SQL,
        "materialize_once": BUILD_PANEL_SQL,
        "read_panel": BUILD_PANEL_SQL,
        "panel_upsert": BUILD_PANEL_SQL,
        "streaming_panel": BUILD_PANEL_SQL,
        "streaming_retention": RETENTION_BY_YEAR_SQL,
        "streaming_medians": MEDIAN_UNIT_VALUES_SQL,
        "retention_store": RETENTION_BY_YEAR_SQL,
        "preview_columns": PREVIEW_COLUMNS_SQL,
        "log_features": LOG_FEATURES_SQL,
        "year_fixed_effects": YEAR_FIXED_EFFECTS_SQL,
        "validate_reports": VALIDATE_REPORTS_SQL,
        "quantities_in_kg": QUANTITIES_IN_KG_SQL,
        "unit_value_breaks": UNIT_VALUE_BREAKS_SQL,
        "trade_vintages": TRADE_VINTAGES_SQL,
    }
