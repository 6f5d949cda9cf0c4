"""DuckDB SQL that states what each query returns.

These are independent set-based formulations (the 2G+4G merge uses
``INTERSECT`` and a per-id ``row_number``), used by the tests to check the
Spark plans.  Each constant is complete SQL over views named after the
tables: ``workbook_files``, ``source_sheets``, ``outage_rows``,
``build_manifest``, ``report_grid`` and ``zone_regions``.
"""

from __future__ import annotations

from outagewise.config import (
    AGE_BUCKETS,
    NULL_TOKENS,
    REPORT_TECHS,
    TECH_SLUGS,
    TOTAL_COLUMNS,
    VALUE_COLUMNS,
    WHITESPACE,
)

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _strip(expr: str) -> str:
    return f"trim({expr}, {_WS})"


def _null_token(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


_BUCKET = "CASE " + " ".join(
    f"WHEN ageing_hrs >= {b.lower} AND ageing_hrs < '{b.upper}'::DOUBLE THEN '{b.label}'"
    for b in AGE_BUCKETS
) + " END"
_RANK = "CASE bucket " + " ".join(
    f"WHEN '{b.label}' THEN {i}" for i, b in enumerate(AGE_BUCKETS)
) + " END"

_PIVOT = ",\n  ".join(
    f"CAST(sum(CASE WHEN tech = '{t}' AND bucket = '{b.label}' THEN n ELSE 0 END) AS BIGINT)"
    f" AS {TECH_SLUGS[t]}_{b.slug}"
    for t in REPORT_TECHS
    for b in AGE_BUCKETS
)
_TOTALS = ",\n  ".join(
    "CAST(" + " + ".join(f"{TECH_SLUGS[t]}_{b.slug}" for b in AGE_BUCKETS) + f" AS BIGINT) AS {TECH_SLUGS[t]}_total"
    for t in REPORT_TECHS
)
_VALUES = ", ".join(VALUE_COLUMNS)
_SUM_TOTALS = " + ".join(TOTAL_COLUMNS)

# Ingest, sheet status and tagging, shared by every report query.
INGEST_CTES = f"""
tech_rows AS (
  SELECT DISTINCT ON (batch_id, sheet, row_no)
    batch_id, sheet, row_no, nss_id, zone, site_sector, ageing_hrs, ageing_text
  FROM outage_rows WHERE sheet IN ('2G', '4G', '5G')
),
readable AS (
  SELECT DISTINCT path AS batch_id FROM workbook_files
  WHERE path IN (SELECT batch_id FROM source_sheets)
),
grid AS (
  SELECT r.batch_id, t.tech FROM readable r
  CROSS JOIN (VALUES ('2G'), ('4G'), ('5G')) t(tech)
),
hdr AS (
  SELECT batch_id, sheet,
    coalesce(list_contains(list_transform(headers, lambda h: {_strip('h')}), 'ZONE'), false)
    AND coalesce(list_contains(list_transform(headers, lambda h: {_strip('h')}), 'SITE/SECTOR'), false)
    AND coalesce(list_contains(list_transform(headers, lambda h: {_strip('h')}), 'AGEING in Hrs'), false)
      AS header_ok,
    coalesce(list_contains(list_transform(headers, lambda h: {_strip('h')}), 'NSS_ID'), false) AS has_id
  FROM source_sheets
),
stats AS (
  SELECT batch_id, sheet, count(*) AS n,
    bool_or(ageing_text IS NOT NULL AND ageing_text NOT IN ({_TOKENS})) AS bad
  FROM tech_rows GROUP BY batch_id, sheet
),
status AS (
  SELECT g.batch_id, g.tech,
    CASE WHEN h.sheet IS NULL THEN 'missing'
         WHEN coalesce(s.n, 0) = 0 THEN 'empty'
         WHEN NOT h.header_ok OR s.bad THEN 'failed'
         ELSE 'loaded' END AS status,
    coalesce(s.n, 0) AS n_seen,
    coalesce(h.header_ok, false) AS header_ok,
    coalesce(h.has_id, false) AS has_id
  FROM grid g
  LEFT JOIN hdr h ON h.batch_id = g.batch_id AND h.sheet = g.tech
  LEFT JOIN stats s ON s.batch_id = g.batch_id AND s.sheet = g.tech
),
loaded AS (SELECT * FROM status WHERE status = 'loaded'),
ingested AS (
  SELECT t.batch_id, t.sheet AS tech, t.row_no,
    {_null_token('t.nss_id')} AS nss_id,
    {_null_token('t.zone')} AS zone_raw,
    {_null_token('t.site_sector')} AS type_raw,
    t.ageing_hrs, l.has_id
  FROM tech_rows t JOIN loaded l ON l.batch_id = t.batch_id AND l.tech = t.sheet
),
pre_tag AS (
  SELECT *,
    replace(upper({_strip('zone_raw')}), 'VI_', '') AS zone,
    upper({_strip("coalesce(type_raw, '')")}) AS asset_type,
    {_BUCKET} AS bucket
  FROM ingested
),
tagged AS (
  SELECT p.batch_id, p.tech, p.row_no, p.nss_id, p.zone_raw, p.type_raw, p.ageing_hrs,
    p.zone, p.asset_type, p.bucket,
    CAST(CASE p.bucket {" ".join(f"WHEN '{b.label}' THEN {i}" for i, b in enumerate(AGE_BUCKETS))} END AS INTEGER)
      AS bucket_rank,
    z.region
  FROM pre_tag p
  LEFT JOIN zone_regions z ON z.zone = p.zone
),
site AS (
  SELECT * FROM tagged
  WHERE region IS NOT NULL AND zone <> 'NOZONE' AND asset_type = 'SITE' AND bucket IS NOT NULL
),
shared AS (
  SELECT batch_id, nss_id FROM site WHERE tech = '2G' AND nss_id IS NOT NULL
  INTERSECT
  SELECT batch_id, nss_id FROM site WHERE tech = '4G' AND nss_id IS NOT NULL
),
site_marked AS (
  SELECT s.*, (s.tech IN ('2G', '4G') AND sh.nss_id IS NOT NULL) AS shared
  FROM site s LEFT JOIN shared sh ON sh.batch_id = s.batch_id AND sh.nss_id = s.nss_id
),
winner AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY batch_id, nss_id
      ORDER BY bucket_rank DESC, CASE tech WHEN '2G' THEN 0 ELSE 1 END, row_no) AS rn
    FROM site_marked WHERE shared
  ) WHERE rn = 1
),
merged AS (
  SELECT batch_id, tech, tech AS source_tech, row_no, nss_id, zone, region, bucket
  FROM site_marked WHERE NOT shared
  UNION ALL
  SELECT batch_id, '2G+4G', tech, row_no, nss_id, zone, region, bucket FROM winner
),
other_rows AS (
  SELECT batch_id, 'Sector' AS report, region, zone, tech, tech AS source_tech, bucket, nss_id, row_no
  FROM tagged WHERE region IS NOT NULL AND zone <> 'NOZONE' AND asset_type = 'SECTOR' AND bucket IS NOT NULL
  UNION ALL
  SELECT batch_id, 'Small Cell', region, zone, tech, tech, bucket, nss_id, row_no
  FROM tagged WHERE region IS NOT NULL AND zone <> 'NOZONE' AND asset_type = 'SMALL CELL' AND bucket IS NOT NULL
  UNION ALL
  SELECT batch_id, 'No Zone', 'NOZONE', zone, tech, tech, bucket, nss_id, row_no
  FROM tagged WHERE zone = 'NOZONE' AND bucket IS NOT NULL
)"""


def _report_ctes(mode: str) -> str:
    """Cells, zone rows and lines for one merge mode ('combined' or 'separate')."""
    site_src = (
        "SELECT batch_id, 'Site' AS report, region, zone, tech, source_tech, bucket, nss_id, row_no FROM merged"
        if mode == "combined"
        else "SELECT batch_id, 'Site' AS report, region, zone, tech, tech AS source_tech, bucket, nss_id, row_no FROM site"
    )
    return f"""
report_rows AS (
  {site_src}
  UNION ALL SELECT * FROM other_rows
),
cells AS (
  SELECT batch_id, report, region, zone, tech, bucket,
    CAST(CASE WHEN report = 'Site' THEN count(DISTINCT nss_id) ELSE count(*) END AS BIGINT) AS n
  FROM report_rows GROUP BY batch_id, report, region, zone, tech, bucket
),
zone_wide AS (
  SELECT batch_id, report, region, zone,
  {_PIVOT}
  FROM cells GROUP BY batch_id, report, region, zone
),
zone_rows AS (
  SELECT batch_id, report, region, zone, {_TOTALS.replace(chr(10), ' ')}, * EXCLUDE (batch_id, report, region, zone)
  FROM zone_wide
),
sub_rows AS (
  SELECT batch_id, report, region, {", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in VALUE_COLUMNS)}
  FROM zone_rows GROUP BY batch_id, report, region
),
grand_rows AS (
  SELECT batch_id, report, {", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in VALUE_COLUMNS)}
  FROM zone_rows GROUP BY batch_id, report
),
all_lines AS (
  SELECT batch_id, report, 'zone' AS row_kind, region, zone, 0 AS k1, region AS s1, 0 AS k2, zone AS s2, {_VALUES} FROM zone_rows
  UNION ALL
  SELECT batch_id, report, 'subtotal', region, region || ' Total', 0, region, 1, '', {_VALUES} FROM sub_rows
  UNION ALL
  SELECT batch_id, report, 'grand_total', 'Grand Total', '', 1, '', 0, '', {_VALUES} FROM grand_rows
),
lines AS (
  SELECT batch_id, report, row_kind,
    CAST(row_number() OVER (PARTITION BY batch_id, report ORDER BY k1, s1, k2, s2) AS INTEGER) AS row_order,
    region, zone, {_VALUES}
  FROM all_lines
)"""


def _health_ctes(strict: bool) -> str:
    error = "NOT loads OR id_missing" + (" OR lacks_sheet" if strict else "")
    return f"""
site_batches AS (SELECT DISTINCT batch_id FROM site),
health AS (
  SELECT s.batch_id,
    bool_or(s.status = 'loaded') AS loads,
    bool_or(s.status = 'missing') AS lacks_sheet,
    bool_or(s.status = 'loaded') AND bool_or(sb.batch_id IS NOT NULL)
      AND NOT bool_or(s.status = 'loaded' AND s.has_id) AS id_missing
  FROM status s LEFT JOIN site_batches sb ON sb.batch_id = s.batch_id
  GROUP BY s.batch_id
),
good AS (SELECT batch_id FROM health WHERE NOT ({error})),
report_grid_all AS (
  SELECT g.batch_id, r.report FROM good g
  CROSS JOIN (VALUES ('Site'), ('Sector'), ('Small Cell'), ('No Zone')) r(report)
),
empty_reports AS (
  SELECT * FROM report_grid_all
  WHERE (batch_id, report) NOT IN (SELECT DISTINCT batch_id, report FROM lines)
),
reports AS (
  SELECT * FROM lines WHERE batch_id IN (SELECT batch_id FROM good)
  UNION ALL
  SELECT batch_id, report, 'empty', 1, NULL, NULL, {", ".join("CAST(0 AS BIGINT)" for _ in VALUE_COLUMNS)}
  FROM empty_reports
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_COMBINED = _with(INGEST_CTES, _report_ctes("combined"))
_SEPARATE = _with(INGEST_CTES, _report_ctes("separate"))
_COMBINED_HEALTH = _with(INGEST_CTES, _report_ctes("combined"), _health_ctes(False))

WORKBOOK_SCAN_SQL = _with(INGEST_CTES) + """
SELECT t.batch_id, t.sheet, t.row_no, t.nss_id, t.zone, t.site_sector, t.ageing_hrs, t.ageing_text,
  coalesce(h.header_ok, false) AS header_ok
FROM tech_rows t LEFT JOIN hdr h ON h.batch_id = t.batch_id AND h.sheet = t.sheet"""

NORMALIZE_HEADERS_SQL = f"""
SELECT batch_id, sheet, list_transform(headers, lambda h: {_strip('h')}) AS headers FROM source_sheets"""

REQUIRED_SHEETS_SQL = _with(INGEST_CTES) + """
SELECT batch_id, tech AS sheet FROM status WHERE status = 'missing'"""

UPLOAD_VALIDATION_SQL = """
WITH names AS (SELECT batch_id, list(sheet) AS names FROM source_sheets GROUP BY batch_id)
SELECT f.path, n.batch_id IS NOT NULL AS readable,
  CASE WHEN n.batch_id IS NULL THEN NULL ELSE
    list_filter(['2G', '4G', '5G'], lambda x: NOT list_contains(n.names, x)) END AS missing_sheets,
  n.batch_id IS NOT NULL AND len(list_filter(['2G', '4G', '5G'], lambda x: NOT list_contains(n.names, x))) = 0
    AS accepted
FROM workbook_files f LEFT JOIN names n ON n.batch_id = f.path"""

LOAD_DIAGNOSTICS_SQL = _with(INGEST_CTES) + """
SELECT batch_id, tech, status,
  CAST(CASE WHEN status = 'loaded' THEN n_seen ELSE 0 END AS BIGINT) AS n_rows,
  bool_or(status = 'loaded') OVER (PARTITION BY batch_id) AS batch_loads
FROM status"""

WORKBOOK_INGEST_SQL = _with(INGEST_CTES) + """
SELECT batch_id, tech, row_no, nss_id, zone_raw, type_raw, ageing_hrs FROM ingested"""

UNION_SOURCES_SQL = _with(INGEST_CTES) + """
SELECT batch_id, tech, row_no, nss_id, zone_raw, type_raw, ageing_hrs, has_id FROM ingested"""

DUPLICATE_DELIVERY_AUDIT_SQL = """
WITH per_row AS (SELECT batch_id, sheet, row_no, count(*) AS copies FROM outage_rows GROUP BY ALL)
SELECT batch_id, sheet, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
  CAST(count(*) FILTER (WHERE copies > 1) AS BIGINT) AS repeated_rows
FROM per_row GROUP BY batch_id, sheet HAVING count(*) FILTER (WHERE copies > 1) > 0"""

TAGGED_OUTAGES_SQL = _with(INGEST_CTES) + """
SELECT batch_id, tech, row_no, nss_id, zone_raw, type_raw, ageing_hrs, zone, asset_type, bucket,
  bucket_rank, region FROM tagged"""

CLEAN_ZONE_SQL = f"""
SELECT zone_raw, replace(upper({_strip('zone_raw')}), 'VI_', '') AS zone
FROM (SELECT DISTINCT zone AS zone_raw FROM outage_rows)"""

NORMALIZE_TYPE_SQL = f"""
SELECT type_raw, upper({_strip("coalesce(type_raw, '')")}) AS asset_type
FROM (SELECT DISTINCT site_sector AS type_raw FROM outage_rows)"""

BUCKET_AGEING_SQL = f"""
SELECT ageing_hrs, bucket, CAST({_RANK} AS INTEGER) AS bucket_rank
FROM (SELECT ageing_hrs, {_BUCKET} AS bucket FROM (SELECT DISTINCT ageing_hrs FROM outage_rows))"""

REGION_LOOKUP_SQL = _with(INGEST_CTES) + """
SELECT DISTINCT zone, region FROM tagged WHERE zone IS NOT NULL"""

_FILTER_COLS = "batch_id, tech, row_no, zone, region, asset_type, bucket"
FILTER_MAPPED_ZONES_SQL = _with(INGEST_CTES) + f"""
SELECT {_FILTER_COLS} FROM tagged WHERE region IS NOT NULL AND zone <> 'NOZONE'"""

FILTER_NO_ZONE_SQL = _with(INGEST_CTES) + """
SELECT batch_id, tech, row_no, zone, 'NOZONE' AS region, asset_type, bucket FROM tagged WHERE zone = 'NOZONE'"""

FILTER_ASSET_TYPE_SQL = _with(INGEST_CTES) + """
SELECT batch_id, tech, row_no, asset_type FROM tagged WHERE asset_type IN ('SITE')"""

FILTER_VALID_AGEING_SQL = _with(INGEST_CTES) + """
SELECT batch_id, tech, row_no, ageing_hrs, bucket FROM tagged WHERE bucket IS NOT NULL"""

UNMAPPED_ZONE_AUDIT_SQL = _with(INGEST_CTES) + """
SELECT zone, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT batch_id) AS BIGINT) AS n_batches,
  coalesce(list_sort(list_distinct(list(zone_raw) FILTER (WHERE zone_raw IS NOT NULL))), []) AS raw_values
FROM tagged WHERE region IS NULL AND (zone IS NULL OR zone <> 'NOZONE')
GROUP BY zone"""

SHARED_SITE_IDS_SQL = _with(INGEST_CTES) + "SELECT batch_id, nss_id FROM shared"

SPLIT_SHARED_SITES_SQL = _with(INGEST_CTES) + """
SELECT batch_id, tech, row_no, nss_id, shared FROM site_marked"""

WORST_ROW_PER_SITE_SQL = _with(INGEST_CTES) + """
SELECT batch_id, nss_id, tech, row_no, zone, region, bucket FROM winner"""

MERGE_TECHNOLOGIES_SQL = _with(INGEST_CTES) + """
SELECT batch_id, tech, source_tech, row_no, nss_id, zone, region, bucket FROM merged"""

UNION_MERGED_SITES_SQL = _with(INGEST_CTES) + """
SELECT batch_id, tech, row_no, nss_id, zone, bucket FROM merged"""

COUNT_ROWS_SQL = _COMBINED + "SELECT * FROM cells WHERE report <> 'Site'"

COUNT_DISTINCT_SITES_SQL = _COMBINED + """
SELECT batch_id, region, zone, tech, bucket, n FROM cells WHERE report = 'Site'"""

ZONES_PRESENT_SQL = _COMBINED + "SELECT DISTINCT batch_id, report, region, zone FROM cells"

TECHNOLOGIES_PRESENT_SQL = _COMBINED + """
SELECT batch_id, report,
  list_filter(['2G', '4G', '5G', '2G+4G'], lambda t: list_contains(list(tech), t)) AS techs
FROM cells GROUP BY batch_id, report"""

_DENSE = _COMBINED.rstrip("\n") + """,
techs AS (SELECT DISTINCT batch_id, report, tech FROM cells),
zones AS (SELECT DISTINCT batch_id, report, region, zone FROM cells),
dense AS (
  SELECT z.batch_id, z.report, z.region, z.zone, t.tech, b.bucket, CAST(coalesce(c.n, 0) AS BIGINT) AS n
  FROM zones z JOIN techs t ON t.batch_id = z.batch_id AND t.report = z.report
  CROSS JOIN (VALUES """ + ", ".join(f"('{b.label}')" for b in AGE_BUCKETS) + """) b(bucket)
  LEFT JOIN cells c ON c.batch_id = z.batch_id AND c.report = z.report AND c.region = z.region
    AND c.zone = z.zone AND c.tech = t.tech AND c.bucket = b.bucket
)
"""

DENSE_CELLS_SQL = _DENSE + "SELECT * FROM dense"

TECHNOLOGY_TOTALS_SQL = _DENSE + """
SELECT batch_id, report, region, zone, tech, CAST(sum(n) AS BIGINT) AS total FROM dense GROUP BY ALL"""

AGEING_PIVOT_SQL = _COMBINED + f"SELECT batch_id, report, region, zone, {_VALUES} FROM zone_rows"

REGION_SUBTOTALS_SQL = _COMBINED + f"""
SELECT batch_id, report, region, zone AS label, "column", CAST(value AS BIGINT) AS value FROM (
  SELECT * FROM lines WHERE row_kind = 'subtotal'
) UNPIVOT (value FOR "column" IN ({_VALUES}))"""

GRAND_TOTAL_SQL = _COMBINED + f"""
SELECT batch_id, report, "column", CAST(value AS BIGINT) AS value FROM (
  SELECT * FROM lines WHERE row_kind = 'grand_total'
) UNPIVOT (value FOR "column" IN ({_VALUES}))"""

REPORT_ORDER_SQL = _COMBINED + """
SELECT batch_id, report, row_order, row_kind, region, zone FROM lines"""


def _single(report: str, base: str) -> str:
    return base + f"""
SELECT batch_id, region, zone, {_VALUES} FROM zone_rows WHERE report = '{report}'"""


SITE_REPORT_COMBINED_SQL = _single("Site", _COMBINED)
SITE_REPORT_SEPARATE_SQL = _single("Site", _SEPARATE)
SECTOR_REPORT_SQL = _single("Sector", _COMBINED)
SMALL_CELL_REPORT_SQL = _single("Small Cell", _COMBINED)
NO_ZONE_REPORT_SQL = _single("No Zone", _COMBINED)

REPORT_DRILLDOWN_SQL = _COMBINED + """
SELECT batch_id, report, source_tech, row_no, region, zone, tech, bucket, nss_id FROM report_rows"""

OUTAGE_AGEING_REPORTS_SQL = _COMBINED_HEALTH + "SELECT * FROM reports"
OUTAGE_AGEING_REPORTS_SEPARATE_SQL = (
    _with(INGEST_CTES, _report_ctes("separate"), _health_ctes(False)) + "SELECT * FROM reports"
)
OUTAGE_AGEING_REPORTS_STRICT_SQL = (
    _with(INGEST_CTES, _report_ctes("combined"), _health_ctes(True)) + "SELECT * FROM reports"
)

_SUMMARY = _COMBINED_HEALTH.rstrip("\n") + f""",
summary AS (
  SELECT g.batch_id, g.report,
    CAST(coalesce(s.zones, 0) AS BIGINT) AS zones,
    CAST(coalesce(s.total_rows, 0) AS BIGINT) AS total_rows,
    s.zones IS NOT NULL AS has_data
  FROM report_grid_all g LEFT JOIN (
    SELECT batch_id, report, count(DISTINCT zone) AS zones, sum({_SUM_TOTALS}) AS total_rows
    FROM lines WHERE row_kind = 'zone' GROUP BY batch_id, report
  ) s ON s.batch_id = g.batch_id AND s.report = g.report
),
diagnostics AS (
  SELECT path AS batch_id, 'workbook_unreadable' AS code, '' AS subject, 'error' AS severity,
    'The workbook could not be opened.' AS message
  FROM workbook_files WHERE path NOT IN (SELECT batch_id FROM readable)
  UNION ALL
  SELECT batch_id,
    CASE status WHEN 'missing' THEN 'sheet_missing' WHEN 'empty' THEN 'sheet_empty' ELSE 'sheet_failed' END,
    tech, 'warning',
    CASE status WHEN 'missing' THEN 'Sheet ''' || tech || ''' is missing.'
      WHEN 'empty' THEN 'Sheet ''' || tech || ''' has no rows; skipped.'
      ELSE 'Sheet ''' || tech || ''' ' ||
        CASE WHEN NOT header_ok THEN 'lacks a required column (ZONE, SITE/SECTOR, AGEING in Hrs)'
             ELSE 'holds ageing text that is not a number' END || '; skipped.' END
  FROM status WHERE status <> 'loaded'
  UNION ALL
  SELECT batch_id, 'no_sources', '', 'error', 'None of the sheets 2G, 4G, 5G could be loaded.'
  FROM health WHERE NOT loads
  UNION ALL
  SELECT batch_id, 'id_column_missing', 'Site', 'error',
    'The Site report has rows but no loaded sheet has an NSS_ID column.'
  FROM health WHERE id_missing
  UNION ALL
  SELECT batch_id, 'report_empty', report, 'warning', 'Report ''' || report || ''' has no matching rows.'
  FROM empty_reports
)
"""

REPORT_SUMMARY_SQL = _SUMMARY + "SELECT * FROM summary"

RUN_DIAGNOSTICS_SQL = _SUMMARY + "SELECT * FROM diagnostics"

RUN_SUMMARY_SQL = _SUMMARY + """
, written AS (
  SELECT batch_id, list(report) FILTER (WHERE has_data) AS names FROM summary GROUP BY batch_id
)
SELECT g.batch_id,
  CAST((SELECT coalesce(sum(n_seen), 0) FROM loaded l WHERE l.batch_id = g.batch_id) AS BIGINT)
    AS total_source_rows,
  list_filter(['Site', 'Sector', 'Small Cell', 'No Zone'],
    lambda r: list_contains(coalesce(w.names, []), r)) AS reports_written,
  CAST((SELECT count(*) FROM diagnostics d WHERE d.batch_id = g.batch_id AND d.severity = 'warning') AS BIGINT)
    AS n_warnings
FROM good g LEFT JOIN written w ON w.batch_id = g.batch_id"""

SNAPSHOT_TREND_SQL = _COMBINED_HEALTH + """
, dated AS (
  SELECT g.batch_id, CAST(timezone('UTC', f.snapshot_at) AS DATE) AS snapshot_date
  FROM good g JOIN workbook_files f ON f.path = g.batch_id
),
per_bucket AS (
  SELECT batch_id, report, bucket, n FROM (
    SELECT batch_id, report, """ + ", ".join(
    "(" + " + ".join(f"{TECH_SLUGS[t]}_{b.slug}" for t in REPORT_TECHS) + f') AS "{b.label}"'
    for b in AGE_BUCKETS
) + """
    FROM reports WHERE row_kind IN ('grand_total', 'empty')
  ) UNPIVOT (n FOR bucket IN (""" + ", ".join(f'"{b.label}"' for b in AGE_BUCKETS) + """))
)
SELECT d.snapshot_date, p.report, p.bucket, CAST(sum(p.n) AS BIGINT) AS n,
  CAST((SELECT count(DISTINCT batch_id) FROM dated d2 WHERE d2.snapshot_date = d.snapshot_date) AS BIGINT)
    AS batches
FROM per_bucket p JOIN dated d ON d.batch_id = p.batch_id
GROUP BY d.snapshot_date, p.report, p.bucket"""

DISTINCT_SITES_BY_BATCH_SQL = _with(INGEST_CTES) + """
SELECT batch_id, tech, CAST(count(DISTINCT nss_id) AS BIGINT) AS sites FROM site GROUP BY batch_id, tech"""

MERGE_MODE_COMPARISON_SQL = _COMBINED_HEALTH + """
, sep_cells AS (
  SELECT batch_id, region, zone, tech, bucket, count(DISTINCT nss_id) AS n FROM site GROUP BY ALL
),
ties AS (
  SELECT batch_id, nss_id FROM (
    SELECT batch_id, nss_id, zone, bucket_rank,
      max(bucket_rank) OVER (PARTITION BY batch_id, nss_id) AS top
    FROM site_marked WHERE shared
  ) WHERE bucket_rank = top GROUP BY batch_id, nss_id HAVING count(DISTINCT zone) > 1
)
SELECT g.batch_id,
  CAST(coalesce((SELECT sum(n) FROM cells c WHERE c.batch_id = g.batch_id AND c.report = 'Site'), 0) AS BIGINT)
    AS site_total_combined,
  CAST(coalesce((SELECT sum(n) FROM sep_cells c WHERE c.batch_id = g.batch_id), 0) AS BIGINT)
    AS site_total_separate,
  CAST((SELECT count(*) FROM shared s WHERE s.batch_id = g.batch_id) AS BIGINT) AS shared_ids,
  CAST((SELECT count(*) FROM ties t WHERE t.batch_id = g.batch_id) AS BIGINT) AS zone_ties
FROM good g"""


# Archived report sheets ------------------------------------------------------

ARCHIVE_CTES = f"""
cells AS (SELECT DISTINCT ON (batch_id, sheet, row_no, col_no) * FROM report_grid),
sheets AS (
  SELECT batch_id, sheet, max(col_no) AS width FROM report_grid
  WHERE sheet IN ('Site', 'Sector', 'Small Cell', 'No Zone')
  GROUP BY batch_id, sheet HAVING max(row_no) > 4
),
cols AS (SELECT batch_id, sheet, unnest(range(1, width + 1)) AS col_no FROM sheets),
hdr AS (
  SELECT c.batch_id, c.sheet, c.col_no,
    max(CASE WHEN g.row_no = 2 THEN g.value END) AS r2,
    max(CASE WHEN g.row_no = 3 THEN g.value END) AS r3,
    max(CASE WHEN g.row_no = 4 THEN g.value END) AS r4
  FROM cols c LEFT JOIN cells g
    ON g.batch_id = c.batch_id AND g.sheet = c.sheet AND g.col_no = c.col_no AND g.row_no IN (2, 3, 4)
  GROUP BY c.batch_id, c.sheet, c.col_no
),
flat AS (
  SELECT batch_id, sheet, CAST(col_no AS INTEGER) AS col_no,
    CASE WHEN col_no = 1 THEN CASE WHEN coalesce(r4, '') = '' THEN 'Region' ELSE r4 END
         WHEN col_no = 2 THEN CASE WHEN coalesce(r4, '') = '' THEN 'Zone' ELSE r4 END
         WHEN coalesce(r3, '') <> '' THEN {_strip("coalesce(tech, '') || ' ' || r3")}
         ELSE 'col_' || CAST(col_no - 1 AS VARCHAR) END AS name
  FROM (
    SELECT *, last_value(CASE WHEN coalesce(r2, '') <> '' THEN r2 END IGNORE NULLS) OVER (
      PARTITION BY batch_id, sheet ORDER BY col_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tech
    FROM hdr
  )
),
names AS (
  SELECT batch_id, sheet, col_no,
    CASE WHEN k = 0 THEN name ELSE name || '_' || CAST(k AS VARCHAR) END AS name
  FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, sheet, name ORDER BY col_no) - 1 AS k FROM flat
  )
),
kept AS (
  SELECT DISTINCT g.batch_id, g.sheet, g.row_no FROM report_grid g
  JOIN sheets s ON s.batch_id = g.batch_id AND s.sheet = g.sheet
  WHERE g.row_no >= 5 AND g.value IS NOT NULL
),
coerced AS (
  SELECT k.batch_id, k.sheet, k.row_no, CAST(c.col_no AS INTEGER) AS col_no,
    CASE WHEN c.col_no <= 2 THEN coalesce(g.value, '') END AS label,
    CASE WHEN c.col_no >= 3 THEN coalesce(
      CASE WHEN regexp_full_match({_strip('g.value')}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN CAST({_strip('g.value')} AS DOUBLE) END, 0.0) END AS number
  FROM kept k JOIN cols c ON c.batch_id = k.batch_id AND c.sheet = k.sheet
  LEFT JOIN cells g ON g.batch_id = k.batch_id AND g.sheet = k.sheet AND g.row_no = k.row_no
    AND g.col_no = c.col_no
),
labels AS (
  SELECT batch_id, sheet, row_no,
    coalesce(max(CASE WHEN col_no = 1 THEN label END), '') AS c1,
    coalesce(max(CASE WHEN col_no = 2 THEN label END), '') AS c2
  FROM coerced GROUP BY batch_id, sheet, row_no
),
kinds AS (
  SELECT *,
    CASE WHEN c1 = 'Grand Total' THEN 'grand_total'
         WHEN c2 LIKE '% Total' THEN 'subtotal' ELSE 'zone' END AS row_kind,
    regexp_matches(lower(c1), 'total|grand') AS preview_total
  FROM labels
)"""

FLATTEN_REPORT_HEADERS_SQL = _with(ARCHIVE_CTES) + "SELECT batch_id, sheet, col_no, name FROM flat"
DEDUPE_REPORT_HEADERS_SQL = _with(ARCHIVE_CTES) + "SELECT batch_id, sheet, col_no, name FROM names"
DROP_BLANK_ROWS_SQL = _with(ARCHIVE_CTES) + "SELECT batch_id, sheet, row_no FROM kept"
COERCE_REPORT_VALUES_SQL = _with(ARCHIVE_CTES) + "SELECT * FROM coerced"
SPLIT_TOTALS_SQL = _with(ARCHIVE_CTES) + """
SELECT batch_id, sheet, row_no, row_kind, preview_total FROM kinds"""

ARCHIVE_TOTALS_SQL = _with(ARCHIVE_CTES) + """
, segs AS (
  SELECT *, coalesce(sum(CASE WHEN row_kind = 'subtotal' THEN 1 ELSE 0 END) OVER (
    PARTITION BY batch_id, sheet ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
  FROM kinds
),
vals AS (
  SELECT c.*, s.row_kind, s.seg FROM coerced c
  JOIN segs s ON s.batch_id = c.batch_id AND s.sheet = c.sheet AND s.row_no = c.row_no
  WHERE c.col_no >= 3
)
SELECT t.batch_id, t.sheet, t.row_no, n.name AS "column",
  CAST(coalesce(CASE WHEN t.row_kind = 'subtotal' THEN
    (SELECT sum(z.number) FROM vals z WHERE z.batch_id = t.batch_id AND z.sheet = t.sheet
       AND z.col_no = t.col_no AND z.row_kind = 'zone' AND z.seg = t.seg)
  ELSE
    (SELECT sum(z.number) FROM vals z WHERE z.batch_id = t.batch_id AND z.sheet = t.sheet
       AND z.col_no = t.col_no AND z.row_kind = 'zone')
  END, 0) AS DOUBLE) AS recomputed,
  CAST(t.number AS DOUBLE) AS stored
FROM vals t JOIN names n ON n.batch_id = t.batch_id AND n.sheet = t.sheet AND n.col_no = t.col_no
WHERE t.row_kind IN ('subtotal', 'grand_total')"""

REPORT_ARCHIVE_LOAD_SQL = _with(ARCHIVE_CTES) + """
SELECT c.batch_id, c.sheet, c.row_no, k.c1 AS region, k.c2 AS zone, n.name AS "column",
  CAST(c.number AS DOUBLE) AS value
FROM coerced c
JOIN kinds k ON k.batch_id = c.batch_id AND k.sheet = c.sheet AND k.row_no = c.row_no
JOIN names n ON n.batch_id = c.batch_id AND n.sheet = c.sheet AND n.col_no = c.col_no
WHERE c.col_no >= 3"""


# Refresh selection -----------------------------------------------------------

CHANGED_INPUTS_SQL = """
SELECT path, length, modified_at FROM workbook_files f
WHERE NOT EXISTS (
  SELECT 1 FROM build_manifest m
  WHERE m.status = 'ok' AND m.mode = 'combined'
    AND m.path = f.path AND m.length = f.length AND m.modified_at = f.modified_at
)"""

INCREMENTAL_REPORT_REFRESH_SQL = """
WITH cand AS (
  SELECT path, length, modified_at FROM workbook_files
  WHERE path IN (SELECT batch_id FROM source_sheets)
),
last AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY started_at DESC) AS rn FROM build_manifest
  ) WHERE rn = 1
)
SELECT path, reason FROM (
  SELECT c.path,
    CASE WHEN l.path IS NULL THEN 'new'
         WHEN l.status = 'started' THEN 'unfinished'
         WHEN l.status = 'failed' THEN 'failed'
         WHEN l.length <> c.length OR l.modified_at <> c.modified_at THEN 'changed'
         WHEN l.mode <> 'combined' THEN 'mode' END AS reason
  FROM cand c LEFT JOIN last l ON l.path = c.path
) WHERE reason IS NOT NULL"""


TAG_TECHNOLOGY_SQL = _with(INGEST_CTES) + "SELECT batch_id, tech AS sheet, row_no, tech FROM ingested"

BUCKET_RANK_SQL = _with(INGEST_CTES) + "SELECT DISTINCT bucket, bucket_rank FROM tagged"


def oracle_queries() -> dict[str, str]:
    """SQL per query name, for the queries whose result SQL can state."""
    return {
        "workbook_scan": WORKBOOK_SCAN_SQL,
        "normalize_headers": NORMALIZE_HEADERS_SQL,
        "required_sheets": REQUIRED_SHEETS_SQL,
        "upload_validation": UPLOAD_VALIDATION_SQL,
        "load_diagnostics": LOAD_DIAGNOSTICS_SQL,
        "workbook_ingest": WORKBOOK_INGEST_SQL,
        "union_sources": UNION_SOURCES_SQL,
        "duplicate_delivery_audit": DUPLICATE_DELIVERY_AUDIT_SQL,
        "tag_outages": TAGGED_OUTAGES_SQL,
        "clean_zone": CLEAN_ZONE_SQL,
        "normalize_type": NORMALIZE_TYPE_SQL,
        "bucket_ageing": BUCKET_AGEING_SQL,
        "region_lookup": REGION_LOOKUP_SQL,
        "filter_mapped_zones": FILTER_MAPPED_ZONES_SQL,
        "filter_no_zone": FILTER_NO_ZONE_SQL,
        "filter_asset_type": FILTER_ASSET_TYPE_SQL,
        "filter_valid_ageing": FILTER_VALID_AGEING_SQL,
        "unmapped_zone_audit": UNMAPPED_ZONE_AUDIT_SQL,
        "shared_site_ids": SHARED_SITE_IDS_SQL,
        "split_shared_sites": SPLIT_SHARED_SITES_SQL,
        "worst_row_per_site": WORST_ROW_PER_SITE_SQL,
        "merge_technologies": MERGE_TECHNOLOGIES_SQL,
        "union_merged_sites": UNION_MERGED_SITES_SQL,
        "merge_mode_comparison": MERGE_MODE_COMPARISON_SQL,
        "count_rows": COUNT_ROWS_SQL,
        "count_distinct_sites": COUNT_DISTINCT_SITES_SQL,
        "zones_present": ZONES_PRESENT_SQL,
        "technologies_present": TECHNOLOGIES_PRESENT_SQL,
        "dense_cells": DENSE_CELLS_SQL,
        "ageing_pivot": AGEING_PIVOT_SQL,
        "technology_totals": TECHNOLOGY_TOTALS_SQL,
        "region_subtotals": REGION_SUBTOTALS_SQL,
        "grand_total": GRAND_TOTAL_SQL,
        "report_order": REPORT_ORDER_SQL,
        "site_report_combined": SITE_REPORT_COMBINED_SQL,
        "site_report_separate": SITE_REPORT_SEPARATE_SQL,
        "sector_report": SECTOR_REPORT_SQL,
        "small_cell_report": SMALL_CELL_REPORT_SQL,
        "no_zone_report": NO_ZONE_REPORT_SQL,
        "ageing_report": SITE_REPORT_COMBINED_SQL,
        "report_drilldown": REPORT_DRILLDOWN_SQL,
        "outage_ageing_reports": OUTAGE_AGEING_REPORTS_SQL,
        "outage_ageing_reports_separate": OUTAGE_AGEING_REPORTS_SEPARATE_SQL,
        "outage_ageing_reports_strict": OUTAGE_AGEING_REPORTS_STRICT_SQL,
        "report_summary": REPORT_SUMMARY_SQL,
        "run_summary": RUN_SUMMARY_SQL,
        "run_diagnostics": RUN_DIAGNOSTICS_SQL,
        "snapshot_trend": SNAPSHOT_TREND_SQL,
        "distinct_sites_by_batch": DISTINCT_SITES_BY_BATCH_SQL,
        "flatten_report_headers": FLATTEN_REPORT_HEADERS_SQL,
        "dedupe_report_headers": DEDUPE_REPORT_HEADERS_SQL,
        "drop_blank_rows": DROP_BLANK_ROWS_SQL,
        "coerce_report_values": COERCE_REPORT_VALUES_SQL,
        "split_totals": SPLIT_TOTALS_SQL,
        "archive_totals": ARCHIVE_TOTALS_SQL,
        "report_archive_load": REPORT_ARCHIVE_LOAD_SQL,
        "changed_inputs": CHANGED_INPUTS_SQL,
        "incremental_report_refresh": INCREMENTAL_REPORT_REFRESH_SQL,
        "report_sink": OUTAGE_AGEING_REPORTS_SQL,
        "stream_outage_ageing_reports": OUTAGE_AGEING_REPORTS_SQL,
        "stream_workbook_ingest": WORKBOOK_INGEST_SQL,
        "tag_technology": TAG_TECHNOLOGY_SQL,
        "bucket_rank": BUCKET_RANK_SQL,
        "report_archive_scan": REPORT_ARCHIVE_LOAD_SQL,
        "all_reports": OUTAGE_AGEING_REPORTS_SQL,
    }
