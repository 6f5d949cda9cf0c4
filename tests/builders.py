"""Small hand-built inputs for tests.

The site ids and workbook paths below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from outagewise.sources.tables import SCHEMAS, OutageSources

# Zones of the operator's zone map (table ``zone_regions``), with their regions.
TEST_ZONES = [
    ("BREVANDA", "R1"),
    ("KORVATH", "R1"),
    ("MELUNA", "R1"),
    ("TELWIN", "R1"),
    ("ZANTORI", "R1"),
    ("FENWALD", "R2"),
    ("HALDRIM", "R2"),
    ("PERONTA", "R2"),
]

HEADERS = ["NSS_ID", "ZONE", "SITE/SECTOR", "AGEING in Hrs"]

# The 25-row edge workbook: (tech, row_no, nss_id, zone, site_sector, ageing_hrs).
EDGE_ROWS = [
    ("2G", 2, "A", "VI_BREVANDA", "SITE", 0.5),
    ("2G", 3, "B", " vi_meluna ", " site ", 5.0),
    ("2G", 4, "C", "BREVANDA", "SITE", 1.0),
    ("2G", 5, "C", "BREVANDA", "SITE", 3.99),
    ("2G", 6, "C", "BREVANDA", "SITE", 4.0),
    ("2G", 7, "D", "FENWALD", "SITE", 12.0),
    ("2G", 8, None, "TELWIN", "SITE", 2.0),
    ("2G", 9, "E", "BREVANDA", "SECTOR", 24.0),
    ("2G", 10, "E", "BREVANDA", "SECTOR", 24.0),
    ("2G", 11, "F", "VI_NOZONE", "SITE", 0.0),
    ("2G", 12, "G", "ELSEWHERE", "SITE", 2.0),
    ("2G", 13, "H", None, "SITE", 2.0),
    ("4G", 2, "A", "BREVANDA", "SITE", 30.0),
    ("4G", 3, "B", "HALDRIM", "SITE", 11.0),
    ("4G", 4, "D", "FENWALD", "SITE", None),
    ("4G", 5, "I", "PERONTA", "SITE", 23.99),
    ("4G", 6, "E", "HALDRIM", "Sector", 0.99),
    ("4G", 7, "F", "NOZONE", "SITE", 2.0),
    ("4G", 8, "J", "NOZONE", None, 50.0),
    ("4G", 9, "K", "VI_ BREVANDA", "SITE", 2.0),
    ("4G", 10, "L", "BREVANDA", "SITE", -1.0),
    ("4G", 11, "M", "ZANTORI", "small cell", 6.0),
    ("5G", 2, "A", "BREVANDA", "SITE", 2.0),
    ("5G", 3, "N", "BREVANDA", "SMALLCELL", 2.0),
    ("5G", 4, "O", "NO ZONE", "SITE", 2.0),
]

STAMP = dt.datetime(2026, 10, 1, 12, 0, 0)


def make_sources(
    spark: SparkSession,
    workbooks: dict[str, list[tuple]],
    headers: dict[tuple[str, str], list[str]] | None = None,
    sheets: dict[str, list[str]] | None = None,
    unreadable: list[str] = (),
    zones: list[tuple[str, str]] = TEST_ZONES,
) -> OutageSources:
    """Build the four input tables from rows given per workbook path.

    ``workbooks`` maps a path to rows ``(sheet, row_no, nss_id, zone,
    site_sector, ageing_hrs[, ageing_text])``.  Every workbook gets the
    sheets 2G, 4G and 5G unless ``sheets`` says otherwise.
    """
    headers = headers or {}
    listing, sheet_rows, rows = [], [], []
    for path, wb_rows in workbooks.items():
        listing.append((path, 1000, STAMP, STAMP))
        names = (sheets or {}).get(path, ["2G", "4G", "5G"])
        for i, name in enumerate(names):
            sheet_rows.append((path, name, i, headers.get((path, name), HEADERS)))
        for r in wb_rows:
            sheet, row_no, nss, zone, typ, hrs = r[:6]
            text = r[6] if len(r) > 6 else None
            rows.append((path, sheet, row_no, nss, zone, typ, hrs, text, None, None, None, None))
    for path in unreadable:
        listing.append((path, 0, STAMP, STAMP))
    return OutageSources(
        listing=spark.createDataFrame(listing, SCHEMAS["workbook_files"]),
        sheets=spark.createDataFrame(sheet_rows, SCHEMAS["source_sheets"]),
        rows=spark.createDataFrame(rows, SCHEMAS["outage_rows"]),
        zone_map=spark.createDataFrame(zones, SCHEMAS["zone_regions"]),
    )


def edge_sources(spark: SparkSession, path: str = "wb/edge.xlsx") -> OutageSources:
    return make_sources(spark, {path: EDGE_ROWS})


def as_dicts(df: DataFrame) -> list[dict]:
    return [r.asDict() for r in df.collect()]
