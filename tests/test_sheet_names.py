"""Sheet names must match exactly; padded or lower-case names are other sheets."""

from __future__ import annotations

from outagewise.operators import ingest
from outagewise.plans.reports import ReportRun
from tests.builders import EDGE_ROWS, make_sources

# Made-up workbook whose 2G and 4G sheets are misnamed.
ROWS = [(" 2G" if r[0] == "2G" else "4g" if r[0] == "4G" else r[0],) + r[1:] for r in EDGE_ROWS]


def test_misnamed_sheets_are_missing(spark):
    src = make_sources(spark, {"wb/odd.xlsx": ROWS}, sheets={"wb/odd.xlsx": [" 2G", "4g", "5G", "Summary"]})
    missing = sorted(r.sheet for r in ingest.required_sheets(src.listing, src.sheets).collect())
    assert missing == ["2G", "4G"]
    check = ingest.upload_validation(src.listing, src.sheets).collect()
    assert [(r.readable, r.missing_sheets, r.accepted) for r in check] == [(True, ["2G", "4G"], False)]
    run = ReportRun(src)
    status = {r.tech: r.status for r in run.status.collect()}
    assert status == {"2G": "missing", "4G": "missing", "5G": "loaded"}
    assert {r.tech for r in run.ingested.collect()} == {"5G"}
    assert ReportRun(src, strict=True).reports.count() == 0
