"""Workbook-level errors and warnings on made-up workbooks."""

from __future__ import annotations

from outagewise.plans.reports import ReportRun
from tests.builders import EDGE_ROWS, make_sources

NO_ID = ["ZONE", "SITE/SECTOR", "AGEING in Hrs"]


def _codes(run: ReportRun) -> set[tuple]:
    return {(r.batch_id, r.code, r.subject, r.severity) for r in run.diagnostics.collect()}


def test_site_rows_without_any_id_column(spark):
    rows = [r[:2] + (None,) + r[3:] for r in EDGE_ROWS]
    headers = {("wb/noid.xlsx", s): NO_ID for s in ("2G", "4G", "5G")}
    run = ReportRun(make_sources(spark, {"wb/noid.xlsx": rows}, headers=headers))
    assert ("wb/noid.xlsx", "id_column_missing", "Site", "error") in _codes(run)
    assert run.reports.count() == 0
    assert run.run_summary.count() == 0


def test_no_sheet_loads(spark):
    rows = [r + ("pending",) if r[0] == "2G" else r for r in EDGE_ROWS if r[0] != "4G"]
    src = make_sources(spark, {"wb/none.xlsx": rows}, sheets={"wb/none.xlsx": ["2G", "4G"]})
    codes = _codes(ReportRun(src))
    assert ("wb/none.xlsx", "sheet_failed", "2G", "warning") in codes
    assert ("wb/none.xlsx", "sheet_empty", "4G", "warning") in codes
    assert ("wb/none.xlsx", "sheet_missing", "5G", "warning") in codes
    assert ("wb/none.xlsx", "no_sources", "", "error") in codes


def test_empty_report_gets_placeholder_and_warning(spark):
    rows = [r for r in EDGE_ROWS if r[2] != "M"]
    run = ReportRun(make_sources(spark, {"wb/a.xlsx": rows}))
    assert ("wb/a.xlsx", "report_empty", "Small Cell", "warning") in _codes(run)
    empty = run.reports.where("report = 'Small Cell'").collect()
    assert [(r.row_kind, r.row_order, r.region, r.zone, r.t4g_total) for r in empty] == [
        ("empty", 1, None, None, 0)
    ]
    summary = {r.report: (r.zones, r.total_rows, r.has_data) for r in run.report_summary.collect()}
    assert summary["Small Cell"] == (0, 0, False)
    written = run.run_summary.collect()[0]
    assert written.reports_written == ["Site", "Sector", "No Zone"]
    assert written.n_warnings == 1
