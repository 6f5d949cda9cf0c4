"""The 25-row edge workbook, with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from outagewise.plans.reports import ReportRun
from tests.builders import edge_sources


def _cells(run: ReportRun, report: str) -> dict[tuple, int]:
    rows = run.cells.where((F.col("report") == report) & (F.col("n") > 0)).collect()
    return {(r.zone, r.tech, r.bucket): r.n for r in rows}


def _summary(run: ReportRun) -> dict[str, tuple]:
    return {r.report: (r.zones, r.total_rows, r.has_data) for r in run.report_summary.collect()}


@pytest.fixture(scope="module")
def combined(spark):
    return ReportRun(edge_sources(spark), combine=True)


@pytest.fixture(scope="module")
def separate(spark):
    return ReportRun(edge_sources(spark), combine=False)


def test_site_combined(combined):
    assert _cells(combined, "Site") == {
        ("BREVANDA", "2G", ">1Hrs"): 1,
        ("BREVANDA", "2G", ">4Hrs"): 1,
        ("BREVANDA", "5G", ">1Hrs"): 1,
        ("BREVANDA", "2G+4G", ">24Hrs"): 1,
        ("MELUNA", "2G+4G", ">4Hrs"): 1,
        ("FENWALD", "2G", ">12Hrs"): 1,
        ("PERONTA", "4G", ">12Hrs"): 1,
    }


def test_site_separate(separate):
    assert _cells(separate, "Site") == {
        ("BREVANDA", "2G", "<1Hrs"): 1,
        ("BREVANDA", "2G", ">1Hrs"): 1,
        ("BREVANDA", "2G", ">4Hrs"): 1,
        ("BREVANDA", "4G", ">24Hrs"): 1,
        ("BREVANDA", "5G", ">1Hrs"): 1,
        ("MELUNA", "2G", ">4Hrs"): 1,
        ("FENWALD", "2G", ">12Hrs"): 1,
        ("HALDRIM", "4G", ">4Hrs"): 1,
        ("PERONTA", "4G", ">12Hrs"): 1,
    }


def test_row_count_reports(combined):
    assert _cells(combined, "Sector") == {("BREVANDA", "2G", ">24Hrs"): 2, ("HALDRIM", "4G", "<1Hrs"): 1}
    assert _cells(combined, "Small Cell") == {("ZANTORI", "4G", ">4Hrs"): 1}
    assert _cells(combined, "No Zone") == {
        ("NOZONE", "2G", "<1Hrs"): 1,
        ("NOZONE", "4G", ">1Hrs"): 1,
        ("NOZONE", "4G", ">24Hrs"): 1,
    }


def test_summaries(combined, separate):
    assert _summary(combined) == {
        "Site": (5, 7, True),
        "Sector": (2, 3, True),
        "Small Cell": (1, 1, True),
        "No Zone": (1, 3, True),
    }
    assert _summary(separate)["Site"] == (6, 9, True)
    run = combined.run_summary.collect()
    assert len(run) == 1
    assert run[0].total_source_rows == 25
    assert run[0].reports_written == ["Site", "Sector", "Small Cell", "No Zone"]
    assert run[0].n_warnings == 0
    assert combined.diagnostics.count() == 0


def test_region_totals_and_order(combined):
    lines = combined.reports.where(F.col("report") == "Site").orderBy("row_order").collect()
    kinds = [(r.row_kind, r.region, r.zone) for r in lines]
    assert kinds == [
        ("zone", "R1", "BREVANDA"),
        ("zone", "R1", "MELUNA"),
        ("zone", "R1", "TELWIN"),
        ("subtotal", "R1", "R1 Total"),
        ("zone", "R2", "FENWALD"),
        ("zone", "R2", "PERONTA"),
        ("subtotal", "R2", "R2 Total"),
        ("grand_total", "Grand Total", ""),
    ]
    totals = {r.zone: sum(r[c] for c in ("t2g_total", "t4g_total", "t5g_total", "t2g4g_total"))
              for r in lines}
    assert totals["R1 Total"] == 5 and totals["R2 Total"] == 2 and totals[""] == 7
    assert totals["TELWIN"] == 0


def test_technologies_in_block_order(combined):
    from outagewise.operators.crosstab import technologies_present

    techs = {r.report: r.techs for r in technologies_present(combined.cells).collect()}
    assert techs["Site"] == ["2G", "4G", "5G", "2G+4G"]
    assert techs["Sector"] == ["2G", "4G"]
    assert techs["Small Cell"] == ["4G"]
    assert techs["No Zone"] == ["2G", "4G"]


def test_merge_rows(combined):
    merged = {(r.tech, r.source_tech, r.row_no, r.nss_id, r.zone, r.bucket)
              for r in combined.merged_site_rows.collect()}
    assert ("2G+4G", "4G", 2, "A", "BREVANDA", ">24Hrs") in merged
    assert ("2G+4G", "2G", 3, "B", "MELUNA", ">4Hrs") in merged
    assert not any(r[3] == "A" and r[0] in ("2G", "4G") for r in merged)
    assert ("5G", "5G", 2, "A", "BREVANDA", ">1Hrs") in merged
