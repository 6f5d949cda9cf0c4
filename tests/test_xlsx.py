"""Decoding workbook files built by the test (made-up content)."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from outagewise.plans.reports import ReportRun
from outagewise.sources.xlsx import (
    decode_files,
    decode_workbook,
    decoded_rows,
    decoded_sheets,
    unreadable_files,
    workbook_cells,
    workbook_sources,
)

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(path: str, sheets: dict[str, str], shared: list[str]) -> None:
    with zipfile.ZipFile(path, "w") as zf:
        names = "".join(
            f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1)
        )
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{names}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/s{i}.xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        items = "".join(f"<si><t>{s}</t></si>" for s in shared)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
        for i, body in enumerate(sheets.values(), 1):
            zf.writestr(f"xl/worksheets/s{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')


def test_decode_rows_and_sheets(spark):
    root = tempfile.mkdtemp(prefix="xlsx-")
    os.makedirs(f"{root}/in")
    # Shared strings: 0 NSS_ID, 1 ' ZONE ', 2 SITE/SECTOR, 3 AGEING in Hrs, 4 BREVANDA, 5 SITE, 6 N/A
    shared = ["NSS_ID", " ZONE ", "SITE/SECTOR", "AGEING in Hrs", "BREVANDA", "SITE", "N/A"]
    header = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>'
    two_g = header + (
        '<row r="2"><c r="A2"><v>101</v></c><c r="B2" t="s"><v>4</v></c><c r="C2" t="s"><v>5</v></c><c r="D2"><v>2.5</v></c></row>'
        '<row r="4"><c r="A4" t="inlineStr"><is><t>A7</t></is></c><c r="B4" t="s"><v>4</v></c><c r="D4" t="e"><v>#N/A</v></c></row>'
    )
    _workbook(f"{root}/in/one.xlsx", {"2G": two_g, "4G": header, "Summary": ""}, shared)
    with open(f"{root}/in/broken.xlsx", "wb") as fh:
        fh.write(b"this is not a zip container")
    cells = workbook_cells(spark, root)
    rows = {r.row_no: r for r in decoded_rows(cells).collect()}
    assert set(rows) == {2, 4}
    assert rows[2].batch_id == "/in/one.xlsx"
    assert (rows[2].nss_id, rows[2].zone, rows[2].site_sector, rows[2].ageing_hrs) == ("101", "BREVANDA", "SITE", 2.5)
    assert (rows[4].nss_id, rows[4].site_sector, rows[4].ageing_hrs, rows[4].ageing_text) == ("A7", None, None, None)
    sheets = {(r.sheet, r.sheet_index): r.headers for r in decoded_sheets(cells).collect()}
    assert sheets[("2G", 0)] == ["NSS_ID", " ZONE ", "SITE/SECTOR", "AGEING in Hrs"]
    assert sheets[("Summary", 2)] == []
    bad = unreadable_files(cells).collect()
    assert [r.batch_id for r in bad] == ["/in/broken.xlsx"]


def _decoded(tmp_path, body: str, damage: bool = False) -> list[tuple]:
    """Cells (row, column, text, number) of a one-sheet workbook, or its error."""
    path = tmp_path / "book.xlsx"
    _workbook(str(path), {"2G": body}, ["one", "two</t></si><si><t>kan</t><rPh><t>hint</t></rPh><t>ji"])
    content = path.read_bytes()
    if damage:
        at = content.index(b"xl/sharedStrings.xml") + 40
        content = content[:at] + b"damaged part" + content[at + 12 :]
    rows = [tuple(r.values()) for batch in decode_workbook("book", content) for r in batch.to_pylist()]
    return [rows[0][8].split(":")[0]] if rows[0][8] else [r[3:7] for r in rows if r[3]]


def test_unusual_cells_are_read(tmp_path):
    # Made-up sheet: no references, a date, an error, a phonetic hint, a large number.
    body = (
        '<row><c t="s"><v>0</v></c><c t="s"><v>2</v></c></row>'
        '<row><c t="d"><v>2026-10-01</v></c><c t="e"><v>#DIV/0!</v></c><c><v>1E15</v></c></row>'
    )
    assert _decoded(tmp_path, body) == [
        (1, 1, "one", None),
        (1, 2, "kanji", None),
        (2, 1, "2026-10-01", None),
        (2, 3, None, 1e15),
    ]


def test_any_damage_gives_one_error_row(tmp_path):
    good = '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    assert _decoded(tmp_path, good) == [(1, 1, "one", None)]
    assert _decoded(tmp_path, good.replace("<v>0", "<v>9")) == ["IndexError"]
    assert _decoded(tmp_path, good.replace("<v>0", "<v>-1")) == ["ValueError"]
    assert _decoded(tmp_path, good + "<row>") == ["ParseError"]
    assert len(_decoded(tmp_path, good, damage=True)) == 1
    assert decode_workbook("empty", b"")[0].column("error")[0].as_py().startswith("BadZipFile")


def test_reports_straight_from_workbook_files(spark, tmp_path):
    shared = ["NSS_ID", "ZONE", "SITE/SECTOR", "AGEING in Hrs", "BREVANDA", "SITE"]
    header = "<row>" + "".join(f'<c t="s"><v>{i}</v></c>' for i in range(4)) + "</row>"
    row = '<row><c><v>{}</v></c><c t="s"><v>4</v></c><c t="s"><v>5</v></c><c><v>{}</v></c></row>'
    sheets = {"2G": header + row.format("1.5E15", 2) + row.format(7, 30), "4G": header + row.format(7, 0.5)}
    _workbook(str(tmp_path / "a.xlsx"), sheets, shared)
    files = [("a", (tmp_path / "a.xlsx").read_bytes()), ("b", b"no workbook"), ("c", b"")]
    zones = spark.createDataFrame([("BREVANDA", "R1")], "zone string, region string")
    run = ReportRun(workbook_sources(spark.createDataFrame(files, "path string, content binary"), zones))
    lines = run.reports.where("report = 'Site' and row_kind = 'zone'").collect()
    assert [(r.batch_id, r.zone, r.t2g_gt1h, r.t2g4g_gt24h, r.t4g_total) for r in lines] == [("a", "BREVANDA", 1, 1, 0)]
    assert {r.nss_id for r in run.sources.rows.collect()} == {"1500000000000000", "7"}
    assert {r.batch_id for r in run.diagnostics.where("severity = 'error'").collect()} == {"b", "c"}


def test_source_rows_are_read_without_a_shuffle(spark, tmp_path):
    # Made-up sheet: a repeated header, a number as header, a row out of order and one below no header.
    cell = '<c r="{}" t="inlineStr"><is><t>{}</t></is></c>'
    body = (
        f'<row r="3">{cell.format("B3", "later")}</row>'
        f'<row r="1">{cell.format("B1", " ZONE ")}{cell.format("C1", "ZONE")}<c r="D1"><v>7</v></c></row>'
        f'<row r="2">{cell.format("B2", "first")}{cell.format("C2", "second")}</row>'
        f'<row r="4">{cell.format("E4", "no header")}</row><row r="5">{cell.format("D5", "other")}</row>'
    )
    _workbook(str(tmp_path / "a.xlsx"), {" 2g": body}, [])
    rows = decoded_rows(workbook_cells(spark, str(tmp_path)))
    assert {(r.sheet, r.row_no, r.zone) for r in rows.collect()} == {(" 2g", 2, "first"), (" 2g", 3, "later"), (" 2g", 5, None)}
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_files_of_one_partition_are_decoded_by_many_tasks(spark, tmp_path):
    _workbook(str(tmp_path / "a.xlsx"), {"2G": '<row><c t="s"><v>0</v></c></row>'}, ["ZONE"])
    content = (tmp_path / "a.xlsx").read_bytes()
    files = spark.createDataFrame([(f"f{i}", content) for i in range(40)], "path string, content binary").coalesce(1)
    cells = decode_files(files).where("text = 'ZONE'").withColumn("part", F.input_file_name())
    found = cells.select("batch_id", "part").collect()
    assert sorted(r.batch_id for r in found) == sorted(f"f{i}" for i in range(40))
    assert len({r.part for r in found}) > 4
