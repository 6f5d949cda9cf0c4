"""Decoding uploaded ``.xlsx`` workbooks into the tables the report jobs read.

Each file is one ``binaryFile`` row.  Inside ``mapInArrow`` a small decoder
opens the zip container and streams every worksheet into long *cells*
(``batch_id, sheet, sheet_index, row_no, col_no, text, number, code``); ``code`` is
an error code such as ``#N/A``, and a cell that is stored blank has no value at all.
A file that cannot be opened becomes one row with ``error`` set.  Data rows of technology
sheets leave the task whole, with their cells in ``fields`` by header name: their sheet is
at hand there, so no cell is shuffled to find its row.  Everything after that is Spark: the
header row of each sheet becomes ``source_sheets``, and the data rows ``outage_rows``.
A workbook cannot be split, so parallelism is per file; a table of files is dealt out
to many tasks first, as a thousand of them may come in one Parquet row group.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from itertools import groupby
from xml.etree.ElementTree import ParseError, iterparse
from xml.parsers import expat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outagewise.config import REPORT_SHEETS, SOURCE_TECHS, WHITESPACE
from outagewise.functions.cleaning import strip_ws
from outagewise.session import spread, stage_table
from outagewise.sources.tables import OutageSources

_ARROW_SCHEMA = pa.schema(
    [
        ("batch_id", pa.string()),
        ("sheet", pa.string()),
        ("sheet_index", pa.int32()),
        ("row_no", pa.int64()),
        ("col_no", pa.int32()),
        ("text", pa.string()),
        ("number", pa.float64()),
        ("code", pa.string()),
        ("error", pa.string()),
    ]
)
# About as many cells leave a task at once.
BATCH_CELLS = 50_000
_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_ROW, _CELL, _VALUE, _TEXT, _HINT = (_NS[1:] + tag for tag in ("row", "c", "v", "t", "rPh"))
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Columns that are read from a technology sheet, keyed by the stripped header text.
ROW_COLUMNS = {
    "NSS_ID": "nss_id",
    "ZONE": "zone",
    "SITE/SECTOR": "site_sector",
    "AGEING in Hrs": "ageing",
    "SITE NAME": "site_name",
    "ALARM": "alarm",
    "REMARKS": "remarks",
}
_FIELD = pa.struct([("text", pa.string()), ("number", pa.float64())])
_FIELDS = pa.struct([(name, _FIELD) for name in ROW_COLUMNS.values()])
CELL_SCHEMA = (
    "batch_id string, sheet string, sheet_index int, row_no long, col_no int, "
    "text string, number double, code string, error string, "
    f"fields struct<{', '.join(f'{name}: struct<text: string, number: double>' for name in ROW_COLUMNS.values())}>"
)


def _column_number(letters: str) -> int:
    n = 0
    for ch in re.match(r"[A-Z]+", letters).group(0):
        n = n * 26 + (ord(ch) - 64)
    return n


def _plain_text(el) -> str:
    """The text of a string item or inline cell, without its phonetic hints."""
    hints = {id(t) for hint in el.iter(_NS + "rPh") for t in hint.iter(_NS + "t")}
    return "".join(t.text or "" for t in el.iter(_NS + "t") if id(t) not in hints)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as part:
        for _, el in iterparse(part):
            if el.tag == _NS + "si":
                out.append(_plain_text(el))
                el.clear()
    return out


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    rels = {}
    for _, el in iterparse(zf.open("xl/_rels/workbook.xml.rels")):
        if el.tag == _PKG_REL + "Relationship":
            target = el.get("Target").lstrip("/")
            rels[el.get("Id")] = target if target.startswith("xl/") else "xl/" + target
    out = []
    for _, el in iterparse(zf.open("xl/workbook.xml")):
        if el.tag == _NS + "sheet":
            out.append((el.get("name"), rels[el.get(_REL_NS + "id")]))
    return out


def _cells(zf: zipfile.ZipFile, part: str, strings: list[str], blanks: bool) -> Iterator[list[tuple]]:
    """All stored cells, in pieces of about ``BATCH_CELLS``, with a first one at row 0 for the sheet.

    A cell is its row number, column number, text, number and code.  Rows and cells
    without a reference follow the one before them; ISO dates stay text.
    Blank and error cells are left out unless ``blanks``.
    """
    piece = [(0, 0, None, None, None)]
    row_no = col_no = hints = 0
    cell, raw, inline, data = {}, None, [], None
    columns: dict[str, int] = {}

    def start(tag: str, attributes: dict[str, str]) -> None:
        nonlocal row_no, col_no, hints, cell, raw, inline, data
        if tag == _CELL:
            cell, raw, inline = attributes, None, []
        elif tag == _VALUE or tag == _TEXT:
            data = []
        elif tag == _ROW:
            row_no, col_no = int(attributes.get("r") or row_no + 1), 0
        elif tag == _HINT:
            hints += 1

    def characters(text: str) -> None:
        if data is not None:
            data.append(text)

    def end(tag: str) -> None:
        nonlocal hints, raw, data
        if tag == _CELL:
            add_cell()
        elif tag == _VALUE:
            raw, data = "".join(data), None
        elif tag == _TEXT:
            if not hints:
                inline.append("".join(data))
            data = None
        elif tag == _HINT:
            hints -= 1

    def add_cell() -> None:
        nonlocal col_no
        ref, kind = cell.get("r"), cell.get("t", "n")
        if ref:
            letters = ref.rstrip("0123456789")
            if letters not in columns:
                columns[letters] = _column_number(letters)
            col_no = columns[letters]
        else:
            col_no += 1
        text, number, code = None, None, None
        if kind == "inlineStr":
            text = "".join(inline)
        elif raw is None:
            pass
        elif kind == "e":
            code = raw
        elif kind == "s":
            if int(raw) < 0:
                raise ValueError(f"cell {ref} points to shared text {raw}")
            text = strings[int(raw)]
        elif kind in ("str", "d"):
            text = raw
        elif kind == "b":
            text = "TRUE" if raw == "1" else "FALSE"
        elif raw:
            number = float(raw)
        if blanks or text is not None or number is not None:
            piece.append((row_no, col_no, text, number, code))

    parser = expat.ParserCreate(namespace_separator="}")
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.CharacterDataHandler = characters
    with zf.open(part) as stream:
        try:
            while block := stream.read(1 << 16):
                parser.Parse(block, False)
                if len(piece) >= BATCH_CELLS:
                    yield piece
                    piece = []
            parser.Parse(b"", True)
        except expat.ExpatError as exc:
            raise ParseError(str(exc)) from exc
    if piece:
        yield piece


def _batch(batch_id: str, sheet: str | None, index: int | None, piece: list[tuple], error: str | None = None) -> pa.RecordBatch:
    n = len(piece)
    same = {"batch_id": batch_id, "sheet": sheet, "sheet_index": index, "error": error}
    columns = zip(*piece)
    return pa.RecordBatch.from_arrays(
        [
            pa.repeat(pa.scalar(same[f.name], f.type), n) if f.name in same else pa.array(next(columns), f.type)
            for f in _ARROW_SCHEMA
        ],
        schema=_ARROW_SCHEMA,
    )


def _decoded(batch_id: str, content: bytes, only: Sequence[str] | None) -> Iterator[pa.RecordBatch]:
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        if damaged := zf.testzip():
            raise zipfile.BadZipFile(f"part {damaged} is damaged")
        strings = _shared_strings(zf)
        for index, (name, part) in enumerate(_sheets(zf)):
            if only is None or name in only:
                for piece in _cells(zf, part, strings, name in REPORT_SHEETS):
                    yield _batch(batch_id, name, index, piece)


def decode_workbook(
    batch_id: str, content: bytes, only: Sequence[str] | None = None
) -> list[pa.RecordBatch]:
    """Cells of one workbook file, or one error row if it cannot be read.

    Whatever is wrong with a file, only that file is left out; so its cells are
    held back until all are read, packed in batches of one sheet each.  Blank and
    error cells are kept for report sheets alone.  ``only`` names the sheets wanted.
    """
    try:
        return list(_decoded(batch_id, content, only))
    except Exception as exc:
        return [_batch(batch_id, None, None, [(None,) * 5], f"{type(exc).__name__}: {exc}")]


def _with_fields(cells: pa.Table, fields: pa.Array | None = None) -> list[pa.RecordBatch]:
    fields = pa.nulls(cells.num_rows, _FIELDS) if fields is None else fields
    return cells.append_column("fields", fields).to_batches(max_chunksize=BATCH_CELLS)


def _whole_rows(cells: pa.Table) -> Iterator[pa.RecordBatch]:
    """The cells of one technology sheet, with those below row 1 put together by row.

    Of columns with equal headers the first counts; cells without a header above are
    left out, and so are rows that have no other cells.
    """
    row_no, col_no = cells["row_no"].to_numpy(), cells["col_no"].to_numpy()
    yield from _with_fields(cells.filter(pa.array(row_no <= 1)))
    top = cells.filter(pa.array(row_no == 1)).select(["col_no", "text"]).sort_by("col_no")
    column_of: dict[str | None, int] = {}
    for column, text in zip(*(c.to_pylist() for c in top.columns)):
        column_of.setdefault(text and text.strip(WHITESPACE), column)
    found = np.flatnonzero((row_no > 1) & np.isin(col_no, list(column_of.values())))
    numbers, row = np.unique(row_no[found], return_inverse=True)
    if not len(numbers):
        return
    values = cells.select(["text", "number"])
    fields = []
    for header in ROW_COLUMNS:
        mine = col_no[found] == column_of.get(header, 0)
        at = np.full(len(numbers), -1)
        at[row[mine]] = found[mine]
        picked = values.take(pa.array(at, mask=at < 0)).combine_chunks()
        fields.append(pa.StructArray.from_arrays([c.combine_chunks() for c in picked.columns], fields=list(_FIELD)))
    first = cells.slice(0, 1).to_pylist()[0]
    rows = pa.table(
        [
            pa.array(numbers, f.type) if f.name == "row_no" else pa.repeat(pa.scalar(first[f.name], f.type), len(numbers))
            for f in _ARROW_SCHEMA
        ],
        schema=_ARROW_SCHEMA,
    )
    yield from _with_fields(rows, pa.StructArray.from_arrays(fields, fields=list(_FIELDS)))


def _records(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A workbook's cells in the form of ``CELL_SCHEMA``, sheet by sheet."""
    for _, some in groupby(batches, lambda b: b.column("sheet_index")[0].as_py()):
        cells = pa.Table.from_batches(some)
        sheet = cells["sheet"][0].as_py()
        if sheet is not None and sheet.strip(WHITESPACE).upper() in SOURCE_TECHS:
            yield from _whole_rows(cells)
        else:
            yield from _with_fields(cells)


def _plain(path: str) -> str:
    """A path without a ``file:`` scheme, so local roots and file URIs compare."""
    if path.startswith("file:"):
        path = re.sub(r"^/+", "/", path[len("file:"):])
    return path.rstrip("/")


def _decode_batches(root: str | None, only: Sequence[str] | None = None):
    prefix = _plain(root or "")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                local = _plain(path)
                batch_id = path if root is None else local[len(prefix):] if local.startswith(prefix + "/") else local
                yield from _records(decode_workbook(batch_id, content, only))

    return decode


def workbook_cells(spark: SparkSession, root: str, file_glob: str = "*.xlsx") -> DataFrame:
    """Long cells of every workbook below ``root``; ``batch_id`` is the path under it."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "content")
    )
    return files.mapInArrow(_decode_batches(root), CELL_SCHEMA)


def decode_files(files: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """Long cells of workbook files given as rows (path, content), of the sheets in ``only`` or all.

    Staged, so that several readers of the cells decode each file once.
    """
    cells = spread(files.select("path", "content"), "path").mapInArrow(_decode_batches(None, only), CELL_SCHEMA)
    return stage_table(cells, "workbook-cells")


def workbook_sources(files: DataFrame, zone_map: DataFrame, cells: DataFrame | None = None) -> OutageSources:
    """Everything a report build needs, from raw .xlsx files (path, content).

    Files that cannot be read stay in the listing without sheets, so the build
    reports each of them and goes on with the others.  ``cells`` are those of
    ``decode_files``, if at hand.
    """
    cells = decode_files(files) if cells is None else cells
    unknown = F.lit(None).cast("timestamp")
    return OutageSources(
        listing=files.select(
            "path",
            F.octet_length("content").cast("long").alias("length"),
            unknown.alias("modified_at"),
            unknown.alias("snapshot_at"),
        ),
        sheets=decoded_sheets(cells),
        rows=decoded_rows(cells),
        zone_map=zone_map,
    )


def decoded_sheets(cells: DataFrame) -> DataFrame:
    """The sheet listing: one row per sheet with its row-1 header cells.

    Header cells run from column 1 to the last one that isn't blank; gaps are null.
    """
    sheets = cells.where(F.col("row_no") == 0).select("batch_id", "sheet", "sheet_index").distinct()
    header = (
        cells.where(F.col("row_no") == 1)
        .select("batch_id", "sheet", "col_no", F.coalesce(F.col("text"), _id_text(F.col("number"))).alias("v"))
        .where("v != ''")
    )
    packed = header.groupBy("batch_id", "sheet").agg(
        F.max("col_no").alias("width"),
        F.map_from_entries(F.collect_list(F.struct("col_no", "v"))).alias("by_col"),
    )
    headers = F.transform(
        F.sequence(F.lit(1), F.coalesce(F.col("width"), F.lit(0))), lambda c: F.col("by_col")[c]
    )
    return sheets.join(packed, ["batch_id", "sheet"], "left").select(
        "batch_id",
        "sheet",
        F.col("sheet_index").cast("int"),
        F.when(F.col("width").isNull(), F.array().cast("array<string>")).otherwise(headers).alias("headers"),
    )


def _id_text(number):
    """Decimal text, whole numbers of any size without fraction or exponent."""
    whole = (F.floor(number) == number) & (F.abs(number) < 1e37)
    return F.when(whole, number.try_cast("decimal(38,0)").cast("string")).otherwise(
        number.cast("string")
    )


def decoded_rows(cells: DataFrame, techs: tuple[str, ...] = SOURCE_TECHS) -> DataFrame:
    """Data rows of sheets named like a technology, one column per known header.

    A sheet counts when its name matches a technology up to case and padding.
    Numeric ids become whole-number text; an ageing cell fills ``ageing_hrs``
    when numeric and ``ageing_text`` when text.
    """
    tech_like = F.upper(strip_ws("sheet")).isin(list(techs))

    def text(name: str):
        value = F.col(f"fields.{name}")
        return F.coalesce(value["text"], _id_text(value["number"])).alias(name)

    return cells.where(F.col("fields").isNotNull() & tech_like).select(
        "batch_id",
        "sheet",
        "row_no",
        text("nss_id"),
        text("zone"),
        text("site_sector"),
        F.col("fields.ageing.number").alias("ageing_hrs"),
        F.col("fields.ageing.text").alias("ageing_text"),
        text("site_name"),
        F.lit(None).cast("timestamp").alias("down_since"),
        text("alarm"),
        text("remarks"),
    )


def report_cells(cells: DataFrame) -> DataFrame:
    """Stored cells of finished report sheets, in the form of ``report_grid``.

    Numbers are decimal text and error cells their code; blank cells and formulas
    without a stored value are null.
    """
    value = F.coalesce(F.col("text"), _id_text(F.col("number")), F.col("code"))
    stored = cells.where(F.col("error").isNull() & F.col("sheet").isin(list(REPORT_SHEETS)) & (F.col("col_no") > 0))
    return stored.select("batch_id", "sheet", "row_no", "col_no", value.alias("value"))


def unreadable_files(cells: DataFrame) -> DataFrame:
    """Files the decoder could not open, with the reason."""
    return cells.where(F.col("error").isNotNull()).select("batch_id", "error")
