"""Loading technology sheets: scan, header checks, sheet status and ingest.

A workbook contributes the sheets named exactly ``2G``, ``4G`` and ``5G``.
A sheet loads when its stripped headers hold the required columns, it has at
least one row and none of its ageing cells holds text other than a missing
value token.  A sheet that fails is skipped whole.  Rows delivered twice
(same ``batch_id, sheet, row_no``) count once.

Plan shape: a narrow pass over the rows (their names and ageing texts) gives the
status table, one row per sheet.  The rows themselves are shuffled once, to drop
repeated deliveries, and are then joined to the finished status table: by
broadcast while it is small, by a skew-split sort-merge join beyond that.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outagewise.config import ID_HEADER, NULL_TOKENS, REQUIRED_HEADERS, SOURCE_TECHS
from outagewise.functions.cleaning import null_token_to_null, strip_ws

SCAN_COLUMNS = ("nss_id", "zone", "site_sector", "ageing_hrs", "ageing_text")


def _has_header(stripped: Column, name: str) -> Column:
    return F.coalesce(F.array_contains(stripped, F.lit(name)), F.lit(False))


def normalize_headers(sheets: DataFrame) -> DataFrame:
    """Strip surrounding white space from every header cell; nulls stay null."""
    return sheets.select(
        "batch_id", "sheet", F.transform("headers", lambda h: strip_ws(h)).alias("headers")
    )


def sheet_headers(
    sheets: DataFrame,
    required: Sequence[str] = REQUIRED_HEADERS,
    id_header: str = ID_HEADER,
) -> DataFrame:
    """Per sheet: whether the stripped headers hold the required and id columns.

    ``(batch_id, sheet)`` names one sheet of the listing.
    """
    stripped = F.transform("headers", lambda h: strip_ws(h))
    header_ok = reduce(lambda a, b: a & b, [_has_header(stripped, h) for h in required])
    return sheets.select(
        "batch_id",
        "sheet",
        header_ok.alias("header_ok"),
        _has_header(stripped, id_header).alias("has_id"),
    )


def technology_rows(rows: DataFrame, techs: Sequence[str] = SOURCE_TECHS) -> DataFrame:
    """Rows of sheets named exactly as a technology, each source row once.

    A row delivered twice is an exact copy, so ``distinct`` over the fixed
    projection removes it.  Unlike a first-value aggregate, the distinct
    keeps every column in its grouping, so column pruning cannot make the
    branches that read these rows differ, and they share one shuffle.
    """
    return (
        rows.where(F.col("sheet").isin(list(techs)))
        .select("batch_id", "sheet", "row_no", *SCAN_COLUMNS)
        .distinct()
    )


def workbook_scan(
    sheets: DataFrame, rows: DataFrame, techs: Sequence[str] = SOURCE_TECHS
) -> DataFrame:
    """Typed rows of every technology sheet before validation, with ``header_ok``."""
    headers = sheet_headers(sheets).select("batch_id", "sheet", "header_ok")
    return (
        technology_rows(rows, techs)
        .join(headers, ["batch_id", "sheet"], "left")
        .select(
            "batch_id",
            "sheet",
            "row_no",
            *SCAN_COLUMNS,
            F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        )
    )


def readable_batches(listing: DataFrame, sheets: DataFrame) -> DataFrame:
    """Listed workbooks that could be opened: those with at least one sheet.

    Listing paths are unique, and a semi-join never repeats a row.
    """
    return listing.select(F.col("path").alias("batch_id")).join(
        sheets.select("batch_id"), "batch_id", "left_semi"
    )


def _bad_ageing(tokens: Sequence[str]) -> Column:
    text = F.col("ageing_text")
    return text.isNotNull() & ~text.isin(list(tokens))


def sheet_status(
    listing: DataFrame,
    sheets: DataFrame,
    rows: DataFrame,
    techs: Sequence[str] = SOURCE_TECHS,
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Load status of each readable workbook's technology sheets.

    One row per readable workbook and technology: ``status`` is ``missing``,
    ``empty``, ``failed`` or ``loaded``; ``n_rows`` counts distinct source rows
    of a loaded sheet; ``has_id`` whether a loaded sheet carries the id column.
    ``rows`` are the source rows as delivered; of their columns only the row's
    name and its ageing text are read.
    """
    grid = readable_batches(listing, sheets).select(
        "batch_id", F.explode(F.array(*[F.lit(t) for t in techs])).alias("tech")
    )
    headers = (
        sheet_headers(sheets)
        .where(F.col("sheet").isin(list(techs)))
        .withColumnRenamed("sheet", "tech")
        .withColumn("present", F.lit(True))
    )
    stats = (
        rows.where(F.col("sheet").isin(list(techs)))
        .select("batch_id", "sheet", "row_no", _bad_ageing(tokens).alias("bad_ageing"))
        .distinct()
        .groupBy("batch_id", "sheet")
        .agg(F.count(F.lit(1)).alias("rows_seen"), F.max("bad_ageing").alias("bad_ageing"))
        .withColumnRenamed("sheet", "tech")
    )
    joined = grid.join(headers, ["batch_id", "tech"], "left").join(
        stats, ["batch_id", "tech"], "left"
    )
    status = (
        F.when(F.col("present").isNull(), F.lit("missing"))
        .when(F.coalesce(F.col("rows_seen"), F.lit(0)) == 0, F.lit("empty"))
        .when(~F.col("header_ok") | F.col("bad_ageing"), F.lit("failed"))
        .otherwise(F.lit("loaded"))
    )
    out = joined.select(
        "batch_id",
        "tech",
        status.alias("status"),
        F.coalesce(F.col("rows_seen"), F.lit(0)).alias("rows_seen"),
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
        F.coalesce(F.col("bad_ageing"), F.lit(False)).alias("bad_ageing"),
        F.coalesce(F.col("has_id"), F.lit(False)).alias("has_id"),
    )
    loaded = F.col("status") == F.lit("loaded")
    return out.select(
        "batch_id",
        "tech",
        "status",
        F.when(loaded, F.col("rows_seen")).otherwise(F.lit(0)).cast("long").alias("n_rows"),
        "header_ok",
        "bad_ageing",
        (loaded & F.col("has_id")).alias("has_id"),
    )


def load_diagnostics(status: DataFrame) -> DataFrame:
    """Sheet status with ``batch_loads``: whether any sheet of the workbook loads.

    The window holds the three technology rows of one workbook.
    """
    per_batch = Window.partitionBy("batch_id")
    return status.select(
        "batch_id",
        "tech",
        "status",
        "n_rows",
        F.max(F.col("status") == F.lit("loaded")).over(per_batch).alias("batch_loads"),
    )


def typed_rows(tech_rows: DataFrame) -> DataFrame:
    """Technology rows in ingest form (null tokens turned to null), not yet validated."""
    return tech_rows.select(
        "batch_id",
        F.col("sheet").alias("tech"),
        "row_no",
        null_token_to_null("nss_id").alias("nss_id"),
        null_token_to_null("zone").alias("zone_raw"),
        null_token_to_null("site_sector").alias("type_raw"),
        "ageing_hrs",
    )


def loaded_sheets(status: DataFrame) -> DataFrame:
    """``(batch_id, tech)`` of the sheets that load."""
    return status.where(F.col("status") == "loaded").select("batch_id", "tech")


INGEST_COLUMNS = ("batch_id", "tech", "row_no", "nss_id", "zone_raw", "type_raw", "ageing_hrs")


def workbook_ingest(tech_rows: DataFrame, status: DataFrame) -> DataFrame:
    """One validated row per distinct source row of the loaded sheets.

    ``status`` should be a finished table, so that its size is known and it is
    sent to the rows; only a status table beyond the broadcast limit makes the
    rows move.
    """
    rows = typed_rows(tech_rows).join(loaded_sheets(status), ["batch_id", "tech"], "left_semi")
    return rows.select(*INGEST_COLUMNS)


def union_sources(tech_rows: DataFrame, status: DataFrame) -> DataFrame:
    """The loaded sheets stacked by column name, with whether each had an id column."""
    loaded = status.where(F.col("status") == "loaded").select("batch_id", "tech", "has_id")
    return typed_rows(tech_rows).join(loaded, ["batch_id", "tech"]).select(*INGEST_COLUMNS, "has_id")


def required_sheets(
    listing: DataFrame, sheets: DataFrame, techs: Sequence[str] = SOURCE_TECHS
) -> DataFrame:
    """Per readable workbook, each technology sheet it lacks (exact names)."""
    grid = readable_batches(listing, sheets).select(
        "batch_id", F.explode(F.array(*[F.lit(t) for t in techs])).alias("sheet")
    )
    return grid.join(sheets.select("batch_id", "sheet"), ["batch_id", "sheet"], "left_anti")


def upload_validation(
    listing: DataFrame, sheets: DataFrame, techs: Sequence[str] = SOURCE_TECHS
) -> DataFrame:
    """Whether each listed workbook opens and holds every technology sheet."""
    present = sheets.groupBy("batch_id").agg(
        *[F.max(F.col("sheet") == F.lit(t)).alias(f"has_{i}") for i, t in enumerate(techs)]
    )
    joined = listing.select("path").join(
        present.withColumnRenamed("batch_id", "path"), "path", "left"
    )
    readable = F.col("has_0").isNotNull()
    missing = F.filter(
        F.array(*[F.when(~F.col(f"has_{i}"), F.lit(t)) for i, t in enumerate(techs)]),
        lambda x: x.isNotNull(),
    )
    return joined.select(
        "path",
        readable.alias("readable"),
        F.when(readable, missing).alias("missing_sheets"),
        (readable & (F.size(missing) == 0)).alias("accepted"),
    )


def duplicate_delivery_audit(rows: DataFrame) -> DataFrame:
    """Per workbook and sheet, the source rows delivered more than once."""
    per_row = rows.groupBy("batch_id", "sheet", "row_no").agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("batch_id", "sheet")
        .agg(
            F.sum("copies").cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            F.sum(F.when(F.col("copies") > 1, 1).otherwise(0)).cast("long").alias("repeated_rows"),
        )
        .where(F.col("repeated_rows") > 0)
    )
