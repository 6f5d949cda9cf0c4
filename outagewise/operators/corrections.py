"""Faults in uploaded workbooks: what senders should correct, and ids found by site name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outagewise.config import ID_HEADER, NULL_TOKENS, REQUIRED_HEADERS, SOURCE_TECHS
from outagewise.functions.cleaning import null_token_to_null, strip_ws
from outagewise.operators.ingest import loaded_sheets, readable_batches

PLACEHOLDER_ID = "0"


def _bare(text: Column | str) -> Column:
    return F.upper(strip_ws(text))


def upload_corrections(listing: DataFrame, sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per fault of a readable workbook, with what is expected and what was found.

    A sheet belongs to a technology if its name is that but for case and white space.
    ``sheet``: a technology lacks a sheet of its exact name.  ``header``: a sheet lacks
    a header.  ``ageing``: an age is text.
    """
    technologies = F.array(*map(F.lit, SOURCE_TECHS))
    readable = readable_batches(listing, sheets)
    tech = _bare("sheet").alias("tech")
    belonging = sheets.join(readable, "batch_id", "left_semi").select("batch_id", "sheet", "headers", tech)
    belonging = belonging.where(F.col("tech").isin(list(SOURCE_TECHS)))

    named = belonging.groupBy("batch_id", "tech").agg(F.collect_set("sheet").alias("sheets"))
    wrong_names = (
        readable.select("batch_id", F.explode(technologies).alias("tech"))
        .join(named, ["batch_id", "tech"], "left")
        .where(~F.coalesce(F.array_contains("sheets", F.col("tech")), F.lit(False)))
        .select("batch_id", F.explode_outer("sheets").alias("found"), "tech")
        .select(
            "batch_id",
            F.coalesce("found", F.lit("")).alias("sheet"),
            F.lit("sheet").alias("problem"),
            F.lit(0).cast("long").alias("row_no"),
            F.col("tech").alias("expected"),
            "found",
        )
    )

    wanted = F.array(*map(F.lit, (ID_HEADER, *REQUIRED_HEADERS)))
    alike = F.filter("headers", lambda header: _bare(header) == F.upper("expected"))
    exact = F.exists("headers", lambda header: F.coalesce(strip_ws(header) == F.col("expected"), F.lit(False)))
    wrong_headers = (
        belonging.withColumn("expected", F.explode(wanted))
        .where(~F.coalesce(exact, F.lit(False)))
        .select(
            "batch_id",
            "sheet",
            F.lit("header").alias("problem"),
            F.lit(1).cast("long").alias("row_no"),
            "expected",
            F.get(alike, F.lit(0)).alias("found"),
        )
        .distinct()
    )

    wrong_ages = (
        rows.select("batch_id", "sheet", "row_no", null_token_to_null("ageing_text").alias("found"))
        .where("found is not null")
        .join(belonging.select("batch_id", "sheet"), ["batch_id", "sheet"], "left_semi")
        .select("batch_id", "sheet", F.lit("ageing").alias("problem"), "row_no", F.lit("number").alias("expected"), "found")
        .distinct()
    )
    return wrong_names.union(wrong_headers).union(wrong_ages)


def repair_site_ids(rows: DataFrame, status: DataFrame) -> DataFrame:
    """The id of every loaded row: its own or, without one, that of its site name.

    A name gives an id if all rows with this name and an id agree on it.  Case and
    white space around ids and names don't count.  Only rows without an id are joined,
    so those that have one, which are most, don't move.
    """
    missing = [token.upper() for token in NULL_TOKENS]
    named = (
        rows.where(F.col("sheet").isin(list(SOURCE_TECHS)))
        .select("batch_id", F.col("sheet").alias("tech"), "row_no", "nss_id", "site_name")
        .distinct()
        .join(loaded_sheets(status), ["batch_id", "tech"], "left_semi")
        .select(
            "batch_id",
            "tech",
            "row_no",
            null_token_to_null(_bare("nss_id"), [*missing, PLACEHOLDER_ID]).alias("own"),
            null_token_to_null(_bare("site_name"), missing).alias("name"),
        )
    )
    ids = (
        named.where("own is not null and name is not null")
        .groupBy("name")
        .agg(F.min("own").alias("site_id"), F.max("own").alias("other"))
        .where("site_id = other")
        .select("name", "site_id")
    )
    row = ["batch_id", "tech", "row_no"]
    settled = named.where("own is not null or name is null").select(
        *row, F.col("own").alias("site_id"), F.when(F.col("own").isNotNull(), "own").alias("source")
    )
    asking = named.where("own is null and name is not null").join(ids, "name", "left")
    return settled.union(asking.select(*row, "site_id", F.when(F.col("site_id").isNotNull(), "name").alias("source")))
