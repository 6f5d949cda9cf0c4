"""Which workbooks need their reports built or rebuilt.

A cached result is valid while a successful build of the same file content
(path, size and modification time) in the same merge mode exists.  The last
build of a path is its manifest row with the greatest ``started_at``; a
build whose last row still says ``started`` was stopped before the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILE_KEY = ("path", "length", "modified_at")


def changed_inputs(listing: DataFrame, manifest: DataFrame, mode: str = "combined") -> DataFrame:
    """Listed files without a successful build of the same content and mode."""
    ok = manifest.where((F.col("status") == "ok") & (F.col("mode") == F.lit(mode))).select(*FILE_KEY)
    return listing.select(*FILE_KEY).join(ok, list(FILE_KEY), "left_anti")


def last_builds(manifest: DataFrame) -> DataFrame:
    """The latest build row of every path (a finished row wins a tie)."""
    latest = Window.partitionBy("path").orderBy(
        F.col("started_at").desc(), F.col("finished_at").desc_nulls_last()
    )
    return (
        manifest.withColumn("_n", F.row_number().over(latest))
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def incremental_report_refresh(
    listing: DataFrame, sheets: DataFrame, manifest: DataFrame, mode: str = "combined"
) -> DataFrame:
    """Readable workbooks needing work, with the reason.

    Reasons, in order: ``new`` (never built), ``unfinished`` (last build
    stopped), ``failed``, ``changed`` (size or time differs), ``mode``.
    """
    candidates = listing.join(
        sheets.select(F.col("batch_id").alias("path")), "path", "left_semi"
    ).select(*FILE_KEY)
    last = last_builds(manifest).select(
        "path",
        F.col("length").alias("built_length"),
        F.col("modified_at").alias("built_modified_at"),
        F.col("mode").alias("built_mode"),
        F.col("status").alias("built_status"),
        F.lit(True).alias("built"),
    )
    joined = candidates.join(last, "path", "left")
    reason = (
        F.when(F.col("built").isNull(), F.lit("new"))
        .when(F.col("built_status") == "started", F.lit("unfinished"))
        .when(F.col("built_status") == "failed", F.lit("failed"))
        .when(
            (F.col("built_length") != F.col("length"))
            | (F.col("built_modified_at") != F.col("modified_at")),
            F.lit("changed"),
        )
        .when(F.col("built_mode") != F.lit(mode), F.lit("mode"))
    )
    return joined.select("path", reason.alias("reason")).where(F.col("reason").isNotNull())
