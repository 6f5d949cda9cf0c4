"""Declared schemas and readers for the decoded-workbook tables.

Every table is read with its declared schema, never inferred, so a job
sees the same types on every run and Parquet column pruning applies.

* ``workbook_files`` – the listing of uploaded workbooks; ``path`` is the
  ``batch_id`` everywhere else.
* ``source_sheets``  – one row per sheet of each readable workbook, with its
  raw row-1 header cells.
* ``outage_rows``    – the data rows of sheets named 2G, 4G or 5G up to case
  and padding; ``(batch_id, sheet, row_no)`` names one source row.
* ``build_manifest`` – the log of earlier report builds.
* ``report_grid``    – cells of archived, finished report sheets.
* ``zone_regions``   – the zone to region map.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "workbook_files": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("length", T.LongType()),
            T.StructField("modified_at", T.TimestampType()),
            T.StructField("snapshot_at", T.TimestampType()),
        ]
    ),
    "source_sheets": T.StructType(
        [
            T.StructField("batch_id", T.StringType()),
            T.StructField("sheet", T.StringType()),
            T.StructField("sheet_index", T.IntegerType()),
            T.StructField("headers", T.ArrayType(T.StringType())),
        ]
    ),
    "outage_rows": T.StructType(
        [
            T.StructField("batch_id", T.StringType()),
            T.StructField("sheet", T.StringType()),
            T.StructField("row_no", T.LongType()),
            T.StructField("nss_id", T.StringType()),
            T.StructField("zone", T.StringType()),
            T.StructField("site_sector", T.StringType()),
            T.StructField("ageing_hrs", T.DoubleType()),
            T.StructField("ageing_text", T.StringType()),
            T.StructField("site_name", T.StringType()),
            T.StructField("down_since", T.TimestampType()),
            T.StructField("alarm", T.StringType()),
            T.StructField("remarks", T.StringType()),
        ]
    ),
    "build_manifest": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("length", T.LongType()),
            T.StructField("modified_at", T.TimestampType()),
            T.StructField("mode", T.StringType()),
            T.StructField("started_at", T.TimestampType()),
            T.StructField("finished_at", T.TimestampType()),
            T.StructField("status", T.StringType()),
        ]
    ),
    "report_grid": T.StructType(
        [
            T.StructField("batch_id", T.StringType()),
            T.StructField("sheet", T.StringType()),
            T.StructField("row_no", T.LongType()),
            T.StructField("col_no", T.IntegerType()),
            T.StructField("value", T.StringType()),
        ]
    ),
    "zone_regions": T.StructType(
        [
            T.StructField("zone", T.StringType()),
            T.StructField("region", T.StringType()),
        ]
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class OutageSources:
    """The inputs of one report build, as lazy DataFrames."""

    listing: DataFrame
    sheets: DataFrame
    rows: DataFrame
    zone_map: DataFrame

    def restrict(self, batches: DataFrame) -> "OutageSources":
        """Keep only the workbooks in ``batches`` (a ``batch_id`` column).

        Of rows stored by workbook, only the folders of these are read.  Spark
        prunes partitions at run time only by a table that is filtered, so the ids
        pass a filter that every id meets.
        """
        ids = batches.select("batch_id").where(F.length("batch_id") >= 0).distinct()
        return OutageSources(
            listing=self.listing.join(ids.withColumnRenamed("batch_id", "path"), "path", "left_semi"),
            sheets=self.sheets.join(ids, "batch_id", "left_semi"),
            rows=self.rows.join(ids, "batch_id", "left_semi"),
            zone_map=self.zone_map,
        )


def load_sources(spark: SparkSession, folder: str) -> OutageSources:
    """Read listing, sheets, rows and zone map from one folder of Parquet tables."""
    return OutageSources(
        listing=read_table(spark, folder, "workbook_files"),
        sheets=read_table(spark, folder, "source_sheets"),
        rows=read_table(spark, folder, "outage_rows"),
        zone_map=read_table(spark, folder, "zone_regions"),
    )
