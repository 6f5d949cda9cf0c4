"""Distinct sites in outage from stored sketches instead of rows.

Each workbook leaves one HyperLogLog sketch per report cell, at most 16 KB however
many sites it counts.  Sketches of any workbooks, zones or buckets merge into the
sketch of all their sites, so new questions need neither the rows nor another build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagewise.operators.tagging import site_rows

# Base-2 logarithm of the slots of a sketch: a standard error of 0.8 %.
SLOTS = 14
CELL = ("region", "zone", "tech", "bucket")


def site_sketches(tagged: DataFrame) -> DataFrame:
    """A sketch of the site ids in every cell of a workbook, 2G and 4G apart.

    Sketches are merged before the shuffle, so no task gathers the ids of a cell.
    """
    return site_rows(tagged).groupBy("batch_id", *CELL).agg(F.hll_sketch_agg("nss_id", F.lit(SLOTS)).alias("sites"))


def estimate_sites(sketches: DataFrame, *by: str) -> DataFrame:
    """Estimated distinct sites, ``sites_est``, of all sketches that are equal in ``by``."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("sites"))
    return sketches.groupBy(*by).agg(merged.cast("double").alias("sites_est"))


def sites_by_month(sketches: DataFrame, listing: DataFrame) -> DataFrame:
    """Estimated distinct sites in outage per month of the snapshots, region and technology."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("snapshot_at") / 86400).cast("int"))
    months = listing.select(F.col("path").alias("batch_id"), F.trunc(day, "month").alias("month")).distinct()
    return estimate_sites(sketches.join(months, "batch_id"), "month", "region", "tech")
