"""Tagging outage rows: cleaned zone, asset type, age bucket and region.

Every derived column is a built-in expression; the region comes from a
left join against the zone map, which is a small dimension broadcast after a
size check.  A zone outside the map gets a null region and falls out of
every mapped report; the ``NOZONE`` sentinel has its own report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagewise.config import NOZONE
from outagewise.functions.cleaning import bucket_label, bucket_rank, clean_zone, normalize_type

TAGGED_COLUMNS = (
    "batch_id",
    "tech",
    "row_no",
    "nss_id",
    "zone_raw",
    "type_raw",
    "ageing_hrs",
    "zone",
    "asset_type",
    "bucket",
    "bucket_rank",
    "region",
)


def region_map(zone_map: DataFrame) -> DataFrame:
    """The zone map (one region per zone) without a null zone."""
    return zone_map.where(F.col("zone").isNotNull()).select("zone", "region")


def tag_outages(ingested: DataFrame, zone_map: DataFrame) -> DataFrame:
    """Add ``zone, asset_type, bucket, bucket_rank, region`` to ingested rows."""
    tagged = ingested.withColumns(
        {
            "zone": clean_zone("zone_raw"),
            "asset_type": normalize_type("type_raw"),
            "bucket": bucket_label("ageing_hrs"),
        }
    ).withColumn("bucket_rank", bucket_rank("bucket"))
    return tagged.join(region_map(zone_map), "zone", "left").select(*TAGGED_COLUMNS)


def region_lookup(tagged: DataFrame) -> DataFrame:
    """The region of every cleaned zone seen in loaded rows (null when unmapped)."""
    return tagged.where(F.col("zone").isNotNull()).select("zone", "region").distinct()


def mapped_zone_condition():
    return F.col("region").isNotNull() & (F.col("zone") != F.lit(NOZONE))


def filter_mapped_zones(tagged: DataFrame) -> DataFrame:
    """Rows whose zone maps to a region, other than the ``NOZONE`` sentinel."""
    return tagged.where(mapped_zone_condition())


def filter_no_zone(tagged: DataFrame) -> DataFrame:
    """Rows whose cleaned zone is exactly ``NOZONE``, with region ``NOZONE``."""
    return tagged.where(F.col("zone") == F.lit(NOZONE)).withColumn("region", F.lit(NOZONE))


def filter_asset_type(tagged: DataFrame, types: Sequence[str] | None = ("SITE",)) -> DataFrame:
    """Rows of the listed asset types; ``None`` keeps every row."""
    if types is None:
        return tagged
    return tagged.where(F.col("asset_type").isin(list(types)))


def filter_valid_ageing(tagged: DataFrame) -> DataFrame:
    """Rows whose age falls in a bucket."""
    return tagged.where(F.col("bucket").isNotNull())


def site_rows(tagged: DataFrame) -> DataFrame:
    """The Site report's input: mapped zones, asset type SITE, a valid age."""
    return filter_valid_ageing(filter_asset_type(filter_mapped_zones(tagged), ("SITE",)))


def clean_zone_values(rows: DataFrame) -> DataFrame:
    """Each distinct raw zone text and its cleaned zone."""
    return (
        rows.select(F.col("zone").alias("zone_raw"))
        .distinct()
        .select("zone_raw", clean_zone("zone_raw").alias("zone"))
    )


def normalize_type_values(rows: DataFrame) -> DataFrame:
    """Each distinct raw SITE/SECTOR text and its asset type."""
    return (
        rows.select(F.col("site_sector").alias("type_raw"))
        .distinct()
        .select("type_raw", normalize_type("type_raw").alias("asset_type"))
    )


def bucket_ageing_values(rows: DataFrame) -> DataFrame:
    """Each distinct age in hours with its bucket and rank."""
    return (
        rows.select("ageing_hrs")
        .distinct()
        .withColumn("bucket", bucket_label("ageing_hrs"))
        .withColumn("bucket_rank", bucket_rank("bucket"))
    )


def unmapped_zone_audit(tagged: DataFrame) -> DataFrame:
    """Cleaned zones that map to no region and are not the sentinel.

    Rows are first combined per ``(zone, zone_raw, batch_id)`` so a zone that
    holds most rows is reduced map-side before the final grouping.
    """
    unmapped = tagged.where(
        F.col("region").isNull()
        & (F.col("zone").isNull() | (F.col("zone") != F.lit(NOZONE)))
    )
    per_text = unmapped.groupBy("zone", "zone_raw", "batch_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_text.groupBy("zone").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count_distinct("batch_id").cast("long").alias("n_batches"),
        F.sort_array(F.collect_set("zone_raw")).alias("raw_values"),
    )
