"""The 2G+4G merge: one row per site that is down on both technologies.

Per workbook, a *shared id* is a non-null site id with at least one 2G and
one 4G Site row.  All 2G and 4G rows of a shared id are replaced by one row
tagged ``2G+4G``, taken from the worst row: the highest age bucket (not the
most hours), then 2G before 4G, then the smaller ``row_no``.  5G rows, null
ids and unshared ids pass through.

Skew: one placeholder id may hold a large share of all rows.  The merge
therefore never groups raw rows by id.  Rows are first combined into *site
keys* – one per ``(batch, report, region, zone, tech, bucket, id)`` with the
smallest ``row_no`` – by a map-side-combined aggregation.  An id then owns at
most ``zones × technologies × buckets`` keys, so the per-id window below sees
a bounded group however many rows the id has.  Row-level outputs join rows
back to keys on the full key, which spreads a hot id over all its cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outagewise.config import MERGE_PAIR, MERGED_TECH

KEY_COLUMNS = ("batch_id", "report", "region", "zone", "tech", "bucket", "bucket_rank", "nss_id")
SITE_REPORT = "Site"


def report_keys(report_rows: DataFrame, distinct_reports: Sequence[str]) -> DataFrame:
    """Collapse report rows to one row per cell and site id.

    For reports that count distinct ids the id is part of the key; for the
    others it is null, so each key is a cell with its row count.
    """
    site_id = F.when(F.col("report").isin(list(distinct_reports)), F.col("nss_id"))
    return report_rows.groupBy(
        "batch_id",
        "report",
        "region",
        "zone",
        "tech",
        "bucket",
        "bucket_rank",
        site_id.alias("nss_id"),
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("row_no").alias("first_row"),
    )


def _worst_key(pair: Sequence[str]) -> Column:
    # Larger is worse: higher bucket, then the first technology of the pair,
    # then the smaller row number.
    return F.struct(
        F.col("bucket_rank").alias("rank"),
        (F.col("tech") == F.lit(pair[0])).alias("first_tech"),
        (-F.col("first_row")).alias("neg_row"),
    )


def flag_shared_keys(
    keys: DataFrame,
    merge_reports: Sequence[str],
    pair: Sequence[str] = MERGE_PAIR,
) -> DataFrame:
    """Mark keys of shared ids (``shared``) and each id's worst key (``winner``).

    ``top_rank`` is the id's highest bucket rank over its 2G and 4G keys.
    One window groups keys by ``(batch, report, id)``; every group is bounded
    by zones × technologies × buckets.  Keys of reports without the merge
    (null id) form one bounded group per report and are never flagged.
    """
    if not merge_reports:
        return keys.select(
            *keys.columns,
            F.lit(False).alias("shared"),
            F.lit(False).alias("winner"),
            F.lit(None).cast("int").alias("top_rank"),
        )
    eligible = F.coalesce(
        F.col("report").isin(list(merge_reports))
        & F.col("nss_id").isNotNull()
        & F.col("tech").isin(list(pair)),
        F.lit(False),
    )
    per_id = Window.partitionBy("batch_id", "report", "nss_id")
    worst = _worst_key(pair)
    flagged = keys.select(
        *keys.columns,
        eligible.alias("_eligible"),
        F.max(F.when(eligible & (F.col("tech") == F.lit(pair[0])), 1)).over(per_id).alias("_has_a"),
        F.max(F.when(eligible & (F.col("tech") == F.lit(pair[1])), 1)).over(per_id).alias("_has_b"),
        F.max(F.when(eligible, worst)).over(per_id).alias("_worst"),
        F.max(F.when(eligible, F.col("bucket_rank"))).over(per_id).alias("_top"),
    )
    shared = F.col("_eligible") & F.coalesce(
        (F.col("_has_a") == 1) & (F.col("_has_b") == 1), F.lit(False)
    )
    return flagged.select(
        *keys.columns,
        shared.alias("shared"),
        (shared & (worst == F.col("_worst"))).alias("winner"),
        F.when(F.col("_eligible"), F.col("_top")).alias("top_rank"),
    )


def merge_flagged(flagged: DataFrame, merged_tech: str = MERGED_TECH) -> DataFrame:
    """Drop the keys of shared ids except each winner, which is retagged."""
    return flagged.where(~F.col("shared") | F.col("winner")).select(
        *[c for c in flagged.columns if c not in ("shared", "winner", "top_rank", "tech")],
        F.col("tech").alias("source_tech"),
        F.when(F.col("winner"), F.lit(merged_tech)).otherwise(F.col("tech")).alias("tech"),
    )


# Row-level views over the Site rows of tagged outages.


def site_key_flags(site_rows_df: DataFrame, pair: Sequence[str] = MERGE_PAIR) -> DataFrame:
    """Site keys of ``site_rows_df`` with the shared and winner flags."""
    keys = report_keys(site_rows_df.withColumn("report", F.lit(SITE_REPORT)), [SITE_REPORT])
    return flag_shared_keys(keys, [SITE_REPORT], pair)


def shared_site_ids(flags: DataFrame) -> DataFrame:
    """Per workbook, the ids down on both technologies of the pair."""
    return flags.where("winner").select("batch_id", "nss_id")


def worst_row_per_site(flags: DataFrame) -> DataFrame:
    """Per shared id, the row whose zone and bucket the merged row takes."""
    return flags.where("winner").select(
        "batch_id",
        "nss_id",
        "tech",
        F.col("first_row").alias("row_no"),
        "zone",
        "region",
        "bucket",
    )


def split_shared_sites(
    site_rows_df: DataFrame, flags: DataFrame, pair: Sequence[str] = MERGE_PAIR
) -> DataFrame:
    """Every Site row with ``shared``: true for 2G/4G rows of a shared id.

    One left join on the full key: rows with a null id or outside the pair
    never match a shared key.  The full key spreads the rows of one busy id
    over all of its cells instead of one task.
    """
    key = ["batch_id", "nss_id", "tech", "region", "zone", "bucket"]
    shared_keys = flags.where("shared").select(*key, F.lit(True).alias("shared"))
    return site_rows_df.join(shared_keys, key, "left").withColumn(
        "shared", F.coalesce(F.col("shared"), F.lit(False))
    )


def merge_technologies(
    site_rows_df: DataFrame,
    flags: DataFrame,
    pair: Sequence[str] = MERGE_PAIR,
    merged_tech: str = MERGED_TECH,
) -> DataFrame:
    """Untouched Site rows plus one ``2G+4G`` row per shared id."""
    untouched = (
        split_shared_sites(site_rows_df, flags, pair)
        .where(~F.col("shared"))
        .select(
            "batch_id",
            "tech",
            F.col("tech").alias("source_tech"),
            "row_no",
            "nss_id",
            "zone",
            "region",
            "bucket",
        )
    )
    winners = worst_row_per_site(flags).select(
        "batch_id",
        F.lit(merged_tech).alias("tech"),
        F.col("tech").alias("source_tech"),
        "row_no",
        "nss_id",
        "zone",
        "region",
        "bucket",
    )
    return untouched.unionByName(winners)
