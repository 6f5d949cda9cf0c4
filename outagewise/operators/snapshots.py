"""What changed between a technology's successive snapshots.

Every state of a site is sent to its own snapshot and to the next one, where both
states meet in one aggregation.  Snapshots are never joined with each other, and the
placeholder id is reduced before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outagewise.config import AGE_BUCKETS
from outagewise.operators.tagging import filter_asset_type


def snapshot_changes(tagged: DataFrame, status: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per site that is ``down``, ``restored`` or ``moved`` to another age bucket.

    Workbooks taken at the same time are one snapshot.  Sheets that don't load or
    have no id column say nothing about sites, so they make no snapshot.
    """
    taken = listing.select(F.col("path").alias("batch_id"), "snapshot_at")
    sheets = status.where("has_id").select("batch_id", "tech").join(taken, "batch_id")
    in_order = Window.partitionBy("tech").orderBy("snapshot_at")
    order = (
        sheets.select("tech", "snapshot_at")
        .distinct()
        .withColumn("next_at", F.lead("snapshot_at").over(in_order))
        .withColumn("is_first", F.row_number().over(in_order) == 1)
    )
    # A site without an age bucket has a rank of its own.
    down = (
        filter_asset_type(tagged)
        .where("nss_id is not null")
        .join(sheets, ["batch_id", "tech"])
        .groupBy("tech", "nss_id", "snapshot_at")
        .agg(F.max(F.coalesce("bucket_rank", F.lit(-1))).alias("rank"))
    )
    nothing = F.lit(None).cast("int")
    later = F.when(~F.col("is_first"), F.struct("snapshot_at", nothing.alias("old"), F.col("rank").alias("new")))
    earlier = F.when(
        F.col("next_at").isNotNull(),
        F.struct(F.col("next_at").alias("snapshot_at"), F.col("rank").alias("old"), nothing.alias("new")),
    )
    compared = (
        down.join(order, ["tech", "snapshot_at"])
        .select("tech", "nss_id", F.explode(F.array_compact(F.array(later, earlier))).alias("state"))
        .groupBy("state.snapshot_at", "tech", "nss_id")
        .agg(F.max("state.old").alias("old"), F.max("state.new").alias("new"))
    )
    change = (
        F.when(F.col("old").isNull(), "down").when(F.col("new").isNull(), "restored").when(F.col("old") != F.col("new"), "moved")
    )
    labels = F.array(*[F.lit(bucket.label) for bucket in AGE_BUCKETS])
    return compared.select(
        "snapshot_at",
        "tech",
        "nss_id",
        change.alias("change"),
        F.get(labels, F.col("old")).alias("old_bucket"),
        F.get(labels, F.col("new")).alias("new_bucket"),
    ).where("change is not null")
