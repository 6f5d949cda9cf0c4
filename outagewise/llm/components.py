"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagewise.session import checkpoint_root, shuffles_freed


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed and kept in the shared checkpoint folder.

    For narrow tables of ids that are made again and again: many small
    partitions are written several times faster than as Parquet files.
    """
    checkpoint_root(df.sparkSession)
    with shuffles_freed(df.sparkSession):
        # The setting holds for tables that are defined under it.
        return df.select("*").checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to the smallest one.

    Links may repeat, but there are never more of them than before.
    """
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.join(least, "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.least("least", "node").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest one."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        edges.join(least, "high")
        .select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        .where(F.col("high") != F.col("low"))
        .distinct()
    )


def _settled(edges: DataFrame) -> bool:
    """Whether every component is a star: no node has two centres or is tied and a centre."""
    roles = edges.select(F.col("high").alias("node"), F.lit(1).alias("tied")).union(
        edges.select("low", F.lit(0))
    )
    ties = roles.groupBy("node").agg(F.sum("tied").alias("ties"), F.min("tied").alias("tied"))
    return ties.where("ties > 1 or (ties = 1 and tied = 0)").agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for linked nodes.

    ``links`` holds two columns of node ids in any order.  Both kinds of star
    are drawn in turn until every node is tied to the smallest one of its
    component and to nothing else.  A round costs a few shuffles of the links,
    and their number grows with the logarithm of the longest chain.  The
    smallest nodes themselves are not listed.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    while True:
        edges = checkpointed(_small_star(_large_star(edges)))
        if _settled(edges):
            return edges.toDF("node", "component")
