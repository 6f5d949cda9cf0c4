"""Drop lines that many documents share, such as navigation and licence text.

Lines are exploded, normalised and hashed; per hash the distinct documents are
counted; lines over the threshold go from every document but the first, and
the rest is put together again by position.

Only hashes, ids and positions are shuffled for the count.  Counting combines
on the map side, so a line that a third of all documents hold arrives as one
row per task.  The shared lines are staged as a table of their own: adaptive
execution then knows its size, sends it to the lines if it is small, and splits
the join of such a line if it isn't.  The texts themselves move once, to meet their dropped positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outagewise.llm.text import WHITE_SPACE, hash_pair, lower_ascii
from outagewise.session import stage_table


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_shared_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10) -> DataFrame:
    """``docs`` without lines that ``min_docs`` or more documents hold.

    Two lines are equal if they match after stripping white space and
    lower-casing A-Z.  Equal lines of at least ``min_chars`` characters stay
    only in the document with the smallest ``doc_id``, there in every place.
    Returns all columns of ``docs`` with ``text`` rewritten, plus ``n_lines``
    (before) and ``n_dropped``; columns of these names are replaced.

    A null or empty text is one empty line and comes back as it was.  Repeated
    rows count as one document and are treated alike.  Rows without ``doc_id``
    keep all lines and count for nothing.
    """
    version = F.xxhash64("text").alias("version")
    key = F.trim(F.col("line"), F.lit(WHITE_SPACE))
    lines = (
        docs.where("doc_id is not null and text is not null")
        .select("doc_id", version, F.posexplode(_lines(F.col("text"))).alias("place", "line"))
        .select("doc_id", "version", "place", key.alias("line"))
        .where(F.length("line") >= min_chars)
        .select("doc_id", "version", "place", *hash_pair(lower_ascii(F.col("line"))))
    )
    shared = stage_table(
        lines.groupBy("hash_a", "hash_b")
        .agg(F.min("doc_id").alias("first_doc"), F.count_distinct("doc_id").alias("n_docs"))
        .where(F.col("n_docs") >= min_docs)
        .drop("n_docs"),
        "shared-lines",
    )
    dropped = (
        lines.join(shared, ["hash_a", "hash_b"])
        .where(F.col("doc_id") != F.col("first_doc"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("place").alias("places"))
    )
    original = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("id"), version
    )
    joined = original.join(
        dropped,
        (original.id == dropped.doc_id) & (original.version == dropped.version),
        "left",
    ).select("row", "places", _lines(F.col("row.text")).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "places")
    rebuilt = F.array_join(F.transform(kept, lambda place: F.get("lines", place)), "\n")
    carried = [
        F.when(F.col("places").isNull(), F.col("row.text")).otherwise(rebuilt).alias(c)
        if c == "text"
        else F.col("row").getField(c).alias(c)
        for c in docs.columns
        if c.lower() not in ("n_lines", "n_dropped")
    ]
    return joined.select(
        *carried,
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long").alias("n_dropped"),
    )
