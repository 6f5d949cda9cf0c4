"""Similarity join on word n-grams with adaptive multi-match prefixes.

1. All sets of shingles are put in one order, rare shingles first.  Two alike sets
   then share a shingle of their prefixes, which are as long as one set can
   differ from a like one, and one longer.
2. A prefix longer by k must share k shingles more.  Each document chooses: the
   more candidates the frequencies of its shingles promise, the longer it makes
   its prefix, until comparing prefixes would cost more than it saves.
3. Documents that share prefix shingles are candidates.  Only those that share as
   many as both their prefixes demand are compared on their whole sets.  Shingles
   that few documents have list their pairs.  Two documents that share only others
   must share enough of those, which few but near copies do; ``linking`` keeps
   groups of them from meeting pair by pair.

Frequencies count all documents.  Only shingles in at least one of a thousand are
listed; how many there can be depends on the length of documents and not on
their number.  The others count as rare, which changes the cost, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outagewise.llm.components import checkpointed
from outagewise.llm.linking import component_or, link_blocks, with_partners
from outagewise.llm.near_dedup import Shingler
from outagewise.llm.text import map_texts
from outagewise.session import stage_table

# A shingle is frequent if at least one of so many documents has it.
FREQUENT = 1000
# Documents that share a prefix shingle are paired if they are so many at most.
FEW = 32
# What a row costs, in shingles compared.
ROW_COST = 30
# How often documents that share too little are sorted out before any are compared.
SIFTED = 2
# Ids that are sent to all tasks at most, 16 MB of them.
SENT_IDS = 2_000_000
# Documents whose shingles a task counts at once.
COUNTED = 4000

PREFIX = "n_shingles long, set_key binary, n_first int, matches int, prefix array<long>"


def frequent_shingles(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that are frequent in ``texts``, sorted, and about how many texts have each.

    A task lists what is frequent among the texts that it counts at once.  What is
    frequent among all is so in one of these lots at least.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        lot: list[np.ndarray] = []
        n_texts = 0

        def frequent() -> pa.RecordBatch:
            shingles, counts = np.unique(np.concatenate(lot or [np.zeros(0, np.uint64)]), return_counts=True)
            often = counts >= max(2, len(lot) / FREQUENT)
            columns = [pa.array(shingles[often].view(np.int64)), pa.array(counts[often].astype(np.int64))]
            return pa.RecordBatch.from_arrays(columns, ["shingle", "n"])

        for batch in batches:
            for text in batch.column(0):
                lot.append(shingler(text.as_py()))
                if len(lot) == COUNTED:
                    n_texts += len(lot)
                    yield frequent()
                    lot = []
        yield frequent()
        total = [pa.array([None], pa.int64()), pa.array([n_texts + len(lot)], pa.int64())]
        yield pa.RecordBatch.from_arrays(total, ["shingle", "n"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "shingle long, n long")
    sums = stage_table(counted.groupBy("shingle").agg(F.sum("n").alias("n")), "shingle-counts")
    n_texts = sums.where("shingle is null").agg(F.max("n")).first()[0] or 0
    found = sums.where("shingle is not null").where(F.col("n") >= n_texts / FREQUENT).collect()
    shingles = np.array([row[0] for row in found], np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], np.array([row[1] for row in found], np.int64)[order]


def least_matches(size: int, least_shared: int) -> int:
    """Prefix shingles that a set of this size demands at least."""
    return max(1, min(math.isqrt(size // 2), least_shared))


def choose_matches(counts: np.ndarray, n_first: int) -> int:
    """How many prefix shingles to demand, at the least estimated cost.

    ``counts`` has the frequency of every shingle of a set in order; the prefix for
    one match has ``n_first``.  Even a rare shingle may have one more document.
    Every prefix shingle costs a row, and every candidate a look at both prefixes.
    Of all that share prefix shingles, at most their number over the matches share
    so many, and each of those costs a look at the whole set.
    """
    sums = np.cumsum(counts + 1)[n_first - 1 :]
    matches = np.arange(1, len(sums) + 1)
    costs = (ROW_COST + sums[0]) * (n_first + matches) + sums / matches * len(counts)
    return max(int(np.argmin(costs)) + 1, least_matches(len(counts), len(sums)))


def _prefixes(width: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> Callable[[], Callable]:
    def prepare() -> Callable[[bytes | None], tuple]:
        shingler = Shingler(width)
        known, known_counts = frequent

        def prefix(text: bytes | None) -> tuple:
            shingles = shingler(text)
            size = len(shingles)
            if not size:
                return 0, None, 0, 0, []
            counts = np.zeros(size, np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                counts = np.where(known[at] == shingles, known_counts[at], 0)
            order = np.lexsort((shingles, counts))
            least_shared = -(-percent * size // 100)
            n_first = size - least_shared + 1
            matches = choose_matches(counts[order], n_first)
            chosen = shingles[order[: n_first + matches - 1]].view(np.int64).tolist()
            return size, xxhash.xxh3_128_digest(shingles.tobytes()), n_first, matches, chosen

        return prefix

    return prepare


def _sets(width: int) -> Callable[[], Callable]:
    def prepare() -> Callable[[bytes | None], tuple]:
        shingler = Shingler(width)
        return lambda text: (shingler(text).view(np.int64).tolist(),)

    return prepare


def _sharing_enough(pairs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The pairs (a, b) that share as many prefix shingles as both demand."""
    matches = F.least("matches_a", "matches_b")
    parts = [F.slice(f"prefix_{s}", 1, F.col(f"first_{s}") + matches - 1) for s in "ab"]
    return (
        pairs.join(prefixes.toDF("a", "first_a", "matches_a", "prefix_a"), "a")
        .join(prefixes.toDF("b", "first_b", "matches_b", "prefix_b"), "b")
        .where(F.size(F.array_intersect(*parts)) >= matches)
        .select("a", "b")
    )


def _demanded(percent: int) -> Column:
    """How many prefix shingles a document shares with the smallest like one at least."""
    smallest = F.ceil(F.col("size") * percent / 100)
    return F.least("matches", F.floor(F.sqrt(F.floor(smallest / 2))), F.ceil(smallest * percent / 100))


def _sharing_prefixes(placed: DataFrame, percent: int) -> DataFrame:
    """Prefix shingles that several documents have, ``n`` of them.

    A document stays if it shares as many as the smallest like one demands.  Those
    that go may leave others alone with a shingle, so this is done a few times.
    """
    for _ in range(SIFTED):
        counts = placed.groupBy("block").agg(F.count("*").alias("n")).where("n > 1")
        shared = stage_table(placed.join(counts, "block"), "shared-prefixes")
        enough = shared.groupBy("doc", "size", "matches").count().where(F.col("count") >= _demanded(percent))
        placed = shared.drop("n").join(enough.select("doc"), "doc", "left_semi")
    return shared


def _listed_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that can share as many prefix shingles as both demand.

    ``shared`` has the prefix shingles that several documents have, ``n`` of them.
    Where these are few, all pairs are counted; of the other shingles, a pair can
    share as many as either document has.
    """
    few = shared.where(F.col("n") <= FEW).select("block", "doc", "size", "matches")
    common = (
        few.toDF("block", "a", "size_a", "matches_a")
        .join(few.toDF("block", "b", "size_b", "matches_b"), "block")
        .where((F.col("a") < F.col("b")) & (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")))
        .groupBy("a", "b", F.least("matches_a", "matches_b").alias("matches"))
        .agg(F.count("*").alias("common"))
    )
    others = shared.where(F.col("n") > FEW).groupBy("doc").agg(F.count("*").alias("others"))
    more = F.least(*[F.coalesce(f"others_{s}", F.lit(0)) for s in "ab"])
    return (
        common.join(others.toDF("a", "others_a"), "a", "left")
        .join(others.toDF("b", "others_b"), "b", "left")
        .where(F.col("common") + more >= F.col("matches"))
        .select("a", "b")
    )


def _crowded_blocks(shared: DataFrame, percent: int) -> DataFrame:
    """Blocks (block, doc, size) for the pairs that share no prefix shingle of few documents.

    All that such a pair shares are shingles of many documents.  The first one that
    both have is followed by as many others as they demand, so a document enters the
    blocks of its first such shingles only, and none if it has too few.
    """
    last_first = Window.partitionBy("doc").orderBy(F.desc("place"))
    crowded = shared.where(F.col("n") > FEW).withColumn("rest", F.row_number().over(last_first))
    first = crowded.where((F.col("rest") >= _demanded(percent)) & (F.col("place") < F.col("n_first")))
    return with_partners(first.select("block", "doc", "size", "place"), percent)


def join_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of similar documents that every document belongs to.

    Documents are linked if their sets of ``width``-word shingles (white-space
    words, A-Z lower-cased) have a Jaccard similarity of at least ``percent`` %;
    a shorter text is one shingle.  One row per row of ``docs``: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over
    links, its own if there is none.

    Null, empty and blank texts have no shingles and no links.  Rows without
    ``doc_id`` have no group.  Repeated rows are one document.
    """
    texts = docs.select("doc_id", "text")
    frequent = frequent_shingles(texts, width)
    signed = stage_table(map_texts(texts, PREFIX, _prefixes(width, percent, frequent), ["doc_id"]), "prefixes")
    classes = stage_table(
        signed.where("doc_id is not null and n_shingles > 0")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("doc"),
            *[F.first(c).alias(c) for c in ("n_shingles", "n_first", "matches", "prefix")],
        ),
        "set-classes",
    )
    placed = classes.select(
        "doc", F.col("n_shingles").alias("size"), "n_first", "matches", F.posexplode("prefix").alias("place", "block")
    )
    shared = _sharing_prefixes(placed, percent)
    pairs = checkpointed(_listed_pairs(shared, percent))
    blocks = checkpointed(_crowded_blocks(shared, percent))
    degrees = checkpointed(blocks.groupBy("doc").agg(F.count("*").alias("degree")))

    ids = degrees.select("doc").union(pairs.select("a")).union(pairs.select("b")).distinct()
    wanted = checkpointed(ids.select(F.col("doc").alias("doc_id")))
    # Up to a fixed number, the ids go to the texts; beyond it, both move.
    chosen = F.broadcast(wanted) if wanted.count() <= SENT_IDS else wanted
    once = texts.join(chosen, "doc_id", "left_semi").groupBy("doc_id").agg(F.first("text").alias("text"))
    sets = stage_table(map_texts(once, "shingles array<long>", _sets(width), ["doc_id"]), "shingle-sets")
    prefixes = classes.join(wanted.toDF("doc"), "doc", "left_semi").select("doc", "n_first", "matches", "prefix")
    members = blocks.join(degrees, "doc").select("block", "doc", "degree", "size")
    components = link_blocks(members, sets, percent, lambda found: _sharing_enough(found, prefixes), pairs)
    grouped = classes.join(components.withColumnRenamed("node", "doc"), "doc", "left").select(
        "set_key", component_or("doc")
    )
    return signed.join(grouped, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )
