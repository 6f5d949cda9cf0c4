"""Groups of alike sets among the members of blocks, without comparing all pairs.

``link_blocks`` takes blocks of which any two alike sets share at least one.
The members of a block aren't all compared with each other: all meet one
centre, the member that shares most blocks with others and is usually the text
that the rest was copied from.  A group of near copies is linked by that alone.

Groups that are still apart are compared as a whole, each within one task, as
long as their sets take little memory.  Members of a larger group can only be
alike if they share shingles that the centre lacks, or if one of them is
smaller than the centre.  So they are dealt into smaller blocks by the rarest
of those shingles, and these blocks are treated alike.  No link is lost.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outagewise.llm.components import checkpointed, connected_components
from outagewise.session import stage_table

# Blocks of up to so many members and shingles are compared within one task once
# they have met one centre.  That takes about 300 MB at most.
SMALL_BLOCK = 4096
SMALL_BLOCK_SHINGLES = 2_000_000
# Shingles of up to so many members are counted pair by pair, others by matrix.
RARE = 32
# Pieces of larger blocks are listed as pairs up to a size that grows by so much with
# each round, which bounds the rounds.
GROWTH = 4


def component_or(doc: str) -> Column:
    return F.coalesce("component", doc).alias("component")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are at least ``percent`` % alike."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
        .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common))
        .select("a", "b")
    )


def common_shingles(sets: pa.ListArray) -> np.ndarray:
    """How many shingles any two different sets share."""
    n = len(sets)
    member = np.repeat(np.arange(n), sets.value_lengths().to_numpy())
    _, shingle, counts = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    order = np.argsort(shingle, kind="stable")
    member, shingle = member[order], shingle[order]
    counts = counts[shingle]
    common = np.zeros((n, n), np.float32)

    often = counts > RARE
    by, shingles = member[often], np.unique(shingle[often], return_inverse=True)[1]
    for start in range(0, shingles[-1] + 1 if len(shingles) else 0, 1024):
        low, high = np.searchsorted(shingles, [start, start + 1024])
        held = np.zeros((n, 1024), np.float32)
        held[by[low:high], shingles[low:high] - start] = 1
        common += held @ held.T

    rare = (counts > 1) & ~often
    by, shingles = member[rare], shingle[rare]
    for step in range(1, min(RARE, len(by))):
        same = shingles[step:] == shingles[:-step]
        a, b = by[:-step][same], by[step:][same]
        np.add.at(common, (a, b), 1)
        np.add.at(common, (b, a), 1)
    return common


def _compared(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that tie together all members of a group (block, doc) that are linked in it."""

    def compare(group: pa.Table) -> pa.Table:
        docs = group.column("doc").to_numpy()
        shingles = group.column("shingles").combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        common = common_shingles(shingles)
        unseen = np.ones(len(docs), bool)
        a, b = [], []
        for first in range(len(docs)):
            reached = [first] if unseen[first] else []
            unseen[first] = False
            while reached:
                at = reached.pop()
                alike = (100 + percent) * common[at].astype(np.int64) >= percent * (sizes[at] + sizes)
                new = np.flatnonzero(alike & unseen).tolist()
                unseen[new] = False
                reached += new
                a += [at] * len(new)
                b += new
        return pa.table({"a": docs[np.array(a, np.int64)], "b": docs[np.array(b, np.int64)]})

    members = groups.select("block", "doc").join(sets.toDF("doc", "shingles"), "doc")
    ids = groups.schema["doc"].dataType.simpleString()
    return members.groupBy("block").applyInArrow(compare, f"a {ids}, b {ids}")


def _mixed(blocks: DataFrame) -> DataFrame:
    """The rows (block, doc, component, size, ...) of blocks whose members aren't all linked.

    Of blocks with the same members, only one is kept.  ``fits`` says whether one
    task can compare the whole block.
    """
    apart = (
        blocks.groupBy("block")
        .agg(
            (F.min("component") != F.max("component")).alias("apart"),
            F.bit_xor(F.xxhash64("doc")).alias("members"),
            F.count("*").alias("n"),
            F.sum("size").alias("shingles"),
        )
        .where("apart")
        .groupBy("members", "n", "shingles")
        .agg(F.min("block").alias("block"))
    )
    fits = (F.col("n") <= SMALL_BLOCK) & (F.col("shingles") <= SMALL_BLOCK_SHINGLES)
    return blocks.join(apart.select("block", fits.alias("fits")), "block")


def _pairs(blocks: DataFrame, centres: DataFrame) -> DataFrame:
    """All pairs of the blocks without a centre, which are small."""
    rest = blocks.join(centres.select("block"), "block", "left_anti").select("block", "doc", "component")
    return (
        rest.toDF("block", "a", "part_a")
        .join(rest.toDF("block", "b", "part_b"), "block")
        .where("a < b and part_a != part_b")
        .select("a", "b")
    )


def _deviations(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """What the members of unlinked groups have that their centre lacks."""
    return (
        groups.join(sets.toDF("block", "centre_set"), "block")
        .join(sets.toDF("doc", "own_set"), "doc")
        .select(
            "block",
            "doc",
            "component",
            "degree",
            "size",
            F.size("centre_set").alias("centre_size"),
            F.array_except("own_set", "centre_set").alias("added"),
        )
        .withColumn("common", F.col("size") - F.size("added"))
    )


def with_partners(blocks: DataFrame, percent: int) -> DataFrame:
    """The members that can have a partner in their block, without place.

    ``blocks`` holds (block, doc, size, place, ...): members share one shingle, which
    has this place in the order of their own sets.  For two that share none before
    it, only what comes from there on is left to share.  If that is little, only
    smaller sets can be alike; members leave if the block has none small enough.
    """
    left = F.col("size") - F.col("place")
    reach = blocks.withColumn("largest", F.floor(left * (100 + percent) / percent - F.col("size")))
    least = blocks.groupBy("block").agg(F.min("size").alias("least"), F.count("*").alias("n")).where("n > 1")
    return reach.join(least, "block").where("largest >= least").select(blocks.drop("place").columns)


def _split(deviations: DataFrame, percent: int) -> DataFrame:
    """Smaller blocks (block, doc, component, degree, size) by the rarest shingles that the centre lacks.

    A text can lack at most size - ``percent`` % of size shingles of a like one.
    With all sets in one order, what the centre lacks first and of that the
    rarest in the block first, two like texts share one of the first shingles
    beyond that number.  If that one is in the centre, they share nothing that
    it lacks.  A shingle that only one member has takes a place in this order
    but makes no block, so text of their own keeps members apart at once.
    """
    member = ("component", "degree", "size", "n_added")
    added = deviations.withColumn("n_added", F.size("added")).select(
        "block", "doc", *member, F.explode("added").alias("shingle")
    )
    counts = added.groupBy("block", "shingle").agg(F.count("*").alias("n")).where("n > 1")
    shared = (
        added.join(counts, ["block", "shingle"])
        .groupBy("block", "doc")
        .agg(
            *[F.first(c).alias(c) for c in member],
            F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"),
        )
        .select("*", (F.col("n_added") - F.size("shared")).alias("own"), F.posexplode("shared"))
        .withColumn("place", F.col("own") + F.col("pos"))
        .where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100))
    )
    block = F.xxhash64("block", "col.shingle").alias("block")
    blocks = shared.select(block, "doc", "component", "degree", "size", "place")
    return with_partners(blocks, percent)


def _smaller_partners(deviations: DataFrame, percent: int) -> DataFrame:
    """Pairs that can be alike by what both share with the centre alone.

    Both must share enough with the centre for their joint size, which only a
    partner smaller than the centre allows to one that the centre isn't like.
    """
    largest = F.floor(F.col("common") * (100 + percent) / percent - F.col("size"))
    sizes = F.sequence(F.ceil(F.col("size") * percent / 100), F.least(largest, F.col("centre_size") - 1))
    possible = F.ceil(F.col("size") * percent / 100) <= F.least(largest, F.col("centre_size") - 1)
    asking = deviations.where(possible).select(
        "block", F.col("doc").alias("a"), F.col("component").alias("other"), F.explode(sizes).alias("size"),
        F.col("size").alias("own_size"),
    )
    return (
        asking.join(deviations.select("block", "size", "doc", "component", "common"), ["block", "size"])
        .where(F.col("component") != F.col("other"))
        .where(F.col("common") * (100 + percent) >= percent * (F.col("size") + F.col("own_size")))
        .select("a", F.col("doc").alias("b"))
    )


def link_blocks(
    blocks: DataFrame,
    sets: DataFrame,
    percent: int,
    likely: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
    more: DataFrame | None = None,
) -> DataFrame:
    """``node`` and ``component`` of the linked members of ``blocks``.

    ``blocks`` holds (block, doc, degree, size), where ``degree`` says how much a
    member shares with others; ``sets`` holds (doc, array of distinct shingles), and
    ``size`` is the length of that array.
    Members are linked if their sets are at least ``percent`` % alike.
    ``likely`` drops pairs (a, b) that can't be before their sets are compared.
    The pairs in ``more`` are compared too.
    As its centre leaves a block when it is split, the rounds come to an end.
    """
    blocks = blocks.withColumn("component", F.col("doc"))
    nothing = blocks.where("false").select("doc", "component")
    components = nothing.toDF("node", "component")
    partners = more if more is not None else nothing.toDF("a", "b")
    smallest = 1
    while True:
        best = F.max_by(F.struct("doc", "component"), F.struct("degree", -F.col("doc")))
        centres = checkpointed(
            blocks.groupBy("block")
            .agg(F.count("*").alias("n"), best.alias("best"))
            .where(F.col("n") > smallest)
            .select("block", F.col("best.doc").alias("centre"), F.col("best.component").alias("part"))
        )
        stars = checkpointed(
            blocks.join(centres, "block")
            .where("doc != centre")
            .select("centre", "doc", "degree", "size", (F.col("part") != F.col("component")).alias("apart"))
            .distinct()
        )
        pairs = stars.where("apart").select("centre", "doc").union(_pairs(blocks, centres)).union(partners)
        pairs = pairs.toDF("a", "b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        found = checkpointed(_links(likely(pairs.distinct()), sets, percent))
        if not found.isEmpty():
            components = connected_components(components.union(found))
        if stars.isEmpty():
            return components

        groups = stars.join(components.toDF("doc", "component"), "doc", "left").select(
            F.col("centre").alias("block"), "doc", "degree", "size", component_or("doc")
        )
        groups = checkpointed(_mixed(groups))
        found = checkpointed(_compared(groups.where("fits"), sets, percent))
        if not found.isEmpty():
            components = connected_components(components.union(found))
        large = groups.where("not fits").drop("fits")
        if large.isEmpty():
            return components

        deviations = stage_table(_deviations(large, sets), "deviations")
        partners = _smaller_partners(deviations, percent)
        blocks = checkpointed(_mixed(_split(deviations, percent)).drop("fits"))
        smallest *= GROWTH
