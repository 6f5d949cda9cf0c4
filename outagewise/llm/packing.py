"""Pack tokenised documents into fixed-length training sequences.

Best fit is planned over a histogram of lengths instead of over documents: the
histogram has at most one row per possible length, so the plan is small and
quick to make however many documents there are.  The plan hands out slots by
rank within each length, and every piece takes its slot by joining on length
and rank.

Ranks come from counts per (length, bucket) plus a rank inside the bucket, so
a length that a third of all pieces share is ranked by many tasks.
"""

from __future__ import annotations

import json
import sys
from array import array
from bisect import bisect_left, insort
from collections.abc import Callable, Sequence
from typing import NamedTuple

import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from outagewise.llm.text import map_texts
from outagewise.session import stage_table

CAPACITY = 2048
END_OF_DOCUMENT = 0
# Pieces of one length that one task ranks.
RANKED_PER_TASK = 100_000

# How byte-level BPE splits a text before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

PIECES = "pieces array<struct<piece:int,start:long,length:int,ids:binary>>"


def load_byte_bpe(tokenizer_file: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizers`` JSON file.

    The file writes bytes as printable characters: those that are printable
    stand for themselves, the others follow from U+0100 on.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        saved = json.load(file)
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [c for c in range(256) if c not in printable]
    to_byte = {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(others)}
    special = {token["content"]: token["id"] for token in saved["added_tokens"]}
    return tiktoken.Encoding(
        "byte-level",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={
            bytes(map(to_byte.__getitem__, token)): token_id
            for token, token_id in saved["model"]["vocab"].items()
            if token not in special
        },
        special_tokens=special,
    )


class TextEncoder:
    """Token ids of whole texts as packed little-endian unsigned 32-bit numbers.

    ``tiktoken`` gives the ids of the ``tokenizers`` library at six times the
    speed, but gives up on white space of a million characters and more; such
    texts go to ``tokenizers`` itself.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer_file = tokenizer_file
        self.encoding = load_byte_bpe(tokenizer_file)

    def ids(self, text: str) -> bytes:
        try:
            ids = self.encoding.encode(text, allowed_special="all")
        except ValueError:
            tokenizer = Tokenizer.from_file(self.tokenizer_file)
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed = array("I", ids)
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()


def _cut(ids: bytes, capacity: int) -> list[tuple[int, int, int, bytes]]:
    """Full pieces from the end; what is left over comes first."""
    total = len(ids) // 4
    starts = [0, *range(total % capacity or capacity, total, capacity)]
    ends = [*starts[1:], total]
    return [
        (piece, start, end - start, ids[4 * start : 4 * end])
        for piece, (start, end) in enumerate(zip(starts, ends))
    ]


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenise each text, end it with id 0, and cut what exceeds ``capacity``.

    One row per piece: the columns of ``docs`` but ``text`` (or those in
    ``keep``), ``piece`` from 0, ``start`` (ids of the document before it),
    ``length`` and ``ids`` (packed little-endian unsigned 32-bit numbers).  All
    pieces but the first are full.  Null and empty texts are one piece holding
    only the end id.  The tokenizer file must be readable on every worker.
    """

    def prepare() -> Callable[[bytes | None], tuple]:
        encoder = TextEncoder(tokenizer_file)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        return lambda text: (_cut(encoder.ids((text or b"").decode()) + end, capacity),)

    new = ("piece", "start", "length", "ids", "pieces", "text")
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    return map_texts(docs, PIECES, prepare, kept).select(*kept, F.inline("pieces"))


class Slots(NamedTuple):
    """Places for ``n`` pieces of one length, ``per_sequence`` to a sequence."""

    length: int
    first_rank: int
    n: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Slots]:
    """Best fit, longest pieces first, over counts of equal lengths.

    Sequences with equal free space are handled as ranges, so the number of
    steps depends on the number of different lengths and not on the counts.
    """
    free_sizes: list[int] = []
    ranges: dict[int, list[tuple[int, int]]] = {}
    plan: list[Slots] = []
    n_sequences = 0

    def add(free: int, first: int, count: int) -> None:
        if free and count:
            if free not in ranges:
                insort(free_sizes, free)
            ranges.setdefault(free, []).append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(free_sizes, length)
            if at == len(free_sizes):
                opened = -(-left // (capacity // length))
                add(capacity, n_sequences, opened)
                n_sequences += opened
                continue
            free = free_sizes[at]
            first, count = ranges[free].pop()
            if not ranges[free]:
                del ranges[free], free_sizes[at]
            fits = free // length
            used = min(count, left // fits) or 1
            taken = min(left, used * fits)
            plan.append(Slots(length, rank, taken, first, fits, capacity - free))
            add(free - taken // used * length, first, used)
            add(free, first + used, count - used)
            rank, left = rank + taken, left - taken
    return plan


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, ranked_per_task: int = RANKED_PER_TASK
) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset`` in that sequence.

    ``pieces`` needs ``length`` from 1 to ``capacity``; other columns are kept,
    and columns with the new names are replaced.  Pieces of one sequence lie
    side by side from offset 0.  An empty table gives an empty one.  Equal
    rows take different slots.  ``pieces`` is staged first, because planning
    and placing both read it.
    """
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    staged = stage_table(pieces.select(F.struct(*kept).alias("row")), "pieces")
    length = F.col("row.length")
    histogram = {r[0]: r[1] for r in staged.groupBy(length).count().collect()}
    buckets = 1 + max(histogram.values(), default=0) // ranked_per_task
    identity = F.xxhash64(*[F.col("row").getField(c) for c in kept])
    dealt = staged.select(
        "row",
        length.alias("size"),
        identity.alias("identity"),
        F.pmod(identity, F.lit(buckets)).alias("bucket"),
    )
    ahead = Window.partitionBy("size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        dealt.groupBy("size", "bucket")
        .count()
        .select("size", "bucket", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("before"))
    )
    inside = F.row_number().over(Window.partitionBy("size", "bucket").orderBy("identity")) - 1
    ranked = (
        dealt.withColumn("inside", inside)
        .join(before, ["size", "bucket"])
        .select("row", "size", (F.col("before") + F.col("inside")).alias("rank"))
    )
    spark = pieces.sparkSession
    plan = spark.createDataFrame(
        plan_slots(histogram, capacity),
        "length long, first_rank long, n long, first_sequence long, per_sequence long, first_offset long",
    )
    place = F.col("rank") - F.col("first_rank")
    slot = F.pmod(place, F.col("per_sequence"))
    # The plan's size is bounded by the number of lengths, not by the data.
    return ranked.join(
        F.broadcast(plan),
        (F.col("size") == F.col("length")) & (place >= 0) & (place < F.col("n")),
    ).select(
        *[F.col("row").getField(c).alias(c) for c in kept],
        (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + slot * F.col("size")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack whole documents; see ``token_pieces`` and ``pack_pieces``.

    Places are found for numbered lengths alone.  The token ids move once, to
    meet their places, and are never sorted.
    """
    number = "piece number"
    pieces = token_pieces(docs, tokenizer_file, capacity).withColumn(number, F.monotonically_increasing_id())
    staged = stage_table(pieces, "token-pieces")
    places = pack_pieces(staged.select(number, "length"), capacity).drop("length")
    kept = [c for c in staged.columns if c.lower() not in ("sequence_id", "offset")]
    return staged.select(*kept).join(places.hint("shuffle_hash"), number).drop(number)
