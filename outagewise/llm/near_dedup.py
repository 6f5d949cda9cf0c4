"""Find and drop near-duplicate documents by MinHash with odd sketches.

1. Every text becomes its set of word shingles, a MinHash signature cut into
   bands, and an odd sketch: each signature value flips one bit of a small
   bitmap.  Equal values cancel out, so the bits in which two sketches differ
   tell how many values differ, most precisely for similar texts.
2. Texts with equal sets form one class, and only its first document goes on.
3. Classes that share a band are candidates.  ``linking`` compares them with one
   centre each first, and with each other only where groups are still apart.  It
   loses no link between members of a band.
4. Compared classes whose sketches differ too much are no link; the others are
   checked on their full shingle sets.  Linked classes form the groups.

Signatures use enough bands to miss a pair at the threshold about once in a
million.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagewise.llm.components import checkpointed
from outagewise.llm.linking import component_or, link_blocks
from outagewise.llm.text import WordHashes, map_texts
from outagewise.session import stage_table

BAND_ROWS = 4
MISSED = 1e-6
SKETCH_BITS = 256

SIGNATURE = "n_shingles long, set_key binary, bands array<long>, sketch array<long>"

_ODD = np.random.default_rng(20).integers(1, 2**63, 4096, dtype=np.uint64) * 2 + 1


class Shingler:
    """64-bit hashes of the distinct word shingles of a text, in order."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.hashes = WordHashes()

    def __call__(self, text: bytes | None) -> np.ndarray:
        words = self.hashes((text or b"").lower().split())
        if not len(words):
            return words
        width = min(self.width, len(words))
        mixed = np.full(len(words) - width + 1, width, np.uint64)
        for at in range(width):
            mixed += words[at : at + len(mixed)]
            mixed *= _ODD[at]
            mixed ^= mixed >> np.uint64(31)
        return np.unique(mixed)


def n_bands(percent: int) -> int:
    """Bands that miss a pair of this similarity with a chance of ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def max_difference(percent: int) -> int:
    """Differing sketch bits that a pair of this similarity all but never exceeds."""
    samples = n_bands(percent) * BAND_ROWS
    share = 1 - percent / 100
    differing = samples * share + 6 * math.sqrt(samples * share * (1 - share))
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * differing / SKETCH_BITS)))


def minhash(shingles: np.ndarray, samples: int) -> np.ndarray:
    """The smallest value of each of ``samples`` hash functions."""
    least = np.full(samples, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        part = shingles[at : at + 2048, None] * _ODD[None, :samples]
        np.minimum(least, part.min(axis=0), out=least)
    return least


def odd_sketch(signature: np.ndarray) -> list[int]:
    """Parity of the number of signature values that fall on each bit."""
    order = np.arange(len(signature), dtype=np.uint64)
    bits = ((signature ^ order) * _ODD[4000]) >> np.uint64(64 - int(math.log2(SKETCH_BITS)))
    parity = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(parity).view(np.int64).tolist()


def _signer(width: int, percent: int) -> Callable[[], Callable]:
    def prepare() -> Callable[[bytes | None], tuple]:
        shingler, bands = Shingler(width), n_bands(percent)
        order = np.arange(bands, dtype=np.uint64)

        def sign(text: bytes | None) -> tuple:
            shingles = shingler(text)
            if not len(shingles):
                return 0, None, [], []
            signature = minhash(shingles, bands * BAND_ROWS)
            keys = order.copy()
            for row in signature.reshape(bands, BAND_ROWS).T:
                keys = (keys ^ row) * _ODD[4001]
                keys ^= keys >> np.uint64(29)
            digest = xxhash.xxh3_128_digest(shingles.tobytes())
            return len(shingles), digest, keys.view(np.int64).tolist(), odd_sketch(signature)

        return sign

    return prepare


def _sets(width: int) -> Callable[[], Callable]:
    def prepare() -> Callable[[bytes | None], tuple]:
        shingler = Shingler(width)
        return lambda text: (shingler(text).view(np.int64).tolist(),)

    return prepare


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose odd sketches don't differ too much for a link."""
    differing = sum(
        F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_BITS // 64)
    )
    return (
        pairs.join(sketches.toDF("a", "sketch_a"), "a")
        .join(sketches.toDF("b", "sketch_b"), "b")
        .where(differing <= max_difference(percent))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates that every document belongs to.

    Documents are linked if their sets of ``width``-word shingles (white-space
    words, A-Z lower-cased) have a Jaccard similarity of at least ``percent`` %;
    a shorter text is one shingle.  One row per row of ``docs``: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over
    links, its own if there is none.

    Null, empty and blank texts have no shingles and no links.  Rows without
    ``doc_id`` have no group.  Repeated rows are one document.
    """
    texts = docs.select("doc_id", "text")
    signed = stage_table(map_texts(texts, SIGNATURE, _signer(width, percent), ["doc_id"]), "signatures")
    classes = stage_table(
        signed.where("doc_id is not null and n_shingles > 0")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("doc"),
            F.first("n_shingles").alias("size"),
            F.first("bands").alias("bands"),
            F.first("sketch").alias("sketch"),
        ),
        "classes",
    )
    banded = classes.select("doc", "size", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    crowded = checkpointed(banded.join(shared, "band"))
    degrees = crowded.groupBy("doc").agg(F.sum("n").alias("degree"))
    members = checkpointed(crowded.join(degrees, "doc").select("band", "doc", "degree", "size"))

    wanted = degrees.select(F.col("doc").alias("doc_id"))
    sets = stage_table(
        map_texts(texts.join(wanted, "doc_id", "left_semi"), "shingles array<long>", _sets(width), ["doc_id"])
        .groupBy("doc_id")
        .agg(F.first("shingles").alias("shingles")),
        "shingle-sets",
    )
    sketches = classes.select("doc", "sketch")

    components = link_blocks(
        members.withColumnRenamed("band", "block"), sets, percent, lambda pairs: _likely(pairs, sketches, percent)
    )
    grouped = classes.join(components.withColumnRenamed("node", "doc"), "doc", "left").select(
        "set_key", component_or("doc")
    )
    return signed.join(grouped, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id.

    Columns stay as they are.  Rows without ``doc_id`` and texts without words
    stay; repeated rows stay or go together.
    """
    groups = near_duplicates(docs, width, percent)
    dropped = stage_table(
        groups.where("doc_id != component_id").select(F.col("doc_id").alias("dropped")).distinct(),
        "near-duplicates",
    )
    return docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")
