"""Remove passages that occur more than once anywhere in the corpus.

A window of 35 words repeats if its word sequence also starts anywhere else.
Hashing every window of the corpus would shuffle several times its size, so
recompression finds the places worth hashing:

1. Every text is recompressed into phrases (see ``recompression``).  Each
   window picks, among the phrases that its own words determine, the one with
   the smallest name.  Equal windows pick equal phrases, and neighbouring
   windows mostly share one, so few phrases are picked.
2. Only windows whose phrase, with the words around it that settle it, is found
   at two places can repeat.  Windows that determine no phrase, which happens
   inside long runs of a word, are all taken along.
3. If every place of a phrase lies in a stretch of text that is found twice as a
   whole, all windows that picked it repeat.  Whole copies end here.
4. The other windows are hashed and counted one by one.  Words inside a window
   found twice are removed.

Windows are equal if two hashes of 64 bits are, and so are stretches.  The small
tables of what was found twice are staged before they are joined, so that adaptive
execution can send them to the places, or split those of a passage in many texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagewise.llm.recompression import Phrases, recompress
from outagewise.llm.text import WordHashes, map_texts
from outagewise.session import stage_table

WINDOW_WORDS = 35
ROUNDS = 3
# Texts are recompressed together until they have this many words.
WORDS_AT_ONCE = 20_000
PHRASES = "phrase array<long>, stretch array<long>, first array<int>, n array<int>"
# The hash of no words, for windows that determine no phrase.
NO_PHRASE = 0

# Odd factors of two independent hashes.
_BASE = 0x2545F4914F6CDD1D
_OTHER_BASE = 0x9E3779B97F4A7C15


class StretchHasher:
    """Hashes of stretches of a word sequence, wherever they begin."""

    def __init__(self, words: np.ndarray, base: int = _BASE) -> None:
        n = len(words)
        self.sums = np.append(np.uint64(0), np.cumsum(words * _powers(base, n), dtype=np.uint64))
        self.back = _powers(pow(base, -1, 2**64), n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def pick_phrases(phrases: Phrases, n_words: int, window: int) -> np.ndarray:
    """For each window, the phrase with the smallest name of those that its
    words determine, or -1 if they determine none."""
    starts = np.arange(n_words - window + 1)
    low = np.searchsorted(phrases.seen_from, starts)
    high = np.searchsorted(phrases.seen_to, starts + window, side="right")
    # least[k][i] is the smallest of the 2^k phrases from i on, the last if equal.
    least = [np.arange(len(phrases.name))]
    while 2 ** len(least) <= max(0, (high - low).max()):
        step, shorter = 2 ** (len(least) - 1), least[-1]
        least.append(_smaller(phrases.name, shorter[:-step], shorter[step:]))
    picked = np.full(len(starts), -1)
    for level, table in enumerate(least):
        now = np.flatnonzero((high - low >= 2**level) & (high - low < 2 ** (level + 1)))
        picked[now] = _smaller(phrases.name, table[low[now]], table[high[now] - 2**level])
    return picked


def _smaller(names: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.where(names[a] < names[b], a, b)


def find_phrases(texts: list[np.ndarray], window: int) -> list[tuple[np.ndarray, ...]]:
    """For each text, given as word hashes, the values of ``PHRASES``.

    The texts are recompressed as one sequence, which is much faster for short
    ones.  A window picks only phrases that its own words determine, so it does
    not matter what lies around its text.
    """
    words = np.concatenate(texts)
    ends = np.cumsum([len(text) for text in texts])
    begins = np.append(0, ends[:-1])
    if len(words) < window:
        return [((), (), (), ())] * len(texts)
    phrases = recompress(words, ROUNDS)
    picked = pick_phrases(phrases, len(words), window)
    text_of = np.repeat(np.arange(len(texts)), ends - begins)
    inside = text_of[: len(picked)] == text_of[window - 1 :]
    changed = np.append(True, (picked[1:] != picked[:-1]) | (text_of[1 : len(picked)] != text_of[: len(picked) - 1]))
    stops = np.append(np.flatnonzero(changed | ~inside), len(picked))
    first, n = stops[:-1], np.diff(stops)
    first, n = first[inside[first]], n[inside[first]]
    phrase = picked[first]
    hasher = StretchHasher(words)
    names = hasher(np.where(phrase < 0, 0, phrases.seen_from[phrase]), np.where(phrase < 0, 0, phrases.seen_to[phrase]))
    stretches = StretchHasher(words, _OTHER_BASE)(first, first + n + window - 1) + n.astype(np.uint64)
    place = first - begins[text_of[first]]
    cuts = np.searchsorted(first, begins[1:])
    columns = (names.view(np.int64), stretches.view(np.int64), place.astype(np.int32), n.astype(np.int32))
    return list(zip(*[np.split(column, cuts) for column in columns]))


def _phrase_finder(window: int) -> Callable[[], Callable]:
    def prepare() -> Callable[[list[bytes | None]], list[tuple]]:
        hashes = WordHashes()

        def find(texts: list[bytes | None]) -> list[tuple]:
            found, waiting, n_words = [], [], 0
            for text in texts:
                waiting.append(hashes((text or b"").split()))
                n_words += len(waiting[-1])
                if n_words >= WORDS_AT_ONCE:
                    found += find_phrases(waiting, window)
                    waiting, n_words = [], 0
            return found + (find_phrases(waiting, window) if waiting else [])

        return find

    return prepare


def _window_hasher(window: int) -> Callable[[], Callable]:
    def prepare() -> Callable[[bytes, list[dict]], tuple]:
        hashes = WordHashes()

        def digest(text: bytes, ranges: list[dict]) -> tuple:
            words = hashes(text.split())
            at = np.concatenate([np.arange(r["first"], r["first"] + r["n"]) for r in ranges])
            hashes_of = [StretchHasher(words, base)(at, at + window) for base in (_BASE, _OTHER_BASE)]
            return *[found.view(np.int64) for found in hashes_of], at

        return digest

    return prepare


def _remover(window: int) -> Callable[[], Callable]:
    def remove(text: bytes | None, ranges: list[dict] | None) -> tuple[str, int, int]:
        words = (text or b"").split()
        kept, end = [], 0
        for first, n in sorted((r["first"], r["n"]) for r in ranges or ()):
            kept += words[end:first]
            end = max(end, first + n - 1 + window)
        kept += words[end:]
        return b" ".join(kept).decode(), len(words), len(words) - len(kept)

    return lambda: remove


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the words of any ``window``-word sequence found twice.

    Words are separated by white space and compared as they are.  All copies
    go, also within one document, and repeats are judged on the input, not on
    what is left.  Returns all columns of ``docs`` with ``text`` as the kept
    words joined by one space, plus ``n_words`` (before) and ``n_removed``;
    columns with these names are replaced.

    A null, empty or blank text becomes empty.  Texts shorter than ``window``
    stay whole.  A repeated row counts as a repeat like any other.
    """
    version = F.xxhash64("text").alias("version")
    texts = docs.select("doc_id", "text", version)
    key = ["doc_id", "version"]
    phrases = stage_table(
        map_texts(texts, PHRASES, _phrase_finder(window), key, together=True).select(
            *key, F.inline(F.arrays_zip("phrase", "stretch", "first", "n"))
        ),
        "phrases",
    )
    shared = stage_table(
        phrases.where(f"phrase != {NO_PHRASE}")
        .groupBy("phrase", "stretch")
        .count()
        .groupBy("phrase")
        .agg(F.sum("count").alias("places"), (F.min("count") > 1).alias("whole"))
        .where("places > 1")
        .drop("places"),
        "repeated-phrases",
    )
    likely = stage_table(
        phrases.join(shared, "phrase").select(*key, "first", "n", "whole"), "shared-phrases"
    )
    undecided = likely.where("not whole").drop("whole").union(
        phrases.where(f"phrase = {NO_PHRASE}").select(*key, "first", "n")
    )
    windows = stage_table(
        map_texts(
            _with(texts, _ranges(undecided), "inner"),
            "hash_a array<long>, hash_b array<long>, first array<int>",
            _window_hasher(window),
            key,
            ["ranges"],
        ).select(*key, F.inline(F.arrays_zip("hash_a", "hash_b", "first"))),
        "windows",
    )
    window_key = ["hash_a", "hash_b"]
    repeated = stage_table(
        windows.groupBy(*window_key).count().where("count > 1").select(*window_key), "repeated-windows"
    )
    single = windows.join(repeated, window_key, "left_semi").select(*key, "first", F.lit(1).alias("n"))
    gone = _ranges(single.union(likely.where("whole").drop("whole")))
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    whole = docs.select("doc_id", "text", version, F.struct(*[c for c in kept if c != "text"]).alias("row"))
    cleaned = map_texts(
        _with(whole, gone, "left"),
        "text string, n_words long, n_removed long",
        _remover(window),
        ["row"],
        ["ranges"],
    )
    columns = [F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in kept]
    return cleaned.select(*columns, "n_words", "n_removed")


def _ranges(found: DataFrame) -> DataFrame:
    """All (first, n) ranges of windows of a document in one row."""
    return found.groupBy("doc_id", "version").agg(F.collect_set(F.struct("first", "n")).alias("ranges"))


def _with(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` joined to what was found in them; null ids match as well."""
    other = found.withColumnsRenamed({"doc_id": "found in", "version": "found version"})
    same = F.col("doc_id").eqNullSafe(F.col("found in")) & F.col("version").eqNullSafe(F.col("found version"))
    return docs.join(other, same, how).drop("found in", "found version")
