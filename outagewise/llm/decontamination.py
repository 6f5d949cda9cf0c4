"""Find benchmark questions and answers inside training documents.

One Aho-Corasick automaton holds every window of ten consecutive words of the
benchmark items.  Each document is normalised and scanned once; matches are
word positions, which are mapped back to character offsets of the original
text for the documents that have any.

The automaton works on words rather than characters, which keeps it small.
Its size follows the benchmark: items are taken in blocks of a fixed number of
words, and each block is one pass over the documents, so no worker holds more
than one block's automaton however large the benchmark grows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagewise.llm.text import map_texts
from outagewise.session import stage_table

WINDOW_WORDS = 10
# Items whose words fill one automaton: some ten nodes a word, about 100 MB.
BLOCK_WORDS = 200_000

# Bytes outside 0-9, a-z (after lower-casing A-Z) and non-ASCII part words.
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")

_NEW = ("n_words", "n_hit", "item_ids", "spans")
FOUND = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start:int,end:int>>"


def normal_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of ``text``; everything but letters and digits splits."""
    return (text or b"").translate(_NORMAL).split()


class WindowScanner:
    """Finds every window of a block of benchmark items in a text."""

    def __init__(self, items: Sequence[tuple[str, list[bytes]]], window: int = WINDOW_WORDS) -> None:
        self.codes: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str]] = {}
        for item_id, words in items:
            coded = tuple(self.codes.setdefault(word, len(self.codes) + 1) for word in words)
            for at in range(max(1, len(coded) - window + 1) if coded else 0):
                holders.setdefault(coded[at : at + window], set()).add(item_id)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, item_ids in holders.items():
            self.automaton.add_word(words, (len(words), tuple(item_ids)))
        self.empty = not holders
        if holders:
            self.automaton.make_automaton()

    def find(self, text: bytes | None) -> tuple[int, int, list[str], list[tuple[int, int]]]:
        """Word count, hit words, item ids in order, and hit character spans."""
        words = normal_words(text)
        if self.empty or not words:
            return len(words), 0, [], []
        runs: list[list[int]] = []
        items: set[str] = set()
        coded = tuple(map(self.codes.get, words, [0] * len(words)))
        for last, (length, item_ids) in self.automaton.iter(coded):
            items.update(item_ids)
            start, end = last - length + 1, last + 1
            while runs and start <= runs[-1][1]:
                start = min(start, runs.pop()[0])
            runs.append([start, end])
        if not runs:
            return len(words), 0, [], []
        places = [match.span() for match in _WORD.finditer(text.decode())]
        spans = [(places[start][0], places[end - 1][1]) for start, end in runs]
        return len(words), sum(end - start for start, end in runs), sorted(items), spans


def _blocks(benchmark: DataFrame, block_words: int) -> list[list[tuple[str, list[bytes]]]]:
    blocks: list[list[tuple[str, list[bytes]]]] = [[]]
    size = 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = normal_words((row[1] or "").encode())
        if row[0] is None or not words:
            continue
        if size and size + len(words) > block_words:
            blocks.append([])
            size = 0
        blocks[-1].append((row[0], words))
        size += len(words)
    return blocks


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add to each document what it shares with ``benchmark`` (item_id, text).

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window.  New columns: ``n_words``; ``n_hit``, the words inside
    any occurrence of a window; ``item_ids``, the items with such windows,
    sorted as strings; ``spans``, the hit stretches as character offsets of the
    original text.  ``keep`` limits the other columns.

    A null or empty text has no words; items without words or id are ignored;
    repeated rows are judged alike; an empty benchmark hits nothing.  Columns
    of ``docs`` with the new names are replaced.
    """
    first, *rest = _blocks(benchmark, block_words)
    wanted = list(docs.columns if keep is None else keep)
    carried = [*wanted, "text"] if rest and "text" not in wanted else wanted
    found = map_texts(docs, FOUND, _scan(first, window), carried)
    for block in rest:
        found = stage_table(found, "benchmark-hits").select(
            *[c for c in found.columns if c not in _NEW],
            F.struct(*_NEW).alias("found before"),
        )
        later = map_texts(found, FOUND, _scan(block, window))
        found = _combine(later)
    return found.select(*[c for c in found.columns if c in wanted or c in _NEW])


def _scan(items: list, window: int) -> Callable[[], Callable]:
    return lambda: WindowScanner(items, window).find


def _union(text, earlier, later):
    """Union of two span lists and the number of words in it."""
    merged: list[list[int]] = []
    for start, end in sorted([*earlier, *later]):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return sum(len(_WORD.findall(text, start, end)) for start, end in merged), merged


def _combine(found: DataFrame) -> DataFrame:
    """Join the findings of one block to those of the blocks before it."""
    before = F.col("found before")
    union = F.udf(_union, "struct<n_hit:long,spans:array<struct<start:int,end:int>>>")
    both = union(F.coalesce("text", F.lit("")), before.spans, F.col("spans"))
    kept = [c for c in found.columns if c not in (*_NEW, "found before")]
    return found.select(
        *kept,
        "n_words",
        F.array_sort(F.array_union(before.item_ids, "item_ids")).alias("item_ids"),
        both.alias("union"),
    ).select(*kept, "n_words", "union.n_hit", "item_ids", "union.spans")
