"""Token counts that follow edits without encoding the text again.

A text is cut into segments at places where every token of a byte-level BPE
vocabulary ends: before a space that a letter or digit follows.  Each segment's
length and token count is a leaf of a segment tree.  An edit finds its segments
through the tree, encodes them again (with the segment before them if the edit
took their leading space) and updates the sums above.

The leaves are a plain column, so they can be stored with a document and used
for later edits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from outagewise.llm.packing import TextEncoder
from outagewise.llm.text import map_texts

# Characters that a segment has at least, unless the text ends.
SEGMENT_CHARS = 128
SEGMENTS = "n_tokens long, segments array<struct<chars:int,tokens:int>>"

_CUT = re.compile(r" (?=[^\W_])")


class Edit(NamedTuple):
    """Replace the characters from ``start`` up to ``end`` of the original text."""

    start: int
    end: int
    replacement: str


# Personal data and secrets, and what takes their place.
PRIVATE = {
    "<EMAIL>": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "<ADDRESS>": r"\b\d{1,3}(?:\.\d{1,3}){3}\b",
    "<SECRET>": r"\b(?=[a-z]*\d)[0-9a-f]{32,}\b",
    "<NUMBER>": r"\b\d{13,19}\b",
}
_PRIVATE = re.compile("|".join(f"({pattern})" for pattern in PRIVATE.values()))


def redactions(text: str) -> list[Edit]:
    """Edits that replace personal data and secrets by their kind."""
    kinds = list(PRIVATE)
    return [Edit(*match.span(), kinds[match.lastindex - 1]) for match in _PRIVATE.finditer(text)]


def split_segments(text: str, at_least: int = SEGMENT_CHARS) -> list[str]:
    """Consecutive segments of ``text``, each after the first starting with a
    space and a letter or digit."""
    segments, start = [], 0
    while match := _CUT.search(text, start + at_least):
        segments.append(text[start : match.start()])
        start = match.start()
    return [*segments, text[start:]]


class TokenTree:
    """Sums of characters and tokens over the segments of one text."""

    def __init__(self, text: str, leaves: Sequence[tuple[int, int]], count: Callable[[str], int]) -> None:
        self.count = count
        self.encoded_chars = 0
        self.size = 1 << max(0, len(leaves) - 1).bit_length()
        self.segments, start = [], 0
        for chars, _ in leaves:
            self.segments.append(text[start : start + chars])
            start += chars
        self.chars, self.tokens = ([0] * (2 * self.size) for _ in range(2))
        for leaf, (chars, tokens) in enumerate(leaves, self.size):
            self.chars[leaf], self.tokens[leaf] = chars, tokens
        for node in range(self.size - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _find(self, place: int) -> tuple[int, int]:
        """The segment that holds a character, and the character's place in it."""
        node = 1
        while node < self.size:
            node *= 2
            if place >= self.chars[node] and self.chars[node + 1]:
                place -= self.chars[node]
                node += 1
        return node - self.size, place

    def _set(self, segment: int, text: str) -> None:
        self.segments[segment] = text
        leaf = segment + self.size
        self.chars[leaf], self.tokens[leaf] = len(text), self.count(text) if text else 0
        self.encoded_chars += len(text)
        while leaf > 1:
            leaf //= 2
            self._add_up(leaf)

    def apply(self, edit: Edit) -> None:
        first, start = self._find(edit.start)
        last, end = self._find(max(edit.start, edit.end - 1))
        end += edit.end > edit.start
        text = self.segments[first][:start] + edit.replacement + self.segments[last][end:]
        for segment in range(first + 1, last + 1):
            self._set(segment, "")
        while first and not _CUT.match(text):
            self._set(first, "")
            first -= 1
            text = self.segments[first] + text
        self._set(first, text)


def count_tokens(docs: DataFrame, tokenizer_file: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``segments``, the leaves of each text's tree.

    A null text is empty and has no tokens.  Columns with these names are
    replaced.
    """

    def prepare() -> Callable[[bytes | None], tuple]:
        encoder = TextEncoder(tokenizer_file)

        def count(text: bytes | None) -> tuple[int, list[tuple[int, int]]]:
            leaves = [
                (len(part), len(encoder.ids(part)) // 4) for part in split_segments((text or b"").decode())
            ]
            return sum(tokens for _, tokens in leaves), leaves

        return count

    return map_texts(docs, SEGMENTS, prepare, keep)


def count_after_edits(
    docs: DataFrame,
    tokenizer_file: str,
    find_edits: Callable[[str], Iterable[Edit]] = redactions,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the token count that each text has after its edits.

    ``docs`` comes from ``count_tokens`` and still has ``text`` and
    ``segments``.  ``find_edits`` gives edits in the original text that do not
    overlap.  New columns: ``n_edits``, ``n_tokens_after``, ``n_encoded_chars``
    (characters encoded for it) and ``edited_text``.
    """

    def prepare() -> Callable[[bytes | None, list[dict]], tuple]:
        encoder = TextEncoder(tokenizer_file)

        def recount(text: bytes | None, segments: list[dict]) -> tuple[int, int, int, str]:
            original = (text or b"").decode()
            edits = sorted(find_edits(original), reverse=True)
            if not edits:
                return 0, sum(s["tokens"] for s in segments), 0, original
            leaves = [(s["chars"], s["tokens"]) for s in segments]
            tree = TokenTree(original, leaves, lambda part: len(encoder.ids(part)) // 4)
            for edit in edits:
                tree.apply(edit)
            return len(edits), tree.tokens[1], tree.encoded_chars, "".join(tree.segments)

        return recount

    schema = "n_edits long, n_tokens_after long, n_encoded_chars long, edited_text string"
    return map_texts(docs, schema, prepare, keep, ["segments"])
