"""Text helpers that the training-data operators share.

Python code works on UTF-8 bytes: ``bytes.split`` and ``bytes.strip`` treat
exactly space and ``\\x09-\\x0D`` as white space and ``bytes.lower`` changes
A-Z alone, which is how the operators here define words and case.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WHITE_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Characters that mark leftover markup or filler rather than prose.
SYMBOLS = "#*$%&|<>"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, _UPPER, _UPPER.lower())


def hash_pair(value: Column) -> list[Column]:
    """Two independent 64-bit hashes; equal pairs are taken as equal values."""
    return [F.xxhash64(value).alias("hash_a"), F.xxhash64(F.lit(1), value).alias("hash_b")]


def map_texts(
    docs: DataFrame,
    schema: str | StructType,
    prepare: Callable[[], Callable[..., Sequence[Any]]],
    keep: Iterable[str] | None = None,
    more: Sequence[str] = (),
    together: bool = False,
) -> DataFrame:
    """Add columns computed from each row's whole ``text``.

    ``prepare`` runs once per task and returns the function that maps one text
    (UTF-8 bytes, or None), and the values of the columns in ``more``, to the
    values of ``schema``.  ``keep`` names the
    columns of ``docs`` to carry along, all by default; a kept column with the
    name of a new one gives way to it.  With ``together``, the function takes a
    list of texts and returns a list of such values, one for each text.
    """
    added = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    taken = {field.name.lower() for field in added}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    inputs = [F.col("text").cast("binary"), *map(F.col, more)]
    source = docs.select(*kept, *[c.alias(f"input {i}") for i, c in enumerate(inputs)])
    result = StructType([*source.schema.fields[: len(kept)], *added.fields])
    types = [field.type for field in to_arrow_schema(added)]
    names = [field.name for field in result]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = prepare()
        for batch in batches:
            values = ([value.as_py() for value in row] for row in zip(*batch.columns[len(kept) :]))
            rows = measure([text for text, in values]) if together else [measure(*row) for row in values]
            columns = zip(*rows) if rows else [[] for _ in types]
            made = [pa.array(column, kind) for column, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *made], names=names)

    return source.mapInArrow(run, result)


class WordHashes:
    """64-bit hashes of words, remembered for the words seen lately."""

    def __init__(self, remembered: int = 500_000) -> None:
        self.remembered = remembered
        self.known: dict[bytes, int] = {}

    def __call__(self, words: Sequence[bytes]) -> np.ndarray:
        if len(self.known) > self.remembered:
            self.known = {}
        known, digest = self.known, xxhash.xxh3_64_intdigest
        return np.array([known.get(w) or known.setdefault(w, digest(w)) for w in words], np.uint64)


def repeated_words(words: Sequence[bytes]) -> int:
    """Words that lie in a 3-word window found at least twice in ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple[bytes, ...], int] = {}
    covered = bytearray(len(words))
    for at, window in enumerate(windows):
        earlier = first.setdefault(window, at)
        if earlier != at:
            covered[at : at + 3] = covered[earlier : earlier + 3] = b"\1\1\1"
    return sum(covered)


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_upper long, n_digits long, n_distinct_words long"
)


def measure_text(text: bytes | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; None counts as empty."""
    text = text or b""
    words = text.split()
    joined = b"".join(words)
    chars = len(joined.decode("utf-8", "replace"))
    lines = [line for line in text.split(b"\n") if line.strip()]
    letters = len(joined.translate(None, bytes(range(65, 91))))
    digits = len(joined.translate(None, b"0123456789"))
    return (
        len(words),
        chars,
        sum(map(joined.count, SYMBOLS.encode())),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(joined) - letters,
        len(joined) - digits,
        len(set(words)),
    )


def logit(p: float) -> float:
    return math.log(p / (1 - p))
