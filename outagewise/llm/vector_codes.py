"""Compress vectors into short codes (product quantisation), in whole numbers.

Every component becomes an integer and every vector is cut into equal parts.
Each part position has a codebook; a vector's code names the nearest entry for
each of its parts.  Codebooks start from the first vectors and move to the mean
of the parts assigned to them, a few rounds long.

The nearest entry is found by equal-average search: entries are sorted by the sum
of their components, and the search expands outwards from the part's own sum.
By the Cauchy-Schwarz inequality, the squared gap between two sums is at most
the squared distance times the number of components, so the search ends where
the gap alone exceeds the best distance.  It is exact, ties included.

Tasks send back sums and counts per entry, whose number the codebooks fix; no
vector reaches the driver but those that the codebooks start from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outagewise.session import stage_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6

VECTOR = "whole-number vector"


class NearestEntry:
    """Equal-average search in one codebook (entries x components)."""

    def __init__(self, codebook: np.ndarray) -> None:
        sums = codebook.sum(axis=1)
        self.index = np.argsort(sums, kind="stable")
        self.entries, self.sums = codebook[self.index], sums[self.index]

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry and squared distance for every row of ``parts``."""
        n_entries, width = self.entries.shape
        far = np.iinfo(np.int64).max // max(1, width)
        nearest = np.full(len(parts), n_entries)
        best = np.full(len(parts), far)
        own = parts.sum(axis=1)
        above = np.searchsorted(self.sums, own)
        below = above - 1
        rows = np.arange(len(parts))
        while len(rows):
            up, down, middle = above[rows], below[rows], own[rows]
            gap_up = np.where(up < n_entries, self.sums[np.minimum(up, n_entries - 1)] - middle, -1)
            gap_down = np.where(down >= 0, middle - self.sums[np.maximum(down, 0)], -1)
            upwards = (gap_up >= 0) & ((gap_down < 0) | (gap_up <= gap_down))
            gap = np.where(upwards, gap_up, gap_down)
            going = (gap >= 0) & (gap * gap <= best[rows] * width)
            rows, upwards = rows[going], upwards[going]
            at = np.where(upwards, up[going], down[going])
            distance = ((parts[rows] - self.entries[at]) ** 2).sum(axis=1)
            entry = self.index[at]
            closer = (distance < best[rows]) | ((distance == best[rows]) & (entry < nearest[rows]))
            nearest[rows[closer]], best[rows[closer]] = entry[closer], distance[closer]
            above[rows] += upwards
            below[rows] -= ~upwards
        return nearest, best


def whole_vectors(vectors: DataFrame, column: str, scale: int = SCALE) -> DataFrame:
    """Rows whose vector is complete, with its components as floor(``scale`` * x).

    Left out are null and empty vectors and those with a null or non-finite component.
    """
    usable = F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    integers = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    kept = [c for c in vectors.columns if c != column]
    return vectors.where(usable & (F.size(column) > 0)).select(*kept, integers.alias(VECTOR))


def _parts(vectors: pa.Array, n_parts: int) -> np.ndarray:
    """Part positions x rows x components."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), n_parts, -1).swapaxes(0, 1)


def _sum_parts(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Per part and entry, the component sums of its parts and, last, their number."""
    n_parts, n_entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [NearestEntry(codebook) for codebook in codebooks]
        totals = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            for search, total, parts in zip(searches, totals, _parts(batch.column(0), n_parts)):
                nearest, _ = search(parts)
                np.add.at(total, nearest, np.column_stack([parts, np.ones(len(parts), np.int64)]))
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.ravel()[cells])], ["cell", "total"])

    sums = vectors.select(VECTOR).mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum("total"))
    totals = np.zeros(codebooks.size // width * (width + 1), np.int64)
    for cell, total in sums.collect():
        totals[cell] = total
    return totals.reshape(n_parts, n_entries, width + 1)


def _assign(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``code`` and ``error`` of every vector, with its other columns."""
    kept = [c for c in vectors.columns if c not in (VECTOR, "code", "error")]
    source = vectors.select(*kept, VECTOR)
    names = [*kept, "code", "error"]
    schema = StructType([*source.schema.fields[:-1], *StructType.fromDDL("code string, error long")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [NearestEntry(codebook) for codebook in codebooks]
        for batch in batches:
            found = [search(parts) for search, parts in zip(searches, _parts(batch.columns[-1], len(codebooks)))]
            indexes = np.column_stack([nearest for nearest, _ in found]).astype(np.uint8)
            codes = pa.array([row.tobytes().hex() for row in indexes], pa.string())
            errors = pa.array(sum(distance for _, distance in found), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], codes, errors], names=names)

    return source.mapInArrow(run, schema)


class CompressedVectors(NamedTuple):
    """``codes`` has a row for each vector; ``codebooks`` are parts x entries x components."""

    codes: DataFrame
    codebooks: np.ndarray


def compress_vectors(
    vectors: DataFrame,
    column: str = "embedding",
    key: str = "vec_id",
    n_parts: int = PARTS,
    n_entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> CompressedVectors:
    """Learn codebooks from all ``vectors`` and code every one of them.

    Codebooks start from the vectors with the smallest ``key``.  Each round
    assigns all parts to their nearest entries (ties to the lower index) and
    moves every entry to the floor of its parts' mean; unused entries stay.

    ``codes`` has the columns of ``vectors`` but ``column``, with ``code`` (two
    hex digits for each part) and ``error`` (squared distance to the entries);
    columns of these names are replaced.  Incomplete vectors (see
    ``whole_vectors``) and those of another length than the first are left out.
    Repeated rows count each time.  Without vectors there are no codes and no
    codebooks.  ``n_entries`` can be 256 at most.
    """
    whole = stage_table(whole_vectors(vectors, column), "whole-vectors")
    first = whole.orderBy(F.asc_nulls_last(key), VECTOR).select(VECTOR).limit(n_entries).collect()
    length = len(first[0][0]) if first else 0
    if length % n_parts:
        raise ValueError(f"vectors of {length} components can't be cut into {n_parts} equal parts")
    start = np.array([row[0] for row in first if len(row[0]) == length], np.int64)
    codebooks = start.reshape(len(start), n_parts, length // n_parts).swapaxes(0, 1).copy()
    usable = whole.where(F.size(VECTOR) == length)
    for _ in range(rounds if first else 0):
        totals = _sum_parts(usable, codebooks)
        sums, counts = totals[:, :, :-1], totals[:, :, -1:]
        codebooks = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)
    return CompressedVectors(_assign(usable, codebooks), codebooks)


def summed_by(rows: DataFrame, value: str, label: str, name: str) -> DataFrame:
    """``rows`` with ``value`` summed over all rows of the same ``label``; nulls are one label.

    The sums are staged before rows meet them: a label may hold most rows, and
    a small table of sums is sent to them instead of gathering them.
    """
    rows = stage_table(rows, "summed-rows")
    sums = stage_table(rows.groupBy(F.col(label).alias("of label")).agg(F.sum(value).alias(name)), "label-sums")
    return rows.join(sums, F.col(label).eqNullSafe(F.col("of label"))).drop("of label")


def codebook_text(codebooks: np.ndarray) -> Column:
    """All components by part, entry and position, comma-joined."""
    return F.lit(",".join(map(str, codebooks.ravel().tolist())))
