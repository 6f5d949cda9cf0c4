"""Vector codes against a plain search through all entries."""

from __future__ import annotations

import math
import random

import numpy as np

from outagewise.llm import vector_codes


def nearest(part, codebook):
    distances = [sum((x - y) ** 2 for x, y in zip(part, entry)) for entry in codebook]
    return distances.index(min(distances)), min(distances)


def plain(vectors, n_parts, n_entries, rounds):
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // n_parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(n_parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:n_entries]] for p in range(n_parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for parts in cut.values():
                members[nearest(parts[p], book)[0]].append(parts[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, book)]
    found = {i: [nearest(parts[p], books[p]) for p in range(n_parts)] for i, parts in cut.items()}
    return {i: ("".join(f"{n:02x}" for n, _ in f), sum(d for _, d in f)) for i, f in found.items()}, books


def test_codes_match_a_plain_search(spark):
    rng = random.Random(4)
    vectors = {i: [rng.choice([-0.5, 0.0, 0.25, rng.uniform(-1, 1)]) for _ in range(12)] for i in range(150)}
    vectors |= {i + 200: vectors[3] for i in range(60)}
    bad = [(-1, None), (-2, []), (-3, [0.1] * 11 + [None]), (-4, [math.nan] * 12), (-5, [math.inf] + [0.0] * 11)]
    rows = [(i, v, i % 3 or None, "old") for i, v in [*vectors.items(), *bad]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").repartition(5)
    packed = vector_codes.compress_vectors(table, n_parts=4, n_entries=10, rounds=3)
    codes, books = plain(vectors, 4, 10, 3)
    assert packed.codebooks.tolist() == books
    summed = vector_codes.summed_by(packed.codes, "error", "label", "label_error").collect()
    assert {r.vec_id: (r.code, r.error) for r in summed} == codes and len(summed) == len(codes)
    for row in summed:
        assert row.label_error == sum(error for i, (_, error) in codes.items() if (i % 3 or None) == row.label)


def test_search_skips_no_nearest_entry():
    rng = np.random.default_rng(1)
    for width in (1, 3, 8):
        codebook, parts = rng.integers(-9, 9, (16, width)), rng.integers(-9, 9, (500, width))
        distances = ((parts[:, None] - codebook[None]) ** 2).sum(axis=2)
        index, best = vector_codes.NearestEntry(codebook)(parts)
        assert (index == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_few_or_no_vectors(spark):
    rows = [(2, [0.5, 0.1]), (None, [0.5, 0.1]), (2, [0.5, 0.1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    few = vector_codes.compress_vectors(table, n_parts=2)
    assert [(r.code, r.error) for r in few.codes.collect()] == [("0000", 0)] * 3
    none = vector_codes.compress_vectors(table.where("false"))
    assert none.codes.count() == 0 and none.codebooks.size == 0
