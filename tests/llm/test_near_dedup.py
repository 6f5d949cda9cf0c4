"""Near-duplicate groups against all pairs compared in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from outagewise.llm import linking, near_dedup
from outagewise.llm.components import connected_components
from tests.llm.texts import ODD_TEXTS, documents, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width):
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in (text or "")).translate(LOWER).split(" ") if w]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain(texts, width, percent):
    sets = {i: shingles(text, width) for i, text in texts.items()}
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def edited(text, rng, n):
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_groups_match_all_pairs(spark, monkeypatch, width, percent):
    monkeypatch.setattr(linking, "SMALL_BLOCK", 12)
    rng = random.Random(width)
    texts = {**ODD_TEXTS, 910: "two words", 911: "Two  words", 912: "two words more"}
    for group in range(6):
        base = prose(group, 60 + 60 * group)
        for i in range(25):
            texts[group * 40 + i] = edited(base, rng, rng.randrange(0, 3 + 2 * group))
    for i in range(240, 270):
        words = prose(5, 360).split(" ")
        texts[i] = " ".join(words[rng.randrange(30) : len(words) - rng.randrange(30)])
    chain = prose(77, 300)
    for i in range(300, 312):
        texts[i] = chain = edited(chain, rng, 6)
    docs = documents(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs, width, percent).collect()}
    expected = plain(texts, width, percent)
    assert found == expected
    kept = near_dedup.drop_near_duplicates(docs, width, percent)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, g) in expected.items() if i == g)


def test_sketches_estimate_how_many_values_differ():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2**63, 76, dtype=np.uint64)
    for changed in (0, 3, 11):
        other = values.copy()
        other[:changed] = rng.integers(0, 2**63, changed, dtype=np.uint64)
        a, b = near_dedup.odd_sketch(values), near_dedup.odd_sketch(other)
        differing = np.bitwise_count(np.array(a) ^ np.array(b)).sum()
        assert changed <= differing <= 2 * changed


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, [(2, "same text"), (2, "same text"), (None, "same text"), (1, "Same text")])
    groups = near_dedup.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in groups) == [(0, 0), (1, 1), (2, 1), (2, 1)]
    assert sorted(r.doc_id or 0 for r in near_dedup.drop_near_duplicates(docs).collect()) == [0, 1]
    assert near_dedup.near_duplicates(docs.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = [*zip(order, order[1:]), (500, 501), (501, 500), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**{i: 0 for i in range(1, 200)}, 501: 500}


def test_common_shingles_of_all_pairs(monkeypatch):
    monkeypatch.setattr(linking, "RARE", 3)
    rng = random.Random(4)
    sets = [set(rng.sample(range(60), rng.randrange(30))) for _ in range(12)] + [set(), {1000}]
    common = linking.common_shingles(pa.array([list(s) for s in sets], pa.list_(pa.int64())))
    pairs = [(a, b) for a in range(len(sets)) for b in range(len(sets)) if a != b]
    assert all(common[a, b] == len(sets[a] & sets[b]) for a, b in pairs)


def test_small_blocks_are_neither_split_nor_paired(spark, monkeypatch):
    """Texts that share a passage and little else; only some are alike, and not to the centre."""
    monkeypatch.setattr(linking, "_split", lambda *_: pytest.fail("a small block was split"))
    sets = {doc: [*range(40), *range(1000 * doc, 1000 * doc + 60)] for doc in range(1, 30)}
    sets[31], sets[32] = sets[7][:-2], sets[7][2:-4]
    blocks = spark.createDataFrame([(0, doc, 100 - doc, len(s)) for doc, s in sets.items()], "block long, doc long, degree long, size long")
    table = spark.createDataFrame(list(sets.items()), "doc long, shingles array<long>")
    found = linking.link_blocks(blocks, table, 85).collect()
    assert {(r.node, r.component) for r in found} == {(31, 7), (32, 7)}
