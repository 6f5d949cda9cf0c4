"""The n-gram join against all pairs compared in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from outagewise.llm import linking, ngram_join
from tests.llm.test_near_dedup import edited, plain
from tests.llm.texts import ODD_TEXTS, documents, prose


@pytest.mark.parametrize(("width", "percent", "frequent"), [(3, 90, 20), (5, 80, 1000)])
def test_groups_match_all_pairs(spark, monkeypatch, width, percent, frequent):
    monkeypatch.setattr(linking, "SMALL_BLOCK", 8)
    monkeypatch.setattr(ngram_join, "FREQUENT", frequent)
    monkeypatch.setattr(ngram_join, "COUNTED", 50)
    rng = random.Random(width)
    passage = prose(1000, 80)
    texts = {**ODD_TEXTS, 910: "two words", 911: "Two  words", 912: "two words more"}
    for group in range(6):
        base = prose(group, 60 + 60 * group) + " " + passage
        for i in range(25):
            texts[group * 40 + i] = edited(base, rng, rng.randrange(0, 3 + 2 * group))
    for i in range(240, 270):
        words = prose(5, 360).split(" ")
        texts[i] = " ".join(words[rng.randrange(20) : len(words) - rng.randrange(20)])
    found = ngram_join.join_similar(documents(spark, texts), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain(texts, width, percent)


def test_frequencies_count_all_documents(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FREQUENT", 3)
    monkeypatch.setattr(ngram_join, "COUNTED", 4)
    docs = documents(spark, {i: "one two" if i % 2 else f"text {i}" for i in range(24)}).repartition(3)
    shingles, counts = ngram_join.frequent_shingles(docs, 3)
    assert len(shingles) == 1 and 8 <= counts[0] <= 12


def test_more_candidates_demand_more_matches():
    rare, common = np.zeros(200, np.int64), np.full(200, 5000)
    assert 10 <= ngram_join.choose_matches(rare, 21) < ngram_join.choose_matches(common, 21) < 20
    assert ngram_join.choose_matches(rare[:1], 1) == 1


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, [(2, "same text"), (2, "same text"), (None, "same text"), (1, "Same text")])
    groups = ngram_join.join_similar(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in groups) == [(0, 0), (1, 1), (2, 1), (2, 1)]
    assert ngram_join.join_similar(docs.where("false")).count() == 0


def test_common_phrases_alone_make_no_blocks(spark):
    """Documents that share too few frequent shingles never meet; near copies do."""
    few = [(shingle, doc, 200, 10, 21, place, 40) for doc in range(40) for place, shingle in enumerate((1, 2, 3))]
    many = [(shingle, doc, 200, 10, 21, shingle - 10, 40) for doc in range(100, 140) for shingle in range(10, 22)]
    shared = spark.createDataFrame(
        few + many, "block long, doc long, size int, matches int, n_first int, place int, n long"
    )
    blocks = ngram_join._crowded_blocks(shared, 90).collect()
    assert {r.doc for r in blocks} == set(range(100, 140)) and {r.block for r in blocks} == {10, 11, 12, 13}
