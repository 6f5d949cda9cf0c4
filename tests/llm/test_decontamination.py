"""Benchmark search against a plain Python version."""

from __future__ import annotations

import re

import pytest

from outagewise.llm.decontamination import find_benchmark_items
from tests.llm.texts import ODD_TEXTS, documents, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for at in range(max(1, len(w) - window + 1) if w else 0):
            piece = w[at : at + window]
            for start in range(len(own) - len(piece) + 1):
                if own[start : start + len(piece)] == piece:
                    hit.update(range(start, start + len(piece)))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [200_000, 25])
def test_matches_plain_version(spark, block_words):
    items = [(i, prose(1000 + i, 8 + 3 * i)) for i in range(6)]
    items += [(20, "Erste Frage: WAS?"), (21, None), (22, "..."), (23, items[2][1]), (3, "second text of an id")]
    texts = dict(ODD_TEXTS)
    for i in range(12):
        item = items[i % 6][1].upper() if i % 2 else items[i % 6][1].replace(" ", " -- ")
        cut = " ".join(item.split()[i % 4 :])
        texts[i] = f"{prose(i, 30)}, {cut}. {'erste; frage: was' if i % 3 == 0 else ''} {prose(50 + i, 5)}"
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_items(documents(spark, texts), benchmark, block_words=block_words)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_words", "n_hit", "item_ids", "spans"]
    rows = {r.doc_id: r for r in found.collect()}
    assert {i: (r.n_words, r.n_hit, r.item_ids) for i, r in rows.items()} == {
        i: plain(text, items) for i, text in texts.items()
    }
    assert sum(r.n_hit for r in rows.values()) > 50
    for r in rows.values():
        assert sum(len(words(r.text[s.start : s.end])) for s in r.spans) == r.n_hit


def test_empty_tables(spark):
    docs = documents(spark, {1: "some words"})
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_benchmark_items(docs, nothing, keep=["doc_id"]).collect()] == [0]
    assert find_benchmark_items(docs.where("false"), nothing).count() == 0
