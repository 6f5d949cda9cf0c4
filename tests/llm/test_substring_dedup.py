"""Removal of repeated passages against a plain Python version."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from outagewise.llm.recompression import recompress
from outagewise.llm.substring_dedup import _BASE, _window_hasher, drop_repeated_passages, find_phrases
from tests.llm.texts import ODD_TEXTS, documents, prose


def split(text):
    return [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]


def plain(texts, window=35):
    words = [(i, split(text)) for i, text in texts]
    counts = Counter(tuple(w[s : s + window]) for _, w in words for s in range(len(w) - window + 1))
    result = []
    for i, w in words:
        gone = {
            s + k for s in range(len(w) - window + 1) if counts[tuple(w[s : s + window])] > 1 for k in range(window)
        }
        result.append((i or -1, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return sorted(result)


def test_matches_plain_version(spark):
    rng = random.Random(4)
    passages = [prose(100 + i, 30 + 3 * i) for i in range(12)] + ["tick tock " * 30, "na " * 50]
    texts = list(ODD_TEXTS.items())
    for i in range(60):
        parts = [prose(i, rng.randint(1, 80), vocabulary=40 if i % 3 else 5000)]
        for _ in range(rng.randint(0, 3)):
            words = rng.choice(passages).split()
            parts += [" ".join(words[rng.randint(0, 4) :]), prose(rng.randrange(10**6), rng.randint(0, 30))]
        texts.append((i, " ".join(parts)))
    texts += [(70, texts[20][1]), (20, texts[-1][1]), (None, prose(1, 50)), (None, prose(2, 50))]
    docs = documents(spark, texts).withColumn("n_words", F.lit("old")).withColumn("version", F.lit(1))
    found = drop_repeated_passages(docs)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "version", "n_words", "n_removed"]
    expected = plain(texts)
    assert sorted((r.doc_id or -1, r.text, r.n_words, r.n_removed) for r in found.collect()) == expected
    assert 500 < sum(r[3] for r in expected) < sum(r[2] for r in expected) - 500


def test_equal_stretches_get_equal_phrases():
    rng = np.random.default_rng(1)
    for size in (3, 1000):
        shared = rng.integers(0, size, 60, dtype=np.uint64)
        found = []
        for _ in range(2):
            before, after = (rng.integers(0, size, rng.integers(0, 40), dtype=np.uint64) for _ in range(2))
            phrases, at = recompress(np.concatenate([before, shared, after]), 3), len(before)
            inside = (phrases.seen_from >= at) & (phrases.seen_to <= at + 60)
            found.append({tuple(x) for x in np.stack([phrases.start - at, phrases.name.view(np.int64)], 1)[inside].tolist()})
            assert (np.diff(phrases.seen_from) >= 0).all() and (np.diff(phrases.seen_to) >= 0).all()
        assert found[0] == found[1] and found[0]


def test_windows_with_one_equal_hash_are_told_apart(monkeypatch):
    # Word hashes chosen so that both two-word windows have the same first hash.
    chosen = {b"a": 10 * _BASE, b"b": 7, b"c": 9 * _BASE, b"d": 8}
    lookup = lambda words: np.array([chosen[w] % 2**64 for w in words], np.uint64)
    monkeypatch.setattr("outagewise.llm.substring_dedup.WordHashes", lambda: lookup)
    digest = _window_hasher(2)()
    (one,), (other,), _ = digest(b"a b", [{"first": 0, "n": 1}])
    (same,), (apart,), _ = digest(b"c d", [{"first": 0, "n": 1}])
    assert one == same and other != apart


def test_empty_table(spark):
    assert drop_repeated_passages(documents(spark, {}).where("false")).count() == 0


def test_phrases_of_a_text_do_not_depend_on_its_neighbours():
    draw = np.random.default_rng(5)
    texts = [draw.integers(0, 9, n).astype(np.uint64) for n in (0, 3, 4, 5, 60, 0, 7, 200, 4)]
    together = find_phrases(texts, 5)
    for text, found in zip(texts, together, strict=True):
        for alone, column in zip(find_phrases([text], 5)[0], found, strict=True):
            assert list(alone) == list(column)
