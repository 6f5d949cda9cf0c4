"""Tokenisation, slot planning and placement of document pieces."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from outagewise.llm.packing import (
    TextEncoder,
    pack_documents,
    pack_pieces,
    plan_slots,
    token_pieces,
)
from tests.llm.texts import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_match_the_tokenizers_library(tokenizer_file):
    rng = random.Random(5)
    own, whole = TextEncoder(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    parts = [" ", "  ", "\n", "\t", "'s", "don't", "é", "漢字", "12", "!?", "<|endoftext|>", "word", " ", "\x1c", "\x85", " x", "🙂"]
    texts = [t or "" for t in ODD_TEXTS.values()]
    texts += [" " * 3_000_000 + "x"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    for text in texts:
        assert list(np.frombuffer(own.ids(text), "<u4")) == whole.encode(text, add_special_tokens=False).ids, repr(text[:99])


def test_plan_is_best_fit_and_gives_each_piece_its_own_slot():
    rng = random.Random(1)
    for capacity in (10, 64):
        histogram = {length: rng.randint(1, 40) for length in rng.sample(range(1, capacity + 1), 8)}
        used = defaultdict(list)
        for slots in plan_slots(histogram, capacity):
            for i in range(slots.n):
                sequence = slots.first_sequence + i // slots.per_sequence
                used[sequence].append((slots.first_offset + i % slots.per_sequence * slots.length, slots.length))
        free = []
        for length in sorted((x for x, n in histogram.items() for _ in range(n)), reverse=True):
            fitting = [f for f in free if f >= length]
            if fitting:
                free.remove(min(fitting))
            free.append((min(fitting) if fitting else capacity) - length)
        assert len(used) == len(free)
        assert sum(map(len, used.values())) == sum(histogram.values())
        for places in used.values():
            places.sort()
            assert places[0][0] == 0 and places[-1][0] + places[-1][1] <= capacity
            assert all(a + length == b for (a, length), (b, _) in zip(places, places[1:]))


def test_packed_documents_hold_every_token_once(spark, tokenizer_file):
    texts = {**ODD_TEXTS, **{i: prose(i, 5 + 37 * i % 900) for i in range(60)}}
    packed = pack_documents(documents(spark, texts), tokenizer_file, capacity=256).collect()
    whole = Tokenizer.from_file(tokenizer_file)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        assert r.length == len(r.ids) // 4 <= 256 and (r.piece == 0 or r.length == 256)
        by_doc[r.doc_id].append((r.piece, r.start, list(np.frombuffer(r.ids, "<u4"))))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = []
        for piece, (number, start, part) in enumerate(sorted(by_doc[i])):
            assert (piece, len(ids)) == (number, start)
            ids += part
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


def test_hot_length_repeated_rows_and_empty_table(spark):
    pieces = spark.createDataFrame([(i % 50, 3, "x") for i in range(500)], "doc_id long, length int, offset string")
    placed = pack_pieces(pieces, capacity=9, ranked_per_task=20).collect()
    assert len({(r.sequence_id, r.offset) for r in placed}) == 500
    assert len({r.sequence_id for r in placed}) == 167
    assert pack_pieces(pieces.where("false")).count() == 0


def test_extra_columns_stay(spark, tokenizer_file):
    docs = documents(spark, {1: "some text"}).withColumnRenamed("source", "piece")
    assert token_pieces(docs, tokenizer_file).columns == ["doc_id", "lang", "n_chars", "piece", "start", "length", "ids"]
