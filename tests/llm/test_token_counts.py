"""Token counts after edits against encoding the edited text."""

from __future__ import annotations

import os
import random

import pytest

from outagewise.llm.packing import TextEncoder
from outagewise.llm.token_counts import (
    Edit,
    TokenTree,
    count_after_edits,
    count_tokens,
    redactions,
    split_segments,
)
from tests.llm.texts import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_random_edits_give_the_count_of_the_edited_text(tokenizer_file):
    encoder, rng = TextEncoder(tokenizer_file), random.Random(2)
    count = lambda text: len(encoder.ids(text)) // 4
    for case in range(400):
        text = prose(case, rng.randint(0, 60)) + rng.choice(["", "  ", " \n x", " 's  it"])
        parts = split_segments(text, 16)
        assert "".join(parts) == text
        tree = TokenTree(text, [(len(p), count(p)) for p in parts], count)
        for _ in range(5):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 3, 40]))
            edit = Edit(start, end, rng.choice(["", " ", "x", "  y", " new words here", "\n", "'s"]))
            text = text[:start] + edit.replacement + text[end:]
            tree.apply(edit)
            assert "".join(tree.segments) == text and tree.chars[1] == len(text)
            assert tree.tokens[1] == count(text)


def test_redaction_of_documents(spark, tokenizer_file):
    encoder = TextEncoder(tokenizer_file)
    # Made-up address and numbers.
    private = "write to jane.doe@example.org or 10.20.30.40, card 4000123412341234"
    texts = {**ODD_TEXTS, 1: prose(1, 400) + private + prose(2, 400), 2: private}
    counted = count_tokens(documents(spark, texts), tokenizer_file)
    rows = {r.doc_id: r for r in count_after_edits(counted, tokenizer_file).collect()}
    assert rows[2].edited_text == "write to <EMAIL> or <ADDRESS>, card <NUMBER>"
    assert 0 < rows[1].n_encoded_chars < 1000 < len(texts[1])
    for i, text in texts.items():
        assert rows[i].n_edits == len(redactions(text or ""))
        assert rows[i].n_tokens == len(encoder.ids(text or "")) // 4
        assert rows[i].n_tokens_after == len(encoder.ids(rows[i].edited_text)) // 4
    assert count_tokens(documents(spark, {}).where("false"), tokenizer_file).count() == 0
