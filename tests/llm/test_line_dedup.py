"""Shared-line removal against a plain Python version."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from outagewise.llm.line_dedup import drop_shared_lines
from tests.llm.texts import ODD_TEXTS, documents, prose

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(texts, min_docs=2, min_chars=10):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    result = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [
            line
            for line in lines
            if len(key(line)) < min_chars or len(holders[key(line)]) < min_docs or min(holders[key(line)]) == i
        ]
        result[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return result


def collected(frame):
    return {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in frame.collect()}


def test_matches_plain_version(spark):
    texts = dict(ODD_TEXTS)
    for i in range(30):
        texts[i] = f"{prose(i, 40)}\n  SHARED line number {i % 3}\nshort\n{prose(i % 7, 20)}\nÉcole Écoles {i % 2}"
    texts[40] = "shared LINE number 1\t\n\nshared line number 1\nshared line number 1 "
    texts[41] = "école écoles 1 is another line\n" * 3
    assert collected(drop_shared_lines(documents(spark, texts))) == plain(texts)
    assert collected(drop_shared_lines(documents(spark, texts), min_docs=8)) == plain(texts, min_docs=8)


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(2, "a line of some length"), (2, "a line of some length"), (1, "A line of some length"), (None, "a line of some length")]
    docs = documents(spark, rows).withColumn("n_lines", F.lit("old")).withColumn("places", F.lit(7))
    out = drop_shared_lines(docs)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "places", "n_lines", "n_dropped"]
    assert sorted((r.doc_id or 0, r.text, r.places, r.n_dropped) for r in out.collect()) == [
        (0, "a line of some length", 7, 0),
        (1, "A line of some length", 7, 0),
        (2, "", 7, 1),
        (2, "", 7, 1),
    ]


def test_empty_table(spark):
    assert drop_shared_lines(documents(spark, {}).where("false")).count() == 0
