"""The filter audit against every order run step by step in plain Python."""

from __future__ import annotations

from itertools import permutations

from outagewise.llm import filter_audit
from tests.llm.texts import ODD_TEXTS, documents, prose

WHITE = str.maketrans("\t\n\x0b\x0c\r", "     ")


def failures(texts):
    """The filters that each text fails, by the definitions."""
    failed = {}
    for i, text in texts.items():
        text = text or ""
        words = [w for w in text.translate(WHITE).split(" ") if w]
        rules = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any(j < i and (other or "") == text for j, other in texts.items()),
        }
        failed[i] = {name for name, fails in rules.items() if fails}
    return failed


def plain(texts, parts, good, toxic):
    failed, rows, shapley = failures(texts), {}, {}
    for part in set(parts.values()):
        for order in permutations("ABCDE"):
            left = {i for i in texts if parts[i] == part}
            everyone = set(left)
            for step, name in enumerate(order, 1):
                fails = {i for i in everyone if name in failed[i]}
                removed = fails & left
                left -= removed
                alone = sum(failed[i] == {name} for i in everyone)
                counts = [len(left), len(removed), len(fails - removed), alone, len(removed & good), len(removed & toxic)]
                rows[part, "".join(order), step] = counts
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in rows.items()}


def audit(docs, labels):
    population = filter_audit.labelled_population(docs, labels)
    return filter_audit.audit_filters(population, filter_audit.text_filters(docs))


def test_every_order_matches_plain_filtering(spark):
    texts = {i: prose(i, 150 + 20 * i, 60 if i % 3 else 5000) + " #" * (i % 4 == 0) + " ABC" * (i % 5) for i in range(12)}
    texts |= {i + 20: texts[i] for i in range(0, 12, 2)} | {40: texts[0]} | ODD_TEXTS
    parts = {i: ("", "web", "books")[i % 3] for i in texts}
    labels = [(i, i % 2, None if i % 5 else 1) for i in texts if i % 4] + [(None, 1, 1), (5000, 1, 1)]
    # Repeated rows, a row without id, and a column named like one of the result.
    rows = [(i, text, parts[i] or None, 7) for i, text in texts.items()]
    rows += [rows[0], (None, "no id", "web", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, removed int")
    table = spark.createDataFrame(labels + labels[:1], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit(docs, table).collect()}
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, toxic in labels if toxic == 1}
    assert found == plain(texts, parts, good, toxic)
    assert len(found) == 3 * 120 * 5


def test_empty_table_gives_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit(documents(spark, {1: "x"}).where("false"), labels).count() == 0
