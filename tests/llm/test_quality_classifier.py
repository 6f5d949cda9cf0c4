"""Preference-pair classifier: held-out accuracy and odd input."""

from __future__ import annotations

from pyspark.sql import functions as F

from outagewise.llm import quality_classifier as quality
from tests.llm.texts import ODD_TEXTS, documents, prose


def made_up(n=240):
    """Prose, with every sixth text shouting, repeating itself or full of symbols."""
    texts, labels = {}, []
    for i in range(n):
        text = prose(i, 30 + i)
        if i % 6 == 0:
            text = [text.upper(), "spam spam offer " * (10 + i), text.replace(" ", " $$# ")][i // 6 % 3]
        texts[i] = text
        labels.append((i, int(i % 6 != 0)))
    return texts, labels


def test_held_out_accuracy(spark):
    texts, labels = made_up()
    docs = documents(spark, {**texts, **ODD_TEXTS})
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    model = quality.fit_quality(docs, known.where("doc_id % 5 != 0").union(known.limit(3)))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model, ["doc_id"]).collect()}
    assert len(scores) == len(texts) + len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
    held_out = [(scores[i], label) for i, label in labels if i % 5 == 0]
    assert sum((score >= quality.GOOD) == bool(label) for score, label in held_out) / len(held_out) >= 0.95
    kept = quality.drop_low_quality(docs.withColumn("score", F.lit("old")), known)
    assert kept.columns == [*docs.columns, "score"] and kept.where("score = 'old'").count() > 150


def test_labels_that_decide_nothing(spark):
    docs = documents(spark, ODD_TEXTS)
    for labels, good in (([], True), ([(901, 1), (None, 0), (5, 0)], True), ([(901, 0), (904, None)], False)):
        model = quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert {r.score >= quality.GOOD for r in quality.score_quality(docs, model).collect()} == {good}
    assert quality.score_quality(docs.where("false"), model).count() == 0


def test_every_labelled_document_is_compared(spark):
    rows = [(i, int(i >= 3), [float(i) if i >= 3 else 0.0]) for i in range(60)]
    labelled = spark.createDataFrame(rows, f"doc_id long, quality int, `{quality.FEATURES}` array<double>")
    differences = {abs(r.features[0]) for r in quality.preference_pairs(labelled).collect()}
    assert differences == {float(i) for i in range(3, 60)}
