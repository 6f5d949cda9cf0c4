"""The whole pipeline on a few documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_quality_classifier import made_up
from tests.llm.texts import ODD_TEXTS, documents, prose


def test_every_stage_takes_effect(spark, tmp_path):
    texts, labels = made_up()
    item = prose(5000, 40)
    texts |= {**ODD_TEXTS, 1000: prose(7, 37) + " extra", 1001: prose(8000, 60) + " " + item}
    texts[1002] = prose(8001, 70) + "\n" + prose(11, 10)
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.dtypes == documents(spark, texts).dtypes
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good, lines, near, clean = kept
    assert 1001 in near and near.keys() - clean.keys() == {1001}
    assert sum(i % 6 == 0 for i in good if i < 240) <= 2 and sum(i % 6 != 0 for i in good if i < 240) >= 195
    assert lines[1002] == prose(8001, 70)
    assert docs.where(F.col("n_chars") != F.length("text")).isEmpty()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == clean.keys()
