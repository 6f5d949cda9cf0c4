"""Stored results leave no shuffle files behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from outagewise.llm.components import checkpointed
from outagewise.session import stage_table


def test_shuffle_files_go_with_their_query(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        blocks = disk.getAllFiles()
        names = (blocks.apply(i).getName() for i in range(blocks.size()))
        return {name for name in names if name.startswith("shuffle_")}

    before = shuffled()
    counts = spark.range(1000).groupBy(F.col("id") % 7).count()
    for stored in (stage_table(counts, "counts"), checkpointed(counts)):
        assert len(stored.collect()) == 7
    # Files are deleted in the background.
    latest = time.time() + 20
    while shuffled() - before and time.time() < latest:
        time.sleep(0.2)
    assert not shuffled() - before
