"""Spark session settings and the shared scratch folder.

Report jobs shuffle on fine keys and rely on adaptive execution to coalesce
small partitions, turn joins against small per-sheet tables into broadcasts
once their real size is known, and split a partition made hot by one large
workbook or one placeholder site id.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every report job wants; a cluster may override any of them.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Enough for tasks of unequal length to even out.
TASKS_PER_CORE = 4


def build_session(
    app_name: str = "outagewise",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Scratch tables and stream checkpoints live below it, so they survive the
    loss of any executor.  The setting must name storage every node sees.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir"
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all nodes"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark).rstrip('/')}/outagewise/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query that ends in this block.

    For results that are stored: what was shuffled for them is of no more use, and
    would otherwise fill the disks until the driver collects its garbage.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Deal rows that each take long, such as whole files, out to several tasks per core.

    Spark plans tasks by bytes, and would leave thousands of such rows to a single one.
    """
    return df.repartition(TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism, key)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root and read it back.

    This cuts lineage like ``checkpoint()`` but computes the plan once and
    leaves a columnar table with file statistics for the planner.  The table is
    deleted when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with shuffles_freed(spark):
        df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.parquet(path)
