"""Published tables that a stopped write can't damage.

Every write puts its rows in folders of its own, ``table/version=v/batch_id=b``.
Tables with a few short rows for each workbook do without the inner folders, as a
file for every workbook takes far longer to write than its rows.
An index then says which version holds the rows of each workbook, and one record
in ``commits`` names the newest index.  Readers follow the newest record: they see
all tables of a write or nothing of it, and workbooks that it didn't carry keep
their rows.  A write that stops before its record is made leaves only folders that
nobody reads.

Replaced versions stay on disk, so a reader that has started can finish.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

PARTITION_COLUMN = "batch_id"


def _hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, which may be any that Spark can write to."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _records(spark: SparkSession, output: str) -> dict[int, int]:
    """The number of every commit record, with its length."""
    folder, files = _hadoop_path(spark, f"{output}/commits")
    if not files.exists(folder):
        return {}
    return {int(f.getPath().getName()): f.getLen() for f in files.listStatus(folder)}


def _newest(spark: SparkSession, output: str, records: dict[int, int]) -> dict | None:
    """The newest complete record; an empty one is of a writer that stopped there."""
    complete = [number for number, length in records.items() if length]
    if not complete:
        return None
    return json.loads(spark.read.text(f"{output}/commits/{max(complete)}", wholetext=True).first()[0])


def _commit(spark: SparkSession, output: str, number: int, record: dict) -> None:
    """Make record ``number``, which fails if another writer has made it meanwhile."""
    path, files = _hadoop_path(spark, f"{output}/commits/{number}")
    stream = files.create(path, False)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()


def write_version(
    tables: dict[str, DataFrame], batches: DataFrame, output: str, short: Collection[str] = ()
) -> None:
    """Replace the rows of the workbooks ``batches`` in all ``tables`` at once.

    A workbook without rows in a table then has none there.  All writes to one
    ``output`` must carry the same tables.  Tables named in ``short`` share files
    between workbooks; the others have a folder for each.
    """
    spark = batches.sparkSession
    records = _records(spark, output)
    previous = _newest(spark, output, records)
    if previous and set(previous["tables"]) != set(tables):
        raise ValueError(f"{output} holds the tables {sorted(previous['tables'])}, not {sorted(tables)}")
    version = uuid.uuid4().hex
    for name, df in tables.items():
        path = f"{output}/{name}/version={version}"
        if name in short:
            df.write.parquet(path)
        else:
            df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN).parquet(path)
    rebuilt = batches.select(PARTITION_COLUMN).distinct()
    index = rebuilt.withColumn("version", F.lit(version))
    if previous:
        earlier = spark.read.parquet(f"{output}/index/{previous['version']}")
        index = index.unionByName(earlier.join(rebuilt, PARTITION_COLUMN, "left_anti"))
    index.write.parquet(f"{output}/index/{version}")
    schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
    _commit(spark, output, max(records, default=0) + 1, {"version": version, "tables": schemas})


def read_published(spark: SparkSession, output: str, table: str) -> DataFrame:
    """The rows of every workbook's latest complete write.

    A filter on ``batch_id`` reads only the folders of these workbooks, where they have some.
    """
    newest = _newest(spark, output, _records(spark, output))
    if newest is None:
        raise FileNotFoundError(f"nothing has been published in {output}")
    schema = StructType.fromJson(newest["tables"][table])
    stored = StructType([*schema.fields]).add("version", StringType())
    rows = spark.read.schema(stored).parquet(f"{output}/{table}")
    index = spark.read.parquet(f"{output}/index/{newest['version']}")
    return rows.join(index, ["version", PARTITION_COLUMN], "left_semi").select(*schema.names)
