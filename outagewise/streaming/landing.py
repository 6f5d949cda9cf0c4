"""Keep published tables current while workbooks keep landing.

New listing rows (one per uploaded or re-uploaded workbook) arrive as a
Structured Streaming file source.  Each micro-batch is handled by
``foreachBatch``: the latest version of every path in it is built from the
sheet and row tables as they are by then, and published in place of its
earlier rows.

* Progress lives in the stream checkpoint, so a restart resumes after the
  last committed micro-batch; a replayed micro-batch replaces the same
  workbooks, so nothing is counted twice.
* A path arriving again with a new size or time replaces all rows of that
  workbook.  A version older than one already processed is skipped.
* Every workbook is self-contained, so a file arriving long after its
  snapshot is processed like any other: there is no lateness bound and no
  watermark dropping data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outagewise.plans.job import INGESTED, mode_name, publish
from outagewise.plans.reports import ReportRun
from outagewise.session import stage_table
from outagewise.sources.sink import read_published
from outagewise.sources.tables import SCHEMAS, OutageSources

PROCESSED_LOG = "_processed"
LISTING_COLUMNS = tuple(SCHEMAS["workbook_files"].fieldNames())


def listing_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Listing rows of the Parquet files landing in ``folder``, as a stream.

    ``folder`` may be a pattern, which may also match single files.
    """
    reader = spark.readStream.schema(SCHEMAS["workbook_files"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


class LandingProcessor:
    """``foreachBatch`` handler that publishes the results of landed workbooks.

    ``write`` takes a run, the output folder and the workbooks: ``job.publish`` for
    reports, ``job.publish_ingested`` for rows, ``job.publish_sites`` for what is
    summed up by site.  ``load`` gives the tables anew for each micro-batch, so that sheets and
    rows which landed after the start are seen.
    """

    def __init__(
        self,
        load: Callable[[], OutageSources],
        output: str,
        combine: bool = True,
        write: Callable[[ReportRun, str, DataFrame], None] = publish,
    ) -> None:
        self.load = load
        self.output = output
        self.combine = combine
        self.write = write

    def _processed(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema(SCHEMAS["workbook_files"]).parquet(
                f"{self.output}/{PROCESSED_LOG}"
            )
        except Exception as exc:  # nothing processed yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return None

    def select_versions(self, arrived: DataFrame) -> DataFrame:
        """The newest version per path, unless a newer one was processed before."""
        latest = arrived.groupBy("path").agg(
            F.max_by(F.struct(*[c for c in LISTING_COLUMNS if c != "path"]), "modified_at").alias("f")
        ).select("path", "f.*")
        done = self._processed(arrived.sparkSession)
        if done is None:
            return latest
        seen = done.groupBy("path").agg(F.max("modified_at").alias("seen_at"))
        return (
            latest.join(seen, "path", "left")
            .where(F.col("seen_at").isNull() | (F.col("modified_at") >= F.col("seen_at")))
            .drop("seen_at")
        )

    def __call__(self, arrived: DataFrame, epoch_id: int) -> None:
        versions = stage_table(self.select_versions(arrived), "landed-workbooks")
        batches = versions.select(F.col("path").alias("batch_id"))
        landed = replace(self.load().restrict(batches), listing=versions.select(*LISTING_COLUMNS))
        self.write(ReportRun(landed, combine=self.combine), self.output, batches)
        versions.select(*LISTING_COLUMNS).write.mode("append").parquet(
            f"{self.output}/{PROCESSED_LOG}"
        )


def run_landing_stream(
    listing: DataFrame,
    processor: LandingProcessor,
    checkpoint_location: str,
    available_now: bool = True,
):
    """Start the stream; with ``available_now`` it stops once caught up."""
    writer = listing.writeStream.foreachBatch(processor).option(
        "checkpointLocation", checkpoint_location
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def published_table(spark: SparkSession, output: str, table: str, combine: bool = True) -> DataFrame:
    """A table that a landing stream keeps current."""
    folder = INGESTED if table == "outage_rows" else mode_name(combine)
    return read_published(spark, f"{output}/{folder}", table)
