"""The batch job: build reports for selected workbooks and publish them.

``publish`` writes the reports, report summaries, run summaries and
diagnostics of a :class:`ReportRun` in one step, the reports partitioned by workbook.
Reports with and without the 2G+4G merge have folders of their own.
``publish_ingested`` does the same for loaded rows and their diagnostics.
``refresh`` selects the workbooks that need work from the build manifest,
records each build's start, reads, builds and publishes only those, then records
the finish.

``store_rows`` keeps the rows as they came, by workbook.  A job on a few workbooks
that takes its rows from there reads only theirs.  A run that stops midway
leaves ``started`` rows, so the next run picks exactly the unfinished
workbooks up again; finished ones are not redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outagewise.operators.downtime import reported_outages, site_periods
from outagewise.operators.refresh import incremental_report_refresh
from outagewise.operators.site_sketches import site_sketches
from outagewise.plans.reports import ReportRun
from outagewise.session import stage_table
from outagewise.sources.sink import read_published, write_version
from outagewise.sources.tables import SCHEMAS, OutageSources


INGESTED = "ingested"
SITES = "sites"


def mode_name(combine: bool) -> str:
    return "combined" if combine else "separate"


def publish(run: ReportRun, output: str, batches: DataFrame | None = None) -> None:
    """Write all outputs of ``run``, replacing those of the workbooks ``batches``.

    ``batches`` defaults to every listed workbook of the run's sources.
    """
    if batches is None:
        batches = run.sources.listing.select(F.col("path").alias("batch_id"))
    run.materialize()
    outputs = {
        "reports": run.reports,
        "report_summary": run.report_summary,
        "run_summary": run.run_summary,
        "run_diagnostics": run.diagnostics,
    }
    short = outputs.keys() - {"reports"}
    write_version(outputs, batches, f"{output}/{mode_name(run.combine)}", short)


def publish_ingested(run: ReportRun, output: str, batches: DataFrame | None = None) -> None:
    """Write the loaded rows and the diagnostics of the workbooks ``batches``.

    A sheet that fails gives no row and one diagnostic.
    """
    if batches is None:
        batches = run.sources.listing.select(F.col("path").alias("batch_id"))
    tables = {"outage_rows": run.ingested, "run_diagnostics": run.diagnostics}
    write_version(tables, batches, f"{output}/{INGESTED}", ["run_diagnostics"])


def publish_sites(run: ReportRun, output: str, batches: DataFrame | None = None) -> None:
    """Write what the workbooks ``batches`` tell of sites, to be summed up over many of them.

    These are sketches of the sites in outage and the period that each site was down.
    """
    if batches is None:
        batches = run.sources.listing.select(F.col("path").alias("batch_id"))
    outages = reported_outages(run.sources.rows, run.status, run.sources.listing)
    tables = {"site_sketches": site_sketches(run.tagged), "site_periods": site_periods(outages)}
    write_version(tables, batches, f"{output}/{SITES}")


def published_sites(spark: SparkSession, output: str, table: str) -> DataFrame:
    return read_published(spark, f"{output}/{SITES}", table)


def read_manifest(spark: SparkSession, path: str, base: DataFrame | None = None) -> DataFrame:
    """The build log kept at ``path`` (if any), after the rows of ``base``."""
    logs = []
    if base is not None:
        logs.append(base.select(*SCHEMAS["build_manifest"].fieldNames()))
    try:
        logs.append(spark.read.schema(SCHEMAS["build_manifest"]).parquet(path))
    except Exception as exc:  # the log does not exist before the first build
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    if not logs:
        return spark.createDataFrame([], SCHEMAS["build_manifest"])
    out = logs[0]
    for other in logs[1:]:
        out = out.unionByName(other)
    return out


def _log_builds(selected: DataFrame, path: str, mode: str, status: str | None) -> None:
    finished = status is not None
    rows = selected.select(
        "path",
        "length",
        "modified_at",
        F.lit(mode).alias("mode"),
        F.col("started_at"),
        (F.current_timestamp() if finished else F.lit(None).cast("timestamp")).alias("finished_at"),
        (F.col("build_status") if finished else F.lit("started")).alias("status"),
    )
    rows.write.mode("append").parquet(path)


def refresh(
    spark: SparkSession,
    sources: OutageSources,
    manifest_path: str,
    output: str,
    combine: bool = True,
    base_manifest: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the workbooks that need it; return the selection that was built."""
    mode = mode_name(combine)
    manifest = read_manifest(spark, manifest_path, base_manifest)
    selection = incremental_report_refresh(sources.listing, sources.sheets, manifest, mode)
    selected = stage_table(
        selection.join(sources.listing, "path")
        .select("path", "length", "modified_at", "reason")
        .withColumn("started_at", F.current_timestamp()),
        "selected-workbooks",
    )
    _log_builds(selected, manifest_path, mode, None)
    batches = selected.select(F.col("path").alias("batch_id"))
    run = ReportRun(sources.restrict(batches), combine=combine)
    publish(run, output, batches)
    outcome = selected.join(
        run.batches.select(F.col("batch_id").alias("path"), F.lit("ok").alias("build_status")),
        "path",
        "left",
    ).withColumn("build_status", F.coalesce("build_status", F.lit("failed")))
    _log_builds(outcome, manifest_path, mode, "done")
    return selected


def store_rows(rows: DataFrame, output: str, batches: DataFrame | None = None) -> None:
    """Keep source rows by workbook, replacing those of the workbooks ``batches``.

    ``batches`` defaults to the workbooks that ``rows`` holds.
    """
    write_version({"outage_rows": rows}, rows if batches is None else batches, output)


def stored_rows(spark: SparkSession, output: str) -> DataFrame:
    """The rows kept by :func:`store_rows`, for use in :class:`OutageSources`."""
    return read_published(spark, output, "outage_rows")


def ingested_rows(spark: SparkSession, output: str) -> DataFrame:
    return read_published(spark, f"{output}/{INGESTED}", "outage_rows")


def published_reports(spark: SparkSession, output: str, combine: bool = True) -> DataFrame:
    return read_published(spark, f"{output}/{mode_name(combine)}", "reports")
