"""Ready-made queries over a folder of decoded-workbook tables.

Each function takes a session and the folder holding ``workbook_files``,
``source_sheets``, ``outage_rows``, ``build_manifest``, ``report_grid`` and
``zone_regions`` as Parquet, and returns a DataFrame with a fixed schema.
Small tables that several steps need, such as the load status of each sheet, are
written to the shared checkpoint folder while the DataFrame is being built.  They
are thin: the work lives in the operators and in
:class:`~outagewise.plans.reports.ReportRun`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outagewise.config import REPORT_SHEETS, REPORTS, VALUE_COLUMNS
from outagewise.operators import archive, corrections, crosstab, downtime, ingest, merge, refresh, site_sketches, snapshots, tagging
from outagewise.plans import job
from outagewise.plans import reports as plan
from outagewise.plans.reports import ReportRun
from outagewise.session import scratch_path
from outagewise.sources import workbook_writer, xlsx
from outagewise.sources.tables import load_sources, read_table
from outagewise.streaming import landing


def _run(spark: SparkSession, folder: str, combine: bool = True, strict: bool = False) -> ReportRun:
    return ReportRun(load_sources(spark, folder), combine=combine, strict=strict)


def _published(
    spark: SparkSession, folder: str, combine: bool = True, strict: bool = False
) -> ReportRun:
    """A run whose shared intermediates are staged, for multi-output queries."""
    return _run(spark, folder, combine, strict).materialize()


_DISTINCT = [d.name for d in REPORTS if d.counts_distinct_ids]
_ZONE_ROW_COLUMNS = ("batch_id", "region", "zone", *VALUE_COLUMNS)

# Loading --------------------------------------------------------------------


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of sheets named exactly 2G, 4G or 5G, each once, with a header check."""
    src = load_sources(spark, folder)
    return ingest.workbook_scan(src.sheets, src.rows)


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet's header cells stripped of surrounding white space."""
    return ingest.normalize_headers(read_table(spark, folder, "source_sheets"))


def required_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Per readable workbook, each technology sheet it lacks."""
    src = load_sources(spark, folder)
    return ingest.required_sheets(src.listing, src.sheets)


def upload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed workbook: readable, missing technology sheets, accepted."""
    src = load_sources(spark, folder)
    return ingest.upload_validation(src.listing, src.sheets)


def load_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Load status and row count of each readable workbook's 2G, 4G and 5G sheet."""
    return ingest.load_diagnostics(_run(spark, folder).status)


def workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the validated, deduplicated outage rows by workbook, with a diagnostic per failed sheet."""
    output = scratch_path(spark, "ingested")
    job.publish_ingested(_run(spark, folder), output)
    return job.ingested_rows(spark, output)


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded rows of all technology sheets stacked, with whether the sheet had an id column."""
    run = _run(spark, folder)
    return ingest.union_sources(run.tech_rows, run.status)


def duplicate_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook and sheet, how many source rows were delivered more than once."""
    return ingest.duplicate_delivery_audit(read_table(spark, folder, "outage_rows"))


# Tagging and filters --------------------------------------------------------


def tag_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded rows with cleaned zone, asset type, age bucket, bucket rank and region."""
    return _run(spark, folder).tagged


def clean_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw zone text with its cleaned zone."""
    return tagging.clean_zone_values(read_table(spark, folder, "outage_rows"))


def normalize_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw SITE/SECTOR text with its asset type."""
    return tagging.normalize_type_values(read_table(spark, folder, "outage_rows"))


def bucket_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct age in hours with its bucket and rank."""
    return tagging.bucket_ageing_values(read_table(spark, folder, "outage_rows"))


def region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The region of every cleaned zone seen in loaded rows."""
    return tagging.region_lookup(_run(spark, folder).tagged)


_FILTER_COLUMNS = ("batch_id", "tech", "row_no", "zone", "region", "asset_type", "bucket")


def filter_mapped_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded rows whose zone maps to a region (the mapped reports' input)."""
    return tagging.filter_mapped_zones(_run(spark, folder).tagged).select(*_FILTER_COLUMNS)


def filter_no_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded rows whose zone is the NOZONE sentinel, labelled with region NOZONE."""
    return tagging.filter_no_zone(_run(spark, folder).tagged).select(*_FILTER_COLUMNS)


def filter_asset_type(
    spark: SparkSession, folder: str, types: list[str] | None = ("SITE",)
) -> DataFrame:
    """Loaded rows of the listed asset types (default SITE)."""
    return tagging.filter_asset_type(_run(spark, folder).tagged, types).select(
        "batch_id", "tech", "row_no", "asset_type"
    )


def filter_valid_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded rows whose age falls in a bucket."""
    return tagging.filter_valid_ageing(_run(spark, folder).tagged).select(
        "batch_id", "tech", "row_no", "ageing_hrs", "bucket"
    )


def unmapped_zone_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Zones that fall out of every report, with their row counts and raw spellings."""
    return tagging.unmapped_zone_audit(_run(spark, folder).tagged)


# The 2G+4G merge ------------------------------------------------------------


def shared_site_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook, the site ids down on both 2G and 4G."""
    return merge.shared_site_ids(_run(spark, folder).site_flags)


def split_shared_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Every Site row, marked when it belongs to a shared id's 2G or 4G rows."""
    run = _run(spark, folder)
    return merge.split_shared_sites(run.site_rows, run.site_flags).select(
        "batch_id", "tech", "row_no", "nss_id", "shared"
    )


def worst_row_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per shared id, the row whose zone and bucket its 2G+4G row takes."""
    return merge.worst_row_per_site(_run(spark, folder).site_flags)


def merge_technologies(spark: SparkSession, folder: str) -> DataFrame:
    """Site rows after the 2G+4G merge."""
    return _run(spark, folder).merged_site_rows


def union_merged_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Untouched Site rows plus the merged 2G+4G rows."""
    return _run(spark, folder).merged_site_rows.select(
        "batch_id", "tech", "row_no", "nss_id", "zone", "bucket"
    )


def merge_mode_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook, Site totals with and without the merge, shared ids and zone ties."""
    combined = _run(spark, folder).stage_keys()
    return plan.merge_mode_comparison(combined, combined.without_merge())


# Cells and cross-tabs -------------------------------------------------------


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per cell of the Sector, Small Cell and No Zone reports."""
    return crosstab.count_rows(_run(spark, folder).cells, _DISTINCT)


def count_distinct_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct site ids per cell of the Site report, after the merge."""
    return crosstab.count_distinct_sites(_run(spark, folder).cells, _DISTINCT)


def zones_present(spark: SparkSession, folder: str) -> DataFrame:
    """The (region, zone) pairs of each report of each workbook."""
    return crosstab.zones_present(_run(spark, folder).cells)


def technologies_present(spark: SparkSession, folder: str) -> DataFrame:
    """The technologies of each report, in block order."""
    return crosstab.technologies_present(_run(spark, folder).cells)


def dense_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every report cell, zero-filled over present zones and technologies and all buckets."""
    return crosstab.dense_cells(_run(spark, folder).cells)


def ageing_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per zone of each report with a column per technology and bucket."""
    return crosstab.ageing_pivot(_run(spark, folder).cells)


def technology_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone and present technology, the sum of its five buckets."""
    return crosstab.technology_totals(_run(spark, folder).cells)


def region_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Each report column summed per region, in long form."""
    return crosstab.region_subtotals(_run(spark, folder).lines)


def grand_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each report column summed over all zones, in long form."""
    return crosstab.grand_total(_run(spark, folder).lines)


def report_order(spark: SparkSession, folder: str) -> DataFrame:
    """Position of every zone, subtotal and grand-total line in its report."""
    return crosstab.report_order(_run(spark, folder).lines)


def _one_report(spark: SparkSession, folder: str, name: str, combine: bool = True) -> DataFrame:
    definition = next(d for d in REPORTS if d.name == name)
    run = ReportRun(load_sources(spark, folder), combine=combine, definitions=[definition])
    return crosstab.single_report(run.cells, name).select(*_ZONE_ROW_COLUMNS)


def site_report_combined(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sites down per zone, technology and bucket, 2G+4G merged."""
    return _one_report(spark, folder, "Site", combine=True)


def site_report_separate(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sites down per zone, technology and bucket, 2G and 4G kept apart."""
    return _one_report(spark, folder, "Site", combine=False)


def sector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sector outage rows per zone, technology and bucket."""
    return _one_report(spark, folder, "Sector")


def small_cell_report(spark: SparkSession, folder: str) -> DataFrame:
    """Small-cell outage rows per zone, technology and bucket."""
    return _one_report(spark, folder, "Small Cell")


def no_zone_report(spark: SparkSession, folder: str) -> DataFrame:
    """Outage rows without a zone, per technology and bucket."""
    return _one_report(spark, folder, "No Zone")


def ageing_report(
    spark: SparkSession,
    folder: str,
    types: list[str] | None = ("SITE",),
    nozone_only: bool = False,
    combine: bool = True,
) -> DataFrame:
    """Any cross-tab from a type filter, a no-zone flag and a merge flag."""
    tagged = _run(spark, folder).tagged
    return crosstab.ageing_report(tagged, types, nozone_only, combine).select(*_ZONE_ROW_COLUMNS)


def report_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """The source row behind every count of every report."""
    return _run(spark, folder).drilldown


# Published reports and summaries --------------------------------------------


def _publish_reports(run: ReportRun) -> DataFrame:
    """Publish reports, summaries and diagnostics, and read the reports back."""
    spark = run.sources.listing.sparkSession
    output = scratch_path(spark, "reports")
    job.publish(run, output)
    return job.published_reports(spark, output, run.combine)


def outage_ageing_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four finished reports of every good workbook, 2G+4G merged."""
    return _publish_reports(_run(spark, folder))


def outage_ageing_reports_separate(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four finished reports without the 2G+4G merge."""
    return _publish_reports(_run(spark, folder, combine=False))


def outage_ageing_reports_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four reports only for workbooks holding all three technology sheets."""
    return _publish_reports(_run(spark, folder, strict=True))


def report_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook and report: zones, sum of technology totals, has_data."""
    return _published(spark, folder).report_summary


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook: rows loaded, reports with data in order, warnings."""
    return _published(spark, folder).run_summary


def run_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Every loading or build problem, one row each, with code and severity."""
    return _published(spark, folder).diagnostics


def snapshot_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot day, report and bucket: grand totals summed over that day's workbooks."""
    return plan.snapshot_trend(_published(spark, folder))


def distinct_sites_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sites down per workbook and technology over all zones and buckets."""
    return plan.distinct_sites_by_batch(_run(spark, folder).tagged)


def approx_distinct_sites_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sites per workbook and technology, from merged sketches."""
    sketches = site_sketches.site_sketches(_run(spark, folder).tagged)
    return site_sketches.estimate_sites(sketches, "batch_id", "tech")


def approx_sites_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sites in outage per month, region and technology, from stored sketches."""
    run = _run(spark, folder)
    output = scratch_path(spark, "sites")
    job.publish_sites(run, output)
    return site_sketches.sites_by_month(job.published_sites(spark, output, "site_sketches"), run.sources.listing)


def approx_site_counts(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimates of the Site report's distinct-id cells."""
    return plan.approx_site_counts(_run(spark, folder))

# Across workbooks -----------------------------------------------------------


def _reported_outages(run: ReportRun) -> DataFrame:
    return downtime.reported_outages(run.sources.rows, run.status, run.sources.listing)


def site_downtime(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous outages of each site and technology, joined over all snapshots."""
    return downtime.site_downtime(downtime.site_periods(_reported_outages(_run(spark, folder))))


def monthly_downtime(spark: SparkSession, folder: str) -> DataFrame:
    """Sites affected and hours lost per month, zone and technology."""
    run = _run(spark, folder)
    return downtime.monthly_downtime(_reported_outages(run), run.sources.zone_map)


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Sites newly down, restored or in another age bucket since the snapshot before."""
    run = _run(spark, folder)
    return snapshots.snapshot_changes(run.tagged, run.status, run.sources.listing)


def site_id_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The site id of every loaded row, found by site name where the row has none."""
    run = _run(spark, folder)
    return corrections.repair_site_ids(run.sources.rows, run.status)


def upload_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet names, headers and ageing cells that senders should correct."""
    src = load_sources(spark, folder)
    return corrections.upload_corrections(src.listing, src.sheets, src.rows)


# Archived reports -----------------------------------------------------------


def _grid(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_grid")


def flatten_report_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One flat name per column of each archived report sheet."""
    return archive.flatten_report_headers(_grid(spark, folder))


def dedupe_report_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened archive column names, repeats numbered."""
    return archive.dedupe_report_headers(archive.flatten_report_headers(_grid(spark, folder)))


def drop_blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of archived report sheets holding at least one value."""
    return archive.drop_blank_rows(_grid(spark, folder))


def coerce_report_values(spark: SparkSession, folder: str) -> DataFrame:
    """Archived report cells as typed labels and numbers."""
    return archive.coerce_report_values(_grid(spark, folder))


def split_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Archived report rows classified as zone, subtotal or grand total."""
    return archive.split_totals(_grid(spark, folder))


def archive_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed subtotal and grand-total values of archived reports."""
    return archive.archive_totals(_grid(spark, folder))


def report_archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Archived report data rows in long form under unique column names."""
    return archive.report_archive_load(_grid(spark, folder))


# Refresh, publishing and streams --------------------------------------------


def changed_inputs(spark: SparkSession, folder: str, mode: str = "combined") -> DataFrame:
    """Listed workbooks without a successful build of the same content and mode."""
    return refresh.changed_inputs(
        read_table(spark, folder, "workbook_files"), read_table(spark, folder, "build_manifest"), mode
    )


def incremental_report_refresh(
    spark: SparkSession, folder: str, mode: str = "combined"
) -> DataFrame:
    """Rebuild and publish the workbooks that need it; list them with the reason."""
    output = scratch_path(spark, "reports")
    built = job.refresh(
        spark,
        load_sources(spark, folder),
        f"{output}/_manifest",
        output,
        combine=mode == job.mode_name(True),
        base_manifest=read_table(spark, folder, "build_manifest"),
    )
    return built.select("path", "reason")


def report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every workbook, rebuild those the manifest marks stale, read back."""
    src = load_sources(spark, folder)
    output = scratch_path(spark, "reports")
    job.publish(ReportRun(src), output)
    job.refresh(
        spark,
        src,
        f"{output}/_manifest",
        output,
        combine=True,
        base_manifest=read_table(spark, folder, "build_manifest"),
    )
    return job.published_reports(spark, output)


def _stream(spark: SparkSession, folder: str, write: Callable[[ReportRun, str, DataFrame], None]) -> str:
    output = scratch_path(spark, "stream")
    processor = landing.LandingProcessor(lambda: load_sources(spark, folder), output, write=write)
    # A pattern, as the table may be one file or a folder of part files.
    stream = landing.listing_stream(spark, f"{folder}/workbook_files.[p]arquet")
    landing.run_landing_stream(stream, processor, f"{output}/_checkpoint")
    return output


def stream_outage_ageing_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The finished reports kept current by a stream of landing workbooks."""
    return landing.published_table(spark, _stream(spark, folder, job.publish), "reports")


def stream_workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The outage rows kept current by a stream of landing workbooks."""
    return landing.published_table(spark, _stream(spark, folder, job.publish_ingested), "outage_rows")


def stream_long_outage_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per site outage that reaches 24 hours, kept right while workbooks land.

    The stream keeps each workbook's periods of downtime; alerts are read off all of
    them, so a late or replaced workbook corrects earlier alerts.
    """
    output = _stream(spark, folder, job.publish_sites)
    return downtime.long_outage_alerts(job.published_sites(spark, output, "site_periods"))


# Building blocks exposed on their own ---------------------------------------


def tag_technology(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded source row with the technology its sheet name gives it."""
    return _run(spark, folder).ingested.select(
        "batch_id", F.col("tech").alias("sheet"), "row_no", "tech"
    )


def bucket_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every age bucket seen in loaded rows: 0 freshest to 4 oldest."""
    return _run(spark, folder).tagged.select("bucket", "bucket_rank").distinct()


def report_archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """An archive of finished report sheets as one long table of data-row values."""
    return report_archive_load(spark, folder)


def all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All four reports of every workbook in one run, totals included."""
    return outage_ageing_reports(spark, folder)


# Raw workbook files ---------------------------------------------------------


def decoded_sheet_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet of every readable .xlsx file, with position and header cells."""
    files = spark.read.parquet(f"{folder}/workbook_contents.parquet")
    return xlsx.decoded_sheets(xlsx.decode_files(files))


def report_archive_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Data-row values of the finished report sheets inside raw .xlsx files."""
    files = spark.read.parquet(f"{folder}/workbook_contents.parquet")
    return archive.report_archive_load(xlsx.report_cells(xlsx.decode_files(files, REPORT_SHEETS)))


def _workbook_run(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, ReportRun]:
    files = spark.read.parquet(f"{folder}/workbook_contents.parquet")
    cells = xlsx.decode_files(files)
    sources = xlsx.workbook_sources(files, read_table(spark, folder, "zone_regions"), cells)
    return files, cells, ReportRun(sources).materialize()


def finished_report_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every count of a finished report sheet that differs from the file's own source rows."""
    _, cells, run = _workbook_run(spark, folder)
    return plan.finished_report_check(run, cells)


def updated_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Write every workbook with its four report sheets and list the cells of these sheets.

    The cells are read back from the written files, from row 2 on.
    """
    files, _, run = _workbook_run(spark, folder)
    output = scratch_path(spark, "workbooks")
    reports = workbook_writer.packed_reports(run.reports, crosstab.technologies_present(run.cells))
    written = workbook_writer.write_workbooks(files, reports, output)
    cells = xlsx.report_cells(xlsx.decode_files(workbook_writer.read_workbooks(written, output), REPORT_SHEETS))
    return cells.where("row_no >= 2 and value != ''")


def reports_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four finished reports, 2G+4G merged, straight from raw .xlsx files."""
    files = spark.read.parquet(f"{folder}/workbook_contents.parquet")
    sources = xlsx.workbook_sources(files, read_table(spark, folder, "zone_regions"))
    return _publish_reports(ReportRun(sources))
