"""A report build over many workbooks at once.

:class:`ReportRun` wires the operators together for one set of inputs: sheet
status, ingest, tagging, cells, report lines, diagnostics and summaries.  Each
attribute is a lazy DataFrame, built once and shared, so Spark sees one plan
per output and reuses identical shuffles inside it.

A workbook (batch) gets reports when at least one of its technology sheets
loads and no error applies to it.  Errors: the file cannot be opened, no
sheet loads, or the Site report has rows but no loaded sheet has an id
column.  In strict mode a missing technology sheet is an error too, as an
upload check would refuse the file.  One bad workbook never stops the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagewise.config import (
    AGE_BUCKETS,
    MERGED_TECH,
    REPORT_TECHS,
    REPORTS,
    TECH_SLUGS,
    TOTAL_COLUMNS,
    VALUE_COLUMNS,
    ReportDefinition,
)
from outagewise.operators import archive, crosstab, ingest, merge, tagging
from outagewise.operators.site_sketches import SLOTS
from outagewise.session import stage_table
from outagewise.sources.tables import OutageSources
from outagewise.sources.xlsx import report_cells

LINE_COLUMNS = ("batch_id", "report", "row_kind", "row_order", "region", "zone", *VALUE_COLUMNS)
DIAGNOSTIC_COLUMNS = ("batch_id", "code", "subject", "severity", "message")


def _sum_columns(cols: Sequence[str]):
    expr = F.col(cols[0])
    for c in cols[1:]:
        expr = expr + F.col(c)
    return expr


class ReportRun:
    """All outputs of one report build, as lazy DataFrames."""

    def __init__(
        self,
        sources: OutageSources,
        combine: bool = True,
        strict: bool = False,
        definitions: Sequence[ReportDefinition] = REPORTS,
    ) -> None:
        self.sources = sources
        self.combine = combine
        self.strict = strict
        self.definitions = tuple(definitions)

    def materialize(self) -> "ReportRun":
        """Stage the shared intermediates before several outputs are read.

        Site keys and report lines feed every published table (workbook health
        is a small aggregate of sheet status and keys).  The staged tables live
        in the shared checkpoint folder and cut lineage, so a lost executor
        never sends recomputation back to the raw rows.
        """
        self.stage_keys()
        self.__dict__["lines"] = stage_table(self.lines, "report-lines")
        return self

    def stage_keys(self) -> "ReportRun":
        """Stage the site keys, the one reduction of all rows that reports need."""
        self.build.__dict__["keys"] = stage_table(self.build.keys, "site-keys")
        return self

    def without_merge(self) -> "ReportRun":
        """The same build with 2G and 4G apart, on the same sheet status and site keys."""
        run = ReportRun(self.sources, combine=False, strict=self.strict, definitions=self.definitions)
        run.__dict__["status"] = self.status
        run.build.__dict__["keys"] = self.build.keys
        return run

    # Loading -----------------------------------------------------------

    @cached_property
    def tech_rows(self) -> DataFrame:
        return ingest.technology_rows(self.sources.rows)

    @cached_property
    def status(self) -> DataFrame:
        """Load status of every technology sheet, staged at first use.

        It takes a narrow pass over the rows of its own.  In return its size is
        known when rows are joined to it, so the rows need no second shuffle.
        """
        src = self.sources
        return stage_table(ingest.sheet_status(src.listing, src.sheets, src.rows), "sheet-status")

    @cached_property
    def ingested(self) -> DataFrame:
        return ingest.workbook_ingest(self.tech_rows, self.status)

    @cached_property
    def tagged(self) -> DataFrame:
        return tagging.tag_outages(self.ingested, self.sources.zone_map)

    # Cells and lines ---------------------------------------------------

    @cached_property
    def tagged_all(self) -> DataFrame:
        """Tagged rows of every technology sheet, before the per-sheet load filter."""
        return tagging.tag_outages(ingest.typed_rows(self.tech_rows), self.sources.zone_map)

    @cached_property
    def build(self) -> crosstab.CellBuild:
        return crosstab.CellBuild(
            self.tagged_all,
            self.definitions,
            self.combine,
            loaded=ingest.loaded_sheets(self.status),
        )

    @cached_property
    def cells(self) -> DataFrame:
        return self.build.cells

    @cached_property
    def lines(self) -> DataFrame:
        """Report lines of every loaded workbook, before the error filter."""
        return crosstab.report_lines(self.cells)

    # Workbook health ---------------------------------------------------

    @cached_property
    def site_batches(self) -> DataFrame:
        """Workbooks whose Site report has rows (id columns aside)."""
        distinct = self.build.distinct_reports
        if distinct:
            return (
                self.build.keys.where(F.col("report") == F.lit(distinct[0]))
                .select("batch_id")
                .distinct()
            )
        return tagging.site_rows(self.tagged).select("batch_id").distinct()

    @cached_property
    def health(self) -> DataFrame:
        """One row per readable workbook: loads, id problems and the error flag."""
        per_batch = self.status.groupBy("batch_id").agg(
            F.max(F.col("status") == "loaded").alias("loads"),
            F.max("has_id").alias("any_id"),
            F.max(F.col("status") == "missing").alias("lacks_sheet"),
        )
        sites = self.site_batches.withColumn("site_rows", F.lit(True))
        joined = per_batch.join(sites, "batch_id", "left").withColumn(
            "site_rows", F.coalesce(F.col("site_rows"), F.lit(False))
        )
        id_missing = F.col("loads") & F.col("site_rows") & ~F.col("any_id")
        error = ~F.col("loads") | id_missing
        if self.strict:
            error = error | F.col("lacks_sheet")
        return joined.select(
            "batch_id",
            "loads",
            "lacks_sheet",
            id_missing.alias("id_missing"),
            error.alias("error"),
        )

    @cached_property
    def batches(self) -> DataFrame:
        """Workbooks that get reports."""
        return self.health.where(~F.col("error")).select("batch_id")

    # Published outputs -------------------------------------------------

    @cached_property
    def empty_reports(self) -> DataFrame:
        """(batch, report) pairs of good workbooks whose report has no rows."""
        grid = self.batches.select(
            "batch_id", F.explode(F.array(*[F.lit(d.name) for d in self.definitions])).alias("report")
        )
        filled = self.lines.where(F.col("row_kind") == "grand_total").select("batch_id", "report")
        return grid.join(filled, ["batch_id", "report"], "left_anti")

    @cached_property
    def reports(self) -> DataFrame:
        """The finished reports of every good workbook, one row per line."""
        kept = self.lines.join(self.batches, "batch_id", "left_semi")
        empty = self.empty_reports.select(
            "batch_id",
            "report",
            F.lit("empty").alias("row_kind"),
            F.lit(1).alias("row_order"),
            F.lit(None).cast("string").alias("region"),
            F.lit(None).cast("string").alias("zone"),
            *[F.lit(0).cast("long").alias(c) for c in VALUE_COLUMNS],
        )
        return kept.select(*LINE_COLUMNS).unionByName(empty)

    @cached_property
    def report_summary(self) -> DataFrame:
        """Per good workbook and report: zones, sum of technology totals, has_data."""
        grid = self.batches.select(
            "batch_id", F.explode(F.array(*[F.lit(d.name) for d in self.definitions])).alias("report")
        )
        zone_rows = self.lines.where(F.col("row_kind") == "zone")
        stats = zone_rows.groupBy("batch_id", "report").agg(
            F.count_distinct("zone").cast("long").alias("zones"),
            F.sum(_sum_columns(TOTAL_COLUMNS)).cast("long").alias("total_rows"),
        )
        return grid.join(stats, ["batch_id", "report"], "left").select(
            "batch_id",
            "report",
            F.coalesce("zones", F.lit(0)).cast("long").alias("zones"),
            F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
            F.col("zones").isNotNull().alias("has_data"),
        )

    @cached_property
    def diagnostics(self) -> DataFrame:
        """Every problem found while loading and building, one row per problem."""
        listing = self.sources.listing.select(F.col("path").alias("batch_id"))
        readable = ingest.readable_batches(self.sources.listing, self.sources.sheets)
        unreadable = listing.join(readable, "batch_id", "left_anti").select(
            "batch_id",
            F.lit("workbook_unreadable").alias("code"),
            F.lit("").alias("subject"),
            F.lit("error").alias("severity"),
            F.lit("The workbook could not be opened.").alias("message"),
        )
        st = F.col("status")
        sheet_code = (
            F.when(st == "missing", F.lit("sheet_missing"))
            .when(st == "empty", F.lit("sheet_empty"))
            .when(st == "failed", F.lit("sheet_failed"))
        )
        failed_reason = F.when(
            ~F.col("header_ok"), F.lit("lacks a required column (ZONE, SITE/SECTOR, AGEING in Hrs)")
        ).otherwise(F.lit("holds ageing text that is not a number"))
        message = (
            F.when(st == "missing", F.format_string("Sheet '%s' is missing.", F.col("tech")))
            .when(st == "empty", F.format_string("Sheet '%s' has no rows; skipped.", F.col("tech")))
            .otherwise(F.format_string("Sheet '%s' %s; skipped.", F.col("tech"), failed_reason))
        )
        missing_severity = F.lit("error") if self.strict else F.lit("warning")
        sheets = self.status.where(st != "loaded").select(
            "batch_id",
            sheet_code.alias("code"),
            F.col("tech").alias("subject"),
            F.when(st == "missing", missing_severity).otherwise(F.lit("warning")).alias("severity"),
            message.alias("message"),
        )
        health = self.health
        no_sources = health.where(~F.col("loads")).select(
            "batch_id",
            F.lit("no_sources").alias("code"),
            F.lit("").alias("subject"),
            F.lit("error").alias("severity"),
            F.lit("None of the sheets 2G, 4G, 5G could be loaded.").alias("message"),
        )
        id_missing = health.where(F.col("id_missing")).select(
            "batch_id",
            F.lit("id_column_missing").alias("code"),
            F.lit("Site").alias("subject"),
            F.lit("error").alias("severity"),
            F.lit("The Site report has rows but no loaded sheet has an NSS_ID column.").alias(
                "message"
            ),
        )
        empty = self.empty_reports.select(
            "batch_id",
            F.lit("report_empty").alias("code"),
            F.col("report").alias("subject"),
            F.lit("warning").alias("severity"),
            F.format_string("Report '%s' has no matching rows.", F.col("report")).alias("message"),
        )
        return unreadable.unionByName(sheets).unionByName(no_sources).unionByName(
            id_missing
        ).unionByName(empty)

    @cached_property
    def run_summary(self) -> DataFrame:
        """Per good workbook: source rows loaded, reports with data, warnings."""
        rows = self.status.groupBy("batch_id").agg(
            F.sum("n_rows").cast("long").alias("total_source_rows")
        )
        names = [d.name for d in self.definitions]
        written = self.report_summary.groupBy("batch_id").agg(
            *[
                F.max((F.col("report") == F.lit(n)) & F.col("has_data")).alias(f"_w{i}")
                for i, n in enumerate(names)
            ]
        )
        reports_written = F.filter(
            F.array(*[F.when(F.col(f"_w{i}"), F.lit(n)) for i, n in enumerate(names)]),
            lambda x: x.isNotNull(),
        )
        # Warnings of a good workbook: its skipped sheets (a missing sheet is an
        # error in strict mode) and its empty reports, as listed in diagnostics.
        skipped = F.col("status") != "loaded"
        if self.strict:
            skipped = skipped & (F.col("status") != "missing")
        sheet_warnings = self.status.where(skipped).select("batch_id")
        warnings = (
            sheet_warnings.unionByName(self.empty_reports.select("batch_id"))
            .groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("n_warnings"))
        )
        return (
            self.batches.join(rows, "batch_id", "left")
            .join(written, "batch_id", "left")
            .join(warnings, "batch_id", "left")
            .select(
                "batch_id",
                F.coalesce("total_source_rows", F.lit(0)).cast("long").alias("total_source_rows"),
                reports_written.alias("reports_written"),
                F.coalesce("n_warnings", F.lit(0)).cast("long").alias("n_warnings"),
            )
        )

    # Row-level Site views ----------------------------------------------

    @cached_property
    def site_rows(self) -> DataFrame:
        return tagging.site_rows(self.tagged)

    @cached_property
    def site_flags(self) -> DataFrame:
        """Site keys of ids down on both technologies, staged at first use."""
        return stage_table(merge.site_key_flags(self.site_rows).where("shared"), "shared-site-keys")

    @cached_property
    def merged_site_rows(self) -> DataFrame:
        if not self.combine:
            return self.site_rows.select(
                "batch_id",
                "tech",
                F.col("tech").alias("source_tech"),
                "row_no",
                "nss_id",
                "zone",
                "region",
                "bucket",
            )
        return merge.merge_technologies(self.site_rows, self.site_flags)

    @cached_property
    def drilldown(self) -> DataFrame:
        return crosstab.report_drilldown(self.tagged, self.merged_site_rows, self.definitions)


def merge_mode_comparison(combined: ReportRun, separate: ReportRun) -> DataFrame:
    """Per good workbook: Site totals in both modes, shared ids and zone ties."""
    site = combined.build.distinct_reports[0]

    def site_total(run: ReportRun, name: str) -> DataFrame:
        return (
            run.cells.where(F.col("report") == F.lit(site))
            .groupBy("batch_id")
            .agg(F.sum("n").cast("long").alias(name))
        )

    flagged = combined.build.flagged.where(F.col("shared"))
    shared = flagged.where("winner").groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("long").alias("shared_ids")
    )
    ties = (
        flagged.where(F.col("bucket_rank") == F.col("top_rank"))
        .groupBy("batch_id", "nss_id")
        .agg(F.count_distinct("zone").alias("zones"))
        .where(F.col("zones") > 1)
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).cast("long").alias("zone_ties"))
    )
    out = combined.batches
    for part in (
        site_total(combined, "site_total_combined"),
        site_total(separate, "site_total_separate"),
        shared,
        ties,
    ):
        out = out.join(part, "batch_id", "left")
    return out.select(
        "batch_id",
        *[
            F.coalesce(c, F.lit(0)).cast("long").alias(c)
            for c in ("site_total_combined", "site_total_separate", "shared_ids", "zone_ties")
        ],
    )


def snapshot_trend(run: ReportRun) -> DataFrame:
    """Per snapshot day (UTC), report and bucket: grand totals summed over that day's workbooks."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("snapshot_at") / F.lit(86400)).cast("int"))
    dated = run.sources.listing.select(F.col("path").alias("batch_id"), day.alias("snapshot_date"))
    per_day = run.batches.join(dated, "batch_id")
    totals = run.reports.where(F.col("row_kind").isin("grand_total", "empty"))
    per_bucket = totals.select(
        "batch_id",
        "report",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(b.label).alias("bucket"),
                        _sum_columns([f"{TECH_SLUGS[t]}_{b.slug}" for t in REPORT_TECHS]).alias("n"),
                    )
                    for b in AGE_BUCKETS
                ]
            )
        ).alias("cell"),
    ).select("batch_id", "report", "cell.bucket", "cell.n")
    n = (
        per_bucket.join(per_day, "batch_id")
        .groupBy("snapshot_date", "report", "bucket")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    counts = per_day.groupBy("snapshot_date").agg(
        F.count_distinct("batch_id").cast("long").alias("batches")
    )
    return n.join(counts, "snapshot_date").select("snapshot_date", "report", "bucket", "n", "batches")


def distinct_sites_by_batch(tagged: DataFrame) -> DataFrame:
    """Distinct site ids per workbook and technology over all zones and buckets."""
    return (
        tagging.site_rows(tagged)
        .groupBy("batch_id", "tech")
        .agg(F.count_distinct("nss_id").cast("long").alias("sites"))
    )


def approx_site_counts(run: ReportRun) -> DataFrame:
    """HyperLogLog estimates of the Site report's distinct-id cells.

    A sketch starts as a short list of ids, so the many small cells take little
    memory.  The stated error bound (5%) is over five standard errors.
    """
    site = run.build.distinct_reports[0]
    return (
        run.build.merged.where(F.col("report") == F.lit(site))
        .groupBy("batch_id", "region", "zone", "tech", "bucket")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("nss_id", F.lit(SLOTS))).cast("double").alias("n_est"))
    )


def finished_report_check(run: ReportRun, cells: DataFrame) -> DataFrame:
    """Counts of finished report sheets that their workbook's source sheets don't give.

    ``cells`` are the decoded cells of the workbooks that ``run`` builds.  The Site
    sheet is compared with the 2G+4G merge if its row 2 names that column.
    """
    site = run.build.distinct_reports[0]
    grid = report_cells(cells)
    sheets = cells.where((F.col("row_no") == 0) & F.col("sheet").isin([d.name for d in run.definitions]))
    sheets = sheets.select("batch_id", F.col("sheet").alias("report")).join(run.batches, "batch_id", "left_semi")
    merged = grid.where((F.col("sheet") == site) & (F.col("row_no") == 2) & (F.col("value") == MERGED_TECH))
    merged = stage_table(merged.select("batch_id").distinct(), "merged-site-sheets")
    apart = run.without_merge().cells.where(F.col("report") == site)
    rebuilt = (
        run.cells.where(F.col("report") != site)
        .unionByName(run.cells.where(F.col("report") == site).join(merged, "batch_id", "left_semi"))
        .unionByName(apart.join(merged, "batch_id", "left_anti"))
        .withColumnRenamed("n", "rebuilt")
    )
    both = (table.join(sheets, ["batch_id", "report"], "left_semi") for table in (archive.stored_counts(grid), rebuilt))
    return archive.compare_counts(*both)
