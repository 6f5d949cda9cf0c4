"""Cross-tabs: report rows, cells, pivots, subtotals, grand totals and order.

The long ``cells`` table – one row per ``(batch, report, region, zone, tech,
bucket)`` with its count – is the core result; wide reports are views of it.
Site cells count distinct non-null ids per cell; every other report counts
rows.  Totals are always sums of cells, so a site in two buckets counts
twice, as in the published reports.

Plan shape: report rows collapse into site keys with one map-side-combined
aggregation (the only shuffle of row-sized data); everything after that runs
on keys and cells, whose size is bounded by ids and zones, not by rows.
Zone rows, region subtotals and the grand total come from one grouping-sets
aggregation with ``batch_id`` and ``report`` in every set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outagewise.config import (
    AGE_BUCKETS,
    BUCKET_LABELS,
    NOZONE,
    REPORT_TECHS,
    REPORTS,
    TECH_SLUGS,
    VALUE_COLUMNS,
    ReportDefinition,
)
from outagewise.operators.merge import flag_shared_keys, merge_flagged, report_keys
from outagewise.operators.tagging import mapped_zone_condition

CELL_KEY = ("batch_id", "report", "region", "zone", "tech", "bucket")
ZONE_KEY = ("batch_id", "report", "region", "zone")


def _definitions_disjoint(defs: Sequence[ReportDefinition]) -> bool:
    for a, b in combinations(defs, 2):
        if a.nozone_only != b.nozone_only:
            continue
        if a.asset_types is None or b.asset_types is None:
            return False
        if set(a.asset_types) & set(b.asset_types):
            return False
    return True


def _report_condition(d: ReportDefinition) -> Column:
    zone_cond = (F.col("zone") == F.lit(NOZONE)) if d.nozone_only else mapped_zone_condition()
    cond = zone_cond & F.col("bucket").isNotNull()
    if d.asset_types is not None:
        cond = cond & F.col("asset_type").isin(list(d.asset_types))
    return F.coalesce(cond, F.lit(False))


def assign_reports(
    tagged: DataFrame, definitions: Sequence[ReportDefinition] = REPORTS
) -> DataFrame:
    """Tag each row with the report(s) it belongs to; drop rows of no report.

    No Zone rows get region ``NOZONE``.  Disjoint definitions (the standard
    four) assign with one ``CASE``; overlapping ones explode a short array.
    """
    if _definitions_disjoint(definitions):
        label = None
        for d in definitions:
            cond = _report_condition(d)
            label = F.when(cond, F.lit(d.name)) if label is None else label.when(cond, F.lit(d.name))
        out = tagged.withColumn("report", label).where(F.col("report").isNotNull())
    else:
        names = F.filter(
            F.array(*[F.when(_report_condition(d), F.lit(d.name)) for d in definitions]),
            lambda x: x.isNotNull(),
        )
        out = tagged.withColumn("report", F.explode(names))
    nozone = [d.name for d in definitions if d.nozone_only]
    if nozone:
        out = out.withColumn(
            "region",
            F.when(F.col("report").isin(nozone), F.lit(NOZONE)).otherwise(F.col("region")),
        )
    return out


@dataclass
class CellBuild:
    """Report rows of tagged outages reduced to keys and cells.

    ``loaded`` optionally lists the ``(batch_id, tech)`` sheets whose rows
    count; ``tagged`` may then hold rows of every technology sheet.
    """

    tagged: DataFrame
    definitions: Sequence[ReportDefinition] = REPORTS
    combine: bool = True
    loaded: DataFrame | None = None

    @property
    def distinct_reports(self) -> list[str]:
        return [d.name for d in self.definitions if d.counts_distinct_ids]

    @property
    def merge_reports(self) -> list[str]:
        return self.distinct_reports if self.combine else []

    @cached_property
    def rows(self) -> DataFrame:
        return assign_reports(self.tagged, self.definitions)

    @cached_property
    def keys(self) -> DataFrame:
        """Site keys; with ``loaded`` (``batch_id, tech``) only those of loaded sheets.

        Filtering after the aggregation lets every row be scanned once: the
        per-sheet load status is joined to keys, not to rows.
        """
        keys = report_keys(self.rows, self.distinct_reports)
        if self.loaded is not None:
            keys = keys.join(self.loaded, ["batch_id", "tech"], "left_semi")
        return keys

    @cached_property
    def flagged(self) -> DataFrame:
        return flag_shared_keys(self.keys, self.merge_reports)

    @cached_property
    def merged(self) -> DataFrame:
        if not self.merge_reports:
            return self.keys.withColumn("source_tech", F.col("tech"))
        return merge_flagged(self.flagged)

    @cached_property
    def cells(self) -> DataFrame:
        return cells_from_keys(self.merged, self.distinct_reports)


def cells_from_keys(keys: DataFrame, distinct_reports: Sequence[str]) -> DataFrame:
    """Count per cell: distinct non-null ids or rows, by report."""
    measure = (
        F.when(F.col("report").isin(list(distinct_reports)), F.count("nss_id"))
        .otherwise(F.sum("n_rows"))
        .cast("long")
    )
    return keys.groupBy(*CELL_KEY).agg(measure.alias("n"))


def count_rows(cells: DataFrame, distinct_reports: Sequence[str]) -> DataFrame:
    """Cells of the row-counting reports."""
    return cells.where(~F.col("report").isin(list(distinct_reports)))


def count_distinct_sites(cells: DataFrame, distinct_reports: Sequence[str]) -> DataFrame:
    """Cells of the distinct-id reports, without the report column."""
    return cells.where(F.col("report").isin(list(distinct_reports))).drop("report")


def zones_present(cells: DataFrame) -> DataFrame:
    """The (region, zone) pairs of each report of each workbook."""
    return cells.select(*ZONE_KEY).distinct()


def _tech_presence(cells: DataFrame, techs: Sequence[str]) -> DataFrame:
    return cells.groupBy("batch_id", "report").agg(
        *[F.max(F.col("tech") == F.lit(t)).alias(f"_has_{i}") for i, t in enumerate(techs)]
    )


def technologies_present(cells: DataFrame, techs: Sequence[str] = REPORT_TECHS) -> DataFrame:
    """The technologies of each report, in block order (2G, 4G, 5G, 2G+4G)."""
    ordered = F.filter(
        F.array(*[F.when(F.col(f"_has_{i}"), F.lit(t)) for i, t in enumerate(techs)]),
        lambda x: x.isNotNull(),
    )
    return _tech_presence(cells, techs).select("batch_id", "report", ordered.alias("techs"))


def dense_cells(cells: DataFrame, techs: Sequence[str] = REPORT_TECHS) -> DataFrame:
    """Cells zero-filled over present zones × present technologies × all buckets.

    Zones join their report's technology list (one row per report), then
    explode it with the bucket list, so no join pairs rows within a group.
    """
    grid = (
        zones_present(cells)
        .join(technologies_present(cells, techs), ["batch_id", "report"])
        .select(*ZONE_KEY, F.explode("techs").alias("tech"))
        .select(
            *ZONE_KEY,
            "tech",
            F.explode(F.array(*[F.lit(b) for b in BUCKET_LABELS])).alias("bucket"),
        )
    )
    return grid.join(cells, list(CELL_KEY), "left").select(
        *CELL_KEY, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def technology_totals(cells: DataFrame) -> DataFrame:
    """Per zone and present technology, the sum of its five bucket cells."""
    return (
        dense_cells(cells)
        .groupBy(*ZONE_KEY, "tech")
        .agg(F.sum("n").cast("long").alias("total"))
    )


def _pivot_sums() -> list[Column]:
    exprs = []
    for tech in REPORT_TECHS:
        for b in AGE_BUCKETS:
            hit = (F.col("tech") == F.lit(tech)) & (F.col("bucket") == F.lit(b.label))
            exprs.append(
                F.sum(F.when(hit, F.col("n")).otherwise(F.lit(0)))
                .cast("long")
                .alias(f"{TECH_SLUGS[tech]}_{b.slug}")
            )
    return exprs


def _with_totals(df: DataFrame, leading: Sequence[str]) -> DataFrame:
    """Add each technology's total and put the 24 value columns in block order."""
    totals = {}
    for tech in REPORT_TECHS:
        slug = TECH_SLUGS[tech]
        parts = [F.col(f"{slug}_{b.slug}") for b in AGE_BUCKETS]
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        totals[f"{slug}_total"] = total.cast("long")
    return df.withColumns(totals).select(*leading, *VALUE_COLUMNS)


def ageing_pivot(cells: DataFrame) -> DataFrame:
    """One row per zone of each report, with a column per technology and bucket."""
    wide = cells.groupBy(*ZONE_KEY).agg(*_pivot_sums())
    return _with_totals(wide, ZONE_KEY)


def report_lines(cells: DataFrame) -> DataFrame:
    """Zone rows, region subtotals and the grand total of every report.

    ``row_kind`` is ``zone``, ``subtotal`` or ``grand_total``; ``row_order``
    numbers the lines of each report: regions ascending, zones ascending
    within a region, each subtotal after its zones, the grand total last.
    """
    b, r = F.col("batch_id"), F.col("report")
    region, zone = F.col("region"), F.col("zone")
    grouped = cells.groupingSets(
        [[b, r, region, zone], [b, r, region], [b, r]], b, r, region, zone
    ).agg(*_pivot_sums(), F.grouping_id().alias("_gid"))
    gid = F.col("_gid")
    kind = (
        F.when(gid == 0, F.lit("zone"))
        .when(gid == 1, F.lit("subtotal"))
        .otherwise(F.lit("grand_total"))
    )
    order = Window.partitionBy("batch_id", "report").orderBy(
        (gid == 3).asc(), region.asc_nulls_last(), (gid == 1).asc(), zone.asc_nulls_last()
    )
    lines = grouped.select(
        "batch_id",
        "report",
        kind.alias("row_kind"),
        F.row_number().over(order).cast("int").alias("row_order"),
        F.when(gid == 3, F.lit("Grand Total")).otherwise(region).alias("region"),
        F.when(gid == 0, zone)
        .when(gid == 1, F.concat(region, F.lit(" Total")))
        .otherwise(F.lit(""))
        .alias("zone"),
        *[c for c in grouped.columns if c not in ("batch_id", "report", "region", "zone", "_gid")],
    )
    return _with_totals(lines, ("batch_id", "report", "row_kind", "row_order", "region", "zone"))


def report_order(lines: DataFrame) -> DataFrame:
    """Place of every zone, subtotal and grand-total line in its report."""
    return lines.select("batch_id", "report", "row_order", "row_kind", "region", "zone")


def _long_values(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    return df.unpivot(list(ids), list(VALUE_COLUMNS), "column", "value")


def region_subtotals(lines: DataFrame) -> DataFrame:
    """Each report column summed over the zones of each region, in long form."""
    sub = lines.where(F.col("row_kind") == "subtotal").select(
        "batch_id", "report", "region", F.col("zone").alias("label"), *VALUE_COLUMNS
    )
    return _long_values(sub, ["batch_id", "report", "region", "label"])


def grand_total(lines: DataFrame) -> DataFrame:
    """Each report column summed over all zones, in long form."""
    grand = lines.where(F.col("row_kind") == "grand_total").select(
        "batch_id", "report", *VALUE_COLUMNS
    )
    return _long_values(grand, ["batch_id", "report"])


def single_report(cells: DataFrame, name: str) -> DataFrame:
    """Zone rows of one report, without the report column."""
    return ageing_pivot(cells.where(F.col("report") == F.lit(name))).drop("report")


def ageing_report(
    tagged: DataFrame,
    types: Sequence[str] | None,
    nozone_only: bool,
    combine: bool = True,
    name: str = "custom",
) -> DataFrame:
    """Any cross-tab from a definition: type filter, no-zone flag, merge flag."""
    definition = ReportDefinition(
        name, tuple(types) if types is not None else None, nozone_only, name
    )
    build = CellBuild(tagged, [definition], combine)
    return single_report(build.cells, name)


def report_drilldown(
    tagged: DataFrame,
    site_merged_rows: DataFrame,
    definitions: Sequence[ReportDefinition] = REPORTS,
) -> DataFrame:
    """Every report row with the cell it falls in and its source row.

    Site rows are taken after the merge (a ``2G+4G`` row carries its winning
    row); the other reports' rows are their own source rows.  ``tagged``
    holds the loaded rows only.
    """
    distinct = [d.name for d in definitions if d.counts_distinct_ids]
    rows = assign_reports(tagged, definitions)
    others = rows.where(~F.col("report").isin(distinct)).select(
        "batch_id",
        "report",
        F.col("tech").alias("source_tech"),
        "row_no",
        "region",
        "zone",
        "tech",
        "bucket",
        "nss_id",
    )
    sites = site_merged_rows.select(
        "batch_id",
        F.lit(distinct[0] if distinct else "Site").alias("report"),
        "source_tech",
        "row_no",
        "region",
        "zone",
        "tech",
        "bucket",
        "nss_id",
    )
    return sites.unionByName(others)
