"""Laws the reports obey whatever the input."""

from __future__ import annotations

from pyspark.sql import functions as F

from outagewise.config import TOTAL_COLUMNS
from outagewise.plans.reports import ReportRun
from outagewise.sources.tables import OutageSources, load_sources
from tests.compare import canonical


def _site_totals(run: ReportRun) -> dict[str, int]:
    total = sum(F.col(c) for c in TOTAL_COLUMNS)
    rows = run.reports.where("report = 'Site' AND row_kind = 'grand_total'").select(
        "batch_id", total.alias("t"), "t5g_total"
    )
    return {r.batch_id: (r.t, r.t5g_total) for r in rows.collect()}


def test_combined_never_exceeds_separate(spark, data_dir):
    src = load_sources(spark, f"{data_dir}/odd")
    combined, separate = _site_totals(ReportRun(src)), _site_totals(ReportRun(src, combine=False))
    assert combined.keys() == separate.keys()
    for batch, (total, five_g) in combined.items():
        assert total <= separate[batch][0]
        assert five_g == separate[batch][1]


def test_grand_total_is_sum_of_cells(spark, data_dir):
    run = ReportRun(load_sources(spark, f"{data_dir}/sf0.001"))
    cells = {
        (r.batch_id, r.report): r.n
        for r in run.cells.groupBy("batch_id", "report").agg(F.sum("n").alias("n")).collect()
    }
    total = sum(F.col(c) for c in TOTAL_COLUMNS)
    grand = {
        (r.batch_id, r.report): r.t
        for r in run.lines.where("row_kind = 'grand_total'").select("batch_id", "report", total.alias("t")).collect()
    }
    assert cells == grand


def test_results_survive_repartitioning(spark, data_dir):
    src = load_sources(spark, f"{data_dir}/odd")
    shuffled = OutageSources(
        listing=src.listing.repartition(3),
        sheets=src.sheets.repartition(2),
        rows=src.rows.repartition(7, "nss_id"),
        zone_map=src.zone_map,
    )
    a = canonical(tuple(r) for r in ReportRun(src).reports.collect())
    b = canonical(tuple(r) for r in ReportRun(shuffled).reports.collect())
    assert a == b


def test_merge_is_idempotent(spark, data_dir):
    from outagewise.operators import merge

    run = ReportRun(load_sources(spark, f"{data_dir}/odd"))
    once = run.merged_site_rows
    # A second merge over the merged rows finds no id on both 2G and 4G.
    again_input = once.withColumn("bucket_rank", F.lit(0))
    flags = merge.site_key_flags(again_input)
    assert flags.where("shared").count() == 0


def test_batches_are_independent(spark, data_dir):
    src = load_sources(spark, f"{data_dir}/odd")
    full = ReportRun(src).reports
    first = src.listing.agg(F.min("path")).first()[0]
    one = spark.createDataFrame([(first,)], "batch_id string")
    alone = ReportRun(src.restrict(one)).reports
    part = full.where(F.col("batch_id") == F.lit(first))
    assert canonical(tuple(r) for r in alone.collect()) == canonical(tuple(r) for r in part.collect())
