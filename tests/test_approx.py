"""Sketch estimates stay within their stated error of the exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from outagewise.operators.tagging import site_rows
from outagewise.plans import catalog
from outagewise.plans.reports import ReportRun
from outagewise.sources.tables import load_sources


def _within(exact: dict, estimate: dict) -> None:
    assert exact.keys() == estimate.keys()
    for key, n in exact.items():
        assert abs(estimate[key] - n) <= max(1.0, 0.05 * n), (key, n, estimate[key])
        if n == 0:
            assert estimate[key] == 0


def test_distinct_sites_by_batch(spark, data_dir):
    folder = f"{data_dir}/odd"
    exact = {(r.batch_id, r.tech): r.sites for r in catalog.distinct_sites_by_batch(spark, folder).collect()}
    est = {(r.batch_id, r.tech): r.sites_est for r in catalog.approx_distinct_sites_by_batch(spark, folder).collect()}
    _within(exact, est)


def test_site_cells(spark, data_dir):
    folder = f"{data_dir}/odd"
    key = ("batch_id", "region", "zone", "tech", "bucket")
    exact = {tuple(r[k] for k in key): r.n for r in catalog.count_distinct_sites(spark, folder).collect()}
    est = {tuple(r[k] for k in key): r.n_est for r in catalog.approx_site_counts(spark, folder).collect()}
    _within(exact, est)


def test_small_cells_take_little_memory(spark, data_dir):
    """No aggregation reserves a full sketch of some 13 KB for each cell."""
    plan = catalog.approx_site_counts(spark, f"{data_dir}/odd")._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan


def test_stored_sketches_merge_over_workbooks(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    run = ReportRun(load_sources(spark, folder))
    months = run.sources.listing.select(F.col("path").alias("batch_id"), F.trunc("snapshot_at", "month").alias("month"))
    sites = site_rows(run.tagged).join(months.distinct(), "batch_id").groupBy("month", "region", "tech")
    exact = {tuple(r)[:3]: r.n for r in sites.agg(F.count_distinct("nss_id").alias("n")).collect()}
    found = catalog.approx_sites_by_month(spark, folder).collect()
    assert len(found) == len(exact) > 1
    _within(exact, {tuple(r)[:3]: r.sites_est for r in found})
