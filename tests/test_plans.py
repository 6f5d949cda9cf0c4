"""Plan shape: no Python in the report path, every window partitioned."""

from __future__ import annotations

import re

from outagewise.plans import catalog
from outagewise.plans.reports import ReportRun
from outagewise.sources.tables import load_sources, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_runs_in_the_jvm(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for query in (catalog.site_report_combined, catalog.count_rows, catalog.merge_technologies):
        plan = _plan(query(spark, folder))
        assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan)


def test_windows_are_partitioned(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for query in (catalog.site_report_combined, catalog.report_order, catalog.merge_technologies):
        plan = _plan(query(spark, folder))
        for window in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
            assert window.strip(), "a window without PARTITION BY gathers all rows in one task"
        assert "SinglePartition" not in plan


def test_scan_prunes_columns(spark, data_dir):
    plan = _plan(catalog.site_report_combined(spark, f"{data_dir}/sf0.001"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("remarks" not in s for s in schemas)


def test_rows_move_once_and_are_never_broadcast(spark, data_dir, tmp_path):
    """With rows beyond the broadcast limit, the load status goes to the rows."""
    folder = f"{data_dir}/sf0.001"
    for table in ("workbook_files", "source_sheets", "outage_rows", "zone_regions"):
        part = read_table(spark, folder, table)
        part.repartition(4 if table == "outage_rows" else 1).write.parquet(f"{tmp_path}/{table}.parquet")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "50KB")
    try:
        for table in ("ingested", "tagged"):
            plan = _plan(getattr(ReportRun(load_sources(spark, str(tmp_path))), table))
            assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
            assert "SortMergeJoin" not in plan
            for sent in re.findall(r"BroadcastExchange.*\n(?:.*\n)*?.*ReadSchema: (.*)", plan):
                assert "row_no" not in sent
    finally:
        spark.conf.set(limit, before)


def test_two_full_report_plans_can_be_joined(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    merged, apart = (
        query(spark, folder).where("row_kind = 'grand_total'").select("batch_id", "report")
        for query in (catalog.outage_ageing_reports, catalog.outage_ageing_reports_separate)
    )
    assert merged.join(apart, ["batch_id", "report"]).count() == merged.count() > 0
