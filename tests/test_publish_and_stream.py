"""Publishing by workbook partition, the refresh job and the landing stream."""

from __future__ import annotations

import datetime as dt
import tempfile
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from outagewise.plans import job
from outagewise.plans.reports import ReportRun
from outagewise.sources.sink import read_published, write_version
from outagewise.sources.tables import SCHEMAS, load_sources
from outagewise.streaming import LandingProcessor, listing_stream, run_landing_stream
from outagewise.streaming.landing import published_table
from tests.builders import EDGE_ROWS, make_sources
from tests.compare import canonical

SECOND = [("2G", 2, "X", "BREVANDA", "SITE", 5.0), ("4G", 2, "X", "FENWALD", "SITE", 30.0)]


def _rows(df):
    return canonical(tuple(r) for r in df.collect())


def test_rerun_replaces_only_rebuilt_workbooks(spark):
    out = tempfile.mkdtemp(prefix="publish-")
    first = make_sources(spark, {"wb/a.xlsx": EDGE_ROWS, "wb/b.xlsx": SECOND})
    job.publish(ReportRun(first), out)
    # Workbook b now has no NSS_ID anywhere: its Site rows make it an error.
    no_id = ["ZONE", "SITE/SECTOR", "AGEING in Hrs"]
    changed = make_sources(
        spark,
        {"wb/b.xlsx": [r[:2] + (None,) + r[3:] for r in SECOND]},
        headers={("wb/b.xlsx", s): no_id for s in ("2G", "4G", "5G")},
    )
    job.publish(ReportRun(changed), out)
    published = job.published_reports(spark, out)
    assert published.where("batch_id = 'wb/b.xlsx'").count() == 0
    expected = ReportRun(make_sources(spark, {"wb/a.xlsx": EDGE_ROWS})).reports
    assert _rows(published) == _rows(expected)


def _write(spark, out, counts, names=None):
    rows = spark.createDataFrame(list(counts.items()), "batch_id string, n int")
    names = rows.select("batch_id") if names is None else spark.createDataFrame([(n,) for n in names], "batch_id string")
    checked = rows.withColumn("n", F.when(F.col("n") < 0, F.raise_error(F.lit("stopped"))).otherwise(F.col("n")))
    write_version({"first": rows, "second": checked}, names, out)


def _read(spark, out):
    first, second = (dict(read_published(spark, out, t).collect()) for t in ("first", "second"))
    assert first == second
    return first


def test_a_stopped_write_leaves_all_old_rows(spark):
    out = tempfile.mkdtemp(prefix="versions-")
    with pytest.raises(FileNotFoundError):
        read_published(spark, out, "first")
    _write(spark, out, {"007": 1, "wb/a b=c%.xlsx": 2})
    with pytest.raises(Exception, match="stopped"):
        _write(spark, out, {"007": 5, "new": -1})
    assert _read(spark, out) == {"007": 1, "wb/a b=c%.xlsx": 2}
    # A writer that stopped while it made its record.
    Path(out, "commits", "2").touch()
    assert _read(spark, out) == {"007": 1, "wb/a b=c%.xlsx": 2}
    _write(spark, out, {"new": 3}, ["new", "007"])
    assert _read(spark, out) == {"new": 3, "wb/a b=c%.xlsx": 2}


def test_of_two_writers_at_once_the_second_fails(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="versions-")
    _write(spark, out, {"a": 1})
    with monkeypatch.context() as patch:
        patch.setattr("outagewise.sources.sink._records", lambda *_: {})
        with pytest.raises(Exception, match="exists"):
            _write(spark, out, {"a": 2})
    assert _read(spark, out) == {"a": 1}


def test_refresh_resumes_unfinished_builds(spark):
    out = tempfile.mkdtemp(prefix="refresh-")
    src = make_sources(spark, {"wb/a.xlsx": EDGE_ROWS, "wb/b.xlsx": SECOND})
    manifest = f"{out}/_manifest"
    built = job.refresh(spark, src, manifest, out)
    assert sorted(r.reason for r in built.collect()) == ["new", "new"]
    assert job.refresh(spark, src, manifest, out).count() == 0
    # A build of b that started later and never finished makes b unfinished.
    stamp = dt.datetime(2100, 1, 1)
    stopped = spark.createDataFrame(
        [("wb/b.xlsx", 1000, dt.datetime(2026, 10, 1, 12), "combined", stamp, None, "started")],
        SCHEMAS["build_manifest"],
    )
    stopped.write.mode("append").parquet(manifest)
    again = job.refresh(spark, src, manifest, out)
    assert [(r.path, r.reason) for r in again.collect()] == [("wb/b.xlsx", "unfinished")]
    assert _rows(job.published_reports(spark, out)) == _rows(ReportRun(src).reports)


def test_refresh_reads_only_the_rows_of_selected_workbooks(spark):
    out = tempfile.mkdtemp(prefix="refresh-")
    src = make_sources(spark, {"wb/a.xlsx": EDGE_ROWS, "wb/b.xlsx": SECOND})
    job.store_rows(src.rows, f"{out}/rows")
    stored = replace(src, rows=job.stored_rows(spark, f"{out}/rows"))
    assert _rows(stored.rows) == _rows(src.rows)
    done = src.listing.where("path = 'wb/a.xlsx'").selectExpr(
        "path", "length", "modified_at", "'combined' mode", "modified_at started_at", "modified_at finished_at", "'ok' status"
    )
    # Made unreadable on purpose, so that reading the finished workbook fails.
    for part in Path(out, "rows", "outage_rows").glob("version=*/batch_id=*a.xlsx/*.parquet"):
        part.write_bytes(b"not a table")
    with pytest.raises(Exception, match="(?i)parquet|checksum"):
        stored.rows.collect()
    built = job.refresh(spark, stored, f"{out}/_manifest", out, base_manifest=done)
    assert [(r.path, r.reason) for r in built.collect()] == [("wb/b.xlsx", "new")]
    expected = ReportRun(make_sources(spark, {"wb/b.xlsx": SECOND})).reports
    assert _rows(job.published_reports(spark, out)) == _rows(expected)


def test_ingested_rows_are_published_with_a_diagnostic_per_failed_sheet(spark):
    out = tempfile.mkdtemp(prefix="ingested-")
    late = [("5G", 9, "Z", "BREVANDA", "SITE", None, "pending")]
    run = ReportRun(make_sources(spark, {"wb/a.xlsx": EDGE_ROWS + late, "wb/b.xlsx": SECOND}))
    job.publish_ingested(run, out)
    assert _rows(job.ingested_rows(spark, out)) == _rows(run.ingested)
    problems = read_published(spark, f"{out}/{job.INGESTED}", "run_diagnostics")
    assert problems.where("batch_id = 'wb/a.xlsx' and code = 'sheet_failed'").count() == 1


def _land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMAS["workbook_files"]).coalesce(1).write.mode("append").parquet(folder)


def test_stream_survives_restart_and_replaces_changed_files(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, out = f"{base}/landing", f"{base}/out"
    t0 = dt.datetime(2026, 10, 1, 12)
    static = make_sources(spark, {"wb/a.xlsx": EDGE_ROWS, "wb/b.xlsx": SECOND})
    processor = LandingProcessor(lambda: static, out)

    def run_once():
        stream = listing_stream(spark, landing)
        run_landing_stream(stream, processor, f"{out}/_checkpoint")

    _land(spark, landing, [("wb/a.xlsx", 1000, t0, t0)])
    run_once()
    # Restart: b lands, and a is uploaded again later.
    _land(spark, landing, [("wb/b.xlsx", 1000, t0, t0)])
    _land(spark, landing, [("wb/a.xlsx", 2000, t0 + dt.timedelta(hours=1), t0)])
    run_once()
    run_once()
    published = published_table(spark, out, "reports")
    assert _rows(published) == _rows(ReportRun(static).reports)


def test_stream_ingest_equals_batch_ingest(spark):
    base = tempfile.mkdtemp(prefix="stream-ingest-")
    landing, out = f"{base}/landing", f"{base}/out"
    t0 = dt.datetime(2026, 10, 1, 12)
    static = make_sources(spark, {"wb/a.xlsx": EDGE_ROWS, "wb/b.xlsx": SECOND})
    _land(spark, landing, [("wb/a.xlsx", 1000, t0, t0), ("wb/b.xlsx", 1000, t0, t0)])
    run_landing_stream(listing_stream(spark, landing), LandingProcessor(lambda: static, out, write=job.publish_ingested),
                       f"{out}/_checkpoint")
    assert _rows(published_table(spark, out, "outage_rows")) == _rows(ReportRun(static).ingested)


def test_stream_sees_tables_that_land_after_its_start(spark):
    base = tempfile.mkdtemp(prefix="stream-late-")
    t0 = dt.datetime(2026, 10, 1, 12)
    names = {"workbook_files": "listing", "source_sheets": "sheets", "outage_rows": "rows", "zone_regions": "zone_map"}
    processor = LandingProcessor(lambda: load_sources(spark, base), f"{base}/out", write=job.publish_ingested)
    workbooks = {"wb/a.xlsx": EDGE_ROWS, "wb/b.xlsx": SECOND}
    for path, rows in workbooks.items():
        landed = make_sources(spark, {path: rows})
        for table, field in names.items():
            if table != "workbook_files":
                mode = "overwrite" if table == "zone_regions" else "append"
                getattr(landed, field).write.mode(mode).parquet(f"{base}/{table}.parquet")
        _land(spark, f"{base}/workbook_files.parquet", [(path, 1000, t0, t0)])
        stream = listing_stream(spark, f"{base}/workbook_files.[p]arquet")
        run_landing_stream(stream, processor, f"{base}/out/_checkpoint")
    expected = ReportRun(make_sources(spark, workbooks)).ingested
    assert _rows(published_table(spark, f"{base}/out", "outage_rows")) == _rows(expected)


def test_failed_sheets_are_skipped_whole(spark):
    rows = EDGE_ROWS + [("5G", 9, "Z", "BREVANDA", "SITE", None, "pending")]
    run = ReportRun(make_sources(spark, {"wb/a.xlsx": rows}))
    status = {r.tech: r.status for r in run.status.collect()}
    assert status == {"2G": "loaded", "4G": "loaded", "5G": "failed"}
    assert run.ingested.where("tech = '5G'").count() == 0
    codes = {(r.code, r.subject) for r in run.diagnostics.collect()}
    assert ("sheet_failed", "5G") in codes


def test_unreadable_and_missing_sheets(spark):
    src = make_sources(
        spark,
        {"wb/a.xlsx": [r for r in EDGE_ROWS if r[0] != "5G"]},
        sheets={"wb/a.xlsx": ["2G", "4G", "Summary"]},
        unreadable=["wb/broken.xlsx"],
    )
    lenient, strict = ReportRun(src), ReportRun(src, strict=True)
    lenient_codes = {(r.batch_id, r.code, r.severity) for r in lenient.diagnostics.collect()}
    assert ("wb/broken.xlsx", "workbook_unreadable", "error") in lenient_codes
    assert ("wb/a.xlsx", "sheet_missing", "warning") in lenient_codes
    assert lenient.reports.count() > 0
    strict_codes = {(r.batch_id, r.code, r.severity) for r in strict.diagnostics.collect()}
    assert ("wb/a.xlsx", "sheet_missing", "error") in strict_codes
    assert strict.reports.count() == 0


def test_only_reports_have_a_folder_for_every_workbook(spark):
    out = tempfile.mkdtemp(prefix="short-")
    job.publish(ReportRun(make_sources(spark, {"wb/a.xlsx": EDGE_ROWS, "wb/b.xlsx": SECOND})), out)
    split = {p.relative_to(out).parts[1] for p in Path(out).glob("combined/*/version=*/batch_id=*")}
    assert split == {"reports"}
    job.publish(ReportRun(make_sources(spark, {"wb/b.xlsx": EDGE_ROWS})), out)
    summary = read_published(spark, f"{out}/combined", "run_summary")
    assert {r.batch_id: r.total_source_rows for r in summary.collect()} == {"wb/a.xlsx": 25, "wb/b.xlsx": 25}
