"""Periods of downtime against plain Python on made-up snapshots."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace

from outagewise.operators.downtime import (
    long_outage_alerts,
    monthly_downtime,
    reported_outages,
    site_downtime,
    site_periods,
)
from outagewise.plans import job
from outagewise.plans.reports import ReportRun
from outagewise.sources.tables import SCHEMAS
from outagewise.streaming import LandingProcessor
from tests.builders import TEST_ZONES, make_sources

START = dt.datetime(2026, 9, 20)


def plain(reports):
    """Outages of one site from (start, snapshot, workbook), joined one after the other."""
    outages = []
    for start, end, workbook in sorted(reports):
        if outages and start <= outages[-1][1]:
            outages[-1][1] = max(outages[-1][1], end)
            outages[-1][2].add(workbook)
        else:
            outages.append([start, end, {workbook}])
    return [(a, b, len(books), (b - a) / dt.timedelta(hours=1)) for a, b, books in outages]


def plain_months(reports):
    """Sites and minutes per month, zone and technology, minute by minute."""
    minutes = {}
    for (site, tech, zone), periods in reports.items():
        for start, end in periods:
            at = start
            while at < end:
                month = at.date().replace(day=1)
                minutes.setdefault((month, zone, tech), {}).setdefault(site, set()).add(at)
                at += dt.timedelta(minutes=1)
    return {key: (len(sites), sum(map(len, sites.values()))) for key, sites in minutes.items()}


def test_months_match_counted_minutes(spark):
    rng = random.Random(3)
    reports, rows = {}, []
    for _ in range(150):
        site, tech, zone = rng.choice("0AB"), rng.choice(["2G", "4G"]), rng.choice(["BREVANDA", "FENWALD", "NOZONE", "ELSEWHERE", None])
        end = dt.datetime(2026, 10, 1) + dt.timedelta(hours=rng.randrange(-60, 60))
        start = end - dt.timedelta(minutes=rng.choice([0, 30, 1000, 3000]))
        rows.append((site, tech, zone, start, end))
        if zone in ("BREVANDA", "FENWALD"):
            reports.setdefault((site, tech, zone), []).append((start, end))
    long_ago = (dt.datetime(2026, 5, 31, 23, 59), dt.datetime(2026, 8, 1))
    rows.append(("A", "5G", "FENWALD", *long_ago))
    reports["A", "5G", "FENWALD"] = [long_ago]
    outages = spark.createDataFrame(rows * 2, "nss_id string, tech string, zone string, started_at timestamp, last_seen_at timestamp")
    zones = spark.createDataFrame([*TEST_ZONES, ("NOZONE", "R1")], SCHEMAS["zone_regions"])
    found = monthly_downtime(outages, zones).collect()
    got = {(r.month, r.zone, r.tech): (r.sites, round(r.hours * 60, 6)) for r in found}
    assert len(got) == len(found) and got == plain_months(reports)
    assert {(r.zone, r.region) for r in found} == {("BREVANDA", "R1"), ("FENWALD", "R2")}


def test_outages_match_plain_joining(spark):
    rng = random.Random(2)
    workbooks, snapshots, starts, expected = {}, {}, {}, {}
    for number in range(40):
        path = f"wb/{number}.xlsx"
        snapshots[path] = START + dt.timedelta(hours=rng.randrange(1500))
        workbooks[path] = []
        for row_no in range(2, 14):
            tech, site = rng.choice(["2G", "4G"]), rng.choice(["0", "0", "A", "a", "N/A", None])
            kind = rng.choice([" site ", "SITE", "SECTOR"])
            since = rng.choice([None, snapshots[path], snapshots[path] - dt.timedelta(minutes=rng.randrange(-90, 6000))])
            workbooks[path].append((tech, row_no, site, "BREVANDA", kind, 1.0))
            starts[path, tech, row_no] = since
            if site not in (None, "N/A") and kind != "SECTOR" and since and since <= snapshots[path]:
                expected.setdefault((site, tech), []).append((since, snapshots[path], path))
    source = make_sources(spark, workbooks)
    rows = spark.createDataFrame(
        [(*r[:9], starts[r.batch_id, r.sheet, r.row_no], *r[10:]) for r in source.rows.collect()] * 2, SCHEMAS["outage_rows"]
    )
    listing = spark.createDataFrame(
        [(path, 1, at, at) for path, at in snapshots.items()], SCHEMAS["workbook_files"]
    )
    found = site_downtime(site_periods(reported_outages(rows, ReportRun(source).status, listing))).collect()
    got = {}
    for r in sorted(found, key=lambda r: r.started_at):
        got.setdefault((r.nss_id, r.tech), []).append((r.started_at, r.last_seen_at, r.workbooks, r.hours))
    assert got == {site: plain(reports) for site, reports in expected.items()}


def plain_alerts(reports):
    """(start, alert) of the outages in (start, snapshot, workbook) that a snapshot shows after a day."""
    day = dt.timedelta(hours=24)
    for start, last, _, _ in plain(reports):
        late = [seen for _, seen, _ in reports if start + day <= seen <= last]
        if late:
            yield start, min(late)


def test_alerts_match_plain_search(spark):
    rng = random.Random(5)
    reports = {}
    for number in range(300):
        seen = START + dt.timedelta(hours=rng.randrange(2000))
        since = seen - dt.timedelta(hours=rng.choice([0, 1, 12, 24, 24, 30, 900]))
        reports.setdefault((rng.choice("000AB"), rng.choice(["2G", "4G"])), []).append((since, seen, number))
    rows = [(str(n), *site, since, seen, 1) for site, found in reports.items() for since, seen, n in found]
    schema = "batch_id string, nss_id string, tech string, started_at timestamp, last_seen_at timestamp, workbooks long"
    alerts = sorted(tuple(r) for r in long_outage_alerts(spark.createDataFrame(rows, schema)).collect())
    assert alerts == sorted((*site, *alert) for site, found in reports.items() for alert in plain_alerts(found))
    assert len(alerts) > 5


def test_late_and_replaced_workbooks_correct_alerts(spark, tmp_path):
    hour = dt.timedelta(hours=1)
    # Made-up uploads in order: path, hour of the snapshot, hour since which site A is down.
    uploads = [("c", 60, 30), ("a", 20, 0), ("b", 35, 20), ("c", 60, 50), ("c", 60, 50)]
    expected = [[(30, 60)], [(30, 60)], [(0, 35)], [(0, 35)], [(0, 35)]]
    now = {}

    def load():
        sources = make_sources(spark, {p: [("2G", 2, "A", "BREVANDA", "SITE", 1.0)] for p in now})
        rows = [(*r[:9], START + now[r.batch_id] * hour, *r[10:]) for r in sources.rows.collect()]
        return replace(sources, rows=spark.createDataFrame(rows, SCHEMAS["outage_rows"]))

    process = LandingProcessor(load, str(tmp_path), write=job.publish_sites)
    for number, ((path, taken, since), alerts) in enumerate(zip(uploads, expected, strict=True)):
        now[path] = since
        landed = [(path, 1, START + number * hour, START + taken * hour)]
        process(spark.createDataFrame(landed, SCHEMAS["workbook_files"]), number)
        found = long_outage_alerts(job.published_sites(spark, str(tmp_path), "site_periods")).collect()
        assert [((r.started_at - START) / hour, (r.alerted_at - START) / hour) for r in found] == alerts
