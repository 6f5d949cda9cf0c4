"""Changes between snapshots against plain Python on made-up states."""

from __future__ import annotations

import datetime as dt
import random

from outagewise.config import AGE_BUCKETS
from outagewise.operators.snapshots import snapshot_changes

LABELS = [bucket.label for bucket in AGE_BUCKETS]


def plain(workbooks, rows):
    """Compare the states of all sites, snapshot by snapshot."""
    changes = set()
    for tech in ("2G", "4G"):
        times = sorted({at for path, (at, ids) in workbooks.items() if ids})
        states = []
        for time in times:
            state = {}
            for path, row_tech, site, kind, rank in rows:
                at, ids = workbooks[path]
                if ids and at == time and row_tech == tech and site is not None and kind == "SITE":
                    state[site] = max(state.get(site, -1), -1 if rank is None else rank)
            states.append(state)
        for time, old, new in zip(times[1:], states, states[1:]):
            for site in old.keys() | new.keys():
                a, b = old.get(site), new.get(site)
                if a != b:
                    change = "down" if a is None else "restored" if b is None else "moved"
                    buckets = [None if rank in (None, -1) else LABELS[rank] for rank in (a, b)]
                    changes.add((time, tech, site, change, *buckets))
    return changes


def test_changes_match_plain_comparison(spark):
    rng = random.Random(4)
    start = dt.datetime(2026, 9, 20)
    workbooks = {f"wb/{n}.xlsx": (start + dt.timedelta(hours=rng.randrange(12)), n % 5 > 0) for n in range(14)}
    rows = [
        (path, rng.choice(["2G", "4G"]), rng.choice(["0", "A", "a", "B", None]), rng.choice(["SITE", "SITE", "SECTOR"]), rng.choice([None, 0, 1, 4]))
        for path in workbooks
        for _ in range(rng.randrange(6))
    ]
    tagged = spark.createDataFrame(rows * 2, "batch_id string, tech string, nss_id string, asset_type string, bucket_rank int")
    status = spark.createDataFrame(
        [(path, tech, ids) for path, (_, ids) in workbooks.items() for tech in ("2G", "4G")], "batch_id string, tech string, has_id boolean"
    )
    listing = spark.createDataFrame([(path, at) for path, (at, _) in workbooks.items()], "path string, snapshot_at timestamp")
    found = [tuple(r) for r in snapshot_changes(tagged, status, listing).collect()]
    assert {change for _, _, _, change, *_ in found} == {"down", "restored", "moved"}
    assert len(found) == len(set(found)) and set(found) == plain(workbooks, rows)
