"""The 2G+4G merge against a plain-Python version on generated workbooks."""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from outagewise.config import AGE_BUCKETS
from outagewise.plans.reports import ReportRun
from tests.builders import make_sources

# Made-up zones and ids for generated rows; odd spellings included.
ZONES = ["BREVANDA", "vi_brevanda ", "HALDRIM", "FENWALD", "NOZONE", "ELSEWHERE", None, ""]
TYPES = ["SITE", " site", "SECTOR", "SMALL CELL", None, "OTHER"]
IDS = ["A", "B", "C", "A ", "a", "0", None, "N/A"]
AGES = [0.0, 0.5, 1.0, 3.99, 4.0, 11.0, 12.0, 24.0, 100.0, -1.0, None, float("nan")]
REGION = {"BREVANDA": "R1", "HALDRIM": "R2", "FENWALD": "R2"}


def _bucket(h):
    if h is None or math.isnan(h):
        return None
    for i, b in enumerate(AGE_BUCKETS):
        if b.lower <= h < b.upper:
            return i
    return None


def expected_site_cells(rows):
    """Plain-Python reading of the merge and the distinct-id cells."""
    site = []
    for tech, row_no, nss, zone, typ, hrs in rows:
        nss = None if nss in ("N/A",) else nss
        z = zone.strip().upper().replace("VI_", "") if zone not in (None, "") else None
        region = REGION.get(z)
        rank = _bucket(hrs)
        if region and z != "NOZONE" and (typ or "").strip().upper() == "SITE" and rank is not None:
            site.append((tech, row_no, nss, z, region, rank))
    ids = defaultdict(set)
    for tech, _, nss, *_ in site:
        if nss is not None and tech in ("2G", "4G"):
            ids[nss].add(tech)
    shared = {i for i, t in ids.items() if t == {"2G", "4G"}}
    out = [r for r in site if not (r[0] in ("2G", "4G") and r[2] in shared)]
    for i in shared:
        cands = [r for r in site if r[2] == i and r[0] in ("2G", "4G")]
        best = sorted(cands, key=lambda r: (-r[5], 0 if r[0] == "2G" else 1, r[1]))[0]
        out.append(("2G+4G",) + best[1:])
    cells = defaultdict(set)
    for tech, _, nss, z, region, rank in out:
        cell = cells[(z, tech, AGE_BUCKETS[rank].label)]
        if nss is not None:
            cell.add(nss)
    return {k: len(v) for k, v in cells.items()}


row = st.tuples(
    st.sampled_from(["2G", "4G", "5G"]),
    st.sampled_from(ZONES),
    st.sampled_from(TYPES),
    st.sampled_from(IDS),
    st.sampled_from(AGES),
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=40))
def test_site_cells_match_plain_python(spark, drawn):
    rows = []
    counters = defaultdict(lambda: 1)
    for tech, zone, typ, nss, hrs in drawn:
        counters[tech] += 1
        rows.append((tech, counters[tech], nss, zone, typ, hrs))
    src = make_sources(spark, {"wb/generated.xlsx": rows})
    run = ReportRun(src, combine=True)
    got = {
        (r.zone, r.tech, r.bucket): r.n
        for r in run.cells.where("report = 'Site'").collect()
    }
    assert got == expected_site_cells(rows)
