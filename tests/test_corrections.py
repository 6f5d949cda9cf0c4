"""Faults of uploads and ids found by site name, on small made-up workbooks."""

from __future__ import annotations

from outagewise.operators.corrections import repair_site_ids, upload_corrections
from tests.builders import HEADERS, make_sources


def test_faults_name_what_to_correct(spark):
    good = ("2G", 2, "A", "BREVANDA", "SITE", 5.0)
    source = make_sources(
        spark,
        {
            "good.xlsx": [good, ("4G", 2, "A", "BREVANDA", "SITE", None, "N/A")],
            "bad.xlsx": [good, (" 4g", 7, "A", "BREVANDA", "SITE", None, "two days"), ("Notes", 3, "A", None, None, None, "x")],
        },
        sheets={"bad.xlsx": ["2G", " 4g", "4G ", "Notes"]},
        headers={("bad.xlsx", "2G"): [" nss_id", None, "Nss_ID", " ZONE ", "SITE/SECTOR"], ("bad.xlsx", "4G "): HEADERS},
        unreadable=["broken.xlsx"],
    )
    found = upload_corrections(source.listing, source.sheets, source.rows.union(source.rows)).collect()
    assert all(r.batch_id == "bad.xlsx" for r in found)
    assert sorted(tuple(r)[1:] for r in found if r.found is not None) == [
        (" 4g", "ageing", 7, "number", "two days"),
        (" 4g", "sheet", 0, "4G", " 4g"),
        ("2G", "header", 1, "NSS_ID", " nss_id"),
        ("4G ", "sheet", 0, "4G", "4G "),
    ]
    assert sorted(tuple(r)[1:5] for r in found if r.found is None) == [
        ("", "sheet", 0, "5G"),
        ("2G", "header", 1, "AGEING in Hrs"),
    ]


def test_ids_are_found_by_name_if_rows_agree(spark):
    cases = [
        # own id, site name, expected id and source
        (" a1 ", "North", "A1", "own"),
        ("A1", None, "A1", "own"),
        ("0", " NORTH ", "A1", "name"),
        (None, "north", "A1", "name"),
        ("n/a", "South", None, None),
        ("B1", "South", "B1", "own"),
        ("B2", "south", "B2", "own"),
        (None, "Nowhere", None, None),
        (None, None, None, None),
        ("C1", "nan", "C1", "own"),
        ("", "NaN", None, None),
        (None, "  ", None, None),
    ]
    schema = "batch_id string, sheet string, row_no long, nss_id string, site_name string"
    rows = [(f"wb/{n % 3}.xlsx", "4G", n, own, name) for n, (own, name, _, _) in enumerate(cases)]
    # A sheet that doesn't load gives no ids.
    rows.append(("wb/0.xlsx", "5G", 99, "X", "Nowhere"))
    status = spark.createDataFrame(
        [(f"wb/{n}.xlsx", tech, "loaded" if tech == "4G" else "failed") for n in range(3) for tech in ("4G", "5G")],
        "batch_id string, tech string, status string",
    )
    found = repair_site_ids(spark.createDataFrame(rows * 2, schema), status).collect()
    assert len(found) == len(cases)
    assert {r.row_no: (r.site_id, r.source) for r in found} == {n: case[2:] for n, case in enumerate(cases)}
