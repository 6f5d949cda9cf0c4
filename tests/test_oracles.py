"""Every query against its DuckDB formulation, on the small and the odd tables."""

from __future__ import annotations

import pytest

from outagewise.plans import catalog
from outagewise.plans.oracles import oracle_queries
from tests.compare import canonical, diff, duckdb_rows, spark_rows

SQL = oracle_queries()
# Queries that write tables or run streams are slower; check them on one folder.
WRITING = {"report_sink", "stream_outage_ageing_reports", "stream_workbook_ingest"}
CASES = [(name, "odd") for name in SQL] + [
    (name, "sf0.001") for name in SQL if name not in WRITING
]


@pytest.mark.parametrize("name,folder", CASES)
def test_matches_sql(spark, data_dir, name, folder):
    path = f"{data_dir}/{folder}"
    expected_cols, expected = duckdb_rows(path, SQL[name])
    actual_cols, actual = spark_rows(getattr(catalog, name)(spark, path))
    assert actual_cols == expected_cols
    a, b = canonical(expected), canonical(actual)
    assert a == b, diff(a, b)
