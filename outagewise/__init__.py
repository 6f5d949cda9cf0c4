"""Outage ageing reports on Spark.

The package turns decoded outage workbooks (one snapshot of mobile-network
outages per workbook, one sheet per technology) into ageing cross-tabs: how
many sites, sectors and small cells are down in each zone, by technology and
by how long they have been down.  Every operator is a function from
DataFrames to a DataFrame, so one job handles one workbook or thousands.

Subpackages:

* ``sources``   – table readers with declared schemas, the workbook decoder
  and the partitioned report sink.
* ``functions`` – column expressions: zone cleaning, asset types, age buckets.
* ``operators`` – ingest and validation, tagging, the 2G+4G merge, cross-tabs,
  diagnostics, archived-report loading and refresh selection.
* ``plans``     – end-to-end report builds and the batch job that publishes them.
* ``streaming`` – the same builds driven by a stream of landing workbooks.
"""

from outagewise.config import AGE_BUCKETS, REPORTS, ReportDefinition

__all__ = ["AGE_BUCKETS", "REPORTS", "ReportDefinition"]
