"""Readers and writers: project tables, workbook files and the report sink."""

from outagewise.sources.tables import (
    SCHEMAS,
    OutageSources,
    load_sources,
    read_table,
)

__all__ = ["SCHEMAS", "OutageSources", "load_sources", "read_table"]
