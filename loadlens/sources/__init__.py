"""Readers and writers: declared Parquet tables, CSV, JSON and the versioned store."""

from loadlens.sources.tables import SCHEMAS, read_table, range_scan, table_path
from loadlens.sources.store import TableStore

__all__ = ["SCHEMAS", "read_table", "range_scan", "table_path", "TableStore"]
