"""Readers and writers: raw Parquet tables, CSV exports, stored tables and models."""

from retentio.sources.tables import SCHEMAS, RawTables, read_table, table_path

__all__ = ["SCHEMAS", "RawTables", "read_table", "table_path"]
