"""Readers and writers: Parquet tables, CSV folders and JSON array files."""

from tesela.sources.schemas import SCHEMAS, schema_of
from tesela.sources.tables import read_table, read_tables

__all__ = ["SCHEMAS", "schema_of", "read_table", "read_tables"]
