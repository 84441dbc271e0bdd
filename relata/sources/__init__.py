"""Sources and sinks: typed reads, CSV loads by position, staged and repeatable writes."""

from relata.sources.csv import load_csv, write_csv
from relata.sources.sinks import (
    append_rows, create_table, overwrite, replace_all, write_staged,
)
from relata.sources.tables import read_table, read_tables, register_views, table_path

__all__ = [
    "load_csv", "write_csv", "append_rows", "create_table", "overwrite", "replace_all", "write_staged",
    "read_table", "read_tables", "register_views", "table_path",
]
