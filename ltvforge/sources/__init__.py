"""Readers and writers: Parquet tables, CSV exports, lookup files, SQL."""

from ltvforge.sources.sinks import append_table, drop_table, replace_partition, replace_rolling_table, replace_table, table_exists, written_table
from ltvforge.sources.tables import read_table

__all__ = [
    "append_table", "drop_table", "read_table", "replace_partition", "replace_rolling_table", "replace_table", "table_exists", "written_table",
]
