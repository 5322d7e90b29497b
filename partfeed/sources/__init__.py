"""Readers and writers: parquet tables, delimited feed files, category lists."""
from partfeed.sources.tables import read_table, select_text_columns

__all__ = [
    "read_table",
    "select_text_columns",
]
