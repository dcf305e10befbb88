"""Readers and writers: raw tables, headered text files and stored daily series."""

from citypulse.sources.tables import RAW_SCHEMAS, read_table, read_tables
from citypulse.sources.text import read_csv, read_indicator_csv, read_series, union_all, write_series

__all__ = [
    "RAW_SCHEMAS",
    "read_csv",
    "read_indicator_csv",
    "read_series",
    "read_table",
    "read_tables",
    "union_all",
    "write_series",
]
