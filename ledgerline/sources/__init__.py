"""Readers and writers: Parquet tables, CSV, text lines, JDBC databases and catalog tables."""

from ledgerline.sources.files import (
    NULL_TOKENS,
    read_csv,
    read_csv_null_tokens,
    read_lines,
    read_parquet,
    write_csv,
    write_lines,
    write_parquet,
    write_table,
)
from ledgerline.sources.tables import read_table, require_columns

__all__ = [
    "NULL_TOKENS",
    "read_csv",
    "read_csv_null_tokens",
    "read_lines",
    "read_parquet",
    "read_table",
    "require_columns",
    "write_csv",
    "write_lines",
    "write_parquet",
    "write_table",
]
