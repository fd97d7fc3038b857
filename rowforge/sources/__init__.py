"""Readers and writers for line-oriented text, delimited files and Parquet tables."""

from rowforge.sources.files import (
    parse_delimited,
    scan_csv_infer,
    scan_csv_schema,
    scan_delimited,
    scan_encoded,
    scan_text,
    sink_delimited_text,
    write_table,
)

__all__ = [
    "parse_delimited",
    "scan_csv_infer",
    "scan_csv_schema",
    "scan_delimited",
    "scan_encoded",
    "scan_text",
    "sink_delimited_text",
    "write_table",
]
