"""Readers for tables, landed files and broker topics, bounded or streaming."""

from riverbank.sources.files import read_csv_files, read_csv_table, read_json_files, read_text_lines
from riverbank.sources.tables import read_table

__all__ = [
    "read_csv_files",
    "read_csv_table",
    "read_json_files",
    "read_text_lines",
    "read_table",
]
