"""Readers with declared schemas, and the sinks the jobs publish to."""

from ledgerline.sources.tables import read_csv, read_sheet_export, read_table
from ledgerline.sources.sinks import (
    read_changelog_latest,
    write_batch_partition,
    write_json_lines,
    write_table,
)

__all__ = [
    "read_csv",
    "read_table",
    "read_sheet_export",
    "read_changelog_latest",
    "write_batch_partition",
    "write_json_lines",
    "write_table",
]
