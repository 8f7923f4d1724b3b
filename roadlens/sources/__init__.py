"""Schemas, readers and writers."""

from roadlens.sources.files import copy_table, read_csv_text, write_csv
from roadlens.sources.readers import DataDir, read_crash_reports, read_typed
from roadlens.sources.versioned import current_version, publish, read_current

__all__ = [
    "DataDir",
    "copy_table",
    "current_version",
    "publish",
    "read_crash_reports",
    "read_csv_text",
    "read_current",
    "read_typed",
    "write_csv",
]
