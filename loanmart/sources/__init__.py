"""Sources and sinks: the delivered extract, update feed and reference tables, and layer stores."""

from loanmart.sources.extract import (
    SOURCE_COLUMNS,
    SOURCE_SCHEMA,
    UPDATE_COLUMNS,
    read_extract,
    read_label_definitions,
    read_run_requests,
    read_source_csv,
    read_updates,
    table_path,
)
from loanmart.sources.stores import SnapshotNotFound, SnapshotStore

__all__ = [
    "SOURCE_COLUMNS",
    "SOURCE_SCHEMA",
    "UPDATE_COLUMNS",
    "SnapshotNotFound",
    "SnapshotStore",
    "read_extract",
    "read_label_definitions",
    "read_run_requests",
    "read_source_csv",
    "read_updates",
    "table_path",
]
