"""Readers, writers and saved tables."""

from blotter.sources.tables import (
    InputTables,
    conform,
    read_inputs,
    read_table,
    trim_column_names,
)
from blotter.sources.store import (
    fingerprint,
    path_exists,
    save_table,
    shared_dir,
)

__all__ = [
    "InputTables", "conform", "read_inputs", "read_table", "trim_column_names",
    "fingerprint", "path_exists", "save_table", "shared_dir",
    
]
