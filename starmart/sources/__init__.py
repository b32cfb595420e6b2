"""Readers and writers for the raw, silver, gold and analytics tables."""

from starmart.sources.tables import (
    read_raw,
    read_table,
    write_table,
    land_csv,
    land_parquet,
    land_jsonl,
    read_landed_csv,
    read_csv,
    text_schema,
    write_csv,
    write_partitioned,
)
from starmart.sources.versioned import VersionedGroup, VersionedTable
from starmart.sources.workspace import Workspace, workspace_root

__all__ = [
    "read_raw",
    "read_table",
    "write_table",
    "land_csv",
    "land_parquet",
    "land_jsonl",
    "read_landed_csv",
    "read_csv",
    "text_schema",
    "write_csv",
    "write_partitioned",
    "VersionedGroup",
    "VersionedTable",
    "Workspace",
    "workspace_root",
]
