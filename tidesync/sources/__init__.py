"""Scans: Parquet tables and versioned snapshot roots, catalog tables, JDBC."""

from tidesync.sources.catalog import register_table, scan_catalog
from tidesync.sources.jdbc import scan_jdbc
from tidesync.sources.parquet import (
    complete_versions,
    latest_version,
    read_table,
    read_versioned,
)

__all__ = [
    "complete_versions",
    "latest_version",
    "read_table",
    "read_versioned",
    "register_table",
    "scan_catalog",
    "scan_jdbc",
]
