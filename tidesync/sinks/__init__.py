"""Sinks: appends, versioned snapshot publishing, partition overwrites, copies."""

from tidesync.sinks.parquet import (
    append,
    copy_dataset,
    overwrite_partitions,
    publish_version,
    write_table,
)

__all__ = ["append", "copy_dataset", "overwrite_partitions", "publish_version", "write_table"]
