"""Applying refresh batches to a versioned snapshot, one version per batch.

The snapshot root holds one folder per applied batch (``v<batch_no>``); the
newest complete folder is the current table.  All pending batches are merged
in one pass, and their versions share the rows that they have in common, so
what is written grows with the table and the changes, not with the table times
the batches.  Versions are published in batch order: readers always see a whole
table, and a failed run leaves the last good version in place.  A rerun skips
every batch whose version is complete and resumes at the first one missing.
Row counts before each batch's merge and after each phase are kept next to the
versions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidesync.operators.phased import (
    DELETED,
    FROM,
    TO,
    PhaseCounts,
    check_batch,
    lacks_key,
    merge_batch,
    phased_versions,
)
from tidesync.sinks.parquet import overwrite_partitions, publish_shared_version, publish_version, write_table
from tidesync.sources import fs
from tidesync.sources.parquet import complete_versions, read_finished, version_name

AUDIT_SCHEMA = "batch_no int, phase string, n_rows bigint"


PHASES = ("before", "after_insert", "after_delete", "after_update")


def _record_counts(spark: SparkSession, root: str, batch_no: int, counts: Sequence[int]) -> None:
    rows = [{"batch_no": batch_no, "phase": p, "n_rows": n} for p, n in zip(PHASES, counts)]
    fs.write_text(spark, f"{root}/_audit/{version_name(batch_no)}.json", "\n".join(json.dumps(r) for r in rows))


def stage_batches(changes: DataFrame, path: str, batch: str = "batch_no") -> None:
    """Write change rows partitioned by batch, so each merge reads one folder.

    The rebalance hint clusters rows by batch for few files per folder, and
    lets adaptive execution split a batch that is too large for one task.
    """
    changes.hint("rebalance", batch).write.partitionBy(batch).parquet(path)


def apply_batches(
    spark: SparkSession,
    root: str,
    base: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    batch: str = "batch_no",
    op: str = "op",
    on_published: Callable[[int, int, list], None] | None = None,
    batches: Sequence[int] | None = None,
    seq: str | None = None,
    watch: Column | None = None,
    key_counts: dict | None = None,
    null_keys: str = "error",
) -> list[int]:
    """Merge every staged batch not yet published into the snapshot at ``root``.

    ``base`` is the table before the first batch, used while ``root`` holds
    no complete version.  ``changes`` holds change rows conformed to
    ``base``'s columns plus the change code and ``batch``.  The
    pending batches are validated in one aggregate before anything is
    written: a batch with two updates for one key stops the run.  With ``seq``, redelivered copies of one change count
    as that one change.

    ``null_keys`` says what becomes of rows without a key.  ``"error"`` stops
    the run before it writes if a pending change or ``base`` has any.
    ``"ignore"`` sets such changes aside in the table ``_rejects`` below
    ``root`` and leaves table rows without a key as they are.  ``"sql"``
    compares keys like SQL's ``NOT IN``: a delete without a key empties the
    table, and any delete removes the rows without one.

    The rows of all pending versions are written together, see
    :func:`tidesync.operators.phased.phased_versions`.  Only ``"sql"`` merges and
    writes the whole table once per batch.

    After each publish ``on_published(batch, n_rows, watched)`` receives the
    version's row count and its rows matching ``watch``.  ``key_counts`` (as returned by :func:`check_batch`) tells that
    the batches were already validated, with their key counts.  Returns the
    batches applied by this call.
    """
    if null_keys not in ("error", "ignore", "sql"):
        raise ValueError(f"unknown way to treat null keys: {null_keys}")
    if batches is None:
        batches = sorted(r[0] for r in changes.select(batch).distinct().collect())
    versions = complete_versions(spark, root)
    done = set(versions)
    pending = [b for b in batches if b not in done]
    if not pending:
        return []
    current = versions[-1] if versions else None
    if null_keys == "error" and current is None and not base.where(lacks_key(keys)).isEmpty():
        raise ValueError("the table has rows with a null key")
    changes = changes.where(F.col(batch).isin(pending))
    feed = changes
    if null_keys == "ignore":
        changes = changes.where(~lacks_key(keys))
    if key_counts is None or any(b not in key_counts for b in pending):
        check_batch(changes, keys, batch, op, seq, null_keys)
    if null_keys == "ignore":
        # Clustered by batch, so that not every task writes a file for every batch.
        overwrite_partitions(feed.where(lacks_key(keys)).hint("rebalance", batch), f"{root}/_rejects", [batch])
    table = read_finished(spark, f"{root}/{version_name(current)}", base.schema) if current is not None else base
    merge = _merge_one_by_one if null_keys == "sql" else _merge_together
    applied = []
    for b, n_rows, watched in merge(spark, root, table, changes, keys, batch, op, seq, pending, watch):
        applied.append(b)
        if on_published is not None:
            on_published(b, n_rows, watched)
    return applied


def _merge_together(
    spark: SparkSession, root: str, table: DataFrame, changes: DataFrame, keys: Sequence[str],
    batch: str, op: str, seq: str | None, pending: Sequence[int], watch: Column | None,
) -> Iterator[tuple[int, int, list]]:
    """Write the rows of all pending versions once, then publish each version."""
    path = f"{root}/_rows/{version_name(pending[0])}-{uuid.uuid4().hex[:12]}"
    write_table(phased_versions(table, changes, keys, batch, op, seq), path)
    rows = spark.read.parquet(path)
    spans = rows.groupBy(FROM, TO, DELETED).agg(F.count("*").alias("n"))
    # By how many rows each batch makes the table grow, and how many it deletes.
    none = F.lit(0).cast("long")

    def step(at: str, grows: Column, deleted: Column) -> Column:
        return F.struct(F.col(at).alias("at"), grows.alias("grows"), deleted.alias("deleted"))

    n = F.col("n")
    steps = spans.select(
        F.inline(F.array(step(FROM, n, none), step(TO, -n, F.when(F.col(DELETED), n).otherwise(none))))
    ).groupBy("at").agg(F.sum("grows").alias("grows"), F.sum("deleted").alias("deleted")).collect()
    seen = [] if watch is None else rows.where(watch).select(FROM, TO, F.struct(*table.columns).alias("row")).collect()
    before = table.count()
    for b in pending:
        after = sum(s["grows"] for s in steps if s["at"] <= b)
        deleted = sum(s["deleted"] for s in steps if s["at"] == b)
        _record_counts(spark, root, b, (before, after + deleted, after, after))
        if publish_shared_version(spark, root, b, path, f"{FROM} <= {b} AND {TO} > {b}", table.columns):
            yield b, after, [s["row"] for s in seen if s[FROM] <= b < s[TO]]
        before = after


def _merge_one_by_one(
    spark: SparkSession, root: str, table: DataFrame, changes: DataFrame, keys: Sequence[str],
    batch: str, op: str, seq: str | None, pending: Sequence[int], watch: Column | None,
) -> Iterator[tuple[int, int, list]]:
    """Merge and write the whole table for each batch, comparing keys as SQL does."""
    schema = table.schema
    for b in pending:
        counts, seen = PhaseCounts(), Observation("watched")
        merged = merge_batch(table, changes.where(F.col(batch) == b), keys, op, counts, seq, "sql")
        if watch is not None:
            merged = merged.observe(seen, F.collect_list(F.when(watch, F.struct(*schema.names))).alias("rows"))
        if publish_version(spark, merged, root, b):
            found = [n for _, n in counts.rows()]
            _record_counts(spark, root, b, found)
            yield b, found[-1], seen.get["rows"] if watch is not None else []
        table = read_finished(spark, f"{root}/{version_name(b)}", schema)


def audit_table(spark: SparkSession, root: str) -> DataFrame:
    """Counts recorded for every published batch: batch_no, phase, n_rows."""
    path = f"{root}/_audit"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return spark.read.schema(AUDIT_SCHEMA).json(path)
