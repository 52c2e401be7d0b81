"""Parquet writers.

``publish_version`` is how snapshots are replaced: the new rows go to a new
version folder, and readers switch to it only when Spark's commit marker is in
place.  Overwriting the folder being read would delete the input files before
the job has read them, and a failed overwrite would leave no readable table.

Writes that must land exactly once (versions, per-batch and per-micro-batch
folders) go to an attempt folder of their own, which counts from the moment
Spark marks it as complete.  Nothing is moved or deleted: a failed attempt
stays where it is, and readers (:func:`tidesync.sources.parquet.read_finished`)
skip it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.sources import fs
from tidesync.sources.parquet import ATTEMPT_PREFIX, MARKER, SHARED_ROWS, finished, version_name


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder (fails if it exists)."""
    df.write.mode("errorifexists").parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Add Parquet files to ``path``; files already there are left as they are.

    The plan's own partitioning decides the file count (adaptive execution
    merges small partitions); shape it first with
    :func:`tidesync.operators.layout.repartition_output` or
    :func:`tidesync.operators.layout.coalesce_output` when a count is wanted.
    """
    df.write.mode("append").parquet(path)


def publish_version(spark: SparkSession, df: DataFrame, root: str, version: int) -> bool:
    """Write ``df`` as version ``version`` of the snapshot at ``root``.

    Returns False without writing when that version is already complete, so
    a rerun after a failure never applies a batch twice.
    """
    return write_once(spark, df, f"{root}/{version_name(version)}")


def publish_shared_version(
    spark: SparkSession, root: str, version: int, rows: str, where: str, columns: Sequence[str]
) -> bool:
    """Publish those rows of the Parquet table ``rows`` that meet ``where`` as a version."""
    return share_rows(spark, f"{root}/{version_name(version)}", rows, where, columns)


def share_rows(spark: SparkSession, path: str, rows: str, where: str, columns: Sequence[str]) -> bool:
    """Let ``path`` stand for those rows of the Parquet table ``rows`` that meet ``where``.

    Nothing is copied, so ``rows`` must stay as it is.  Returns False when ``path``
    is already complete.
    """
    if finished(spark, path) is not None:
        return False
    attempt = f"{path}/{ATTEMPT_PREFIX}{uuid.uuid4().hex[:12]}"
    note = {"path": rows, "where": where, "columns": list(columns)}
    fs.write_text(spark, f"{attempt}/{SHARED_ROWS}", json.dumps(note))
    fs.touch(spark, f"{attempt}/{MARKER}")
    return True


def write_once(spark: SparkSession, df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` unless a complete write is already there.

    The rows go to a fresh attempt folder in ``path``, which readers take once
    Spark has committed it, so a rerun lands every row exactly once.  Returns
    False when skipped.
    """
    if finished(spark, path) is not None:
        return False
    attempt = f"{path}/{ATTEMPT_PREFIX}{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(attempt)
    if not fs.exists(spark, f"{attempt}/{MARKER}"):
        fs.touch(spark, f"{attempt}/{MARKER}")
    return True


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Partitions that ``df`` does not touch keep their files.  Nulls get a
    partition of their own.  Folders are named by derived columns
    (``<column>_part``) and the columns themselves stay in the files, because
    a folder name cannot tell an empty text from a null.
    """
    folders = {f"{c}_part": F.concat(F.lit("is-"), F.col(c).cast("string")) for c in partition_by}
    (
        df.withColumns(folders)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*folders)
        .parquet(path)
    )


def copy_dataset(spark: SparkSession, source: str, target: str, schema=None) -> None:
    """Copy every Parquet file below ``source``, at any depth, into ``target``.

    Rows are read with recursive file lookup, so folder names such as
    ``batch_no=7`` are not turned into columns; values already stored in the
    files are kept as they are.  The copy is one distributed read and write.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    reader.parquet(source).write.mode("append").parquet(target)
