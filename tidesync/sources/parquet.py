"""Parquet scans, including roots that hold several snapshot versions.

A snapshot root holds one folder per version, ``v00000001``, ``v00000002``
and so on.  Every attempt to write a version has a folder of its own in there
and counts only once its ``_SUCCESS`` marker exists, which Spark's commit
protocol writes after every task's files are in place.  Readers take the
highest version with a finished attempt, so a failed or running write is never
seen and no folder is ever moved, which object stores cannot do at once.

Versions that have most rows in common may share them: such a version holds only
a note (``rows.json``) that says where its rows are and which of them it has.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidesync.sources import fs

VERSION_PREFIX = "v"
MARKER = "_SUCCESS"
ATTEMPT_PREFIX = "attempt-"
SHARED_ROWS = "rows.json"


def version_name(n: int) -> str:
    return f"{VERSION_PREFIX}{n:08d}"


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet at ``path``; with ``schema`` the files are not sampled.

    Declaring the schema keeps the plan stable when the folder is empty or new
    files carry extra columns.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def finished(spark: SparkSession, path: str) -> str | None:
    """The folder with the rows of a finished write to ``path``, None without one.

    That is ``path`` itself where Spark wrote it directly, else the attempt
    that finished first: a slow writer that ends later changes nothing.
    """
    if fs.exists(spark, f"{path}/{MARKER}"):
        return path
    attempts = [f"{path}/{name}" for name in fs.list_dirs(spark, path) if name.startswith(ATTEMPT_PREFIX)]
    ended = [(at, attempt) for attempt in attempts if (at := fs.modified(spark, f"{attempt}/{MARKER}")) is not None]
    return min(ended)[1] if ended else None


def read_finished(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Rows of the finished write to ``path``."""
    found = finished(spark, path)
    if found is None:
        raise FileNotFoundError(f"no finished write at {path}")
    note = fs.read_text(spark, f"{found}/{SHARED_ROWS}")
    if note is None:
        return read_table(spark, found, schema)
    shared = json.loads(note)
    return read_table(spark, shared["path"]).where(shared["where"]).select(*shared["columns"])


def read_parts(spark: SparkSession, root: str) -> DataFrame | None:
    """Rows of every finished write to a folder below ``root``, None without any.

    Folder names like ``epoch=3`` become a column.
    """
    parts = [finished(spark, f"{root}/{name}") for name in fs.list_dirs(spark, root) if "=" in name]
    found = [part for part in parts if part is not None]
    return spark.read.option("basePath", root).parquet(*found) if found else None


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers below ``root`` whose write finished, ascending."""
    out = []
    for name in fs.list_dirs(spark, root):
        if name.startswith(VERSION_PREFIX) and name[1:].isdigit():
            if finished(spark, f"{root}/{name}") is not None:
                out.append(int(name[1:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = complete_versions(spark, root)
    return versions[-1] if versions else None


def read_versioned(
    spark: SparkSession, root: str, schema: StructType | str | None = None
) -> DataFrame:
    """Rows of the highest complete version below ``root``.

    A root without any complete version gives an empty frame with ``schema``.
    A plain Parquet path (no version folders) is read as it is, so a table
    that was never published through versions can stand in for one.
    """
    latest = latest_version(spark, root)
    if latest is not None:
        return read_finished(spark, f"{root}/{version_name(latest)}", schema)
    if not fs.list_dirs(spark, root) and fs.exists(spark, root):
        return read_table(spark, root, schema)
    if schema is None:
        raise ValueError(f"no complete version below {root} and no schema given")
    return spark.createDataFrame([], schema)
