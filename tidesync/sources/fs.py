"""Thin access to the Hadoop file system that Spark itself writes through.

Only metadata operations live here (listing version folders, testing for a
completion marker, creating an empty marker, small notes about a table).  They go through Hadoop's
``FileSystem`` so they work the same on local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty if ``path`` is missing."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, replacing one that exists."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def modified(spark: SparkSession, path: str) -> int | None:
    """When ``path`` was last written, in milliseconds; None if it is missing."""
    fs, p = _fs_and_path(spark, path)
    return fs.getFileStatus(p).getModificationTime() if fs.exists(p) else None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing one that exists."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; None if it is missing."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode("utf-8")
    finally:
        source.close()
