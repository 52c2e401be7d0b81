"""Folders grown by many small writes, rewritten into few planned files.

A compaction reads every file of a folder and writes the rows anew below
``_compacted``, a name that plain readers of the folder skip.  The list of the
files it replaces is written first; the new files count once their version is
complete.  :func:`read_compacted` takes the newest complete version and the
files added since, so a reader sees the old files or the new ones, never both,
and files appended during or after a compaction are not lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidesync.operators.layout import repartition_output
from tidesync.sinks.parquet import publish_version, write_once
from tidesync.sources.parquet import finished, latest_version, read_finished, read_table, version_name

COMPACTED = "_compacted"


def _replaced(spark: SparkSession, path: str, version: int) -> set[str]:
    listed = read_finished(spark, f"{path}/{COMPACTED}/_replaced/{version_name(version)}")
    return {row["file"] for row in listed.collect()}


def _read(
    spark: SparkSession, path: str, files: Sequence[str], version: int | None, schema: StructType | str | None
) -> DataFrame:
    """Rows of version ``version`` and of the plain ``files``."""
    reader = spark.read.option("basePath", path)
    reader = reader if schema is None else reader.schema(schema)
    if version is None:
        return reader.parquet(*files)
    compacted = read_finished(spark, f"{path}/{COMPACTED}/{version_name(version)}", schema)
    return compacted.unionByName(reader.parquet(*files)) if files else compacted


def _newer(spark: SparkSession, path: str, version: int | None) -> list[str]:
    files = read_table(spark, path).inputFiles()
    return files if version is None else sorted(set(files) - _replaced(spark, path, version))


def read_compacted(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """The rows of the folder at ``path``, each once, compacted or not."""
    version = latest_version(spark, f"{path}/{COMPACTED}")
    if version is None:
        return read_table(spark, path, schema)
    return _read(spark, path, _newer(spark, path, version), version, schema)


def one_file_each(df: DataFrame, by: str, rows_per_file: int | None = None) -> DataFrame:
    """Lay rows out so that a write gives each value of ``by`` one file of its
    own, or one for every ``rows_per_file`` rows.

    The driver plans one entry for each value, so ``by`` should have no more
    values than a folder should have files.
    """
    counts = df.groupBy(F.col(by).alias("__value")).agg(F.count("*").alias("__rows")).orderBy("__value").collect()
    plan, total = [], 0
    for value, rows in counts:
        files = -(-rows // rows_per_file) if rows_per_file else 1
        plan.append((value, total, files))
        total += files
    if not plan:
        return df
    kind = df.schema[by].dataType.simpleString()
    planned = df.sparkSession.createDataFrame(plan, f"__value {kind}, __first int, __files int")
    joined = df.join(F.broadcast(planned), F.col(by).eqNullSafe(F.col("__value")))
    file = F.col("__first") + F.pmod(F.xxhash64(*df.columns), F.col("__files")).cast("int")
    return joined.repartitionById(total, file).select(*df.columns)


def compact(
    spark: SparkSession,
    path: str,
    by: str | None = None,
    files: int | None = None,
    rows_per_file: int | None = None,
    schema: StructType | str | None = None,
) -> int:
    """Rewrite the folder at ``path`` into few files; no row changes.

    With ``by`` each value of that column gets a file of its own (more with
    ``rows_per_file``), otherwise the rows are dealt over ``files`` files.
    Returns the number of the new version.  The replaced files stay where they
    are, for readers that still use them.
    """
    if (by is None) == (files is None):
        raise ValueError("give either by or files")
    root = f"{path}/{COMPACTED}"
    current = latest_version(spark, root)
    version = (current or 0) + 1
    listed = f"{root}/_replaced/{version_name(version)}"
    if finished(spark, listed) is None:
        present = read_table(spark, path).inputFiles()
        write_once(spark, spark.createDataFrame([(file,) for file in present], "file string").coalesce(1), listed)
    # An attempt that failed after listing its files is taken up with the same ones.
    wanted = _replaced(spark, path, version) - (_replaced(spark, path, current) if current else set())
    rows = _read(spark, path, sorted(wanted), current, schema)
    laid_out = one_file_each(rows, by, rows_per_file) if by else repartition_output(rows, files)
    publish_version(spark, laid_out, root, version)
    return version


def file_counts(rows: DataFrame, by: str | None = None) -> DataFrame:
    """How many files hold the rows of a folder, and how many rows there are,
    for each value of ``by``."""
    stored = rows.select(*([by] if by else []), F.input_file_name().alias("__file"))
    return stored.groupBy(*([by] if by else [])).agg(
        F.countDistinct("__file").cast("int").alias("n_files"), F.count("*").alias("n_rows")
    )
