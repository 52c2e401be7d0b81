"""File stream sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidesync.sources import fs


def as_stream_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source can list.

    The source lists folders; a single file is addressed through a one-file
    glob (its last letter in brackets).
    """
    jfs, p = fs._fs_and_path(spark, path)
    if jfs.exists(p) and jfs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving below ``path``, oldest first.

    With ``max_files_per_trigger`` each micro-batch takes at most that many
    new files, which keeps micro-batches aligned with delivered batches when
    each batch lands as one file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_stream_path(spark, path))


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (``availableNow``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
