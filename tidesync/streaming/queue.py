"""Draining the termination-notice queue as a stream.

Each micro-batch handles the notices that are neither acknowledged by an
earlier run nor handled earlier in the stream, by the rules of
:func:`tidesync.operators.notices.resolve_notices`, against the directory as
earlier micro-batches left it.  It records the handled notices (partitioned
by micro-batch), publishes the pruned directory as a new version and writes
the notices that removed nothing to the rejects table.  The stream's
checkpoint is the acknowledgement: a micro-batch replayed after a failure
finds its directory version complete and handles nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.operators import notices as nt
from tidesync.sinks.parquet import publish_version, write_once
from tidesync.sources.parquet import complete_versions, read_finished, read_parts, version_name
from tidesync.streaming.files import run_available

OUTCOME_COLUMNS = ["message_id", "instance_id", "hostname", "outcome", "removed_hostname"]


class QueueDrain:
    def __init__(
        self, spark: SparkSession, work: str, acked: DataFrame, console: DataFrame, directory: DataFrame
    ) -> None:
        self.spark, self.work = spark, work
        self.acked, self.console, self.directory = acked, console, directory
        self.handled_root = f"{work}/handled"
        self.directory_root = f"{work}/directory"
        self.rejects = f"{work}/rejects"

    def _handled_before(self, epoch_id: int) -> DataFrame | None:
        handled = read_parts(self.spark, self.handled_root)
        return None if handled is None else handled.where(F.col("epoch") < epoch_id)

    def _directory(self) -> DataFrame:
        versions = complete_versions(self.spark, self.directory_root)
        if not versions:
            return self.directory
        return read_finished(self.spark, f"{self.directory_root}/{version_name(versions[-1])}", self.directory.schema)

    def process(self, messages: DataFrame, epoch_id: int) -> None:
        version = epoch_id + 1
        if version in complete_versions(self.spark, self.directory_root):
            return
        pending = nt.pending_notices(messages, self.acked)
        before = self._handled_before(epoch_id)
        if before is not None:
            pending = pending.join(before.select("message_id"), "message_id", "left_anti")
        directory = self._directory()
        target = f"{self.handled_root}/epoch={epoch_id}"
        write_once(self.spark, nt.resolve_notices(pending, self.console, directory), target)
        resolved = read_finished(self.spark, target)
        removed = resolved.where(F.col("outcome") == "removed").select(F.col("removed_hostname").alias("hostname"))
        kept, _ = nt.prune_directory(directory, removed)
        write_once(
            self.spark,
            resolved.where(F.col("outcome") != "removed").select(*OUTCOME_COLUMNS),
            f"{self.rejects}/epoch={epoch_id}",
        )
        publish_version(self.spark, kept, self.directory_root, version)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        run_available(stream.writeStream.foreachBatch(self.process), checkpoint)

    def handled(self) -> DataFrame:
        """Every handled notice with its outcome, over all micro-batches."""
        return read_parts(self.spark, self.handled_root).select(*OUTCOME_COLUMNS)
