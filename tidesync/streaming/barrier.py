"""Whole batches out of a stream that may deliver a batch in several pieces.

A job whose rules compare batches must not see half of one.  The newest batch
of a micro-batch may still be arriving, so its rows are held back in a small
table until a later batch shows up or the run ends; all other rows are passed
on.  What is passed on has a number that grows, and a replayed micro-batch
passes on the same rows under the same number, so a job that skips numbers it
has finished handles every row once.  The job may use the rows as often as it likes:
they come from a copy of the micro-batch or from the small table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.sinks.parquet import publish_version
from tidesync.sources import fs
from tidesync.sources.parquet import latest_version, read_finished, version_name
from tidesync.streaming.files import run_available


class WholeBatches:
    """Passes rows on to ``handle(rows, number)`` in whole batches.

    Batches arrive in ascending order.  A row that comes after its batch was
    passed on goes with the next ones.  ``work`` belongs to this stream alone.
    """

    def __init__(
        self, spark: SparkSession, work: str, batch: str, handle: Callable[[DataFrame, int], None]
    ) -> None:
        self.spark, self.work, self.batch, self.handle = spark, work, batch, handle

    def _held(self, version: int) -> DataFrame:
        return read_finished(self.spark, f"{self.work}/{version_name(version)}")

    def _ended(self, version: int) -> str:
        return f"{self.work}/_ended-{version_name(version)}"

    def _pass_on_held(self, version: int) -> None:
        self.handle(self._held(version), 2 * version - 1)

    def process(self, rows: DataFrame, epoch_id: int) -> None:
        """Handle one micro-batch; its version of the held rows is ``epoch_id + 1``."""
        if epoch_id:
            if fs.exists(self.spark, self._ended(epoch_id)):
                # A run ended here: its last batch counts as whole, also if handling it was cut short.
                self._pass_on_held(epoch_id)
            else:
                rows = self._held(epoch_id).unionByName(rows)
        # Spark reads a micro-batch from its source again for each use, so one copy serves them all.
        rows = rows.persist()
        try:
            newest = F.lit(rows.agg(F.max(self.batch)).first()[0])
            open_batch = F.coalesce(F.col(self.batch) == newest, F.lit(False))
            publish_version(self.spark, rows.where(open_batch), self.work, epoch_id + 1)
            whole = rows.where(~open_batch)
            if not whole.isEmpty():
                self.handle(whole, 2 * epoch_id)
        finally:
            rows.unpersist()

    def finish(self) -> None:
        """Pass on the batch held back last: nothing more of it will come."""
        version = latest_version(self.spark, self.work)
        if version is not None:
            if not fs.exists(self.spark, self._ended(version)):
                fs.touch(self.spark, self._ended(version))
            self._pass_on_held(version)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Process everything available; the last batch counts as whole then."""
        run_available(stream.writeStream.foreachBatch(self.process), checkpoint)
        self.finish()
