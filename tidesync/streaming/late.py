"""How far late changes come behind, measured while the feed streams in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidesync.functions.changes import is_valid_op
from tidesync.sinks.parquet import publish_version, write_once
from tidesync.sources.parquet import latest_version, read_finished, read_parts, version_name
from tidesync.streaming.barrier import WholeBatches


class LateLag:
    """Late changes with the newer change that made each one late.

    A change is late when an earlier batch held a change of its key with a
    higher sequence number.  The newest change of every key is kept as a
    versioned table (``newest``), the late ones are appended to ``late``; both
    are written once for each group of batches, so a restart reports nothing
    twice.  Copies of a change come in the same batch and count once.
    """

    def __init__(
        self,
        spark: SparkSession,
        work: str,
        keys: Sequence[str],
        seq: str = "change_seq",
        batch: str = "batch_no",
        time_col: str = "changed_at",
        op: str = "op",
    ) -> None:
        self.spark, self.work, self.keys = spark, work, list(keys)
        self.seq, self.batch, self.time_col, self.op = seq, batch, time_col, op
        self.newest_root, self.late_root = f"{work}/newest", f"{work}/late"

    def process(self, changes: DataFrame, number: int) -> None:
        """Measure the changes of whole batches; a finished number is skipped."""
        last = latest_version(self.spark, self.newest_root)
        if last is not None and last > number:
            return
        columns = [*self.keys, self.seq, self.batch, self.time_col]
        rows = changes.where(is_valid_op(self.op)).select(*columns).dropDuplicates([self.seq])
        # One row per key and batch: the newest change that the batch brought for the key.
        brought = rows.groupBy(*self.keys, self.batch).agg(F.max(F.struct(self.seq, self.batch, self.time_col)).alias("top"))
        earlier = Window.partitionBy(*self.keys).orderBy(self.batch).rowsBetween(Window.unboundedPreceding, -1)
        measured = rows.join(
            brought.select(*self.keys, self.batch, F.max("top").over(earlier).alias("newer")), [*self.keys, self.batch]
        )
        newest = brought.select(*self.keys, "top")
        if last is not None:
            known = read_finished(self.spark, f"{self.newest_root}/{version_name(last)}")
            measured = measured.join(known, self.keys, "left").withColumn("newer", F.greatest("newer", "top"))
            newest = known.unionByName(newest)
        newer = F.col("newer")
        late = measured.where(newer[self.seq] > F.col(self.seq)).select(
            self.seq,
            *self.keys,
            self.batch,
            newer[self.seq].alias("newer_seq"),
            (F.col(self.batch) - newer[self.batch]).cast("int").alias("batches_late"),
            (F.timestamp_diff("MICROSECOND", F.col(self.time_col), newer[self.time_col]) / 3_600_000_000).alias("hours_late"),
        )
        write_once(self.spark, late, f"{self.late_root}/number={number}")
        publish_version(self.spark, newest.groupBy(*self.keys).agg(F.max("top").alias("top")), self.newest_root, number + 1)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        WholeBatches(self.spark, f"{self.work}/held", self.batch, self.process).run(stream, checkpoint)

    def late(self) -> DataFrame:
        return read_parts(self.spark, self.late_root).drop("number")
