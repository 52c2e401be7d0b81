"""Streaming staging, de-duplication, windowed counts and incremental scans."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidesync.functions.changes import hour_start
from tidesync.sinks.parquet import publish_version, write_once
from tidesync.sources.parquet import complete_versions, read_finished, read_parts, version_name
from tidesync.streaming.barrier import WholeBatches
from tidesync.streaming.files import run_available


def stage_stream(
    stream: DataFrame, stage: Callable[[DataFrame, dt.date | None], DataFrame], path: str, checkpoint: str
) -> None:
    """Stage every arriving row into ``path`` with the file sink.

    ``stage`` maps raw rows to staged rows; without a run date it stamps
    ``current_date()``, fixed per micro-batch.  The file sink commits each
    micro-batch in its metadata log, so readers of ``path`` never see a row
    twice, even across restarts.
    """
    run_available(stage(stream, None).writeStream.format("parquet").option("path", path), checkpoint)


def dedupe_stream(stream: DataFrame, key: str, path: str, checkpoint: str) -> None:
    """Pass on each ``key`` value once, however often it is redelivered.

    The keys already passed on live in the checkpointed state store; with no
    watermark they are kept for the life of the stream.
    """
    run_available(stream.dropDuplicates([key]).writeStream.format("parquet").option("path", path), checkpoint)


class HourlyCounts:
    """Rows and distinct changes per hour of event time, late rows dropped.

    Batches arrive in ascending batch number.  The watermark in force for a
    batch is the latest event time of all earlier batches minus ``delay``;
    rows behind it are dropped.  Open hours keep their (hour, change) counts
    in a versioned state table; an hour that ends at or before the latest
    watermark can receive no more rows, so it is finished, moved to the
    result and dropped from the state.  The watermark is computed per batch
    number, and a batch that arrives in pieces is held back until it is whole,
    so results do not depend on how rows group into micro-batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        work: str,
        time_col: str,
        seq: str,
        batch: str,
        delay_hours: int = 24,
    ) -> None:
        self.spark, self.time_col, self.seq, self.batch = spark, time_col, seq, batch
        self.delay = delay_hours
        self.held_root = f"{work}/held"
        self.open_root = f"{work}/open_hours"
        self.mark_root = f"{work}/latest_event"
        self.done_root = f"{work}/finished_hours"
        self.open_schema = f"window_start timestamp_ntz, {seq} bigint, n bigint"

    def _state(self) -> tuple[DataFrame, object]:
        versions = complete_versions(self.spark, self.mark_root)
        if not versions:
            return self.spark.createDataFrame([], self.open_schema), None
        v = version_name(versions[-1])
        latest = read_finished(self.spark, f"{self.mark_root}/{v}").first()[0]
        return read_finished(self.spark, f"{self.open_root}/{v}", self.open_schema), latest

    def _instant(self, value: dt.datetime | None) -> Column:
        """A zone-free literal, built from text: a Python datetime would pass
        through the time zone of this process."""
        return F.lit(value and value.isoformat(" ")).cast("timestamp_ntz")

    def _lag(self, col):
        return F.timestamp_add("HOUR", F.lit(-self.delay), col)

    def process(self, rows: DataFrame, epoch_id: int) -> None:
        version = epoch_id + 1
        if version in complete_versions(self.spark, self.mark_root):
            return
        open_hours, latest = self._state()
        latest_col = self._instant(latest)
        per_batch = rows.groupBy(self.batch).agg(F.max(self.time_col).alias("__bmax"))
        earlier = Window.orderBy(self.batch).rowsBetween(Window.unboundedPreceding, -1)
        marks = per_batch.select(
            self.batch, self._lag(F.greatest(F.max("__bmax").over(earlier), latest_col)).alias("__wm")
        )
        # One row per batch of this micro-batch: a proven small side.
        accepted = rows.join(F.broadcast(marks), self.batch).where(
            F.col("__wm").isNull() | (F.col(self.time_col) >= F.col("__wm"))
        )
        new = accepted.groupBy(hour_start(self.time_col).alias("window_start"), self.seq).agg(
            F.count(F.lit(1)).alias("n")
        )
        merged = open_hours.unionByName(new).groupBy("window_start", self.seq).agg(F.sum("n").cast("long").alias("n"))
        batch_latest = rows.agg(F.max(self.time_col)).first()[0]
        latest = max(x for x in (latest, batch_latest) if x is not None) if (latest or batch_latest) else None
        cut = self._lag(self._instant(latest))
        ends = F.timestamp_add("HOUR", F.lit(1), F.col("window_start"))
        finished = merged.where(ends <= cut) if latest is not None else merged.where(F.lit(False))
        write_once(self.spark, summarize(finished, self.seq), f"{self.done_root}/epoch={epoch_id}")
        still_open = merged.where(~(ends <= cut)) if latest is not None else merged
        publish_version(self.spark, still_open, self.open_root, version)
        publish_version(
            self.spark, self.spark.createDataFrame([(latest,)], "latest timestamp_ntz"), self.mark_root, version
        )

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        WholeBatches(self.spark, self.held_root, self.batch, self.process).run(stream, checkpoint)

    def result(self) -> DataFrame:
        """Finished hours plus the hours still open after the last batch."""
        open_hours, _ = self._state()
        out = summarize(open_hours, self.seq)
        done = read_parts(self.spark, self.done_root)
        return out if done is None else done.drop("epoch").unionByName(out)


def summarize(counts: DataFrame, seq: str) -> DataFrame:
    """(hour, change, rows) counts to one row per hour."""
    return counts.groupBy("window_start").agg(
        F.sum("n").cast("long").alias("n_rows"), F.countDistinct(seq).alias("n_changes")
    )


def incremental_scan(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Land the input rows not read by an earlier run.

    The checkpoint remembers which files were read; each run takes only new
    files and writes them under ``path`` one folder per micro-batch, each once
    (read them with :func:`tidesync.sources.parquet.read_parts`).
    """

    def land(df: DataFrame, epoch_id: int) -> None:
        write_once(df.sparkSession, df, f"{path}/epoch={epoch_id}")

    run_available(stream.writeStream.foreachBatch(land), checkpoint)
