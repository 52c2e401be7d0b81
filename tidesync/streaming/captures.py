"""Termination notices and console captures, matched as both stream in.

A host can leave the directory once its termination notice and the capture
with its name are known.  Either may come first, by any length of time, so the
join keeps both sides without a watermark: a few short columns for each notice
and capture, in the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.functions.text import decode_base64_text, json_string_field, marker_value
from tidesync.operators import notices as nt
from tidesync.sinks.parquet import publish_version, write_once
from tidesync.sources.parquet import latest_version, read_finished, read_parts, read_versioned
from tidesync.streaming.files import run_available


class CaptureMatches:
    """Tables of one stream: ``matched`` pairs, the ``directory`` without the
    matched computers and the notices ``acked`` because they were matched."""

    def __init__(self, spark: SparkSession, work: str, acked: DataFrame, directory: DataFrame) -> None:
        self.spark, self.acked, self.directory = spark, acked, directory
        self.matched_root, self.directory_root, self.acked_root = (f"{work}/{t}" for t in ("matched", "directory", "acked"))

    def pairs(self, messages: DataFrame, captures: DataFrame) -> DataFrame:
        """Every delivery of a notice with the capture of its instance.

        Messages without an instance and captures without a host name match
        nothing; messages acknowledged elsewhere are skipped.
        """
        notices = (
            messages.join(self.acked.select("message_id"), "message_id", "left_anti")
            .select("message_id", "received_at", json_string_field("body", nt.INSTANCE_FIELD).alias("instance_id"))
            .where("instance_id is not null")
        )
        hosts = captures.select(
            F.col("instance_id").alias("host_instance"), "captured_at", marker_value(decode_base64_text("output")).alias("hostname")
        ).where("hostname is not null")
        return notices.join(hosts, F.col("instance_id") == F.col("host_instance")).drop("host_instance")

    def process(self, pairs: DataFrame, epoch_id: int) -> None:
        """Take in one micro-batch of pairs; a replayed one changes nothing."""
        done = latest_version(self.spark, self.directory_root)
        if done is not None and done > epoch_id:
            return
        part = f"epoch={epoch_id}"
        write_once(self.spark, pairs, f"{self.matched_root}/{part}")
        new = read_finished(self.spark, f"{self.matched_root}/{part}")
        acked = new.select("message_id").distinct().withColumn("acked_at", F.localtimestamp())
        write_once(self.spark, acked, f"{self.acked_root}/{part}")
        kept, _ = nt.prune_directory(self.current_directory(), new)
        publish_version(self.spark, kept, self.directory_root, epoch_id + 1)

    def run(self, messages: DataFrame, captures: DataFrame, checkpoint: str) -> None:
        run_available(self.pairs(messages, captures).writeStream.foreachBatch(self.process), checkpoint)

    def current_directory(self) -> DataFrame:
        if latest_version(self.spark, self.directory_root) is None:
            return self.directory
        return read_versioned(self.spark, self.directory_root, self.directory.schema)

    def removed(self) -> DataFrame:
        """Each matched instance with the directory computers of its name, and
        when the later of its first notice and its capture came."""
        matched = read_parts(self.spark, self.matched_root)
        if matched is None:
            return self.spark.createDataFrame([], "instance_id string, hostname string, ready_at timestamp_ntz")
        ready = matched.groupBy("instance_id", F.lower("hostname").alias("host")).agg(
            F.greatest(F.min("received_at"), F.min("captured_at")).alias("ready_at")
        )
        computers = self.directory.select("hostname", F.lower("hostname").alias("host"))
        return ready.join(computers, "host").select("instance_id", "hostname", "ready_at")
