"""Streaming jobs over the cafe feed and the notice queue.

Each job reads its input folder (or single file) as a file stream and runs
until everything available is processed (``availableNow``), keeping its
checkpoint and output below a fresh folder of the shared work folder.  A
production deployment points the same code at the landing folder with a
periodic trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidesync.plans import cafe
from tidesync.plans.feed import STREAM_REJECTS_SQL
from tidesync.plans.history import ORDERED_MERGE_SQL, STREAM_REPLICA_SQL
from tidesync.plans.refresh import stage
from tidesync.session import new_run_dir
from tidesync.sources.parquet import read_parts, read_table
from tidesync.streaming import feeds
from tidesync.streaming.captures import CaptureMatches
from tidesync.streaming.files import stream_parquet
from tidesync.streaming.late import LateLag
from tidesync.streaming.queue import QueueDrain
from tidesync.streaming.replica import ReplicaStream

QUEUE_SCHEMA = (
    "message_id string, receipt_handle string, body string, sent_at timestamp_ntz, "
    "received_at timestamp_ntz, receive_count int"
)
CONSOLE_SCHEMA = "instance_id string, captured_at timestamp_ntz, output string"


def replica_stream(spark: SparkSession, feed_path: str, snapshot: DataFrame, max_files: int | None = None) -> ReplicaStream:
    """Run the replica stream over the feed at ``feed_path``; returns its folders."""
    work = new_run_dir(spark, "cdc_stream")
    feed = stream_parquet(spark, feed_path, cafe.CHANGE_LOG_SCHEMA, max_files)
    changes = cafe.conformed(feed, snapshot)
    job = ReplicaStream(spark, work, snapshot, cafe.KEYS, cafe.SEQ, cafe.BATCH, cafe.OP)
    job.run(changes, f"{work}/checkpoint")
    return job


def cdc_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replica after the whole feed, late changes refused."""
    job = replica_stream(spark, cafe.table_path(tables_dir, "cafe_change_log"), cafe.snapshot(spark, tables_dir))
    return job.replica()


def reprocess_late_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cafes repaired because the replica stream had refused changes of
    theirs as late."""
    snap = cafe.snapshot(spark, tables_dir)
    job = replica_stream(spark, cafe.table_path(tables_dir, "cafe_change_log"), snap)
    return job.take_up_late(cafe.conformed(cafe.change_log(spark, tables_dir), snap))


def capture_matches(spark: SparkSession, tables_dir: str, queue_path: str, console_path: str, work: str) -> CaptureMatches:
    """Run the match of notices and captures over what is there; a later call
    with the same ``work`` folder goes on where this one ended."""
    acked, directory = (cafe.read(spark, tables_dir, t) for t in ("acked_messages", "domain_computers"))
    job = CaptureMatches(spark, work, acked, directory)
    messages = stream_parquet(spark, queue_path, QUEUE_SCHEMA)
    job.run(messages, stream_parquet(spark, console_path, CONSOLE_SCHEMA), f"{work}/checkpoint")
    return job


def stream_match_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts removed once both their notice and their capture had come."""
    paths = (cafe.table_path(tables_dir, t) for t in ("queue_messages", "console_output"))
    return capture_matches(spark, tables_dir, *paths, new_run_dir(spark, "stream_match_captures")).removed()


def queue_drain(spark: SparkSession, tables_dir: str, queue_path: str, max_files: int | None = None) -> QueueDrain:
    def t(name: str) -> DataFrame:
        return cafe.read(spark, tables_dir, name)

    work = new_run_dir(spark, "drain_queue")
    job = QueueDrain(spark, work, t("acked_messages"), t("console_output"), t("domain_computers"))
    job.run(stream_parquet(spark, queue_path, QUEUE_SCHEMA, max_files), f"{work}/checkpoint")
    return job


def drain_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every notice the stream handled, with its outcome."""
    return queue_drain(spark, tables_dir, cafe.table_path(tables_dir, "queue_messages")).handled()


def stage_changes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_run_dir(spark, "stage_changes_stream")
    feed = stream_parquet(spark, cafe.table_path(tables_dir, "cafe_change_log"), cafe.CHANGE_LOG_SCHEMA)
    feeds.stage_stream(feed, stage, f"{work}/staging", f"{work}/checkpoint")
    return read_table(spark, f"{work}/staging")


def stream_dedupe_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_run_dir(spark, "stream_dedupe_changes")
    feed = stream_parquet(spark, cafe.table_path(tables_dir, "cafe_change_log"), cafe.CHANGE_LOG_SCHEMA)
    feeds.dedupe_stream(feed, cafe.SEQ, f"{work}/out", f"{work}/checkpoint")
    return read_table(spark, f"{work}/out", cafe.CHANGE_LOG_SCHEMA)


def change_counts(spark: SparkSession, feed_path: str, max_files: int | None = None) -> DataFrame:
    """Hourly change counts over the feed at ``feed_path``, rows more than a
    day behind the watermark dropped."""
    work = new_run_dir(spark, "stream_change_counts")
    job = feeds.HourlyCounts(spark, work, "changed_at", cafe.SEQ, cafe.BATCH)
    job.run(stream_parquet(spark, feed_path, cafe.CHANGE_LOG_SCHEMA, max_files), f"{work}/checkpoint")
    return job.result()


def stream_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_counts(spark, cafe.table_path(tables_dir, "cafe_change_log"))


def late_lag(spark: SparkSession, feed_path: str, max_files: int | None = None) -> DataFrame:
    """Late changes of the feed at ``feed_path`` with how far each came behind."""
    work = new_run_dir(spark, "stream_late_lag")
    job = LateLag(spark, work, cafe.KEYS, cafe.SEQ, cafe.BATCH, "changed_at", cafe.OP)
    job.run(stream_parquet(spark, feed_path, cafe.CHANGE_LOG_SCHEMA, max_files), f"{work}/checkpoint")
    return job.late()


def stream_late_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_lag(spark, cafe.table_path(tables_dir, "cafe_change_log"))


def scan_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs over the feed with one remembered position; the second run
    finds nothing new.  Returns what both runs landed."""
    work = new_run_dir(spark, "scan_incremental")
    for _ in range(2):
        feed = stream_parquet(spark, cafe.table_path(tables_dir, "cafe_change_log"), cafe.CHANGE_LOG_SCHEMA)
        feeds.incremental_scan(feed, f"{work}/landed", f"{work}/checkpoint")
    return read_parts(spark, f"{work}/landed").drop("epoch")


# Hourly counts with the per-batch watermark: the latest commit time of all
# earlier batches minus a day; rows behind it are dropped.
HOURLY_COUNTS_SQL = """
WITH batch_max AS (
  SELECT batch_no, MAX(changed_at) AS m FROM cafe_change_log GROUP BY batch_no
), marks AS (
  SELECT batch_no,
         MAX(m) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 24 HOUR AS w
  FROM batch_max
), accepted AS (
  SELECT c.* FROM cafe_change_log c JOIN marks USING (batch_no) WHERE marks.w IS NULL OR c.changed_at >= marks.w
)
SELECT date_trunc('hour', changed_at) AS window_start, COUNT(*) AS n_rows, COUNT(DISTINCT change_seq) AS n_changes
FROM accepted GROUP BY 1
"""

# Each late change with the newest change of its cafe in earlier batches.
LATE_LAG_SQL = """
WITH v AS (SELECT DISTINCT change_seq, cafekey, batch_no, changed_at FROM cafe_change_log WHERE op IN ('I', 'U', 'D'))
SELECT a.change_seq, a.cafekey, a.batch_no, MAX(b.change_seq) AS newer_seq,
       a.batch_no - arg_max(b.batch_no, b.change_seq) AS batches_late,
       (epoch_us(arg_max(b.changed_at, b.change_seq)) - epoch_us(a.changed_at)) / 3600000000 AS hours_late
FROM v a JOIN v b ON a.cafekey = b.cafekey AND b.batch_no < a.batch_no
GROUP BY a.change_seq, a.cafekey, a.batch_no, a.changed_at
HAVING MAX(b.change_seq) > a.change_seq
"""

# Cafes with a change refused as late: their rows in the replica and in the commit-order table.
LATE_REPAIRS_SQL = f"""
WITH late AS (
  SELECT cafekey, COUNT(DISTINCT change_seq) AS n_late FROM ({STREAM_REJECTS_SQL}) WHERE reason = 'late' GROUP BY cafekey
), both_tables AS (
  SELECT *, 1 AS b, 0 AS a FROM ({STREAM_REPLICA_SQL}) UNION ALL SELECT *, 0, 1 FROM ({ORDERED_MERGE_SQL})
), per_row AS (
  SELECT cafekey, SUM(b) AS b, SUM(a) AS a FROM both_tables
  GROUP BY cafekey, customerkey, cafename, cafedivision, caferegion, cafeshname, cafeid, cafeupdatedate
), per_cafe AS (
  SELECT cafekey, SUM(b) AS b, SUM(a) AS a, bool_or(a <> b) AS changed FROM per_row GROUP BY cafekey
)
SELECT cafekey, n_late, COALESCE(b, 0) AS rows_before, COALESCE(a, 0) AS rows_after, COALESCE(changed, FALSE) AS changed
FROM late LEFT JOIN per_cafe USING (cafekey)
"""
