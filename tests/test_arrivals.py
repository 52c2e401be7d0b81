"""Inputs that grow, change their columns or arrive late."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import CHANGES, bag, counted, table
from tidesync.operators.compare import repair_changes
from tidesync.operators.ordered import merge_ordered
from tidesync.operators.phased import replay_phased
from tidesync.operators.releases import read_by_schema, split_faults
from tidesync.operators.schema import apply_mapping
from tidesync.plans import streams
from tidesync.sinks.parquet import append
from tidesync.sources import growing
from tidesync.sources.parquet import read_parts
from tidesync.streaming.replica import ReplicaStream


def test_each_run_stages_what_no_earlier_run_found(spark, work, monkeypatch):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, None), (5, "late")]
    append(spark.createDataFrame(rows, "batch int, v string"), f"{work}/source")
    source = spark.read.parquet(f"{work}/source")
    job = growing.GrowingTable(spark, f"{work}/runs", "batch")

    def run(upto, stamp):
        return job.run(source.where(F.col("batch") <= upto), lambda new: new.withColumn("run_stamp", F.lit(stamp)))

    assert job.staged() is None and run(0, "none") == 0
    assert [run(2, "first"), run(2, "idle")] == [3, 0]

    def fail(*_):
        raise OSError("lost")

    # The rows are staged but the point reached is not remembered; the source grows before the next try.
    monkeypatch.setattr(growing, "publish_version", fail)
    with pytest.raises(OSError):
        run(3, "second")
    monkeypatch.undo()
    assert [run(5, "repeated"), run(5, "third"), run(5, "idle")] == [1, 1, 0]
    stamps = ["first"] * 3 + ["second", "third"]
    assert bag(job.staged()) == bag(spark.createDataFrame([(*r, s) for r, s in zip(rows, stamps)], "batch int, v string, s string"))
    plan = job.new_rows(source)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(batch,5)" in plan


def test_files_of_all_releases_are_read_by_their_own_columns(spark, work):
    append(spark.createDataFrame([("1", "x"), ("n/a", "y"), (None, "z"), ("99999999999", "big")], "k string, v string"), work)
    append(spark.createDataFrame([("w", 7.0, True), ("f", 7.5, True), ("n", None, None)], "V string, K double, extra boolean"), work)
    append(spark.createDataFrame([(3,)], "k bigint"), work)
    frames = read_by_schema(spark, work)
    assert len(frames) == 3
    good, faulty = split_faults(frames, [("k", "int"), ("v", "string")])
    assert good.dtypes == [("k", "int"), ("v", "string")]
    assert bag(good) == {row: 1 for row in [(1, "x"), (None, "z"), (7, "w"), (None, "n"), (3, None)]}
    assert bag(faulty.select("v", "column_name", "value")) == {
        row: 1 for row in [("y", "k", "n/a"), ("big", "k", "99999999999"), ("f", "k", "7.5")]
    }


def test_a_lenient_mapping_gives_null_for_what_does_not_cast(spark):
    rows = spark.createDataFrame([("1",), ("n/a",), (None,)], "K string")
    assert [r.k for r in apply_mapping(rows, [("k", "bigint")], strict=False).collect()] == [1, None, None]


def test_repair_changes_level_the_copy_in_the_phased_merge(spark):
    source = table(spark, [(1, "a", None), (1, "a", None), (2, "b", "c"), (2, "b", "d"), (3, None, "x"), (5, "", "")])
    copy = table(spark, [(1, "a", None), (2, "b", "c"), (3, "x", None), (4, "gone", None), (5, None, "")])
    feed = repair_changes(source, copy, ["k"], "batch", "op")
    assert sorted((r.batch, r.op, r.k) for r in feed.collect()) == [
        (1, "D", 3), (1, "D", 4), (1, "D", 5), (2, "I", 2), (2, "I", 3), (2, "I", 5)
    ]
    repaired = replay_phased(copy, feed, ["k"], "batch", "op")
    assert bag(repaired) == bag(source.distinct())
    assert repair_changes(source, repaired, ["k"]).isEmpty()


def test_late_changes_are_taken_up_once_and_the_stream_goes_on(spark, work):
    start = dt.datetime(2026, 7, 1)
    rows = [("U", 1, "new", None, 5, 1, start), ("I", 3, "c", "c", 6, 1, start), ("U", 2, "x", None, 7, 1, start)]
    rows += [("U", 1, "old", "kept", 2, 2, start), ("D", 2, None, None, 3, 2, start), ("U", 3, None, "lost", 4, 2, start)]
    rows += [("U", 1, None, "last", 8, 3, start)]
    base = table(spark, [(1, "a", "b"), (2, "p", "q"), (9, "r", "s")])
    feed = spark.createDataFrame(rows, CHANGES)
    job = ReplicaStream(spark, work, base, ["k"], "seq", "batch", "op")
    assert job.take_up_late(feed).isEmpty()
    job.process(feed.where("batch <= 2"), 0)
    report = job.take_up_late(feed.where("batch <= 2"))
    assert bag(report) == {(1, 1, 1, 1, True): 1, (2, 1, 1, 0, True): 1, (3, 1, 1, 1, False): 1}
    assert bag(job.replica()) == bag(merge_ordered(base, feed.where("batch <= 2"), ["k"], "seq"))
    assert job.take_up_late(feed).isEmpty()
    job.process(feed.where("batch = 3"), 1)
    assert bag(job.replica()) == bag(merge_ordered(base, feed, ["k"], "seq"))
    assert job.take_up_late(feed).isEmpty()


def test_a_repair_reads_the_streamed_changes_once(spark, work):
    """Also with copies, keys that are missing and keys without late changes."""
    schema = "op string, k bigint, a string, b string, seq bigint, batch int"
    rows = [("U", 1, "new", None, 5, 1), ("U", None, "n", None, 6, 1), ("I", 2, "c", "c", 7, 1), ("U", None, "late", None, 3, 2)]
    rows += [("U", 1, "old", "kept", 2, 2)] * 2
    base, feed = table(spark, [(1, "a", "b"), (1, "a", "b"), (None, "p", "q")]), spark.createDataFrame(rows, schema)
    job = ReplicaStream(spark, work, base, ["k"], "seq", "batch", "op")
    job.process(feed, 0)
    reads = spark.sparkContext.accumulator(0)
    assert bag(job.take_up_late(counted(feed, reads))) == {(1, 1, 1, 1, True): 1}
    assert reads.value == len(rows)
    assert bag(job.replica()) == {(1, "new", "kept"): 1, (2, "c", "c"): 1, (None, "p", "q"): 1}


@pytest.mark.parametrize("first", ["queue", "console"])
def test_hosts_leave_once_notice_and_capture_have_come(spark, work, sf001, first):
    """One side wholly before the other gives what a join of both tables gives."""
    sides = {"queue": "queue_messages", "console": "console_output"}
    tables = {side: spark.read.parquet(f"{sf001}/{name}.parquet") for side, name in sides.items()}
    for side, rows in tables.items():
        append(rows.limit(0), f"{work}/{side}")
    paths = f"{work}/queue", f"{work}/console"
    append(tables[first], f"{work}/{first}")
    job = streams.capture_matches(spark, sf001, *paths, f"{work}/job")
    assert job.removed().isEmpty()
    second = "console" if first == "queue" else "queue"
    append(tables[second], f"{work}/{second}")
    job = streams.capture_matches(spark, sf001, *paths, f"{work}/job")
    found = job.removed()

    from tidesync.operators import notices as nt

    acked = spark.read.parquet(f"{sf001}/acked_messages.parquet")
    seen = nt.pending_notices(tables["queue"], acked).groupBy("instance_id").agg(F.min("received_at").alias("received_at"))
    names = nt.announced_hostnames(tables["console"]).join(tables["console"].select("instance_id", "captured_at"), "instance_id")
    computers = job.directory.select(F.col("hostname").alias("stored"))
    expected = seen.join(names, "instance_id").join(computers, F.lower("hostname") == F.lower("stored"))
    assert bag(found) == bag(expected.select("instance_id", "stored", F.greatest("captured_at", "received_at"))) and not found.isEmpty()
    left = {r.hostname for r in job.current_directory().collect()}
    assert left == {r.stored for r in computers.collect()} - {r.hostname for r in found.collect()}
    matched = nt.pending_notices(tables["queue"], acked).join(names.where("hostname is not null"), "instance_id", "left_semi")
    assert bag(read_parts(spark, job.acked_root).select("message_id")) == bag(matched.select("message_id"))
