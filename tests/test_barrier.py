"""Batches that a stream delivers in pieces."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from helpers import CHANGES, bag, counted, table
from tidesync.sinks.parquet import append
from tidesync.streaming.barrier import WholeBatches
from tidesync.streaming.feeds import HourlyCounts
from tidesync.streaming.files import stream_parquet
from tidesync.streaming.late import LateLag
from tidesync.streaming.replica import ReplicaStream


def test_batches_are_passed_on_whole_and_once(spark, work):
    seen = {}

    def handle(rows, number):
        if number not in seen:
            seen[number] = sorted(tuple(r) for r in rows.collect())

    def deliver(epoch, *rows):
        barrier.process(spark.createDataFrame(rows, "batch int, v int"), epoch)

    barrier = WholeBatches(spark, work, "batch", handle)
    deliver(0, (1, 1))
    deliver(1, (1, 2), (2, 3))
    deliver(1, (1, 2), (2, 3))
    deliver(2, (2, 4), (3, 5), (4, 6))
    assert list(seen.values()) == [[(1, 1), (1, 2)], [(2, 3), (2, 4), (3, 5)]]
    barrier.finish()
    barrier.finish()
    deliver(3, (5, 7), (2, 8))
    barrier.finish()
    assert list(seen.values())[2:] == [[(4, 6)], [(2, 8)], [(5, 7)]]
    assert list(seen) == sorted(seen)


def test_a_micro_batch_is_read_once(spark, work):
    reads, seen = spark.sparkContext.accumulator(0), []
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()

    def handle(rows, number):
        seen.extend([rows.count(), rows.where("v is null").count()])

    rows = spark.createDataFrame([(1, 1), (1, 1), (None, 2), (2, None), (3, 3)], "batch int, v int")
    WholeBatches(spark, work, "batch", handle).process(counted(rows, reads), 0)
    assert seen == [4, 1]
    assert reads.value == 5
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


@pytest.fixture()
def feed(spark, work):
    """Changes of four batches, some of them late, in two files for each batch."""
    draw, rows = random.Random(2), []
    start = dt.datetime(2026, 7, 1)
    for seq in range(1, 61):
        batch = min(4, (seq - 1) // 15 + 1 + (draw.random() < 0.2))
        op = draw.choice(["I", "U", "U", "D", "x"])
        rows.append((op, draw.randrange(6), draw.choice(["p", "q", None]), draw.choice(["r", None]), seq, batch, start + dt.timedelta(hours=2 * seq)))
    for batch in range(1, 5):
        mine = [r for r in rows if r[5] == batch]
        for piece in (0, 1):
            path = f"{work}/feed/{batch}-{piece}"
            append(spark.createDataFrame(mine[piece::2], CHANGES).coalesce(1), path)
            for name in os.listdir(path.removeprefix("file:")):
                at = 1_000_000_000 + 120 * batch + 60 * piece
                os.utime(f"{path.removeprefix('file:')}/{name}", (at, at))
    return f"{work}/feed/*", rows


@pytest.mark.parametrize("job", ["replica", "counts", "late"])
def test_pieces_give_the_result_of_one_delivery(spark, work, feed, job):
    path, rows = feed
    found = []
    for files in (None, 1):
        folder = f"{work}/{job}-{files}"
        if job == "replica":
            made = ReplicaStream(spark, folder, table(spark, [(1, "a", "b"), (9, "c", "d")]), ["k"], "seq", "batch", "op")
        elif job == "counts":
            made = HourlyCounts(spark, folder, "changed_at", "seq", "batch")
        else:
            made = LateLag(spark, folder, ["k"], "seq", "batch", "changed_at", "op")
        made.run(stream_parquet(spark, path, CHANGES, files), f"{folder}/checkpoint")
        result = {"replica": "replica", "counts": "result", "late": "late"}[job]
        found.append(bag(getattr(made, result)()))
    assert found[0] == found[1] and found[0]
    if job == "late":
        expected = set()
        valid = [r for r in rows if r[0] in "IUD"]
        for _, k, _, _, seq, batch, at in valid:
            newer = max(((r[4], r[5], r[6]) for r in valid if r[1] == k and r[5] < batch), default=(0,))
            if newer[0] > seq:
                expected.add((seq, k, batch, newer[0], batch - newer[1], (newer[2] - at) / dt.timedelta(hours=1)))
        assert set(found[0]) == expected
