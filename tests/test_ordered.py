"""The commit-order merge and the streaming replica against event-by-event folds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from helpers import bag, changes, counted, table
from models import history_fold, ordered_fold, stream_fold
from tidesync.operators import ordered

KEYS = ["k"]

# (snapshot, changes in commit order, expected rows).
CASES = [
    ([], [("I", 1, "a", "b")], [(1, "a", "b")]),
    ([(1, "a", "b")], [("I", 1, "x", None)], [(1, "x", None)]),
    ([(1, "a", "b")], [("D", 1, None, None)], []),
    ([(1, "a", "b")], [("U", 1, "x", None)], [(1, "x", "b")]),
    ([(1, "a", "b")], [("U", 1, "", None)], [(1, "", "b")]),
    ([], [("U", 1, "x", "y")], []),
    ([], [("U", 1, "x", None), ("I", 1, "a", "b")], [(1, "a", "b")]),
    ([(1, "a", "b")], [("D", 1, None, None), ("I", 1, "x", "y")], [(1, "x", "y")]),
    ([(1, "x", "b")], [("I", 1, "a", "b"), ("U", 1, "x", None)], [(1, "x", "b")]),
    ([(1, "a", "b")], [("U", 1, "x", None), ("U", 1, None, "y")], [(1, "x", "y")]),
    ([(1, "a", "b")], [("d", 1, None, None), (None, 1, "x", "y")], [(1, "a", "b")]),
    # Two different snapshot rows of a key become equal and stay twice.
    ([(1, "a", "b"), (1, "c", "b")], [("U", 1, "z", None)], [(1, "z", "b"), (1, "z", "b")]),
]


@pytest.mark.parametrize("snap,feed,expected", CASES)
def test_merge_ordered_cases(spark, snap, feed, expected):
    out = ordered.merge_ordered(table(spark, snap), changes(spark, feed), KEYS, "seq")
    assert bag(out) == bag(spark.createDataFrame(expected, "k bigint, a string, b string"))


def _random(seed):
    rng = random.Random(seed)
    vals = [None, "", "a", "b"]
    snap = [(rng.randrange(8), rng.choice(vals), rng.choice(vals)) for _ in range(10)]
    feed = [
        (rng.choice(["I", "U", "D", "U", "u", None]), rng.randrange(10), rng.choice(vals), rng.choice(vals))
        for _ in range(50)
    ]
    # Deliveries out of commit order: batch numbers are not monotone in seq.
    batches = {i: max(1, i // 6 + rng.choice([0, 0, 0, -2, 1])) for i in range(1, len(feed) + 1)}
    return snap, feed, batches


@pytest.mark.parametrize("seed", range(5))
def test_merge_ordered_equals_fold(spark, seed):
    snap, feed, _ = _random(seed)
    expected = ordered_fold(snap, list(enumerate(feed, 1)), lambda c: c[0], lambda c: c[1][0], lambda c: tuple(c[1][1:]))
    assert bag(ordered.merge_ordered(table(spark, snap), changes(spark, feed), KEYS, "seq")) == expected


@pytest.mark.parametrize("seed", range(3))
def test_replica_stream_equals_fold_and_survives_restart(spark, work, seed):
    from tidesync.streaming.files import stream_parquet
    from tidesync.streaming.replica import ReplicaStream

    snap, feed, batches = _random(seed)
    chg = changes(spark, feed, batch_of=lambda i: batches[i])
    expected, rejected = stream_fold(
        snap, list(enumerate(feed, 1)), lambda c: batches[c[0]], lambda c: c[0], lambda c: c[1][0], lambda c: tuple(c[1][1:])
    )
    landing = f"{work}/landing"
    ordered_batches = sorted(set(batches.values()))
    schema = "op string, k bigint, a string, b string, seq bigint, batch int, changed_at timestamp_ntz"
    job = ReplicaStream(spark, f"{work}/replica", table(spark, snap), KEYS, "seq", "batch", "op")
    half = len(ordered_batches) // 2
    # First run sees the first half of the batches, the second run the rest:
    # a stop and restart at a batch boundary.
    for part in (ordered_batches[:half], ordered_batches[half:]):
        for b in part:
            chg.where(f"batch = {b}").drop("batch").coalesce(1).write.parquet(f"{landing}/batch={b}")
        job.run(stream_parquet(spark, landing, schema, max_files_per_trigger=2), f"{work}/checkpoint")
    assert bag(job.replica()) == expected
    got = {(r.seq, r.reason) for r in job.rejected().collect()}
    assert got == set(rejected)


def test_replica_stream_judges_changes_once(spark, work, monkeypatch):
    """Also with missing keys and batches, copies, unknown codes and a key memory."""
    from tidesync.streaming import replica

    reads, judge = spark.sparkContext.accumulator(0), replica.prior_batch_max
    monkeypatch.setattr(replica, "prior_batch_max", lambda *a: counted(judge(*a), reads))
    schema = "op string, k bigint, a string, b string, seq bigint, batch int"
    first = [("U", 1, "new", None, 5, 1), ("U", 1, "new", None, 5, 1), ("I", None, "n", "n", 6, 1), ("u", 2, "x", "x", 7, 1)]
    first += [("U", 1, "late", "late", 4, 2), ("U", None, "y", None, 3, 2), (None, None, "x", "x", 8, None), ("I", 3, "c", None, 9, None)]
    second = [("D", 3, None, None, 2, None), ("U", 3, None, "d", 10, 3), ("D", None, None, None, 1, 3), ("U", 2, "p", None, 11, 3)]
    job = replica.ReplicaStream(spark, work, table(spark, [(1, "a", "b"), (1, "a", "b"), (2, "e", "f"), (None, "g", "h")]), KEYS, "seq", "batch", "op")
    job.process(spark.createDataFrame(first, schema), 0)
    # Keys with their batches: 1 in two, none in two, 3 in one.
    assert reads.value == 5
    assert bag(job.replica()) == {(1, "new", "b"): 1, (2, "e", "f"): 1, (3, "c", None): 1, (None, "g", "h"): 1, (None, "n", "n"): 1}
    job.process(spark.createDataFrame(second, schema), 1)
    assert bag(job.replica()) == {(1, "new", "b"): 1, (2, "p", "f"): 1, (3, "c", "d"): 1, (None, "g", "h"): 1, (None, "n", "n"): 1}
    refused = {(7, 1, 2, "u", "unknown_op", 0): 1, (4, 2, 1, "U", "late", 0): 1, (8, None, None, None, "unknown_op", 0): 1, (2, None, 3, "D", "late", 1): 1}
    assert bag(job.rejected()) == refused


@pytest.mark.parametrize("seed", range(4))
def test_row_versions_equal_fold(spark, seed):
    from tidesync.operators.history import row_versions

    snap, feed, _ = _random(seed)
    # Inserts that repeat a current row must continue it, not reopen it.
    feed = feed + [("I", feed[0][1], feed[0][2], feed[0][3]), ("I", feed[0][1], feed[0][2], feed[0][3])]
    chg = changes(spark, feed)
    stamps = {r.seq: r.changed_at for r in chg.collect()}
    expected = history_fold(
        snap, list(enumerate(feed, 1)), lambda c: c[0], lambda c: c[1][0], lambda c: tuple(c[1][1:]), lambda c: stamps[c[0]]
    )
    out = row_versions(table(spark, snap), chg, "k", "seq", "changed_at")
    got = bag(out.select(F.struct("k", "a", "b"), "valid_from", "valid_to"))
    assert got == {(tuple(r), f, t): n for (r, f, t), n in expected.items()}
    assert out.where("is_current <> (valid_to IS NULL)").count() == 0
