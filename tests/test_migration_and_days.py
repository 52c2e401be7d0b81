"""Repaired migrations, and counts per day against a rebuild of each day."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from helpers import bag, changes, counted, table
from tidesync.operators.history import present_per_day, row_versions
from tidesync.operators.ordered import changes_until, merge_ordered
from tidesync.plans import storage
from tidesync.plans.storage import repair_copies
from tidesync.sinks.parquet import publish_version
from tidesync.sources.parquet import latest_version, read_versioned


def test_only_missing_and_wrong_copies_are_written(spark, work):
    right = table(spark, [(1, "a", None), (1, "a", None), (2, None, "a")])
    # Same number of rows, but another row is the repeated one, and a null moved.
    wrong = table(spark, [(1, "a", None), (2, None, "a"), (2, "a", None)])
    publish_version(spark, right, f"{work}/kept", 4)
    publish_version(spark, wrong, f"{work}/replaced", 1)
    publish_version(spark, right.limit(0), f"{work}/short", 1)
    sources = {name: (right, F.col("k")) for name in ("kept", "replaced", "short")}
    sources["missing"] = (table(spark, [(1, "X", ""), (2, "x", ""), (3, None, ""), (4, None, "")]), F.lower("a"))
    sources["empty"] = (right.limit(0), F.col("k"))
    found = repair_copies(spark, sources, work)
    assert [tuple(r) for r in found.collect()] == [
        ("kept", "kept", 3, 3, 1, False),
        ("replaced", "replaced", 3, 3, 1, False),
        ("short", "replaced", 0, 3, 1, False),
        ("missing", "copied", 0, 4, 1, False),
        ("empty", "copied", 0, 0, 0, True),
    ]
    assert {r.action for r in repair_copies(spark, sources, work).collect()} == {"kept"}
    assert latest_version(spark, f"{work}/kept") == 4
    assert bag(read_versioned(spark, f"{work}/replaced")) == bag(right)


def test_a_new_copy_is_read_once_for_its_rows_and_once_for_its_keys(spark, work, monkeypatch):
    reads = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(storage, "read_versioned", lambda *a: counted(read_versioned(*a), reads))
    source = table(spark, [(1, "a", None), (1, "a", None), (None, "b", "c"), (None, "b", "c"), (2, None, "a")])
    found = repair_copies(spark, {"new": (source, F.col("k"))}, work)
    assert bag(found) == {("new", "copied", 0, 5, 1, False): 1}
    assert reads.value == 10


def test_counts_per_day_equal_a_rebuild_of_each_day(spark):
    draw = random.Random(9)
    snap = table(spark, [(k, draw.choice(["n", "s", None, ""]), draw.choice("xy")) for k in list(range(8)) * 2])
    rows = [(draw.choice(["I", "U", "U", "D", "i"]), draw.randrange(10), draw.choice(["n", "s", None, ""]), draw.choice(["x", None])) for _ in range(70)]
    feed = changes(spark, rows)
    first, last = dt.date(2026, 7, 1), dt.date(2026, 7, 3)
    found = present_per_day(row_versions(snap, feed, "k", "seq"), "k", "a", F.lit(first), F.lit(last))
    expected = set()
    for day in (first, dt.date(2026, 7, 2), last):
        until = changes_until(feed, F.lit(f"{day} 23:59:59.999999").cast("timestamp_ntz"))
        state = merge_ordered(snap, until, ["k"], "seq")
        expected |= {(day, r.a, r.n) for r in state.groupBy("a").agg(F.countDistinct("k").alias("n")).collect()}
    assert {tuple(r) for r in found.collect()} == expected
