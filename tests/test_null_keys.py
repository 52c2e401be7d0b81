"""Changes and rows without a key in the phased merge, in every mode."""

from __future__ import annotations

from collections import Counter

import pytest

from helpers import bag, changes, table
from tidesync.plans.batches import apply_batches
from tidesync.sources import fs
from tidesync.sources.parquet import read_versioned

CASES = [
    # snapshot, changes, ignored, as SQL
    ([(1, "a", "b")], [("D", None, None, None)], [(1, "a", "b")], []),
    ([(None, "a", "b")], [("D", 2, None, None)], [(None, "a", "b")], []),
    ([(None, "a", "b"), (None, "a", "b"), (1, "c", "d")], [("U", None, "x", None)], [(None, "a", "b"), (1, "c", "d")],
     [(None, "x", "b"), (1, "c", "d")]),
    ([(1, "a", "b")], [("I", None, "x", "y"), ("U", 1, "z", None)], [(1, "z", "b")], [(None, "x", "y"), (1, "z", "b")]),
]


def merge(spark, root, snapshot, rows, mode, batch_of=None):
    feed = changes(spark, rows, batch_of).drop("changed_at")
    apply_batches(spark, root, table(spark, snapshot), feed, ["k"], batch="batch", seq="seq", null_keys=mode)
    return bag(read_versioned(spark, root))


@pytest.mark.parametrize(("snapshot", "rows", "ignored", "as_sql"), CASES)
def test_one_batch(spark, work, snapshot, rows, ignored, as_sql):
    with pytest.raises(ValueError, match="null key"):
        merge(spark, f"{work}/error", snapshot, rows, "error")
    assert not fs.exists(spark, f"{work}/error")
    assert merge(spark, f"{work}/ignore", snapshot, rows, "ignore") == Counter(ignored)
    assert merge(spark, f"{work}/sql", snapshot, rows, "sql") == Counter(as_sql)


def test_several_batches_keep_rows_without_a_key_and_list_the_ignored_changes(spark, work):
    snapshot = [(None, "a", "b"), (None, "a", "b"), (1, "c", "d"), (2, "e", "f")]
    rows = [("U", None, "x", None), ("U", None, "y", None), ("D", 1, None, None), ("I", 3, "g", None), ("D", None, None, None), ("U", 3, None, "h")]
    found = merge(spark, work, snapshot, rows, "ignore", batch_of=lambda i: (i + 1) // 2)
    assert found == Counter([(None, "a", "b"), (2, "e", "f"), (3, "g", "h")])
    rejects = spark.read.parquet(f"{work}/_rejects")
    assert sorted((r.batch, r.op, r.a) for r in rejects.collect()) == [(1, "U", "x"), (1, "U", "y"), (3, "D", None)]


def test_an_unknown_mode_is_refused(spark, work):
    with pytest.raises(ValueError, match="null keys"):
        merge(spark, work, [], [("I", 1, "a", "b")], "skip")


def test_versions_share_their_rows_without_a_key(spark, work):
    snapshot = [(None, f"a{i}", "b") for i in range(50)] + [(1, "c", "d")]
    found = merge(spark, work, snapshot, [("U", 1, f"x{i}", None) for i in range(4)], "ignore", batch_of=lambda i: i)
    assert found == Counter([*snapshot[:50], (1, "x3", "d")])
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/_rows").count() == 50 + 5


def test_ignored_changes_fill_one_file_per_batch(spark, work):
    rows = [("U", None, f"x{i}", None) for i in range(60)] + [("U", 1, "y", None)]
    feed = changes(spark, rows, batch_of=lambda i: 1 + i % 3).drop("changed_at").repartition(4)
    apply_batches(spark, work, table(spark, [(1, "a", "b")]), feed, ["k"], batch="batch", seq="seq", null_keys="ignore")
    rejects = spark.read.parquet(f"{work}/_rejects")
    assert rejects.count() == 60 and len(rejects.inputFiles()) == 3
