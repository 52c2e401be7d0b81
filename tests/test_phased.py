"""The phased merge against worked cases and a brute-force fold."""

from __future__ import annotations

import random

import pytest

from helpers import bag, changes, table
from models import phased_fold
from tidesync.operators import phased

KEYS = ["k"]

# (snapshot, changes in commit order, expected rows) for one batch.
CASES = [
    ([], [("I", 1, "a", "b")], [(1, "a", "b")]),
    ([(1, "a", "b")], [("I", 1, "a", "b")], [(1, "a", "b")]),
    ([(1, "a", "b")], [("I", 1, "x", None)], [(1, "a", "b"), (1, "x", None)]),
    ([(1, "a", "b")], [("D", 1, None, None)], []),
    ([(1, "a", "b")], [("D", 2, None, None)], [(1, "a", "b")]),
    ([(1, "a", "b")], [("U", 1, "x", None)], [(1, "x", "b")]),
    ([(1, "a", "b")], [("U", 1, "", None)], [(1, "", "b")]),
    ([], [("U", 1, "x", "y")], []),
    ([], [("I", 1, "a", "b"), ("U", 1, "x", None)], [(1, "x", "b")]),
    ([], [("U", 1, "x", None), ("I", 1, "a", "b")], [(1, "x", "b")]),
    ([(1, "a", "b")], [("D", 1, None, None), ("I", 1, "x", "y")], []),
    ([(1, "x", "b")], [("I", 1, "a", "b"), ("U", 1, "x", None)], [(1, "x", "b"), (1, "x", "b")]),
    ([(1, "a", "b")], [("d", 1, None, None), (None, 1, "x", "y")], [(1, "a", "b")]),
    ([(1, "a", None), (1, "a", None)], [], [(1, "a", None)]),
]


@pytest.mark.parametrize("snap,feed,expected", CASES)
def test_merge_batch_cases(spark, snap, feed, expected):
    out = phased.merge_batch(table(spark, snap), changes(spark, feed), KEYS, seq="seq").select("k", "a", "b")
    assert bag(out) == bag(spark.createDataFrame(expected, "k bigint, a string, b string"))


def test_two_updates_in_a_batch_fail(spark):
    feed = changes(spark, [("U", 1, "x", None), ("U", 1, None, "y")])
    with pytest.raises(ValueError, match="several updates"):
        phased.check_batch(feed, KEYS, "batch", seq="seq")


def test_redelivered_update_is_one_change(spark):
    feed = changes(spark, [("U", 1, "x", None)]).unionByName(changes(spark, [("U", 1, "x", None)]))
    phased.check_batch(feed, KEYS, "batch", seq="seq")
    out = phased.merge_batch(table(spark, [(1, "a", "b")]), feed, KEYS, seq="seq")
    assert bag(out) == {(1, "x", "b"): 1}


def test_null_key_change_fails(spark):
    feed = changes(spark, [("D", None, None, None)])
    with pytest.raises(ValueError, match="null key"):
        phased.check_batch(feed, KEYS, "batch")


def _random_feed(rng: random.Random, n_keys: int, n_changes: int, n_batches: int):
    vals = [None, "", "a", "b", "c"]
    snap = [(rng.randrange(n_keys), rng.choice(vals), rng.choice(vals)) for _ in range(n_keys)]
    snap += snap[:2]
    feed, used = [], set()
    for _ in range(n_changes):
        op = rng.choice(["I", "U", "D", "I", "U", "x", None])
        k = rng.randrange(n_keys + 2)
        b = rng.randrange(1, n_batches + 1)
        if op == "U":
            if (b, k) in used:
                continue
            used.add((b, k))
        feed.append((op, k, rng.choice(vals), rng.choice(vals), b))
    return snap, feed


@pytest.mark.parametrize("seed", range(6))
def test_replay_and_batch_loop_equal_fold(spark, work, seed):
    from tidesync.plans.batches import apply_batches, stage_batches
    from tidesync.sources.parquet import read_versioned

    rng = random.Random(seed)
    snap_rows, feed = _random_feed(rng, 12, 60, 5)
    batches = {i + 1: f[4] for i, f in enumerate(feed)}
    snap = table(spark, snap_rows)
    chg = changes(spark, [f[:4] for f in feed], batch_of=lambda i: batches[i])
    expected = phased_fold(
        snap_rows, list(enumerate(feed, 1)), lambda c: c[1][4], lambda c: c[1][0], lambda c: tuple(c[1][1:4])
    )
    assert bag(phased.replay_phased(snap, chg, KEYS, "batch", seq="seq")) == expected

    stage_batches(chg, f"{work}/changes", "batch")
    apply_batches(spark, f"{work}/snap", snap, spark.read.parquet(f"{work}/changes"), KEYS, batch="batch", seq="seq")
    assert bag(read_versioned(spark, f"{work}/snap", snap.schema)) == expected


def test_batch_loop_resumes_without_reapplying(spark, work):
    from tidesync.plans.batches import apply_batches, audit_table, stage_batches
    from tidesync.sources.parquet import complete_versions, read_versioned

    snap = table(spark, [(1, "x", "b")])
    # Replaying an insert and an update would duplicate the row; a rerun
    # must skip the batch because its version is complete.
    chg = changes(spark, [("I", 1, "a", "b"), ("U", 1, "x", None), ("I", 2, "c", None)], batch_of=lambda i: 1 if i < 3 else 2)
    stage_batches(chg, f"{work}/changes", "batch")
    staged = spark.read.parquet(f"{work}/changes")
    apply_batches(spark, f"{work}/snap", snap, staged, KEYS, batch="batch", batches=[1], seq="seq")
    assert complete_versions(spark, f"{work}/snap") == [1]
    applied = apply_batches(spark, f"{work}/snap", snap, staged, KEYS, batch="batch", seq="seq")
    assert applied == [2]
    out = read_versioned(spark, f"{work}/snap", snap.schema)
    assert bag(out) == {(1, "x", "b"): 1, (2, "c", None): 1}
    audit = {(r.batch_no, r.phase): r.n_rows for r in audit_table(spark, f"{work}/snap").collect()}
    assert audit[(1, "before")] == 1 and audit[(1, "after_insert")] == 2 and audit[(1, "after_update")] == 2
    assert audit[(2, "before")] == 2 and audit[(2, "after_update")] == 2


def test_merge_plan_stays_in_the_jvm(spark):
    snap = table(spark, [(1, "a", "b")])
    plan = phased.merge_batch(snap, changes(spark, [("U", 1, "x", None)]), KEYS)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "NestedLoop" not in plan


def test_null_key_rules_for_deletes(spark):
    snap = spark.createDataFrame([(1, "a", "b"), (None, "n", None)], "k bigint, a string, b string")
    some_delete = changes(spark, [("D", 2, None, None)])
    null_delete = changes(spark, [("D", None, None, None)])
    assert bag(phased.apply_deletes(snap, some_delete, KEYS)) == {(1, "a", "b"): 1, (None, "n", None): 1}
    assert bag(phased.apply_deletes(snap, null_delete, KEYS)) == {(1, "a", "b"): 1, (None, "n", None): 1}
    # NOT IN semantics: any delete drops null-key rows, a null delete key empties the table.
    assert bag(phased.apply_deletes(snap, some_delete, KEYS, null_keys="sql")) == {(1, "a", "b"): 1}
    assert bag(phased.apply_deletes(snap, null_delete, KEYS, null_keys="sql")) == {}
    no_delete = changes(spark, [("U", 1, "x", None)])
    assert bag(phased.apply_deletes(snap, no_delete, KEYS, null_keys="sql")) == bag(snap)


def test_snapshot_at_batch_equals_published_version(spark, work, data_dir):
    from tidesync.plans import cafe, history
    from tidesync.plans.batches import apply_batches, stage_batches
    from tidesync.sources.parquet import read_finished, version_name

    folder = f"{data_dir}/sf0.001"
    snap = cafe.snapshot(spark, folder)
    chg = cafe.conformed(cafe.change_log(spark, folder).where("batch_no <= 9"), snap)
    stage_batches(chg, f"{work}/changes")
    apply_batches(spark, f"{work}/snap", snap, spark.read.parquet(f"{work}/changes"), ["cafekey"], seq="change_seq")
    for b in (4, 9):
        published = read_finished(spark, f"{work}/snap/{version_name(b)}")
        assert bag(history.phased_snapshot_at_batch(spark, folder, b)) == bag(published)


def test_file_count_stays_steady_over_many_batches(spark, work):
    from tidesync.plans.batches import apply_batches, stage_batches
    from tidesync.sources.parquet import read_finished

    snap = spark.range(2000).selectExpr("id AS k", "'a' AS a", "'b' AS b")
    chg = changes(spark, [("U", k, f"x{k}", None) for k in range(20)], batch_of=lambda i: i)
    stage_batches(chg, f"{work}/changes", "batch")
    apply_batches(spark, f"{work}/snap", snap, spark.read.parquet(f"{work}/changes"), KEYS, batch="batch", seq="seq")
    files = [len(read_finished(spark, f"{work}/snap/v{b:08d}").inputFiles()) for b in range(1, 21)]
    assert max(files[10:]) <= max(files[:10]) + 1


def _stored_rows(spark, root: str) -> int:
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/_rows").count()


def _updates_of_a_large_table(spark, n_batches: int):
    snap = spark.range(2000).selectExpr("id AS k", "'a' AS a", "'b' AS b")
    return snap, changes(spark, [("U", k, f"x{k}", None) for k in range(n_batches)], batch_of=lambda i: i)


def test_versions_share_the_rows_that_no_batch_changes(spark, work):
    from tidesync.plans.batches import apply_batches
    from tidesync.sources.parquet import read_finished, version_name

    snap, feed = _updates_of_a_large_table(spark, 5)
    apply_batches(spark, work, snap, feed, KEYS, batch="batch", seq="seq")
    assert _stored_rows(spark, work) == 2000 + 5
    for b in (1, 5):
        version = read_finished(spark, f"{work}/{version_name(b)}")
        assert version.count() == 2000 and version.where("a != 'a'").count() == b


def test_audit_of_batches_merged_together_equals_that_of_single_merges(spark, work):
    from tidesync.plans.batches import apply_batches, audit_table

    snap_rows, feed = _random_feed(random.Random(7), 12, 60, 4)
    chg = changes(spark, [f[:4] for f in feed], batch_of=lambda i: feed[i - 1][4])
    audits = []
    for mode in ("error", "sql"):
        apply_batches(spark, f"{work}/{mode}", table(spark, snap_rows), chg, KEYS, batch="batch", seq="seq", null_keys=mode)
        audits.append(bag(audit_table(spark, f"{work}/{mode}")))
    assert audits[0] == audits[1] and len(audits[0]) == 16
    assert _stored_rows(spark, f"{work}/error") <= 2 * (len(snap_rows) + len(feed))


def test_large_tables_are_replayed_in_more_tasks(spark, monkeypatch):
    from tidesync.operators import layout

    monkeypatch.setattr(layout, "ROWS_PER_TASK", 50)
    snap, feed = _updates_of_a_large_table(spark, 3)
    replayed = phased.replay_phased(snap, feed, KEYS, "batch", seq="seq")
    assert "hashpartitioning(k" in (plan := replayed._jdf.queryExecution().executedPlan().toString()) and ", 40)" in plan


def test_large_feeds_are_checked_in_more_tasks(spark, monkeypatch):
    from tidesync.operators import layout

    monkeypatch.setattr(layout, "ROWS_PER_TASK", 50)
    feed = changes(spark, [("U", k, "x", None) for k in range(350)])
    checked = phased.batch_stats(feed, KEYS, "batch", seq="seq")
    assert "hashpartitioning(batch" in (plan := checked._jdf.queryExecution().executedPlan().toString()) and ", 7)" in plan
    assert [(r.n_keys, r.max_updates, r.null_keys) for r in checked.collect()] == [(350, 1, 0)]
