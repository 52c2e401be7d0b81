"""Plan checks: pushdown, pruning, no Python evaluation, no pair joins."""

from __future__ import annotations

import pytest

from helpers import changes, table
from tidesync.operators import compare, layout, ordered, phased
from tidesync.operators.history import row_versions
from tidesync.plans import feed, history

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas",
             "BroadcastNestedLoopJoin", "CartesianProduct")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_filter_reaches_the_scan(spark, sf001):
    assert "EqualTo(customerkey,1000007)" in plan(feed.filter_equals(spark, sf001))


def test_projection_prunes_columns(spark, sf001):
    text = plan(feed.project(spark, sf001))
    assert "attrs" not in text.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "job",
    [history.ordered_result, history.phased_result, history.change_compaction, history.scd2_history,
     feed.late_rejects, feed.key_change_history, history.merge_divergence],
)
def test_plans_stay_in_the_jvm(spark, sf001, job):
    text = plan(job(spark, sf001))
    for word in FORBIDDEN:
        assert word not in text


def test_merges_broadcast_nothing_when_broadcasting_is_off(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        snap = table(spark, [(1, "a", "b"), (2, "c", None)])
        feed_rows = changes(spark, [("I", 3, "x", None), ("D", 2, None, None), ("U", 1, "z", None)])
        for df in (
            phased.merge_batch(snap, feed_rows, ["k"], seq="seq"),
            ordered.merge_ordered(snap, feed_rows, ["k"], "seq"),
            phased.merge_batch_touched(
                snap,
                feed_rows.where("op = 'I'"),
                phased.batch_key_summary(feed_rows, ["k"], ["a", "b"], "batch", seq="seq").drop("batch"),
                ["k"],
            ),
        ):
            df.collect()
            assert "Broadcast" not in plan(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_row_versions_shuffle_the_rows_once(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(history.scd2_history(spark, sf001))
        assert text.count("Exchange") == text.count("Exchange hashpartitioning(cafekey") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_counts_per_day_shuffle_the_rows_once(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(history.cafes_per_region_day(spark, sf001))
        # The others move one row per region and day.
        moved = [line.split("Exchange ")[1].split(",")[0] for line in text.splitlines() if "Exchange " in line]
        assert sum("cafekey" in keys for keys in moved) == 1 and len(moved) <= 3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_the_history_of_large_tables_is_built_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 50)
    snap, updates = table(spark, [(k, "a", "b") for k in range(300)]), changes(spark, [("U", k, "x", None) for k in range(50)])
    found = row_versions(snap, updates, "k", "seq")
    assert "hashpartitioning(k" in plan(found) and ", 7)" in plan(found) and plan(found).count("Exchange") == 1
    assert found.count() == 350


def test_large_tables_are_compared_in_more_tasks(spark):
    left, right = table(spark, [(1, "a", "b"), (2, "c", None)]), table(spark, [(1, "a", "b"), (1, "a", "b")])
    found = compare.key_differences(left, right, ["k"], multiset=True, n_rows=700_000)
    assert "hashpartitioning(k" in plan(found) and ", 7)" in plan(found) and plan(found).count("Exchange") == 1
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, True), (2, 1, 0, True)]
