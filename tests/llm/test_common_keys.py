"""Joins of repeated keys when one key holds most rows."""

from __future__ import annotations

from collections import defaultdict

from tidesync.llm import repeats


def test_rows_of_common_and_rare_keys_get_their_least_id(spark):
    # One key with two thirds of the rows, keys of one and of several ids, and keys twice in one id.
    rows = [(i, 7) for i in range(6000)] + [(i // 2, 100 + i % 1500 // 2) for i in range(3000)] + [(5, 9), (5, 9)]
    ids = defaultdict(set)
    for i, key in rows:
        ids[key].add(i)
    got = repeats.join_repeated(spark.createDataFrame(rows, "id long, name long"), ["name"])
    want = [(key, i, min(ids[key])) for i, key in rows if len(ids[key]) > 1]
    assert sorted(tuple(r) for r in got.select("name", "id", "low").collect()) == sorted(want)
    assert repeats.join_repeated(spark.createDataFrame([], "id long, name long"), ["name"]).count() == 0
