"""Sifting rows by a bitmap of keys before they are joined."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidesync.llm.sieve import sift


def test_few_rows_without_a_partner_are_left_to_the_join(spark):
    rows = spark.range(20000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"), F.col("id").cast("string").alias("text"))
    rows = rows.unionByName(rows.where("id % 100 = 0"))
    keys = spark.range(0, 40000, 50)
    may, never = sift(rows, keys)
    assert may.columns == never.columns == rows.columns
    assert sorted(may.union(never).select("text").collect()) == sorted(rows.select("text").collect())
    assert never.join(keys, "id").isEmpty()
    assert may.join(keys, "id", "left_anti").count() < 20


def test_nothing_is_left_to_a_join_without_keys(spark):
    may, never = sift(spark.range(5), spark.range(0))
    assert (may.count(), never.count()) == (0, 5)


def test_keys_of_several_columns(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (None, "a")], "id long, digest string")
    may, never = sift(rows, spark.createDataFrame([("b", 1)], "digest string, id long"))
    assert [tuple(r) for r in may.collect()] == [(1, "b")]
    assert never.count() == 3
