"""Versioned snapshots, sinks, copies, migration and incremental reads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import bag
from tidesync.plans import cafe, storage
from tidesync.sinks import parquet as sink
from tidesync.sources import fs
from tidesync.sources.parquet import read_parts, read_versioned, version_name

SCHEMA = "k bigint, v string"


def test_readers_take_the_newest_complete_version(spark, work):
    root = f"{work}/snap"
    assert read_versioned(spark, root, SCHEMA).count() == 0
    assert read_versioned(spark, root, SCHEMA).columns == ["k", "v"]
    sink.publish_version(spark, spark.createDataFrame([(1, "a")], SCHEMA), root, 1)
    # A write that never completed: files without the commit marker.
    spark.createDataFrame([(2, "b")], SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{root}/{version_name(2)}")
    assert bag(read_versioned(spark, root, SCHEMA)) == {(1, "a"): 1}
    fs.touch(spark, f"{root}/{version_name(2)}/_SUCCESS")
    assert bag(read_versioned(spark, root, SCHEMA)) == {(2, "b"): 1}


def test_failed_publish_keeps_previous_version(spark, work):
    root = f"{work}/snap"
    sink.publish_version(spark, spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), root, 1)
    current = read_versioned(spark, root, SCHEMA)
    failing = current.withColumn("v", F.when(F.col("k") == 2, F.raise_error(F.lit("write failed"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        sink.publish_version(spark, failing, root, 2)
    assert bag(read_versioned(spark, root, SCHEMA)) == {(1, "a"): 1, (2, "b"): 1}
    assert sink.publish_version(spark, current.withColumn("v", F.upper("v")), root, 2)
    assert bag(read_versioned(spark, root, SCHEMA)) == {(1, "A"): 1, (2, "B"): 1}
    assert not sink.publish_version(spark, current, root, 2)


def test_only_the_attempt_that_finished_first_is_read(spark, work):
    def attempt(name, rows, done):
        df = spark.createDataFrame(rows, SCHEMA).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", str(done).lower())
        df.parquet(f"{work}/part=7/attempt-{name}")

    attempt("a", [(1, "half")], False)
    assert read_parts(spark, work) is None
    assert sink.write_once(spark, spark.createDataFrame([(1, "whole")], SCHEMA), f"{work}/part=7")
    assert not sink.write_once(spark, spark.createDataFrame([(1, "again")], SCHEMA), f"{work}/part=7")
    attempt("0", [(1, "slow")], True)
    assert bag(read_parts(spark, work)) == {(1, "whole", 7): 1}


def test_append_leaves_earlier_files_untouched(spark, work):
    path = f"{work}/staging"
    sink.append(spark.createDataFrame([(1, "a")], SCHEMA), path)
    local = path.removeprefix("file:")
    before = {f: os.stat(os.path.join(local, f)).st_mtime_ns for f in os.listdir(local) if f.endswith(".parquet")}
    sink.append(spark.createDataFrame([(2, "b"), (2, "b")], SCHEMA), path)
    after = {f: os.stat(os.path.join(local, f)).st_mtime_ns for f in os.listdir(local) if f.endswith(".parquet")}
    assert all(after[f] == t for f, t in before.items())
    assert bag(spark.read.parquet(path)) == {(1, "a"): 1, (2, "b"): 2}


def test_partition_overwrite_replaces_only_written_partitions(spark, work):
    path = f"{work}/t"
    first = spark.createDataFrame([(1, "N"), (2, None), (3, "S"), (4, "")], "k bigint, region string")
    sink.overwrite_partitions(first, path, ["region"])
    sink.overwrite_partitions(spark.createDataFrame([(9, "N")], "k bigint, region string"), path, ["region"])
    assert bag(spark.read.parquet(path).select("k", "region")) == {(9, "N"): 1, (2, None): 1, (3, "S"): 1, (4, ""): 1}


def test_copy_flattens_nested_folders(spark, work):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], SCHEMA)
    df.withColumn("part", F.col("k")).write.partitionBy("part").parquet(f"{work}/nested")
    sink.copy_dataset(spark, f"{work}/nested", f"{work}/flat", SCHEMA)
    assert bag(spark.read.parquet(f"{work}/flat")) == bag(df)
    assert fs.list_dirs(spark, f"{work}/flat") == []


def test_migration_rerun_replaces_copies(spark, work, sf001):
    sources = {"cafe_snapshot": cafe.snapshot(spark, sf001), "instances": cafe.read(spark, sf001, "instances")}
    first = bag(storage.migrate(spark, sources, f"{work}/target"))
    second = bag(storage.migrate(spark, sources, f"{work}/target"))
    assert first == second
    copy = read_versioned(spark, f"{work}/target/cafe_snapshot")
    assert bag(copy) == bag(sources["cafe_snapshot"])


def test_incremental_scan_reads_only_new_files(spark, work):
    from tidesync.streaming.feeds import incremental_scan
    from tidesync.streaming.files import stream_parquet

    src = f"{work}/src"
    spark.createDataFrame([(1, "a"), (1, "a")], SCHEMA).write.parquet(f"{src}/f1")
    runs = []
    for extra in (None, None, [(3, "c")]):
        if extra:
            spark.createDataFrame(extra, SCHEMA).write.parquet(f"{src}/f2")
        before = spark.read.parquet(f"{work}/landed").count() if fs.exists(spark, f"{work}/landed") else 0
        incremental_scan(stream_parquet(spark, src + "/*", SCHEMA), f"{work}/landed", f"{work}/ck")
        runs.append(spark.read.parquet(f"{work}/landed").count() - before)
    assert runs == [2, 0, 1]
