"""Compacted folders: rows stay, files are as planned, readers see one state."""

from __future__ import annotations

import pytest

from helpers import bag
from tidesync.sinks import compaction
from tidesync.sinks.parquet import append
from tidesync.sources import fs
from tidesync.sources.parquet import version_name

SCHEMA = "batch int, v string"


def grown(spark, path, rows):
    for k in range(0, len(rows), 4):
        append(spark.createDataFrame(rows[k : k + 4], SCHEMA).repartition(3), path)


ROWS = [(k % 5 if k % 7 else None, f"v{k % 11}" if k % 4 else None) for k in range(40)]


def test_each_value_gets_a_file_of_its_own(spark, work):
    grown(spark, work, ROWS)
    before = bag(compaction.read_compacted(spark, work))
    assert compaction.compact(spark, work, by="batch") == 1
    after = compaction.read_compacted(spark, work)
    assert bag(after) == before and after.columns == ["batch", "v"]
    counts = {r.batch: r.n_files for r in compaction.file_counts(after, "batch").collect()}
    assert counts == {value: 1 for value in (None, 0, 1, 2, 3, 4)}
    assert compaction.file_counts(after).first().n_files == 6
    # A plain reader still sees the old files, and only those.
    assert bag(spark.read.parquet(work)) == before


def test_large_values_get_several_files(spark, work):
    grown(spark, work, [(1, f"v{k}") for k in range(200)] + [(2, "x")])
    compaction.compact(spark, work, by="batch", rows_per_file=50)
    counts = {r.batch: r.n_files for r in compaction.file_counts(compaction.read_compacted(spark, work), "batch").collect()}
    assert counts == {1: 4, 2: 1}


def test_rows_added_later_are_seen_once_and_compacted_next(spark, work):
    grown(spark, work, ROWS)
    compaction.compact(spark, work, files=2)
    append(spark.createDataFrame([(9, "late"), (9, "late")], SCHEMA), work)
    expected = bag(spark.read.parquet(work))
    assert bag(compaction.read_compacted(spark, work)) == expected
    assert compaction.compact(spark, work, files=2) == 2
    found = compaction.read_compacted(spark, work)
    assert bag(found) == expected and compaction.file_counts(found).first().n_files == 2
    assert bag(spark.read.parquet(work)) == expected


def test_a_failed_attempt_changes_nothing_and_is_taken_up(spark, work, monkeypatch):
    grown(spark, work, ROWS)

    def fail(*_):
        raise OSError("no space left")

    monkeypatch.setattr(compaction, "publish_version", fail)
    with pytest.raises(OSError):
        compaction.compact(spark, work, files=1)
    monkeypatch.undo()
    assert fs.exists(spark, f"{work}/_compacted/_replaced/{version_name(1)}")
    # Rows that arrive between the attempts stay outside the compacted files and are read once.
    append(spark.createDataFrame([(8, "between")], SCHEMA), work)
    expected = bag(spark.read.parquet(work))
    assert bag(compaction.read_compacted(spark, work)) == expected
    compaction.compact(spark, work, files=1)
    assert bag(compaction.read_compacted(spark, work)) == expected


def test_one_way_to_lay_out_must_be_chosen(spark, work):
    with pytest.raises(ValueError):
        compaction.compact(spark, work)
