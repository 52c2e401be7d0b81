"""Scheduled reads of a table that grows between runs.

Every run stages what no earlier run found.  How far the table was read is
kept as the highest value of a mark column, which must only grow from one
delivery to the next, such as a batch number.  Commit times or sequence numbers
do not serve: a row delivered late has a low one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.sinks.parquet import publish_version, write_once
from tidesync.sources.parquet import finished, latest_version, read_finished, read_parts, read_versioned


class GrowingTable:
    """The folders of one table's scheduled reads: ``staging``, with a part for
    each run that found rows, and ``progress``, with a version for each.

    ``mark`` is a column of the source that staging keeps.  The rows of one
    mark value must become visible in the source together.
    """

    def __init__(self, spark: SparkSession, work: str, mark: str) -> None:
        self.spark, self.mark = spark, mark
        self.staging, self.progress = f"{work}/staging", f"{work}/progress"

    def new_rows(self, source: DataFrame) -> DataFrame:
        """Rows beyond the point read last; the filter reaches the source."""
        if latest_version(self.spark, self.progress) is None:
            return source
        upto = read_versioned(self.spark, self.progress).first()["upto"]
        return source.where(F.col(self.mark) > F.lit(upto))

    def run(self, source: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> int:
        """Stage the new rows of ``source`` and return their number.

        The rows are written once and the point reached is taken from what was
        written, so a run that stopped midway is finished by the next call,
        with the rows and the stamp of its first attempt.  A run that finds
        nothing writes nothing.
        """
        number = (latest_version(self.spark, self.progress) or 0) + 1
        target = f"{self.staging}/run={number}"
        if finished(self.spark, target) is None:
            new = self.new_rows(source)
            if new.isEmpty():
                return 0
            write_once(self.spark, stage(new), target)
        reached = read_finished(self.spark, target).agg(F.max(self.mark).alias("upto"), F.count("*").alias("n_rows"))
        publish_version(self.spark, reached, self.progress, number)
        return read_versioned(self.spark, self.progress).first()["n_rows"]

    def staged(self) -> DataFrame | None:
        """Everything staged so far, None before the first row."""
        parts = read_parts(self.spark, self.staging)
        return None if parts is None else parts.drop("run")
