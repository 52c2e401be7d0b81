"""Joins of long rows with few keys that leave most rows where they are.

A bitmap of the keys' hashes, of one size however many keys there are, goes to
every task.  Rows whose bit is not set have no partner and need no shuffle;
for the others an exact join has to tell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidesync.session import new_run_dir

#: Numbers of 64 bits in the bitmap.
PLACES = 1 << 18


def sift(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that may have a partner in ``keys`` by all
    columns of ``keys``, and those that surely have none."""
    hashed = F.xxhash64(*keys.columns)
    at, bit = hashed.bitwiseAND(PLACES - 1), F.shiftrightunsigned(hashed, 58).cast("int")
    marks = keys.select(at.alias("__at"), bit.alias("__bit")).groupBy("__at")
    path = f"{new_run_dir(rows.sparkSession, 'sieve')}/marks"
    marks.agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits")).write.parquet(path)
    marks = F.broadcast(rows.sparkSession.read.parquet(path))
    marked = rows.withColumn("__at", at).join(marks, "__at", "left")
    is_set = F.coalesce(F.getbit("__bits", bit), F.lit(0)) == 1
    return marked.where(is_set).select(*rows.columns), marked.where(~is_set).select(*rows.columns)
