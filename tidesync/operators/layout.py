"""Output shaping and repeatable previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidesync.operators.columns import resolve


def repartition_output(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Shuffle into ``n`` partitions (on ``keys`` when given) before a write."""
    return df.repartition(n, *keys) if keys else df.repartition(n)


# Rows of some hundred bytes that one task can sort and group in memory.
ROWS_PER_TASK = 100_000


def spread(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Shuffle by ``keys``, so that what follows within a key needs no other shuffle.

    The session's number of partitions is used unless ``n_rows`` would make
    them too large for the memory of a task; then there are more.
    """
    n = -(-n_rows // ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys) if n > usual else df.repartition(*keys)


def coalesce_output(df: DataFrame, n: int) -> DataFrame:
    """Cap the number of output files without a shuffle."""
    return df.coalesce(n)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a repeatable order, nulls first.

    Strings order by code point.  Spark plans this as a per-partition top-n
    followed by a merge, so the table is never sorted as a whole.
    """
    return df.orderBy(*[F.col(resolve(df, c)).asc_nulls_first() for c in order_by]).limit(n)
