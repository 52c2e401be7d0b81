"""Small builders for test frames: the reduced schema ``k, a, b``."""

from __future__ import annotations

from collections import Counter

TABLE = "k bigint, a string, b string"
CHANGES = "op string, k bigint, a string, b string, seq bigint, batch int, changed_at timestamp_ntz"


def table(spark, rows):
    return spark.createDataFrame(rows, TABLE)


def changes(spark, rows, batch_of=None):
    """``rows`` are ``(op, k, a, b)`` in commit order; the position is the
    sequence number and, unless ``batch_of`` maps it, batch 1."""
    import datetime as dt

    base = dt.datetime(2026, 7, 1)
    out = []
    for i, (op, k, a, b) in enumerate(rows, start=1):
        batch = batch_of(i) if batch_of else 1
        out.append((op, k, a, b, i, batch, base + dt.timedelta(hours=i)))
    return spark.createDataFrame(out, CHANGES)


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def counted(df, reads):
    """``df``, adding 1 to the accumulator ``reads`` whenever a row is computed."""

    def read(row):
        reads.add(1)
        return row

    return df.sparkSession.createDataFrame(df.rdd.map(read), df.schema)
