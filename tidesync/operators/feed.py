"""Change-feed hygiene and statistics.

A feed row is one delivery of a change; rows with the same sequence number
are redelivered copies of one change.  Valid changes carry a change code of
exactly ``I``, ``U`` or ``D``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidesync.functions.changes import is_valid_op, op_class


def dedupe_changes(feed: DataFrame, seq: str = "change_seq") -> DataFrame:
    """One row per sequence number.

    Planned as an aggregate with partial (map-side) combining, so a change
    delivered many times is collapsed before the shuffle.
    """
    return feed.dropDuplicates([seq])


def valid_changes(feed: DataFrame, op: str = "op") -> DataFrame:
    return feed.where(is_valid_op(op))


def bad_changes(feed: DataFrame, columns: Sequence[str], op: str = "op") -> DataFrame:
    """Rows whose change code a merge cannot use, with ``reason``
    ``null_op`` or ``unknown_op``."""
    return feed.where(~is_valid_op(op)).select(
        *columns,
        F.when(F.col(op).isNull(), "null_op").otherwise("unknown_op").alias("reason"),
    )


def volume_by_batch(
    feed: DataFrame, batch: str = "batch_no", seq: str = "change_seq", key: str = "cafekey", op: str = "op"
) -> DataFrame:
    """Rows, distinct changes and distinct keys per batch and change class."""
    return feed.groupBy(batch, op_class(op).alias("op_class")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(seq).alias("n_changes"),
        F.countDistinct(key).alias("n_keys"),
    )


def changes_by_group(
    feed: DataFrame, group: str, seq: str = "change_seq", key: str = "cafekey"
) -> DataFrame:
    """Distinct changes and keys per group value, with the group's share of
    all distinct changes.  Null group values form one group.

    Distinct counts are planned in two aggregation steps (first on group and
    value, then on group), so a group holding a large share of the feed is
    spread over many tasks before it is counted.
    """
    total = feed.select(F.countDistinct(seq)).first()[0] or 0
    out = feed.groupBy(group).agg(
        F.countDistinct(seq).alias("n_changes"), F.countDistinct(key).alias("n_cafes")
    )
    share = F.col("n_changes") / F.lit(total) if total else F.lit(None).cast("double")
    return out.withColumn("share", share.cast("double"))


def key_history(
    feed: DataFrame, key: str = "cafekey", seq: str = "change_seq", batch: str = "batch_no", op: str = "op"
) -> DataFrame:
    """Per key, its valid changes' codes in sequence order and summary counts."""
    changes = dedupe_changes(valid_changes(feed, op), seq)
    return changes.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(seq), F.col(op)))), lambda s: s[op]
        ).alias("ops"),
        F.count(F.lit(1)).alias("n_changes"),
        F.min(seq).alias("first_seq"),
        F.max(seq).alias("last_seq"),
        F.countDistinct(batch).alias("batches"),
    )


def latest_per_key(feed: DataFrame, key: str = "cafekey", seq: str = "change_seq", op: str = "op") -> DataFrame:
    """The valid change with the highest sequence number of each key."""
    cols = feed.columns
    latest = valid_changes(feed, op).groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(seq)).alias("__row")
    )
    return latest.select(*[F.col("__row")[c].alias(c) for c in cols])


def prior_batch_max(
    feed: DataFrame,
    key: str | Sequence[str] = "cafekey",
    seq: str = "change_seq",
    batch: str = "batch_no",
) -> DataFrame:
    """Per key and batch, the highest sequence number in the key's earlier
    batches (null for its first batch).

    The window runs over one row per key and batch, so its size per key is
    bounded by the number of batches, however many rows a key has.
    """
    keys = [key] if isinstance(key, str) else list(key)
    per_batch = feed.groupBy(*keys, batch).agg(F.max(seq).alias("__batch_max"))
    w = Window.partitionBy(*keys).orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(*keys, batch, F.max("__batch_max").over(w).alias("prior_max"))


def late_changes(
    feed: DataFrame, key: str = "cafekey", seq: str = "change_seq", batch: str = "batch_no", op: str = "op"
) -> DataFrame:
    """Valid changes delivered after a newer change of the same key arrived.

    A change is late when an earlier batch already held a change of its key
    with a higher sequence number; ``newer_seq`` is the highest such number.
    """
    changes = dedupe_changes(valid_changes(feed, op), seq)
    prior = prior_batch_max(changes, key, seq, batch)
    return (
        changes.join(prior, [key, batch])
        .where(F.col("prior_max") > F.col(seq))
        .withColumnRenamed("prior_max", "newer_seq")
    )


def stream_rejects(
    feed: DataFrame, key: str = "cafekey", seq: str = "change_seq", batch: str = "batch_no", op: str = "op"
) -> DataFrame:
    """Deliveries a commit-order replica refuses, one per sequence number.

    ``unknown_op`` for an invalid change code; otherwise ``late`` when an
    earlier batch held a valid change of the same key with a sequence number
    at least as high (a copy delivered again later is late too).  The
    earliest refused delivery of a change is reported.
    """
    valid = valid_changes(feed, op)
    prior = prior_batch_max(valid, key, seq, batch)
    late = (
        valid.join(prior, [key, batch])
        .where(F.col("prior_max") >= F.col(seq))
        .select(seq, batch, key, op, F.lit("late").alias("reason"))
    )
    unknown = feed.where(~is_valid_op(op)).select(seq, batch, key, op, F.lit("unknown_op").alias("reason"))
    refused = late.unionByName(unknown)
    first = refused.groupBy(seq).agg(
        F.min_by(F.struct(batch, key, op, "reason"), F.col(batch)).alias("__r")
    )
    return first.select(seq, *[F.col("__r")[c].alias(c) for c in (batch, key, op, "reason")])


def approx_distinct_keys(
    feed: DataFrame, group: str, key: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``key`` values per ``group``.

    With ``rsd=0.01`` an error of 5 % is five standard deviations away; the
    sketch is a few kilobytes per group whatever the data size.
    """
    return feed.groupBy(group).agg(F.approx_count_distinct(key, rsd).cast("double").alias("est_keys"))


def approx_quantiles(
    values: DataFrame, column: str, quantiles: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``column``; rank error at most 1/``accuracy``."""
    qs = list(quantiles)
    row = values.agg(F.percentile_approx(F.col(column), qs, accuracy).alias("__v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("__v").alias("v"))
    return row.select(F.explode(pairs).alias("__p")).select(
        F.col("__p.q").cast("double").alias("q"), F.col("__p.v").cast("double").alias(column)
    )


def approx_heavy_hitters(
    values: DataFrame, column: str, min_share: float, max_items: int = 10000
) -> DataFrame:
    """Values holding at least about ``min_share`` of the non-null rows.

    Uses the frequent-items sketch behind ``approx_top_k``; with
    ``max_items`` tracked, each count estimate is within about
    3.5/``max_items`` of the total.  Values whose estimated share is at least
    ``min_share`` are returned with ``est_share``.
    """
    k = int(2 / min_share) + 1
    row = values.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {k}, {max_items})").alias("__top"),
        F.count(F.lit(1)).alias("__n"),
    )
    items = row.select(F.explode("__top").alias("__t"), "__n")
    return items.select(
        F.col("__t.item").alias(column),
        (F.col("__t.count") / F.col("__n")).cast("double").alias("est_share"),
    ).where(F.col("est_share") >= F.lit(min_share))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``, fractions kept; zone-free."""
    return (F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)).cast("double")
