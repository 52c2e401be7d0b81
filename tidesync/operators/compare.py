"""Comparing tables as sets or multisets of whole rows.

Rows are compared by grouping on every column: grouping treats null as equal
to null and compares text exactly, and it needs no join.  Row hashes are not
used, because a hash cannot tell a null that moved to a neighbouring column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidesync.operators.layout import spread


def row_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str] | None = None, n_rows: int = 0
) -> DataFrame:
    """Each distinct row with its number of copies on each side.

    With ``keys`` the rows of a key stay together, in tasks that suit a table of
    ``n_rows``.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("__l"), F.lit(0).alias("__r")).unionByName(
        right.select(*cols, F.lit(0).alias("__l"), F.lit(1).alias("__r"))
    )
    if keys:
        tagged = spread(tagged, keys, n_rows)
    return tagged.groupBy(*cols).agg(
        F.sum("__l").cast("long").alias("n_left"), F.sum("__r").cast("long").alias("n_right")
    )


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows whose copy counts differ: side ``left_only`` or ``right_only`` and
    ``n_extra``, the surplus on that side."""
    counts = row_counts(left, right).where(F.col("n_left") != F.col("n_right"))
    return counts.select(
        F.when(F.col("n_left") > F.col("n_right"), "left_only").otherwise("right_only").alias("side"),
        *left.columns,
        F.abs(F.col("n_left") - F.col("n_right")).alias("n_extra"),
    )


def key_differences(
    left: DataFrame, right: DataFrame, keys: Sequence[str], multiset: bool = False, n_rows: int | None = None
) -> DataFrame:
    """Per key: rows on each side and whether the two sides differ.

    ``multiset=False`` compares the sets of distinct rows of the key;
    ``True`` compares copy counts too.  ``n_rows``, about how many rows there
    are, deals large tables to more tasks.  Columns: the keys, ``n_left`` and
    ``n_right`` (row counts, copies included), ``differs``.
    """
    counts = row_counts(left, right) if n_rows is None else row_counts(left, right, keys, n_rows)
    if multiset:
        mismatch = F.col("n_left") != F.col("n_right")
    else:
        mismatch = (F.col("n_left") > 0) != (F.col("n_right") > 0)
    return counts.groupBy(*keys).agg(
        F.sum("n_left").cast("long").alias("n_left"),
        F.sum("n_right").cast("long").alias("n_right"),
        F.max(mismatch.cast("int")).cast("boolean").alias("differs"),
    )


def set_changes(new: DataFrame, old: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A change feed between two copies of a table: per key whose set of
    distinct rows differs, ``I`` (only new has it), ``D`` (only old) or ``U``."""
    diff = key_differences(new, old, keys).where("differs")
    return diff.select(
        *keys,
        F.when(F.col("n_right") == 0, "I").when(F.col("n_left") == 0, "D").otherwise("U").alias("op"),
    )


def repair_changes(source: DataFrame, copy: DataFrame, keys: Sequence[str], batch: str = "batch_no", op: str = "op") -> DataFrame:
    """A change feed that brings ``copy`` level with ``source`` in the phased merge.

    Updates cannot clear a cell, and a batch deletes after it inserts, so batch
    1 deletes every key for which the copy has a row that the source lacks, and
    batch 2 inserts the source rows that are missing then.  Rows are compared as
    sets.  Keys must not be null.
    """
    rows = row_counts(source, copy)
    wrong = rows.where("n_left = 0").select(*keys).distinct()
    missing = rows.where("n_left > 0").join(wrong.withColumn("__wrong", F.lit(True)), list(keys), "left")
    deletes = wrong.select(
        F.lit(1).alias(batch),
        F.lit("D").alias(op),
        *[F.col(f.name) if f.name in keys else F.lit(None).cast(f.dataType).alias(f.name) for f in source.schema.fields],
    )
    inserts = missing.where("n_right = 0 or __wrong").select(F.lit(2).alias(batch), F.lit("I").alias(op), *source.columns)
    return deletes.unionByName(inserts)


def cell_differences(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cells that differ between the single rows of a key on each side.

    Only keys with exactly one distinct row on each side are compared.  One
    row per differing column: ``column_name``, ``source_value`` and
    ``target_value`` rendered as text, null equal only to null.
    """
    payload = [c for c in source.columns if c not in keys]

    def single(df: DataFrame, tag: str) -> DataFrame:
        d = df.dropDuplicates()
        one = d.groupBy(*keys).count().where(F.col("count") == 1).drop("count")
        return d.join(one, list(keys), "left_semi").select(
            *keys, *[F.col(c).alias(f"{tag}{c}") for c in payload]
        )

    pair = single(source, "s_").join(single(target, "t_"), list(keys))
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"s_{c}").cast("string").alias("source_value"),
                F.col(f"t_{c}").cast("string").alias("target_value"),
                (~F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}"))).alias("differs"),
            )
            for c in payload
        ]
    )
    return (
        pair.select(*keys, F.explode(cells).alias("cell"))
        .where(F.col("cell.differs"))
        .select(*keys, "cell.column_name", "cell.source_value", "cell.target_value")
    )
