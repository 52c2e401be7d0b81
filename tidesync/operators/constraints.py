"""Constraint checks run before keys and indexes are recreated after a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, key: Column, name: str = "key_value") -> DataFrame:
    """Key values held by more than one row, with ``n_rows``."""
    return (
        df.groupBy(key.alias(name))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: nulls in it and the table's row count, in one pass."""
    cols = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"__{i}") for i, c in enumerate(cols)],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"__{i}").alias("n_null")) for i, c in enumerate(cols)]
    )
    return row.select(F.lit(table_name).alias("table_name"), F.explode(pairs).alias("__p"), "__n").select(
        "table_name", "__p.column_name", F.col("__p.n_null").cast("long").alias("n_null"), F.col("__n").cast("long").alias("n_rows")
    )


def missing_parents(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-null child values with no parent row, with their child row count."""
    parents = parent.select(F.col(parent_col).alias("__p")).distinct()
    c = child.where(F.col(child_col).isNotNull())
    orphans = c.join(parents, c[child_col] == parents["__p"], "left_anti")
    return orphans.groupBy(F.col(child_col).alias("child_value")).agg(F.count(F.lit(1)).alias("n_rows"))


def key_and_not_null(df: DataFrame, key: str, not_null: Sequence[str]) -> DataFrame:
    """Violations of a primary key and not-null constraints per key value.

    ``pk_<key>`` for a key held by several rows (``n_rows`` its row count);
    ``nn_<column>`` for rows with a null in the column (``n_rows`` such rows
    of the key).  One aggregate pass grouped on the key.
    """
    aggs = [F.count(F.lit(1)).alias("__n")] + [
        F.count(F.when(F.col(c).isNull(), 1)).alias(f"__nn_{c}") for c in not_null
    ]
    per_key = df.groupBy(key).agg(*aggs)
    checks = [F.struct(F.lit(f"pk_{key}").alias("constraint"), F.when(F.col("__n") > 1, F.col("__n")).alias("n_rows"))]
    checks += [
        F.struct(F.lit(f"nn_{c}").alias("constraint"), F.when(F.col(f"__nn_{c}") > 0, F.col(f"__nn_{c}")).alias("n_rows"))
        for c in not_null
    ]
    return (
        per_key.select(key, F.explode(F.array(*checks)).alias("__c"))
        .where(F.col("__c.n_rows").isNotNull())
        .select(F.col("__c.constraint").alias("constraint"), key, F.col("__c.n_rows").cast("long").alias("n_rows"))
    )
