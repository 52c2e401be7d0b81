"""Rows from files whose columns and types differ from release to release."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegralType, StructType

FAULTS = "faults"


def read_by_schema(spark: SparkSession, path: str) -> list[DataFrame]:
    """The Parquet files below ``path``, one frame for all files of one schema.

    A single read would take one file's schema for all and lose or misread the
    others' columns.  The footer of every file is looked at, so this is meant
    for the files of one run, not for a whole archive.
    """
    groups: dict[str, list[str]] = {}
    for file in spark.read.option("recursiveFileLookup", "true").parquet(path).inputFiles():
        groups.setdefault(spark.read.parquet(file).schema.json(), []).append(file)
    return [spark.read.parquet(*files) for files in groups.values()]


def _holds(value: Column, cast: Column, source, target) -> Column:
    """Whether ``cast`` says all that ``value`` said."""
    if isinstance(target, IntegralType) and isinstance(source, (FloatType, DoubleType, DecimalType)):
        return cast.isNotNull() & (cast.cast(source) == value)
    return cast.isNotNull()


def with_faults(df: DataFrame, mappings: Sequence[tuple[str, str]]) -> DataFrame:
    """The columns of ``mappings`` (name, type), found ignoring case, and ``faults``.

    A column that the files lack is null.  ``faults`` lists the cells whose
    value the wanted type cannot hold (``column_name`` and ``value`` as text);
    such a cell is null here.  A null cell is no fault.  Fractions do not turn
    into whole numbers; a timestamp turns into its calendar day.
    """
    stored = {name.lower(): name for name in df.columns}
    columns, faults = [], []
    for name, kind in mappings:
        target = StructType.fromDDL(f"c {kind}")["c"].dataType
        if name.lower() not in stored:
            columns.append(F.lit(None).cast(target).alias(name.lower()))
            continue
        value = F.col(f"`{stored[name.lower()]}`")
        cast = value.try_cast(kind)
        holds = _holds(value, cast, df.schema[stored[name.lower()]].dataType, target)
        columns.append(F.when(holds, cast).alias(name.lower()))
        fault = F.struct(F.lit(name.lower()).alias("column_name"), value.cast("string").alias("value"))
        faults.append(F.when(value.isNotNull() & ~holds, fault))
    found = F.array_compact(F.array(*faults)) if faults else F.expr("cast(array() as array<struct<column_name: string, value: string>>)")
    return df.select(*columns, found.alias(FAULTS))


def split_faults(frames: Sequence[DataFrame], mappings: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """All rows of ``frames`` with the columns of ``mappings``: those without a
    fault, and one row for each faulty cell of the others."""
    rows = with_faults(frames[0], mappings)
    for frame in frames[1:]:
        rows = rows.unionByName(with_faults(frame, mappings))
    cells = rows.where(F.size(FAULTS) > 0).select("*", F.explode(FAULTS).alias("fault"))
    return rows.where(F.size(FAULTS) == 0).drop(FAULTS), cells.select("*", "fault.*").drop(FAULTS, "fault")
