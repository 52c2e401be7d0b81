"""Schema operators: mapping, choice resolution, projection and stamping."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tidesync.operators.columns import resolve


def _cast(col, target, strict: bool):
    return col.cast(target) if strict else col.try_cast(target)


def apply_mapping(
    df: DataFrame, mappings: Sequence[tuple], strict: bool = True
) -> DataFrame:
    """Select, rename and cast columns by a mapping list; drop the rest.

    Each mapping is ``(source, type)`` or ``(source, target, type)``.  Source
    names match ignoring case; without a target the column keeps its source
    name in lower case.  Casting a timestamp to ``date`` keeps the calendar
    day.  With ``strict=False`` a value that does not cast becomes null
    instead of failing the job.
    """
    cols = []
    for m in mappings:
        if len(m) == 2:
            src, typ = m
            dst = src.lower()
        else:
            src, dst, typ = m
        cols.append(_cast(F.col(resolve(df, src)), typ, strict).alias(dst))
    return df.select(*cols)


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in the given order, values and types unchanged."""
    return df.select(*[F.col(resolve(df, c)).alias(c) for c in columns])


def resolve_choice(
    df: DataFrame,
    source: str,
    field: str | None,
    target: str,
    choices: Sequence[tuple[str, str, str]] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Turn a loosely typed JSON value into a struct with one field per type.

    ``source`` holds JSON text (or a variant); ``field`` picks a top-level
    member, or the whole document when None.  ``choices`` lists
    ``(struct_field, variant_type_prefix, spark_type)``, for example
    ``("long", "BIGINT", "bigint")``.  A value of a listed type fills its
    field and leaves the others null; a value of another type gives a struct
    of nulls; a missing value, JSON null or unparsable document gives null.
    Without ``choices`` the types present are found with one aggregate over
    the column, one struct field per type.
    """
    src = F.col(resolve(df, source))
    doc = src if dict(df.dtypes).get(resolve(df, source)) == "variant" else F.try_parse_json(src)
    if field is None:
        value = doc
    else:
        value = F.when(
            F.startswith(F.schema_of_variant(doc), F.lit("OBJECT")),
            F.try_variant_get(doc, "$['" + field.replace("'", "\\'") + "']", "variant"),
        )
    tag = F.schema_of_variant(value)
    if choices is None:
        choices = _found_choices(df.select(tag.alias("t")))
    struct = F.struct(
        *[
            F.when(F.startswith(tag, F.lit(prefix)), F.variant_get(value, "$", typ)).alias(name)
            for name, prefix, typ in choices
        ]
    )
    out = F.when(value.isNotNull() & ~F.is_variant_null(value), struct).alias(target)
    return df.select(*[F.col(resolve(df, k)) for k in keep], out)


# Variant type tags grouped into the struct fields they resolve to.
_FAMILIES = [
    ("long", "BIGINT", "bigint"),
    ("decimal", "DECIMAL", "decimal(38,18)"),
    ("double", "DOUBLE", "double"),
    ("boolean", "BOOLEAN", "boolean"),
    ("string", "STRING", "string"),
]


def _found_choices(tags: DataFrame) -> list[tuple[str, str, str]]:
    found = {r.t for r in tags.where(F.col("t").isNotNull()).distinct().collect()}
    return [f for f in _FAMILIES if any(t.startswith(f[1]) for t in found)]


def drop_null_fields(df: DataFrame) -> DataFrame:
    """Drop the columns that hold no non-null value in any row.

    One aggregate pass counts the non-null cells of every column; an empty
    string counts as a value.
    """
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(str(i)) for i, c in enumerate(df.columns)]).first()
    keep = [c for i, c in enumerate(df.columns) if counts[str(i)] > 0]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def conform_schema(
    changes: DataFrame, target: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast each change column to the target schema's type for it.

    Columns come out in the target's order and names (matched ignoring
    case); ``keep`` columns such as the change code follow unchanged; other
    change columns are dropped.  Integers stay integral and timestamps cast
    to dates keep their calendar day.
    """
    cols = [F.col(resolve(changes, f.name)).cast(f.dataType).alias(f.name) for f in target.fields]
    cols += [F.col(resolve(changes, k)).alias(k) for k in keep]
    return changes.select(*cols)


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, stored name and short type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def timestamps_to_dates(df: DataFrame, columns: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Reduce timestamp columns to calendar days: ``{source: output_name}``."""
    out = [F.col(resolve(df, k)).alias(k) for k in keep]
    for src, dst in columns.items():
        out.append(F.col(resolve(df, src)).cast(DateType()).alias(dst))
    return df.select(*out)


def stamp_load_date(
    df: DataFrame, run_date: dt.date | None = None, column: str = "etltimestamp"
) -> DataFrame:
    """Add the run date to every row; today's date when none is given.

    ``current_date`` is fixed once per query, so all rows get the same value.
    """
    value = F.lit(run_date).cast(DateType()) if run_date is not None else F.current_date()
    return df.withColumn(column, value)


def tag_operation(df: DataFrame, code: str = "I", column: str = "changeoperation") -> DataFrame:
    """Mark every row with one change code, e.g. to seed an initial load."""
    return df.withColumn(column, F.lit(code))
