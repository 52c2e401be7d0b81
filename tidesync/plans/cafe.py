"""The cafe table and its change feed: schemas, keys and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.operators.schema import conform_schema
from tidesync.sources.parquet import read_table

KEYS = ["cafekey"]
SEQ = "change_seq"
BATCH = "batch_no"
OP = "op"

# The source change table as the staging job declares it.
CHANGE_LOG_SCHEMA = (
    "change_seq bigint, batch_no int, changed_at timestamp_ntz, op string, cafekey bigint, "
    "customerkey bigint, cafename string, cafedivision string, caferegion string, "
    "cafeshname string, cafeid bigint, cafeupdatedate timestamp_ntz, attrs string, "
    "legacy_flag string"
)

# The published cafe table.
SNAPSHOT_SCHEMA = (
    "cafekey bigint, customerkey bigint, cafename string, cafedivision string, "
    "caferegion string, cafeshname string, cafeid bigint, cafeupdatedate date"
)
SNAPSHOT_COLUMNS = [c.split()[0] for c in SNAPSHOT_SCHEMA.split(", ")]

# Source columns to staged columns and types, in the staging job's order.
STAGE_MAPPING = [
    ("cafekey", "bigint"),
    ("customerkey", "bigint"),
    ("cafename", "string"),
    ("cafedivision", "string"),
    ("caferegion", "string"),
    ("cafeshname", "string"),
    ("cafeid", "bigint"),
    ("cafeupdatedate", "date"),
    ("op", "string"),
    ("change_seq", "bigint"),
    ("batch_no", "int"),
]

# Cafe keys whose rows the inspection and refresh reports show.
PROBE_KEYS = [2642, 2645, 2647]

# First refresh day; batch n is delivered at this instant plus n days.
FEED_START = "2026-07-01 00:00:00"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, tables_dir: str, name: str, schema: str | None = None) -> DataFrame:
    return read_table(spark, table_path(tables_dir, name), schema)


def change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "cafe_change_log", CHANGE_LOG_SCHEMA)


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "cafe_snapshot")


def replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "cafe_replica")


def conformed(changes: DataFrame, snap: DataFrame, extra=(OP, SEQ, BATCH)) -> DataFrame:
    """Change rows cut to the snapshot's columns and types, plus metadata."""
    return conform_schema(changes, snap.schema, keep=[c for c in extra])


def delivery_instant(batch_col: str = BATCH):
    """The instant a batch was delivered: the feed start plus batch_no days."""
    return F.timestamp_add("DAY", F.col(batch_col), F.lit(FEED_START).cast("timestamp_ntz"))
