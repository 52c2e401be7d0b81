"""Catalog scans: read a table by database and table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_table(
    spark: SparkSession, database: str, table: str, path: str, database_location: str | None = None
) -> str:
    """Register the Parquet files at ``path`` as an external catalog table.

    The catalog keeps only the schema and the location; no data is copied.
    ``database_location`` places a newly created database (otherwise the
    session's warehouse folder is used).  Returns the qualified name.
    """
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    name = f"`{database}`.`{table}`"
    spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet")
    return name


def scan_catalog(spark: SparkSession, database: str, table: str) -> DataFrame:
    """All rows of ``database.table`` with the catalog's schema."""
    return spark.table(f"`{database}`.`{table}`")
