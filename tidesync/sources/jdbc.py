"""JDBC scans split into parallel slices on a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC in ``num_partitions`` range slices.

    Spark turns the bounds into stride predicates; the first slice also takes
    values below ``lower_bound`` and nulls, the last one values above
    ``upper_bound``, so no row is lost at the borders whatever the bounds.
    When the bounds are not given they are read from the table with one
    ``MIN``/``MAX`` query pushed to the database.  Column names come back in
    lower case.
    """
    props = dict(properties or {})
    if lower_bound is None or upper_bound is None:
        bounds = (
            spark.read.jdbc(
                url,
                f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                f"FROM {table}) b",
                properties=props,
            )
            .collect()[0]
        )
        lower_bound = int(bounds[0]) if bounds[0] is not None else 0
        upper_bound = int(bounds[1]) if bounds[1] is not None else 0
    df = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=max(upper_bound, lower_bound + 1),
        numPartitions=num_partitions,
        properties=props,
    )
    return df.select([F.col(c).alias(c.lower()) for c in df.columns])
