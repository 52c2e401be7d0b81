"""Migration checks: reconciliation of the cafe copy and constraint checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.operators import compare, constraints
from tidesync.plans import cafe

EIGHT_TABLES = [
    "cafe_change_log",
    "cafe_snapshot",
    "cafe_replica",
    "instances",
    "domain_computers",
    "queue_messages",
    "acked_messages",
    "console_output",
]


def reconcile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose copy counts differ between source (snapshot) and target."""
    diff = compare.multiset_difference(cafe.snapshot(spark, tables_dir), cafe.replica(spark, tables_dir))
    side = F.when(F.col("side") == "left_only", "source_only").otherwise("target_only")
    return diff.withColumn("side", side)


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row summarising how the copy differs from the source."""
    per_key = compare.key_differences(
        cafe.snapshot(spark, tables_dir), cafe.replica(spark, tables_dir), cafe.KEYS, multiset=True
    )
    l, r = F.col("n_left") > 0, F.col("n_right") > 0
    return per_key.agg(
        F.sum("n_left").cast("long").alias("source_rows"),
        F.sum("n_right").cast("long").alias("target_rows"),
        F.count(F.when(l, 1)).alias("source_keys"),
        F.count(F.when(r, 1)).alias("target_keys"),
        F.count(F.when(l & ~r, 1)).alias("keys_only_source"),
        F.count(F.when(r & ~l, 1)).alias("keys_only_target"),
        F.count(F.when(l & r & F.col("differs"), 1)).alias("keys_differing"),
    ).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
            "source_rows", "target_rows", "source_keys", "target_keys",
            "keys_only_source", "keys_only_target", "keys_differing")]
    )


def reconcile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.cell_differences(cafe.snapshot(spark, tables_dir), cafe.replica(spark, tables_dir), cafe.KEYS)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraints.key_and_not_null(
        cafe.replica(spark, tables_dir), "cafekey", ["cafekey", "customerkey", "cafeid", "cafename"]
    )


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    def rep(name: str, key) -> DataFrame:
        found = constraints.repeated_keys(cafe.read(spark, tables_dir, name), key.cast("string"))
        return found.select(F.lit(name).alias("table_name"), "key_value", "n_rows")

    parts = [
        rep("cafe_snapshot", F.col("cafekey")),
        rep("instances", F.col("instance_id")),
        rep("domain_computers", F.lower("hostname")),
        rep("console_output", F.col("instance_id")),
        rep("acked_messages", F.col("message_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [constraints.null_counts(cafe.read(spark, tables_dir, t), t) for t in EIGHT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    console = constraints.missing_parents(
        cafe.read(spark, tables_dir, "console_output"), "instance_id",
        cafe.read(spark, tables_dir, "instances"), "instance_id",
    ).select(F.lit("console_instance").alias("fk_name"), "child_value", "n_rows")
    acks = constraints.missing_parents(
        cafe.read(spark, tables_dir, "acked_messages"), "message_id",
        cafe.read(spark, tables_dir, "queue_messages"), "message_id",
    ).select(F.lit("ack_message").alias("fk_name"), "child_value", "n_rows")
    return console.unionByName(acks)


# Reference SQL for the jobs above.

_EIGHT = "cafekey, customerkey, cafename, cafedivision, caferegion, cafeshname, cafeid, cafeupdatedate"

ROW_COUNT_DIFFERENCES_SQL = f"""
SELECT CASE WHEN SUM(src) > SUM(tgt) THEN 'source_only' ELSE 'target_only' END AS side, {_EIGHT},
       CAST(ABS(SUM(src) - SUM(tgt)) AS BIGINT) AS n_extra
FROM (SELECT *, 1 AS src, 0 AS tgt FROM cafe_snapshot UNION ALL SELECT *, 0, 1 FROM cafe_replica)
GROUP BY {_EIGHT} HAVING SUM(src) <> SUM(tgt)
"""

RECONCILIATION_SUMMARY_SQL = f"""
WITH r AS (
  SELECT cafekey, SUM(src) AS s, SUM(tgt) AS t
  FROM (SELECT *, 1 AS src, 0 AS tgt FROM cafe_snapshot UNION ALL SELECT *, 0, 1 FROM cafe_replica)
  GROUP BY {_EIGHT}
), k AS (
  SELECT cafekey, SUM(s) AS s, SUM(t) AS t, MAX(CASE WHEN s <> t THEN 1 ELSE 0 END) AS d FROM r GROUP BY cafekey
)
SELECT CAST(SUM(s) AS BIGINT) AS source_rows, CAST(SUM(t) AS BIGINT) AS target_rows,
       COUNT(*) FILTER (WHERE s > 0) AS source_keys, COUNT(*) FILTER (WHERE t > 0) AS target_keys,
       COUNT(*) FILTER (WHERE s > 0 AND t = 0) AS keys_only_source,
       COUNT(*) FILTER (WHERE t > 0 AND s = 0) AS keys_only_target,
       COUNT(*) FILTER (WHERE s > 0 AND t > 0 AND d = 1) AS keys_differing
FROM k
"""

CELL_DIFFERENCES_SQL = """
WITH s AS (
  SELECT DISTINCT * FROM cafe_snapshot
  WHERE cafekey IN (SELECT cafekey FROM (SELECT DISTINCT * FROM cafe_snapshot) GROUP BY cafekey HAVING COUNT(*) = 1)
), t AS (
  SELECT DISTINCT * FROM cafe_replica
  WHERE cafekey IN (SELECT cafekey FROM (SELECT DISTINCT * FROM cafe_replica) GROUP BY cafekey HAVING COUNT(*) = 1)
), cells AS (
  SELECT s.cafekey, 'customerkey' AS column_name, CAST(s.customerkey AS VARCHAR) AS source_value, CAST(t.customerkey AS VARCHAR) AS target_value FROM s JOIN t USING (cafekey)
  UNION ALL SELECT s.cafekey, 'cafename', s.cafename, t.cafename FROM s JOIN t USING (cafekey)
  UNION ALL SELECT s.cafekey, 'cafedivision', s.cafedivision, t.cafedivision FROM s JOIN t USING (cafekey)
  UNION ALL SELECT s.cafekey, 'caferegion', s.caferegion, t.caferegion FROM s JOIN t USING (cafekey)
  UNION ALL SELECT s.cafekey, 'cafeshname', s.cafeshname, t.cafeshname FROM s JOIN t USING (cafekey)
  UNION ALL SELECT s.cafekey, 'cafeid', CAST(s.cafeid AS VARCHAR), CAST(t.cafeid AS VARCHAR) FROM s JOIN t USING (cafekey)
  UNION ALL SELECT s.cafekey, 'cafeupdatedate', strftime(s.cafeupdatedate, '%Y-%m-%d'), strftime(t.cafeupdatedate, '%Y-%m-%d') FROM s JOIN t USING (cafekey)
)
SELECT * FROM cells WHERE source_value IS DISTINCT FROM target_value
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'pk_cafekey' AS "constraint", cafekey, COUNT(*) AS n_rows FROM cafe_replica GROUP BY cafekey HAVING COUNT(*) > 1
UNION ALL SELECT 'nn_cafekey', cafekey, COUNT(*) FROM cafe_replica WHERE cafekey IS NULL GROUP BY cafekey
UNION ALL SELECT 'nn_customerkey', cafekey, COUNT(*) FROM cafe_replica WHERE customerkey IS NULL GROUP BY cafekey
UNION ALL SELECT 'nn_cafeid', cafekey, COUNT(*) FROM cafe_replica WHERE cafeid IS NULL GROUP BY cafekey
UNION ALL SELECT 'nn_cafename', cafekey, COUNT(*) FROM cafe_replica WHERE cafename IS NULL GROUP BY cafekey
"""

REPEATED_KEYS_SQL = """
SELECT 'cafe_snapshot' AS table_name, CAST(cafekey AS VARCHAR) AS key_value, COUNT(*) AS n_rows FROM cafe_snapshot GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'instances', instance_id, COUNT(*) FROM instances GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'domain_computers', lower(hostname), COUNT(*) FROM domain_computers GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'console_output', instance_id, COUNT(*) FROM console_output GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'acked_messages', message_id, COUNT(*) FROM acked_messages GROUP BY 2 HAVING COUNT(*) > 1
"""

MISSING_PARENTS_SQL = """
SELECT 'console_instance' AS fk_name, instance_id AS child_value, COUNT(*) AS n_rows FROM console_output c
WHERE instance_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM instances i WHERE i.instance_id = c.instance_id)
GROUP BY instance_id
UNION ALL
SELECT 'ack_message', message_id, COUNT(*) FROM acked_messages a
WHERE message_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM queue_messages q WHERE q.message_id = a.message_id)
GROUP BY message_id
"""

COPIED_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS n_rows FROM {t}" for t in EIGHT_TABLES
)

# Columns of the eight tables, in stored order, for the null-count SQL.
TABLE_COLUMNS = {
    "cafe_change_log": ["change_seq", "batch_no", "changed_at", "op", "cafekey", "customerkey", "cafename",
                        "cafedivision", "caferegion", "cafeshname", "cafeid", "cafeupdatedate", "attrs",
                        "legacy_flag"],
    "cafe_snapshot": ["cafekey", "customerkey", "cafename", "cafedivision", "caferegion", "cafeshname", "cafeid",
                      "cafeupdatedate"],
    "cafe_replica": ["cafekey", "customerkey", "cafename", "cafedivision", "caferegion", "cafeshname", "cafeid",
                     "cafeupdatedate"],
    "instances": ["instance_id", "platform", "state", "pool", "launched_at", "terminated_at"],
    "domain_computers": ["hostname", "distinguished_name", "os_name", "created_at"],
    "queue_messages": ["message_id", "receipt_handle", "body", "sent_at", "received_at", "receive_count"],
    "acked_messages": ["message_id", "acked_at", "outcome"],
    "console_output": ["instance_id", "output", "captured_at"],
}

NULL_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"COUNT(*) AS n_rows FROM {t}"
    for t, cols in TABLE_COLUMNS.items()
    for c in cols
)
