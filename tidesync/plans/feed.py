"""Jobs over the cafe change feed and snapshot: schema steps, single merge
phases, feed hygiene and feed statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.operators import feed as fd
from tidesync.operators import layout, phased, schema
from tidesync.plans import cafe

# Mapping of the source change columns, in the staging job's order.
SOURCE_MAPPING = [
    ("cafedivision", "string"),
    ("cafekey", "bigint"),
    ("cafeupdatedate", "date"),
    ("cafeshname", "string"),
    ("customerkey", "bigint"),
    ("cafeid", "bigint"),
    ("caferegion", "string"),
    ("cafename", "string"),
    ("op", "string"),
]

BUSINESS_COLUMNS = cafe.SNAPSHOT_COLUMNS + ["op"]
HOT_CUSTOMER = 1000007


def apply_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.apply_mapping(cafe.change_log(spark, tables_dir), SOURCE_MAPPING)


def resolve_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``seats`` attribute as ``struct<long, string>``."""
    return schema.resolve_choice(
        cafe.change_log(spark, tables_dir),
        "attrs",
        "seats",
        "seats",
        choices=[("long", "BIGINT", "bigint"), ("string", "STRING", "string")],
        keep=["change_seq"],
    )


def drop_null_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.drop_null_fields(cafe.change_log(spark, tables_dir))


def project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.project(cafe.change_log(spark, tables_dir), BUSINESS_COLUMNS)


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = cafe.snapshot(spark, tables_dir)
    return schema.conform_schema(cafe.change_log(spark, tables_dir), snap.schema, keep=["op", "change_seq"])


def describe_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.describe_schema(spark, cafe.read(spark, tables_dir, "cafe_change_log"))


def timestamp_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.timestamps_to_dates(
        cafe.change_log(spark, tables_dir),
        {"changed_at": "changed_on", "cafeupdatedate": "cafeupdate_on"},
        keep=["change_seq"],
    )


def stamp_load_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidesync.plans.refresh import RUN_DATE

    return schema.stamp_load_date(cafe.snapshot(spark, tables_dir), RUN_DATE)


def tag_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.tag_operation(cafe.snapshot(spark, tables_dir), "I", "changeoperation")


def filter_op(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phased.filter_op(cafe.change_log(spark, tables_dir), "U")


def _snap_and_changes(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    snap = cafe.snapshot(spark, tables_dir)
    return snap, cafe.conformed(cafe.change_log(spark, tables_dir), snap)


def apply_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap, changes = _snap_and_changes(spark, tables_dir)
    return phased.apply_inserts(snap, changes)


def apply_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap, changes = _snap_and_changes(spark, tables_dir)
    return phased.apply_deletes(snap, changes, cafe.KEYS)


def apply_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch's updates applied in batch order to the snapshot."""
    snap, changes = _snap_and_changes(spark, tables_dir)
    phased.check_batch(changes.where(F.col("op") == "U"), cafe.KEYS, cafe.BATCH, "op", cafe.SEQ)
    return phased.apply_updates_in_order(snap, changes, cafe.KEYS, cafe.BATCH)


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cafe.snapshot(spark, tables_dir).distinct()


def lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows of the keys deleted in the feed (a semi join on a key
    table, so the key list never passes through the driver)."""
    snap, changes = _snap_and_changes(spark, tables_dir)
    keys = phased.delete_keys(changes, cafe.KEYS)
    return snap.join(keys, cafe.KEYS, "left_semi")


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cafe.snapshot(spark, tables_dir).where(F.col("customerkey") == HOT_CUSTOMER)


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    def n(name: str) -> DataFrame:
        return cafe.read(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )

    return n("cafe_change_log").unionByName(n("cafe_snapshot"))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layout.preview(cafe.snapshot(spark, tables_dir), cafe.SNAPSHOT_COLUMNS, 20)


def dedupe_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.dedupe_changes(cafe.change_log(spark, tables_dir))


def quarantine_bad_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad rows are written to a quarantine folder; good rows go on to the
    merge.  Returns the quarantined rows read back."""
    from tidesync.session import new_run_dir

    run = new_run_dir(spark, "quarantine")
    feed_rows = cafe.change_log(spark, tables_dir)
    fd.bad_changes(feed_rows, ["change_seq", "batch_no", "cafekey", "op"]).write.parquet(f"{run}/quarantine")
    fd.valid_changes(feed_rows).write.parquet(f"{run}/accepted")
    return spark.read.parquet(f"{run}/quarantine")


def change_volume_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.volume_by_batch(cafe.change_log(spark, tables_dir))


def changes_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.changes_by_group(cafe.change_log(spark, tables_dir), "customerkey")


def key_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.key_history(cafe.change_log(spark, tables_dir))


def latest_change_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.latest_per_key(cafe.change_log(spark, tables_dir))


def conflicting_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts for present keys whose row equals none of the key's rows."""
    snap, changes = _snap_and_changes(spark, tables_dir)
    cols = cafe.SNAPSHOT_COLUMNS
    inserts = fd.dedupe_changes(phased.filter_op(changes, "I"))
    distinct_snap = snap.distinct()
    cond = [inserts[c].eqNullSafe(distinct_snap[c]) for c in cols]
    novel = inserts.join(distinct_snap, cond, "left_anti")
    per_key = snap.groupBy(*cafe.KEYS).agg(F.count(F.lit(1)).alias("snapshot_rows"))
    return novel.join(per_key, cafe.KEYS).select("change_seq", "batch_no", "cafekey", "snapshot_rows")


def orphan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed_rows = cafe.change_log(spark, tables_dir)
    known = (
        cafe.snapshot(spark, tables_dir).select("cafekey")
        .unionByName(phased.filter_op(feed_rows, "I").select("cafekey"))
        .distinct()
    )
    ud = fd.dedupe_changes(feed_rows.where(F.col("op").isin("U", "D")))
    return ud.join(known, "cafekey", "left_anti").select("change_seq", "batch_no", "cafekey", "op")


def late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.late_changes(cafe.change_log(spark, tables_dir)).select(
        "change_seq", "cafekey", "batch_no", "changed_at", "newer_seq"
    )


def late_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.stream_rejects(cafe.change_log(spark, tables_dir))


def approx_distinct_changed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = fd.valid_changes(cafe.change_log(spark, tables_dir))
    return fd.approx_distinct_keys(valid, "batch_no", "cafekey")


def approx_change_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes = fd.dedupe_changes(fd.valid_changes(cafe.change_log(spark, tables_dir)))
    lags = changes.select(fd.seconds_between(F.col("changed_at"), cafe.delivery_instant()).alias("lag_seconds"))
    return fd.approx_quantiles(lags, "lag_seconds", [0.5, 0.9, 0.99])


def approx_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with about 1 % or more of the change rows.

    The frequent-items sketch tracks 10,000 values, so each share estimate
    is within about 0.00035 of the truth; the cut at 0.0075 keeps every
    customer at 0.01 or more and none below 0.005.
    """
    return fd.approx_heavy_hitters(cafe.change_log(spark, tables_dir), "customerkey", 0.0075)


def cafes_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cafe.snapshot(spark, tables_dir).groupBy("customerkey").agg(
        F.countDistinct("cafekey").alias("n_cafes"), F.count(F.lit(1)).alias("n_rows")
    )


def snapshot_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = cafe.snapshot(spark, tables_dir)
    counts = snap.groupBy(*cafe.SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("__c"))
    return (
        counts.groupBy("cafekey")
        .agg(F.sum("__c").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
    )


# Reference SQL for the jobs above, one statement per result.

_SNAP_COLS = "cafekey, customerkey, cafename, cafedivision, caferegion, cafeshname, cafeid"

MAPPED_CHANGES_SQL = """
SELECT cafedivision, cafekey, CAST(cafeupdatedate AS DATE) AS cafeupdatedate, cafeshname, customerkey,
       cafeid, caferegion, cafename, op
FROM cafe_change_log
"""

NON_NULL_COLUMNS_SQL = "SELECT * EXCLUDE (legacy_flag) FROM cafe_change_log"

BUSINESS_COLUMNS_SQL = f"SELECT {_SNAP_COLS}, cafeupdatedate, op FROM cafe_change_log"

CONFORMED_CHANGES_SQL = f"""
SELECT {_SNAP_COLS}, CAST(cafeupdatedate AS DATE) AS cafeupdatedate, op, change_seq FROM cafe_change_log
"""

CHANGE_DAYS_SQL = """
SELECT change_seq, CAST(changed_at AS DATE) AS changed_on, CAST(cafeupdatedate AS DATE) AS cafeupdate_on
FROM cafe_change_log
"""

STAMPED_SNAPSHOT_SQL = "SELECT *, DATE '2026-09-29' AS etltimestamp FROM cafe_snapshot"

INITIAL_LOAD_SQL = "SELECT *, 'I' AS changeoperation FROM cafe_snapshot"

UPDATE_ROWS_SQL = "SELECT * FROM cafe_change_log WHERE op = 'U'"

SNAPSHOT_WITH_INSERTS_SQL = f"""
SELECT * FROM cafe_snapshot
UNION
SELECT {_SNAP_COLS}, CAST(cafeupdatedate AS DATE) FROM cafe_change_log WHERE op = 'I'
"""

SNAPSHOT_WITHOUT_DELETED_SQL = """
SELECT * FROM cafe_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM cafe_change_log c WHERE c.op = 'D' AND c.cafekey = s.cafekey)
"""

SNAPSHOT_WITH_UPDATES_SQL = """
WITH u AS (SELECT * FROM cafe_change_log WHERE op = 'U'), p AS (
  SELECT cafekey,
    arg_max(customerkey, batch_no) FILTER (WHERE customerkey IS NOT NULL) AS customerkey,
    arg_max(cafename, batch_no) FILTER (WHERE cafename IS NOT NULL) AS cafename,
    arg_max(cafedivision, batch_no) FILTER (WHERE cafedivision IS NOT NULL) AS cafedivision,
    arg_max(caferegion, batch_no) FILTER (WHERE caferegion IS NOT NULL) AS caferegion,
    arg_max(cafeshname, batch_no) FILTER (WHERE cafeshname IS NOT NULL) AS cafeshname,
    arg_max(cafeid, batch_no) FILTER (WHERE cafeid IS NOT NULL) AS cafeid,
    arg_max(CAST(cafeupdatedate AS DATE), batch_no) FILTER (WHERE cafeupdatedate IS NOT NULL) AS cafeupdatedate
  FROM u GROUP BY cafekey
)
SELECT s.cafekey, COALESCE(p.customerkey, s.customerkey) AS customerkey, COALESCE(p.cafename, s.cafename) AS cafename,
       COALESCE(p.cafedivision, s.cafedivision) AS cafedivision, COALESCE(p.caferegion, s.caferegion) AS caferegion,
       COALESCE(p.cafeshname, s.cafeshname) AS cafeshname, COALESCE(p.cafeid, s.cafeid) AS cafeid,
       COALESCE(p.cafeupdatedate, s.cafeupdatedate) AS cafeupdatedate
FROM cafe_snapshot s LEFT JOIN p ON s.cafekey = p.cafekey
"""

DISTINCT_SNAPSHOT_SQL = "SELECT DISTINCT * FROM cafe_snapshot"

DELETED_KEY_ROWS_SQL = """
SELECT * FROM cafe_snapshot WHERE cafekey IN (SELECT cafekey FROM cafe_change_log WHERE op = 'D')
"""

HOT_CUSTOMER_ROWS_SQL = "SELECT * FROM cafe_snapshot WHERE customerkey = 1000007"

TABLE_COUNTS_SQL = """
SELECT 'cafe_change_log' AS table_name, COUNT(*) AS n_rows FROM cafe_change_log
UNION ALL SELECT 'cafe_snapshot', COUNT(*) FROM cafe_snapshot
"""

FIRST_TWENTY_SQL = """
SELECT * FROM cafe_snapshot
ORDER BY cafekey NULLS FIRST, customerkey NULLS FIRST, cafename NULLS FIRST, cafedivision NULLS FIRST,
         caferegion NULLS FIRST, cafeshname NULLS FIRST, cafeid NULLS FIRST, cafeupdatedate NULLS FIRST
LIMIT 20
"""

DISTINCT_CHANGES_SQL = "SELECT DISTINCT * FROM cafe_change_log"

BAD_CHANGES_SQL = """
SELECT change_seq, batch_no, cafekey, op, CASE WHEN op IS NULL THEN 'null_op' ELSE 'unknown_op' END AS reason
FROM cafe_change_log WHERE op IS NULL OR op NOT IN ('I', 'U', 'D')
"""

VOLUME_BY_BATCH_SQL = """
SELECT batch_no, CASE WHEN op IN ('I', 'U', 'D') THEN op ELSE 'other' END AS op_class,
       COUNT(*) AS n_rows, COUNT(DISTINCT change_seq) AS n_changes, COUNT(DISTINCT cafekey) AS n_keys
FROM cafe_change_log GROUP BY 1, 2
"""

CHANGES_BY_CUSTOMER_SQL = """
SELECT customerkey, COUNT(DISTINCT change_seq) AS n_changes, COUNT(DISTINCT cafekey) AS n_cafes,
       COUNT(DISTINCT change_seq) / (SELECT COUNT(DISTINCT change_seq) FROM cafe_change_log) AS share
FROM cafe_change_log GROUP BY customerkey
"""

KEY_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT change_seq, batch_no, op, cafekey FROM cafe_change_log WHERE op IN ('I', 'U', 'D'))
SELECT cafekey, list(op ORDER BY change_seq) AS ops, COUNT(*) AS n_changes, MIN(change_seq) AS first_seq,
       MAX(change_seq) AS last_seq, COUNT(DISTINCT batch_no) AS batches
FROM v GROUP BY cafekey
"""

LATEST_CHANGE_SQL = """
SELECT DISTINCT c.* FROM cafe_change_log c
JOIN (SELECT cafekey, MAX(change_seq) AS s FROM cafe_change_log WHERE op IN ('I', 'U', 'D') GROUP BY cafekey) m
  ON c.cafekey = m.cafekey AND c.change_seq = m.s
"""

CONFLICTING_INSERTS_SQL = f"""
WITH i AS (
  SELECT DISTINCT change_seq, batch_no, {_SNAP_COLS}, CAST(cafeupdatedate AS DATE) AS cafeupdatedate
  FROM cafe_change_log WHERE op = 'I'
), k AS (SELECT cafekey, COUNT(*) AS snapshot_rows FROM cafe_snapshot GROUP BY cafekey)
SELECT i.change_seq, i.batch_no, i.cafekey, k.snapshot_rows FROM i JOIN k ON i.cafekey = k.cafekey
WHERE NOT EXISTS (
  SELECT 1 FROM cafe_snapshot s WHERE s.cafekey = i.cafekey
    AND s.customerkey IS NOT DISTINCT FROM i.customerkey AND s.cafename IS NOT DISTINCT FROM i.cafename
    AND s.cafedivision IS NOT DISTINCT FROM i.cafedivision AND s.caferegion IS NOT DISTINCT FROM i.caferegion
    AND s.cafeshname IS NOT DISTINCT FROM i.cafeshname AND s.cafeid IS NOT DISTINCT FROM i.cafeid
    AND s.cafeupdatedate IS NOT DISTINCT FROM i.cafeupdatedate)
"""

ORPHAN_CHANGES_SQL = """
SELECT DISTINCT change_seq, batch_no, cafekey, op FROM cafe_change_log c
WHERE op IN ('U', 'D')
  AND NOT EXISTS (SELECT 1 FROM cafe_snapshot s WHERE s.cafekey = c.cafekey)
  AND NOT EXISTS (SELECT 1 FROM cafe_change_log i WHERE i.op = 'I' AND i.cafekey = c.cafekey)
"""

LATE_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT change_seq, cafekey, batch_no, changed_at FROM cafe_change_log WHERE op IN ('I', 'U', 'D'))
SELECT a.change_seq, a.cafekey, a.batch_no, a.changed_at, MAX(b.change_seq) AS newer_seq
FROM v a JOIN v b ON a.cafekey = b.cafekey AND b.batch_no < a.batch_no
GROUP BY a.change_seq, a.cafekey, a.batch_no, a.changed_at
HAVING MAX(b.change_seq) > a.change_seq
"""

STREAM_REJECTS_SQL = """
WITH v AS (SELECT DISTINCT change_seq, batch_no, cafekey, op FROM cafe_change_log WHERE op IN ('I', 'U', 'D')),
late AS (
  SELECT a.change_seq, a.batch_no, a.cafekey, a.op, 'late' AS reason FROM v a
  WHERE EXISTS (SELECT 1 FROM v b WHERE b.cafekey = a.cafekey AND b.batch_no < a.batch_no AND b.change_seq >= a.change_seq)
), unknown AS (
  SELECT DISTINCT change_seq, batch_no, cafekey, op, 'unknown_op' AS reason FROM cafe_change_log
  WHERE op IS NULL OR op NOT IN ('I', 'U', 'D')
), refused AS (SELECT * FROM late UNION ALL SELECT * FROM unknown)
SELECT change_seq, batch_no, cafekey, op, reason FROM (
  SELECT *, row_number() OVER (PARTITION BY change_seq ORDER BY batch_no) AS rn FROM refused
) WHERE rn = 1
"""

CAFES_PER_CUSTOMER_SQL = """
SELECT customerkey, COUNT(DISTINCT cafekey) AS n_cafes, COUNT(*) AS n_rows FROM cafe_snapshot GROUP BY customerkey
"""

DUPLICATE_KEYS_SQL = """
SELECT cafekey, SUM(c) AS n_rows, COUNT(*) AS n_distinct FROM (
  SELECT cafekey, COUNT(*) AS c FROM cafe_snapshot
  GROUP BY cafekey, customerkey, cafename, cafedivision, caferegion, cafeshname, cafeid, cafeupdatedate
) GROUP BY cafekey HAVING SUM(c) > 1
"""

# The seats attribute split by JSON type.
SEATS_CHOICE_SQL = """
SELECT change_seq,
  CASE WHEN attrs IS NULL OR NOT json_valid(attrs) THEN NULL
       WHEN json_type(attrs) <> 'OBJECT' THEN NULL
       WHEN json_type(attrs, '$.seats') IS NULL OR json_type(attrs, '$.seats') = 'NULL' THEN NULL
       ELSE struct_pack(
         long := CASE WHEN json_type(attrs, '$.seats') IN ('BIGINT', 'UBIGINT')
                      THEN CAST(json_extract(attrs, '$.seats') AS BIGINT) END,
         string := CASE WHEN json_type(attrs, '$.seats') = 'VARCHAR'
                        THEN json_extract_string(attrs, '$.seats') END)
  END AS seats
FROM cafe_change_log
"""
