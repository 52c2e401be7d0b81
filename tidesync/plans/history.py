"""Commit-order views of the cafe table: ordered merge, point-in-time
rebuilds, net changes and the comparison with the phased merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.operators import compare, ordered, phased
from tidesync.operators.layout import spread
from tidesync.plans import cafe
from tidesync.session import new_run_dir
from tidesync.sinks.parquet import publish_version
from tidesync.sources.parquet import read_versioned

POINT_IN_TIME = "2026-08-15 00:00:00"


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    snap = cafe.snapshot(spark, tables_dir)
    return snap, cafe.conformed(cafe.change_log(spark, tables_dir), snap, extra=("op", "change_seq", "batch_no", "changed_at"))


def ordered_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap, changes = _inputs(spark, tables_dir)
    return ordered.merge_ordered(snap, changes, cafe.KEYS, cafe.SEQ, cafe.OP)


def cdc_merge_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cafe table after every valid change in commit order, published
    as a new snapshot version."""
    snap = cafe.snapshot(spark, tables_dir)
    root = f"{new_run_dir(spark, 'cdc_merge_ordered')}/snapshot"
    publish_version(spark, ordered_result(spark, tables_dir), root, 1)
    return read_versioned(spark, root, snap.schema)


def point_in_time_snapshot(spark: SparkSession, tables_dir: str, at: str = POINT_IN_TIME) -> DataFrame:
    """The cafe table as it stood at commit time ``at``."""
    snap, changes = _inputs(spark, tables_dir)
    upto = ordered.changes_until(changes, F.lit(at).cast("timestamp_ntz"))
    return ordered.merge_ordered(snap, upto, cafe.KEYS, cafe.SEQ, cafe.OP)


def change_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One net change per key relative to the snapshot: I, U or D."""
    snap, changes = _inputs(spark, tables_dir)
    after = ordered.merge_ordered(snap, changes, cafe.KEYS, cafe.SEQ, cafe.OP)
    touched = changes.where(F.col("op").isin("I", "U", "D")).select(*cafe.KEYS).distinct()
    diff = compare.key_differences(after, snap, cafe.KEYS).where("differs")
    net = diff.join(touched, cafe.KEYS, "left_semi")
    return net.select(
        *cafe.KEYS,
        F.when(F.col("n_right") == 0, "I").when(F.col("n_left") == 0, "D").otherwise("U").alias("net_op"),
    )


def phased_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phased batch-by-batch result computed in one pass."""
    snap, changes = _inputs(spark, tables_dir)
    phased.check_batch(changes, cafe.KEYS, cafe.BATCH, cafe.OP, cafe.SEQ)
    return phased.replay_phased(snap, changes, cafe.KEYS, cafe.BATCH, cafe.OP, seq=cafe.SEQ)


AUDIT_BATCH = 45


def phased_snapshot_at_batch(spark: SparkSession, tables_dir: str, batch_no: int = AUDIT_BATCH) -> DataFrame:
    """The phased table as published after refresh batch ``batch_no``.

    Computed in one pass from the snapshot and the batches up to
    ``batch_no``, so one day's published state can be audited without
    reading or replaying the versions written after it.
    """
    snap, changes = _inputs(spark, tables_dir)
    upto = changes.where(F.col(cafe.BATCH) <= batch_no)
    phased.check_batch(upto, cafe.KEYS, cafe.BATCH, cafe.OP, cafe.SEQ)
    return phased.replay_phased(snap, upto, cafe.KEYS, cafe.BATCH, cafe.OP, seq=cafe.SEQ)


def merge_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose rows differ between the phased and the commit-order merge."""
    snap, changes = _inputs(spark, tables_dir)
    n_rows = snap.count() + changes.count()
    in_order = ordered.merge_ordered(
        spread(snap, cafe.KEYS, n_rows), spread(changes, cafe.KEYS, n_rows), cafe.KEYS, cafe.SEQ, cafe.OP
    )
    diff = compare.key_differences(
        phased_result(spark, tables_dir), in_order, cafe.KEYS, multiset=True, n_rows=n_rows
    ).where("differs")
    return diff.select(*cafe.KEYS, F.col("n_left").alias("phased_rows"), F.col("n_right").alias("ordered_rows"))


def scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every cafe row with the commit times it was current."""
    from tidesync.operators.history import row_versions

    snap, changes = _inputs(spark, tables_dir)
    return row_versions(snap, changes, "cafekey", cafe.SEQ, "changed_at", cafe.OP)


def cafes_per_region_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cafes in each region at the end of every day that the feed covers.

    The table of a day holds the changes committed up to its end; commit times
    follow the commit sequence, so it is the history cut at midnight.
    """
    from tidesync.operators.history import present_per_day, row_versions

    snap, changes = _inputs(spark, tables_dir)
    first, last = changes.agg(F.min("changed_at").cast("date"), F.max("changed_at").cast("date")).first()
    if first is None:
        return spark.createDataFrame([], "day date, caferegion string, n_cafes bigint")
    versions = row_versions(snap, changes, "cafekey", cafe.SEQ, "changed_at", cafe.OP)
    counts = present_per_day(versions, "cafekey", "caferegion", F.lit(first), F.lit(last))
    return counts.select("day", "caferegion", F.col("n").alias("n_cafes"))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A change feed between two copies: new is the snapshot, old the replica."""
    return compare.set_changes(cafe.snapshot(spark, tables_dir), cafe.replica(spark, tables_dir), cafe.KEYS)


# The insert and delete phases as SQL over named views.
INSERT_PHASE_SQL = """
SELECT cafekey, customerkey, cafename, cafedivision, caferegion, cafeshname, cafeid, cafeupdatedate
FROM cafe
UNION
SELECT CAST(cafekey AS BIGINT), CAST(customerkey AS BIGINT), cafename, cafedivision, caferegion,
       cafeshname, CAST(cafeid AS BIGINT), CAST(cafeupdatedate AS DATE)
FROM cafe_refresh WHERE op = 'I'
"""
DELETE_PHASE_SQL = """
SELECT * FROM cafe c
WHERE NOT EXISTS (SELECT 1 FROM cafe_refresh r WHERE r.op = 'D' AND r.cafekey = c.cafekey)
"""


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert and delete phases as SQL statements over temp views; the view
    ``cafe`` is rebound to the insert phase's result between them.

    ``NOT EXISTS`` is used instead of ``NOT IN``: it plans as an anti join
    that can sort-merge, and a null key in the feed does not empty the table.
    """
    cafe.snapshot(spark, tables_dir).createOrReplaceTempView("cafe")
    cafe.change_log(spark, tables_dir).createOrReplaceTempView("cafe_refresh")
    spark.sql(INSERT_PHASE_SQL).createOrReplaceTempView("cafe")
    return spark.sql(DELETE_PHASE_SQL)


# Commit-order merge in SQL: per key the last insert or delete decides the
# base row, later updates patch it cell by cell.
_ORDERED_MERGE_SQL = """
WITH v AS (
  SELECT DISTINCT change_seq, op, cafekey, customerkey, cafename, cafedivision, caferegion,
         cafeshname, cafeid, CAST(cafeupdatedate AS DATE) AS cafeupdatedate
  FROM cafe_change_log WHERE op IN ('I', 'U', 'D') {cutoff}
), last_id AS (
  SELECT cafekey, MAX(change_seq) AS s FROM v WHERE op IN ('I', 'D') GROUP BY cafekey
), base AS (
  SELECT * FROM (SELECT DISTINCT * FROM cafe_snapshot) s
  WHERE NOT EXISTS (SELECT 1 FROM last_id l WHERE l.cafekey = s.cafekey)
  UNION ALL
  SELECT v.cafekey, v.customerkey, v.cafename, v.cafedivision, v.caferegion, v.cafeshname, v.cafeid, v.cafeupdatedate
  FROM v JOIN last_id l ON v.cafekey = l.cafekey AND v.change_seq = l.s WHERE v.op = 'I'
), u AS (
  SELECT v.* FROM v LEFT JOIN last_id l ON v.cafekey = l.cafekey
  WHERE v.op = 'U' AND (l.s IS NULL OR v.change_seq > l.s)
), p AS (
  SELECT cafekey,
    arg_max(customerkey, change_seq) FILTER (WHERE customerkey IS NOT NULL) AS customerkey,
    arg_max(cafename, change_seq) FILTER (WHERE cafename IS NOT NULL) AS cafename,
    arg_max(cafedivision, change_seq) FILTER (WHERE cafedivision IS NOT NULL) AS cafedivision,
    arg_max(caferegion, change_seq) FILTER (WHERE caferegion IS NOT NULL) AS caferegion,
    arg_max(cafeshname, change_seq) FILTER (WHERE cafeshname IS NOT NULL) AS cafeshname,
    arg_max(cafeid, change_seq) FILTER (WHERE cafeid IS NOT NULL) AS cafeid,
    arg_max(cafeupdatedate, change_seq) FILTER (WHERE cafeupdatedate IS NOT NULL) AS cafeupdatedate
  FROM u GROUP BY cafekey
)
SELECT b.cafekey, COALESCE(p.customerkey, b.customerkey) AS customerkey,
       COALESCE(p.cafename, b.cafename) AS cafename, COALESCE(p.cafedivision, b.cafedivision) AS cafedivision,
       COALESCE(p.caferegion, b.caferegion) AS caferegion, COALESCE(p.cafeshname, b.cafeshname) AS cafeshname,
       COALESCE(p.cafeid, b.cafeid) AS cafeid, COALESCE(p.cafeupdatedate, b.cafeupdatedate) AS cafeupdatedate
FROM base b LEFT JOIN p ON b.cafekey = p.cafekey
"""
ORDERED_MERGE_SQL = _ORDERED_MERGE_SQL.format(cutoff="")
POINT_IN_TIME_SQL = _ORDERED_MERGE_SQL.format(cutoff=f"AND changed_at <= TIMESTAMP '{POINT_IN_TIME}'")

# Insert and delete phases over the tables.
INSERTED_THEN_DELETED_SQL = """
WITH ins AS (
  SELECT * FROM cafe_snapshot
  UNION
  SELECT cafekey, customerkey, cafename, cafedivision, caferegion, cafeshname, cafeid, CAST(cafeupdatedate AS DATE)
  FROM cafe_change_log WHERE op = 'I'
)
SELECT * FROM ins
WHERE NOT EXISTS (SELECT 1 FROM cafe_change_log r WHERE r.op = 'D' AND r.cafekey = ins.cafekey)
"""

# Keys whose sets of distinct rows differ between the snapshot (new) and
# the replica (old).
SET_CHANGES_SQL = """
WITH rows_ AS (
  SELECT *, 1 AS in_new, 0 AS in_old FROM cafe_snapshot
  UNION ALL SELECT *, 0, 1 FROM cafe_replica
), per_row AS (
  SELECT cafekey, MAX(in_new) AS n, MAX(in_old) AS o FROM rows_
  GROUP BY cafekey, customerkey, cafename, cafedivision, caferegion, cafeshname, cafeid, cafeupdatedate
), per_key AS (
  SELECT cafekey, MAX(n) AS has_new, MAX(o) AS has_old, MAX(CASE WHEN n <> o THEN 1 ELSE 0 END) AS differs
  FROM per_row GROUP BY cafekey
)
SELECT cafekey, CASE WHEN has_old = 0 THEN 'I' WHEN has_new = 0 THEN 'D' ELSE 'U' END AS op
FROM per_key WHERE differs = 1
"""

# Net change per key: the snapshot's distinct rows against the commit-order
# result, for keys with a valid change.
NET_CHANGES_SQL = f"""
WITH after_rows AS ({ORDERED_MERGE_SQL}),
sides AS (
  SELECT DISTINCT *, 1 AS in_after, 0 AS in_before FROM after_rows
  UNION ALL SELECT DISTINCT *, 0, 1 FROM cafe_snapshot
), per_row AS (
  SELECT cafekey, MAX(in_after) AS a, MAX(in_before) AS b FROM sides
  GROUP BY cafekey, customerkey, cafename, cafedivision, caferegion, cafeshname, cafeid, cafeupdatedate
), per_key AS (
  SELECT cafekey, MAX(a) AS has_after, MAX(b) AS has_before, MAX(CASE WHEN a <> b THEN 1 ELSE 0 END) AS differs
  FROM per_row GROUP BY cafekey
)
SELECT cafekey, CASE WHEN has_before = 0 THEN 'I' WHEN has_after = 0 THEN 'D' ELSE 'U' END AS net_op
FROM per_key
WHERE differs = 1 AND cafekey IN (SELECT cafekey FROM cafe_change_log WHERE op IN ('I', 'U', 'D'))
"""

# The streaming replica: the commit-order merge over the changes it accepts,
# a change being refused when an earlier batch brought a valid change of its
# key with a sequence number at least as high.
STREAM_REPLICA_SQL = _ORDERED_MERGE_SQL.format(
    cutoff="""AND NOT EXISTS (
    SELECT 1 FROM cafe_change_log b
    WHERE b.op IN ('I', 'U', 'D') AND b.cafekey = cafe_change_log.cafekey
      AND b.batch_no < cafe_change_log.batch_no AND b.change_seq >= cafe_change_log.change_seq)"""
)

# The phased result after every batch (up to a cut-off), stated per row: a
# row survives from the snapshot when its key was never deleted, or from an
# insert after the key's last delete; before the last batch it takes the
# latest non-null update cell from its own batch on; equal rows are then one
# row, and the last batch's update patches them.
_PHASED_SQL = """
WITH feed AS (SELECT * FROM cafe_change_log WHERE batch_no <= {upto}),
v AS (
  SELECT DISTINCT change_seq, batch_no, op, cafekey, customerkey, cafename, cafedivision, caferegion,
         cafeshname, cafeid, CAST(cafeupdatedate AS DATE) AS cafeupdatedate
  FROM feed WHERE op IN ('I', 'U', 'D')
), l AS (SELECT MAX(batch_no) AS lb FROM feed),
dels AS (SELECT cafekey, MAX(batch_no) AS d FROM v WHERE op = 'D' GROUP BY cafekey),
origins AS (
  SELECT s.*, -1 AS ob FROM cafe_snapshot s WHERE NOT EXISTS (SELECT 1 FROM dels WHERE dels.cafekey = s.cafekey)
  UNION ALL
  SELECT v.cafekey, v.customerkey, v.cafename, v.cafedivision, v.caferegion, v.cafeshname, v.cafeid,
         v.cafeupdatedate, v.batch_no
  FROM v LEFT JOIN dels ON dels.cafekey = v.cafekey
  WHERE v.op = 'I' AND (dels.d IS NULL OR v.batch_no > dels.d)
), ups AS (SELECT * FROM v WHERE op = 'U'),
pre AS (
  SELECT DISTINCT o.cafekey,
    COALESCE((SELECT u.customerkey FROM ups u WHERE u.cafekey = o.cafekey AND u.batch_no >= o.ob AND u.batch_no < l.lb AND u.customerkey IS NOT NULL ORDER BY u.batch_no DESC LIMIT 1), o.customerkey) AS customerkey,
    COALESCE((SELECT u.cafename FROM ups u WHERE u.cafekey = o.cafekey AND u.batch_no >= o.ob AND u.batch_no < l.lb AND u.cafename IS NOT NULL ORDER BY u.batch_no DESC LIMIT 1), o.cafename) AS cafename,
    COALESCE((SELECT u.cafedivision FROM ups u WHERE u.cafekey = o.cafekey AND u.batch_no >= o.ob AND u.batch_no < l.lb AND u.cafedivision IS NOT NULL ORDER BY u.batch_no DESC LIMIT 1), o.cafedivision) AS cafedivision,
    COALESCE((SELECT u.caferegion FROM ups u WHERE u.cafekey = o.cafekey AND u.batch_no >= o.ob AND u.batch_no < l.lb AND u.caferegion IS NOT NULL ORDER BY u.batch_no DESC LIMIT 1), o.caferegion) AS caferegion,
    COALESCE((SELECT u.cafeshname FROM ups u WHERE u.cafekey = o.cafekey AND u.batch_no >= o.ob AND u.batch_no < l.lb AND u.cafeshname IS NOT NULL ORDER BY u.batch_no DESC LIMIT 1), o.cafeshname) AS cafeshname,
    COALESCE((SELECT u.cafeid FROM ups u WHERE u.cafekey = o.cafekey AND u.batch_no >= o.ob AND u.batch_no < l.lb AND u.cafeid IS NOT NULL ORDER BY u.batch_no DESC LIMIT 1), o.cafeid) AS cafeid,
    COALESCE((SELECT u.cafeupdatedate FROM ups u WHERE u.cafekey = o.cafekey AND u.batch_no >= o.ob AND u.batch_no < l.lb AND u.cafeupdatedate IS NOT NULL ORDER BY u.batch_no DESC LIMIT 1), o.cafeupdatedate) AS cafeupdatedate
  FROM origins o, l
)
SELECT p.cafekey, COALESCE(u.customerkey, p.customerkey) AS customerkey, COALESCE(u.cafename, p.cafename) AS cafename, COALESCE(u.cafedivision, p.cafedivision) AS cafedivision, COALESCE(u.caferegion, p.caferegion) AS caferegion, COALESCE(u.cafeshname, p.cafeshname) AS cafeshname, COALESCE(u.cafeid, p.cafeid) AS cafeid, COALESCE(u.cafeupdatedate, p.cafeupdatedate) AS cafeupdatedate
FROM pre p LEFT JOIN ups u ON u.cafekey = p.cafekey AND u.batch_no = (SELECT lb FROM l)
"""
PHASED_RESULT_SQL = _PHASED_SQL.format(upto="2147483647")
PHASED_AT_BATCH_SQL = _PHASED_SQL.format(upto=str(AUDIT_BATCH))
