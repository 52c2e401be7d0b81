"""Storage jobs: catalog and Parquet scans, sinks, copies and migration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.operators.compare import multiset_difference
from tidesync.plans import cafe
from tidesync.plans.audit import EIGHT_TABLES
from tidesync.session import new_run_dir
from tidesync.sinks import compaction
from tidesync.sinks import parquet as sink
from tidesync.sources import catalog
from tidesync.sources.parquet import latest_version, read_table, read_versioned, version_name


def scan_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the change table in the catalog and read it by name."""
    db = "tidesync_sources"
    run = new_run_dir(spark, "scan_catalog")
    table = f"change_log_{run.rsplit('-', 1)[1]}"
    catalog.register_table(spark, db, table, cafe.table_path(tables_dir, "cafe_change_log"), f"{run}/{db}.db")
    return catalog.scan_catalog(spark, db, table)


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read a snapshot root whose newest version never finished writing.

    Version 1 (the snapshot) is complete; version 2 (the replica) lacks its
    completion marker, as after a failed write, so readers get version 1.
    """
    root = f"{new_run_dir(spark, 'scan_parquet')}/snapshot"
    sink.publish_version(spark, cafe.snapshot(spark, tables_dir), root, 1)
    (
        cafe.replica(spark, tables_dir)
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .parquet(f"{root}/{version_name(2)}")
    )
    return read_versioned(spark, root, cafe.SNAPSHOT_SCHEMA)


def sink_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two appends into one staging folder: batches up to 45, then the rest."""
    path = f"{new_run_dir(spark, 'sink_append')}/staging"
    log = cafe.change_log(spark, tables_dir)
    sink.append(log.where(F.col("batch_no") <= 45), path)
    sink.append(log.where(~(F.col("batch_no") <= 45)), path)
    return read_table(spark, path, cafe.CHANGE_LOG_SCHEMA)


def sink_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the snapshot, then replace it by the replica while reading
    the root being replaced; the replica becomes visible only when whole.

    Rows that the current version already has are carried over from it and
    the others come from the replica, repeated rows as often as there."""
    root = f"{new_run_dir(spark, 'sink_overwrite')}/snapshot"
    sink.publish_version(spark, cafe.snapshot(spark, tables_dir), root, 1)
    current = read_versioned(spark, root, cafe.SNAPSHOT_SCHEMA)
    replica = cafe.replica(spark, tables_dir).select(*current.columns)
    replacement = current.intersectAll(replica).unionAll(replica.exceptAll(current))
    sink.publish_version(spark, replacement, root, 2)
    return read_versioned(spark, root, cafe.SNAPSHOT_SCHEMA)


def sink_overwrite_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'sink_overwrite_partitions')}/cafe"
    sink.overwrite_partitions(cafe.snapshot(spark, tables_dir), path, ["caferegion"])
    news = cafe.replica(spark, tables_dir).where(F.col("caferegion").isin("NORTH", "EAST"))
    sink.overwrite_partitions(news, path, ["caferegion"])
    return spark.read.schema(cafe.SNAPSHOT_SCHEMA).parquet(path).select(*cafe.SNAPSHOT_COLUMNS)


def copy_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the feed one sub-folder per batch, then copy every file of the
    nested folder into one flat folder."""
    run = new_run_dir(spark, "copy_dataset")
    log = cafe.change_log(spark, tables_dir)
    log.withColumn("__batch", F.col("batch_no")).hint("rebalance", "__batch").write.partitionBy("__batch").parquet(
        f"{run}/nested"
    )
    sink.copy_dataset(spark, f"{run}/nested", f"{run}/flat", cafe.CHANGE_LOG_SCHEMA)
    return read_table(spark, f"{run}/flat", cafe.CHANGE_LOG_SCHEMA)


def migrate(spark: SparkSession, sources: dict[str, DataFrame], target_root: str) -> DataFrame:
    """Copy each table to ``target_root/<name>`` and check each copy's row
    count against its source.

    Each copy is published as a new version of its table folder, so a rerun
    replaces the copy for readers (who take the newest complete version)
    instead of adding rows to it, and a failed rerun leaves the previous copy
    readable.  Counts are observed while writing, so each table is read
    once; the copy is then counted from its files.
    """
    from pyspark.sql import Observation

    rows = []
    for name, df in sources.items():
        obs = Observation(f"rows_{name}")
        root = f"{target_root}/{name}"
        version = (latest_version(spark, root) or 0) + 1
        sink.publish_version(spark, df.observe(obs, F.count(F.lit(1)).alias("n")), root, version)
        written = read_versioned(spark, root).count()
        if written != obs.get["n"]:
            raise RuntimeError(f"copy of {name} has {written} rows, source {obs.get['n']}")
        rows.append((name, written))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def migrate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = f"{new_run_dir(spark, 'migrate_tables')}/target"
    sources = {t: cafe.read(spark, tables_dir, t) for t in EIGHT_TABLES}
    migrate(spark, sources, target)
    return migrate(spark, sources, target)


def repair_copies(
    spark: SparkSession, sources: dict[str, tuple[DataFrame, Column]], target_root: str
) -> DataFrame:
    """Carry a half-finished migration through: every table of ``sources``
    (its rows and its key) has a right copy below ``target_root`` afterwards.

    A missing copy is made and a wrong one replaced whole, as a new version
    that readers switch to at once; a right one is not touched, so a second
    run writes nothing.  Copies are compared with their source as multisets
    of whole rows, new ones too.  Then the key is tried on each copy.  Returns
    ``table_name``, ``action``, ``rows_before``, ``rows_after``,
    ``repeated_keys`` and ``key_created``, true where no key repeats.
    """
    report = []
    for name, (source, key) in sources.items():
        root = f"{target_root}/{name}"
        version = latest_version(spark, root)
        before, action = 0, "copied"
        if version is not None:
            copy = read_versioned(spark, root, source.schema)
            before = copy.count()
            # Equal counts come first: they are cheap, and comparing rows shuffles both tables.
            same = before == source.count() and multiset_difference(source, copy).isEmpty()
            action = "kept" if same else "replaced"
        if action != "kept":
            sink.publish_version(spark, source, root, (version or 0) + 1)
            if not multiset_difference(source, read_versioned(spark, root, source.schema)).isEmpty():
                raise RuntimeError(f"the new copy of {name} differs from its source")
        copy = read_versioned(spark, root, source.schema)
        # Rows are added up from those of each key, which saves a pass over the copy.
        per_key = copy.groupBy(key.alias("key")).count()
        after, repeated = per_key.agg(F.sum("count"), F.count_if(F.expr("key is not null and count > 1"))).first()
        report.append((name, action, before, after or 0, repeated, repeated == 0))
    return spark.createDataFrame(
        report,
        "table_name string, action string, rows_before bigint, rows_after bigint, repeated_keys bigint, key_created boolean",
    )


#: The tables of a migration in their order, each with its key; host names ignore case.
MIGRATED_KEYS = {
    "cafe_snapshot": "cafekey",
    "cafe_change_log": "change_seq",
    "instances": "instance_id",
    "domain_computers": "lower(hostname)",
    "queue_messages": "receipt_handle",
    "acked_messages": "message_id",
    "console_output": "instance_id",
}


def migrate_and_verify(spark: SparkSession, tables_dir: str, target_root: str) -> DataFrame:
    """Finish the migration of all source tables to ``target_root``."""
    sources = {name: (cafe.read(spark, tables_dir, name), F.expr(key)) for name, key in MIGRATED_KEYS.items()}
    return repair_copies(spark, sources, target_root)


#: Files that a compacted snapshot has at most.
SNAPSHOT_FILES = 20


def compact_stores(spark: SparkSession, changes_path: str, snapshot_path: str) -> DataFrame:
    """Compact a staging folder to one file per refresh batch and a snapshot
    folder to twenty files at most; report the files and rows of each batch
    and of the snapshot (as batch 0), read back."""
    compaction.compact(spark, changes_path, by=cafe.BATCH, schema=cafe.CHANGE_LOG_SCHEMA)
    rows = compaction.read_compacted(spark, snapshot_path, cafe.SNAPSHOT_SCHEMA).count()
    compaction.compact(spark, snapshot_path, files=max(1, min(SNAPSHOT_FILES, rows)), schema=cafe.SNAPSHOT_SCHEMA)
    batches = compaction.file_counts(
        compaction.read_compacted(spark, changes_path, cafe.CHANGE_LOG_SCHEMA), cafe.BATCH
    ).select(F.lit("changes").alias("store"), cafe.BATCH, "n_files", "n_rows")
    snapshot = compaction.file_counts(compaction.read_compacted(spark, snapshot_path, cafe.SNAPSHOT_SCHEMA))
    return batches.unionByName(snapshot.withColumns({"store": F.lit("snapshot"), cafe.BATCH: F.lit(0)}))


# What each storage job reads back, stated over the source tables.
CHANGE_LOG_ROWS_SQL = "SELECT * FROM cafe_change_log"
SNAPSHOT_ROWS_SQL = "SELECT * FROM cafe_snapshot"
REPLICA_ROWS_SQL = "SELECT * FROM cafe_replica"
REGIONS_REPLACED_SQL = """
SELECT * FROM cafe_snapshot WHERE caferegion IS NULL OR caferegion NOT IN ('NORTH', 'EAST')
UNION ALL
SELECT * FROM cafe_replica WHERE caferegion IN ('NORTH', 'EAST')
"""
