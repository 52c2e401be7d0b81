"""Termination notices: from queue messages to directory clean-ups.

A host pool publishes a JSON notice when an instance terminates.  The
instance's console capture (base64 text) announces its host name after a
certificate marker; that name identifies the computer object to remove from
the directory.  Host names match without regard to case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidesync.functions.text import decode_base64_text, is_strict_base64, json_string_field, marker_value

INSTANCE_FIELD = "EC2InstanceId"


def notice_instances(messages: DataFrame, field: str = INSTANCE_FIELD) -> DataFrame:
    """Every delivery with the instance id read from its JSON body."""
    return messages.select("message_id", "receipt_handle", json_string_field("body", field).alias("instance_id"))


def distinct_notices(messages: DataFrame, field: str = INSTANCE_FIELD) -> DataFrame:
    """One row per message id: instance id, first and last delivery time and
    delivery count.  Redeliveries carry the same body, so any copy's body
    stands for the message."""
    return messages.groupBy("message_id").agg(
        F.min_by("body", "received_at").alias("body"),
        F.min("received_at").alias("received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min("sent_at").alias("sent_at"),
        F.count(F.lit(1)).alias("deliveries"),
    ).withColumn("instance_id", json_string_field("body", field))


def pending_notices(messages: DataFrame, acked: DataFrame) -> DataFrame:
    """Distinct messages that no earlier run acknowledged."""
    return distinct_notices(messages).join(acked.select("message_id"), "message_id", "left_anti")


def redelivered(messages: DataFrame) -> DataFrame:
    return (
        distinct_notices(messages)
        .where(F.col("deliveries") > 1)
        .select("message_id", "deliveries", F.col("received_at").alias("first_received_at"), "last_received_at")
    )


def backlog(messages: DataFrame, acked: DataFrame) -> DataFrame:
    """Number of distinct message ids not yet acknowledged."""
    ids = messages.select("message_id").distinct()
    return ids.join(acked.select("message_id"), "message_id", "left_anti").agg(
        F.count(F.lit(1)).alias("n_pending")
    )


def decoded_console(console: DataFrame) -> DataFrame:
    """Console captures as text (``valid`` false for corrupt base64)."""
    return console.select(
        "instance_id",
        decode_base64_text("output").alias("text"),
        is_strict_base64("output").alias("valid"),
    )


def announced_hostnames(console: DataFrame) -> DataFrame:
    """The host name each capture announces after its certificate marker."""
    return console.select("instance_id", marker_value(decode_base64_text("output")).alias("hostname"))


def with_console(notices: DataFrame, console: DataFrame) -> DataFrame:
    """Attach the instance's capture (``output``, ``captured_at``) to notices."""
    cap = console.select("instance_id", "output", "captured_at")
    return notices.join(cap, "instance_id", "left")


def windows_instances(instances: DataFrame) -> DataFrame:
    return instances.where(F.lower("platform") == "windows").select("instance_id")


def terminated_hostnames(instances: DataFrame, console: DataFrame) -> DataFrame:
    """Announced host names of terminated instances (instance_id, hostname,
    terminated_at)."""
    gone = instances.where(F.col("state") == "terminated").select("instance_id", "terminated_at")
    return gone.join(announced_hostnames(console), "instance_id").where(F.col("hostname").isNotNull())


def _host_key(col: str = "hostname"):
    return F.lower(F.col(col))


def prune_directory(directory: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the directory into survivors and removals by host name.

    ``names`` has a ``hostname`` column; matching ignores case.  Returns
    ``(kept, removed)``; removals keep the directory's own spelling.
    """
    keys = names.select(_host_key().alias("__host")).distinct()
    d = directory.withColumn("__host", _host_key())
    kept = d.join(keys, "__host", "left_anti").drop("__host")
    removed = d.join(keys, "__host", "left_semi").drop("__host")
    return kept, removed


def stale_entries(instances: DataFrame, console: DataFrame, directory: DataFrame) -> DataFrame:
    """Directory computers whose name a terminated instance announced."""
    names = terminated_hostnames(instances, console).withColumn("__host", _host_key())
    d = directory.select(F.col("hostname").alias("dir_hostname"), _host_key().alias("__host"))
    return names.join(d, "__host").select("instance_id", F.col("dir_hostname").alias("hostname"), "terminated_at")


def hostname_conflicts(console: DataFrame) -> DataFrame:
    """Host names (lower case) announced by two or more instances."""
    names = announced_hostnames(console).where(F.col("hostname").isNotNull())
    return (
        names.groupBy(_host_key().alias("hostname"))
        .agg(F.countDistinct("instance_id").alias("n_instances"), F.array_sort(F.collect_set("instance_id")).alias("instance_ids"))
        .where(F.col("n_instances") > 1)
    )


def resolve_notices(pending: DataFrame, console: DataFrame, directory: DataFrame) -> DataFrame:
    """Decide each pending notice's outcome.

    ``bad_message`` without instance id, ``no_console`` without a capture,
    ``no_hostname`` when the capture announces none, ``removed`` when a
    directory computer has the name (ignoring case), else
    ``not_in_directory``.  When several notices reach one computer only the
    earliest (by first delivery, then message id) removes it.
    """
    caps = console.select("instance_id", marker_value(decode_base64_text("output")).alias("hostname"), F.lit(True).alias("__cap"))
    n = pending.join(caps, "instance_id", "left")
    dir_names = directory.groupBy(_host_key().alias("__host")).agg(F.min("hostname").alias("__dir_name"))
    n = n.withColumn("__host", _host_key()).join(dir_names, "__host", "left")
    hit = F.col("instance_id").isNotNull() & F.col("__cap").isNotNull() & F.col("__dir_name").isNotNull()
    first = (
        n.where(hit)
        .groupBy("__host")
        .agg(F.min_by("message_id", F.struct("received_at", "message_id")).alias("__winner"))
    )
    n = n.join(first, "__host", "left")
    winner = hit & (F.col("message_id") == F.col("__winner"))
    outcome = (
        F.when(F.col("instance_id").isNull(), "bad_message")
        .when(F.col("__cap").isNull(), "no_console")
        .when(F.col("hostname").isNull(), "no_hostname")
        .when(winner, "removed")
        .otherwise("not_in_directory")
    )
    return n.select(
        "message_id",
        "instance_id",
        F.when(F.col("instance_id").isNotNull(), F.col("hostname")).alias("hostname"),
        outcome.alias("outcome"),
        F.when(winner, F.col("__dir_name")).alias("removed_hostname"),
        "received_at",
    )


def terminations_per_pool_day(instances: DataFrame) -> DataFrame:
    gone = instances.where((F.col("state") == "terminated") & F.col("terminated_at").isNotNull())
    return gone.groupBy("pool", F.col("terminated_at").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_terminated"),
        F.count(F.when(F.lower("platform") == "windows", 1)).alias("n_windows"),
    )


def message_latency(messages: DataFrame) -> DataFrame:
    """Per day of sending: distinct notices and their mean and maximum
    seconds from sending to first receipt."""
    per = distinct_notices(messages).select(
        F.col("sent_at").cast("date").alias("day"),
        F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("received_at")).alias("lat"),
    )
    # Whole microseconds add up exactly in any order, so the mean is the same in every run.
    return per.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_messages"),
        (F.avg("lat") / 1_000_000).alias("avg_latency_s"),
        (F.max("lat") / 1_000_000).alias("max_latency_s"),
    )
