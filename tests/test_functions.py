"""Column functions: change codes and zone-free calendar arithmetic."""

from __future__ import annotations

import datetime as dt

import pytest

from tidesync.functions.changes import hour_start, is_valid_op, op_class, to_day


def test_change_codes(spark):
    df = spark.createDataFrame([("I",), ("U",), ("D",), ("u",), (" U",), ("UPDATE",), (None,)], "op string")
    got = [(r.v, r.c) for r in df.select(is_valid_op("op").alias("v"), op_class("op").alias("c")).collect()]
    assert got == [(True, "I"), (True, "U"), (True, "D"), (False, "other"), (False, "other"), (False, "other"), (False, "other")]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/St_Johns", "Pacific/Chatham"])
def test_days_and_hours_ignore_the_session_zone(spark, zone):
    stamps = [dt.datetime(2026, 7, 1, 0, 30), dt.datetime(2026, 9, 28, 23, 59, 59, 999999), dt.datetime(2026, 8, 15, 12, 0)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = df.select(to_day("ts").alias("d"), hour_start("ts").alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.d for r in rows] == [s.date() for s in stamps]
    assert [r.h for r in rows] == [s.replace(minute=0, second=0, microsecond=0) for s in stamps]


def test_delivery_instant_is_zone_free(spark):
    from tidesync.plans.cafe import delivery_instant

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = spark.createDataFrame([(3,)], "batch_no int").select(delivery_instant().alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2026, 7, 4)
