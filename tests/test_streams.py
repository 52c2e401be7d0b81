"""Streaming jobs under conditions that one run on one machine does not meet."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from helpers import bag
from tidesync.streaming.feeds import HourlyCounts


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_hourly_counts_ignore_the_time_zone_of_the_process(spark, work, zone, monkeypatch):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        noon = dt.datetime(2026, 7, 2, 12)
        schema = "at timestamp_ntz, seq bigint, batch int"
        counts = HourlyCounts(spark, work, "at", "seq", "batch")
        counts.process(spark.createDataFrame([(noon, 1, 1)], schema), 0)
        # A day late to the minute is accepted, one minute more is not.
        late = [noon - dt.timedelta(days=1), noon - dt.timedelta(days=1, minutes=1)]
        counts.process(spark.createDataFrame([(late[0], 2, 2), (late[1], 3, 2)], schema), 1)
        assert bag(counts.result()) == {(late[0], 1, 1): 1, (noon, 1, 1): 1}
    finally:
        monkeypatch.undo()
        time.tzset()
