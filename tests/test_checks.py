"""Queries without reference SQL, checked against plain-Python readings of
their rules on the test tables."""

from __future__ import annotations

import base64
import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pytest
from models import ordered_fold, phased_fold
from tidesync.plans import audit, feed, history

MARKER = re.compile(r"(?i)RDPCERTIFICATE-SUBJECTNAME: ([^\r\n]*)")
B64 = re.compile(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def text_of(output):
    return base64.b64decode(output).decode("utf-8", "replace") if B64.match(output) else None


def host_of(output):
    text = text_of(output)
    m = MARKER.search(text) if text is not None else None
    return (m.group(1).strip(" ") or None) if m else None


def _removal_names(spark, folder):
    console = {c.instance_id: c for c in rows(spark, folder, "console_output")}
    out = []
    for i in rows(spark, folder, "instances"):
        if i.state == "terminated" and i.instance_id in console:
            h = host_of(console[i.instance_id].output)
            if h is not None:
                out.append((i, h))
    return out


def test_null_counts(spark, sf):
    got = {(r.table_name, r.column_name): (r.n_null, r.n_rows) for r in audit.check_not_null(spark, sf).collect()}
    for t in audit.EIGHT_TABLES:
        df = spark.read.parquet(f"{sf}/{t}.parquet").toPandas()
        for c in df.columns:
            assert got[(t, c)] == (int(df[c].isna().sum()), len(df))


def test_approximate_answers_within_bounds(spark, sf):
    log = rows(spark, sf, "cafe_change_log")
    valid = [r for r in log if r.op in ("I", "U", "D")]
    exact = defaultdict(set)
    for r in valid:
        exact[r.batch_no].add(r.cafekey)
    est = {r.batch_no: r.est_keys for r in feed.approx_distinct_changed_keys(spark, sf).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[b] - len(k)) <= 0.05 * len(k) for b, k in exact.items())

    lags = sorted(
        {r.change_seq: (r.batch_no, r.changed_at) for r in valid}.values(), key=lambda x: x
    )
    import datetime as dt

    values = sorted(
        ((dt.datetime(2026, 7, 1) + dt.timedelta(days=b)) - t).total_seconds() for b, t in lags
    )
    n = len(values)
    for r in feed.approx_change_lag_quantiles(spark, sf).collect():
        lo = sum(1 for v in values if v < r.lag_seconds)
        hi = sum(1 for v in values if v <= r.lag_seconds)
        assert lo <= (r.q + 0.01) * n and hi >= (r.q - 0.01) * n

    counts = Counter(r.customerkey for r in log if r.customerkey is not None)
    total = sum(counts.values())
    got = {r.customerkey: r.est_share for r in feed.approx_top_customers(spark, sf).collect()}
    for c, k in counts.items():
        share = k / total
        if share >= 0.01:
            assert c in got
        if share < 0.005:
            assert c not in got
    for c, s in got.items():
        assert abs(s - counts[c] / total) <= 0.001


def _row(c):
    return (c.cafekey, c.customerkey, c.cafename, c.cafedivision, c.caferegion, c.cafeshname, c.cafeid,
            c.cafeupdatedate.date() if c.cafeupdatedate is not None else None)


def test_compaction_and_divergence(spark, sf):
    snap = [tuple(r) for r in rows(spark, sf, "cafe_snapshot")]
    log = rows(spark, sf, "cafe_change_log")
    ordered = ordered_fold(snap, log, lambda c: c.change_seq, lambda c: c.op, _row)
    phased = phased_fold(snap, log, lambda c: c.batch_no, lambda c: c.op, _row, lambda c: c.change_seq)
    touched = {c.cafekey for c in log if c.op in ("I", "U", "D")}

    def per_key(bagged):
        out = defaultdict(Counter)
        for r, n in bagged.items():
            out[r[0]][r] += n
        return out

    before, after = per_key(Counter(snap)), per_key(ordered)
    expected = {}
    for k in touched:
        b, a = set(before.get(k, {})), set(after.get(k, {}))
        if b != a:
            expected[k] = "I" if not b else "D" if not a else "U"
    assert {r.cafekey: r.net_op for r in history.change_compaction(spark, sf).collect()} == expected

    ph = per_key(phased)
    diverging = {
        k: (sum(ph.get(k, Counter()).values()), sum(after.get(k, Counter()).values()))
        for k in set(ph) | set(after)
        if ph.get(k, Counter()) != after.get(k, Counter())
    }
    got = {r.cafekey: (r.phased_rows, r.ordered_rows) for r in history.merge_divergence(spark, sf).collect()}
    assert got == diverging


def test_describe_and_choice(spark, sf):
    desc = [tuple(r) for r in feed.describe_schema(spark, sf).orderBy("position").collect()]
    assert desc[:4] == [(1, "change_seq", "bigint"), (2, "batch_no", "int"), (3, "changed_at", "timestamp_ntz"), (4, "op", "string")]
    assert len(desc) == 14

    def seats(attrs):
        try:
            doc = json.loads(attrs) if attrs is not None else None
        except ValueError:
            return None
        if not isinstance(doc, dict) or doc.get("seats") is None:
            return None
        v = doc["seats"]
        if isinstance(v, bool) or not isinstance(v, (int, str)):
            return (None, None)
        return (v, None) if isinstance(v, int) else (None, v)

    expected = Counter((r.change_seq, seats(r.attrs)) for r in rows(spark, sf, "cafe_change_log"))
    got = Counter((r.change_seq, tuple(r.seats) if r.seats is not None else None) for r in feed.resolve_choice(spark, sf).collect())
    assert got == expected
