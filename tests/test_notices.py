"""Termination notices: text functions on crafted captures, and the clean-up
outcomes against a plain-Python reading of the rules."""

from __future__ import annotations

import base64
import json
import re


def b64(raw: bytes) -> str:
    return base64.b64encode(raw).decode("ascii")


# Made-up console captures and notice bodies for the tests.
CAPTURES = [
    ("crlf", b64(b"boot\r\nRDPCERTIFICATE-SUBJECTNAME: WS-01\r\nmore\r\n"), "WS-01"),
    ("lf", b64(b"RDPCERTIFICATE-SUBJECTNAME: ws-02\n"), "ws-02"),
    ("lower", b64(b"rdpcertificate-subjectname: Host-3  \n"), "Host-3"),
    ("two", b64(b"RDPCERTIFICATE-SUBJECTNAME: FIRST\nRDPCERTIFICATE-SUBJECTNAME: SECOND\n"), "FIRST"),
    ("none", b64(b"no marker here\n"), None),
    ("empty", b64(b"RDPCERTIFICATE-SUBJECTNAME:    \r\n"), None),
    ("badutf8", b64(b"RDPCERTIFICATE-SUBJECTNAME: H\xff4\n"), "H�4"),
    ("corrupt", "not*base64", None),
    ("unpadded", b64(b"RDPCERTIFICATE-SUBJECTNAME: XY\n").rstrip("="), None),
]


BODIES = [
    ('{"EC2InstanceId": "i-1"}', "i-1"),
    ('{\n  "EC2InstanceId": "i-2",\n  "Event": "x"\n}', "i-2"),
    ('{"EC2InstanceId": 7}', None),
    ('{"ec2instanceid": "i-3"}', None),
    ('{"EC2InstanceId": "i-4"', None),
    ("", None),
    ('["EC2InstanceId"]', None),
    ('{"Event": "autoscaling:TEST_NOTIFICATION"}', None),
]


def _python_cleanup(messages, acked, console, directory):
    """The clean-up rules read literally, one message at a time."""
    acked_ids = {a.message_id for a in acked}
    first = {}
    for m in messages:
        if m.message_id in acked_ids:
            continue
        cur = first.get(m.message_id)
        if cur is None or m.received_at < cur.received_at:
            first[m.message_id] = m
    caps = {c.instance_id: c.output for c in console}
    dir_names = {}
    for d in directory:
        dir_names.setdefault(d.hostname.lower(), []).append(d.hostname)
    pat = re.compile(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")
    rows = {}
    for mid, m in first.items():
        try:
            doc = json.loads(m.body)
        except ValueError:
            doc = None
        iid = doc.get("EC2InstanceId") if isinstance(doc, dict) else None
        iid = iid if isinstance(iid, str) else None
        host = None
        if iid is not None and iid in caps:
            out = caps[iid]
            if pat.match(out):
                text = base64.b64decode(out).decode("utf-8", "replace")
                found = re.search(r"(?i)RDPCERTIFICATE-SUBJECTNAME: ([^\r\n]*)", text)
                host = found.group(1).strip(" ") or None if found else None
        if iid is None:
            outcome = "bad_message"
        elif iid not in caps:
            outcome = "no_console"
        elif host is None:
            outcome = "no_hostname"
        elif host.lower() in dir_names:
            outcome = "removed"
        else:
            outcome = "not_in_directory"
        rows[mid] = [mid, iid, host, outcome, None, m.received_at]
    winners = {}
    for mid, r in rows.items():
        if r[3] == "removed":
            key = r[2].lower()
            if key not in winners or (r[5], mid) < (rows[winners[key]][5], winners[key]):
                winners[key] = mid
    for mid, r in rows.items():
        if r[3] == "removed":
            if winners[r[2].lower()] == mid:
                r[4] = min(dir_names[r[2].lower()])
            else:
                r[3] = "not_in_directory"
    return sorted(tuple(r[:5]) for r in rows.values())


def test_prune_directory_ignores_case(spark):
    from tidesync.operators.notices import prune_directory

    directory = spark.createDataFrame([("WS-AB",), ("ws-cd",), ("KEEP",)], "hostname string")
    names = spark.createDataFrame([("ws-ab",), ("WS-CD",)], "hostname string")
    kept, removed = prune_directory(directory, names)
    assert [r.hostname for r in kept.collect()] == ["KEEP"]
    assert sorted(r.hostname for r in removed.collect()) == ["WS-AB", "ws-cd"]
