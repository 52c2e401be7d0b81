"""The commit-order merge: changes applied one by one by sequence number.

Each key starts with its distinct snapshot rows.  An insert replaces all rows
of its key by its own row, an update sets its non-null cells in every current
row of the key (an empty string is a value), and a delete removes the key.
Rows with equal sequence numbers are copies of one change.

Folding events one by one is not needed: the result of a key depends only on
its last insert or delete and the updates after it, which are aggregates.
Everything below is grouping and joining on the key, with partial (map-side)
aggregation, so a key with many changes is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidesync.functions.changes import is_valid_op
from tidesync.operators.phased import filter_op, latest_cells, patch

_LAST = "__last"
_SEQ = "__last_seq"


def last_replacing_change(
    changes: DataFrame, columns: Sequence[str], keys: Sequence[str], seq: str, op: str = "op"
) -> DataFrame:
    """Per key, the latest insert or delete: its sequence number, code and row."""
    ins_del = changes.where(F.col(op).isin("I", "D"))
    return ins_del.groupBy(*keys).agg(
        F.max(seq).alias(_SEQ),
        F.max_by(F.struct(F.col(op).alias("op"), *[F.col(c) for c in columns]), F.col(seq)).alias(_LAST),
    )


def merge_ordered(
    snapshot: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    seq: str = "change_seq",
    op: str = "op",
    distinct_start: bool = True,
) -> DataFrame:
    """The table after applying every valid change in ascending ``seq``.

    ``changes`` must carry the snapshot's columns with its types, plus the
    change code and sequence columns.  With ``distinct_start`` the snapshot
    is first reduced to its distinct rows; a replica that already went
    through this merge is passed with ``distinct_start=False`` so rows that
    an update made identical stay twice.
    """
    cols = snapshot.columns
    payload = [c for c in cols if c not in keys]
    valid = changes.where(is_valid_op(op))
    last = last_replacing_change(valid, cols, keys, seq, op)

    start = snapshot.dropDuplicates() if distinct_start else snapshot
    untouched = start.join(last.select(*keys), list(keys), "left_anti")
    inserted = last.where(F.col(_LAST)["op"] == "I").select(
        *[F.col(_LAST)[c].alias(c) for c in cols]
    )
    base = untouched.unionByName(inserted)

    updates = (
        filter_op(valid, "U", op)
        .join(last.select(*keys, _SEQ), list(keys), "left")
        .where(F.col(_SEQ).isNull() | (F.col(seq) > F.col(_SEQ)))
    )
    cells = latest_cells(updates, keys, payload, seq)
    return patch(base, cells, keys).select(*cols)


def changes_until(changes: DataFrame, at, time_col: str = "changed_at") -> DataFrame:
    """Changes committed at or before the instant ``at`` (a column or literal)."""
    return changes.where(F.col(time_col) <= at)
