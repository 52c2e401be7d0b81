"""The phased merge: inserts, then deletes, then non-null update cells.

One batch of changes is applied to a table in three fixed phases, whatever
order the changes happened in:

1. the table becomes the distinct rows of the table plus the batch's inserts,
   whole rows compared, null equal to null, so an insert with new values for
   a present key adds a second row;
2. every row whose key has a delete in the batch is removed;
3. every remaining row whose key has an update takes the update's non-null
   cells (null or NaN keeps the old value, an empty string overwrites).

Only the change codes ``I``, ``U`` and ``D`` count.  Updates and deletes of
absent keys do nothing, and rows made identical by phase 3 stay twice until
the next batch's phase 1.  Change rows must already carry the table's column
types (see :func:`tidesync.operators.schema.conform_schema`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tidesync.functions.changes import is_valid_op
from tidesync.operators.layout import spread

_U = "__u_"


def filter_op(changes: DataFrame, code: str, op: str = "op") -> DataFrame:
    """Rows whose change code equals ``code`` exactly."""
    return changes.where(F.col(op) == F.lit(code))


def _payload(table: DataFrame, keys: Sequence[str]) -> list[str]:
    return [c for c in table.columns if c not in keys]


def apply_inserts(table: DataFrame, changes: DataFrame, op: str = "op") -> DataFrame:
    """Distinct union of the table and the insert rows (phase 1)."""
    inserts = filter_op(changes, "I", op).select(*table.columns)
    return table.unionByName(inserts).distinct()


def delete_keys(changes: DataFrame, keys: Sequence[str], op: str = "op") -> DataFrame:
    return filter_op(changes, "D", op).select(*keys).distinct()


def apply_deletes(
    table: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    op: str = "op",
    null_keys: str = "ignore",
) -> DataFrame:
    """Rows of ``table`` whose key has no delete (phase 2).

    A left anti join: it can run as a sort-merge join when neither side is
    small, unlike ``NOT IN``, which always broadcasts the subquery.

    ``null_keys="ignore"`` lets a null key match nothing: a delete with a
    null key removes no row and rows with a null key stay.  ``"sql"``
    follows ``NOT IN`` for a single-column key instead: one delete with a
    null key removes every row, and any delete removes the rows whose key
    is null.  Rejecting null keys outright is :func:`check_batch`'s job.
    """
    kept = table.join(delete_keys(changes, keys, op), list(keys), "left_anti")
    if null_keys == "ignore":
        return kept
    if null_keys != "sql" or len(keys) != 1:
        raise ValueError("null_keys must be 'ignore', or 'sql' with a single-column key")
    flags = filter_op(changes, "D", op).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(keys[0]).isNull(), 1)).alias("n_null")
    ).first()
    if flags["n_null"]:
        # No row has a negative number.  A plain "false" would drop the earlier phases' row counts from the plan.
        return table.where(F.monotonically_increasing_id() < 0)
    if flags["n"]:
        return kept.where(F.col(keys[0]).isNotNull())
    return kept


def _keep_old(new, old, dtype):
    """Patch rule: a null (or NaN) update cell keeps the old value."""
    if isinstance(dtype, (FloatType, DoubleType)):
        return F.when(new.isNull() | F.isnan(new), old).otherwise(new)
    return F.coalesce(new, old)


def patch(
    table: DataFrame, patches: DataFrame, keys: Sequence[str], how: str = "left", null_safe: bool = False
) -> DataFrame:
    """Overwrite ``table`` cells with the non-null cells of ``patches``.

    ``patches`` holds at most one row per key and any subset of the table's
    payload columns.  Rows without a patch are returned unchanged; the
    output keeps the table's column order and types.  With ``null_safe`` a
    null key matches a null key, else nothing.
    """
    payload = [c for c in patches.columns if c not in keys]
    if null_safe:
        renamed = patches.select(*[F.col(c).alias(_U + c) for c in patches.columns])
        joined = table.join(renamed, [F.col(k).eqNullSafe(F.col(_U + k)) for k in keys], how)
    else:
        renamed = patches.select(*keys, *[F.col(c).alias(_U + c) for c in payload])
        joined = table.join(renamed, list(keys), how)
    types = dict((f.name, f.dataType) for f in table.schema.fields)
    cols = []
    for c in table.columns:
        if c in payload:
            cols.append(_keep_old(F.col(_U + c), F.col(c), types[c]).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def batch_updates(
    changes: DataFrame, keys: Sequence[str], op: str = "op", seq: str | None = None
) -> DataFrame:
    """The update rows of a batch; redelivered copies (equal ``seq``) collapse."""
    updates = filter_op(changes, "U", op)
    return updates.dropDuplicates(list(keys) + [seq]) if seq else updates


def apply_updates(
    table: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    op: str = "op",
    seq: str | None = None,
    null_keys: str = "ignore",
) -> DataFrame:
    """Patch rows with the update rows of one batch (phase 3).

    The batch must hold at most one update per key; see
    :func:`duplicate_updates`.  With ``null_keys="sql"`` an update without a
    key patches the rows without one.
    """
    updates = batch_updates(changes, keys, op, seq).select(*table.columns)
    return patch(table, updates, keys, null_safe=null_keys == "sql")


def latest_cells(
    updates: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str
) -> DataFrame:
    """Per key and column, the non-null value of the update latest in ``order``.

    ``max_by`` ignores rows whose ordering value is null, so null cells never
    win.  The aggregate is partial (map-side), so a key with many updates is
    combined before the shuffle.
    """
    aggs = [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c)
        for c in columns
    ]
    return updates.groupBy(*keys).agg(*aggs)


def apply_updates_in_order(
    table: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: str = "batch_no",
    op: str = "op",
) -> DataFrame:
    """Patch rows with every update, later ``order`` values winning per cell.

    Equal to applying the batches' updates one after another, without
    inserts or deletes in between.
    """
    updates = filter_op(changes, "U", op)
    cells = latest_cells(updates, keys, _payload(table, keys), order)
    return patch(table, cells, keys)


def duplicate_updates(
    changes: DataFrame,
    keys: Sequence[str],
    batch: str | None = None,
    op: str = "op",
    seq: str | None = None,
) -> DataFrame:
    """Keys (per batch) that carry more than one update.

    The phased merge cannot decide which of two updates wins, so such a
    batch must be rejected before anything is written.  With ``seq``,
    redelivered copies of one update (equal ``seq``) count once; without
    it every update row counts, identical or not.
    """
    group = ([batch] if batch else []) + list(keys)
    n = F.countDistinct(seq) if seq else F.count(F.lit(1))
    return (
        filter_op(changes, "U", op)
        .groupBy(*group)
        .agg(n.alias("n_updates"))
        .where(F.col("n_updates") > 1)
    )


def batch_stats(
    changes: DataFrame,
    keys: Sequence[str],
    batch: str | None = None,
    op: str = "op",
    seq: str | None = None,
) -> DataFrame:
    """Per batch: keys named by valid changes, the most updates any key has,
    and the number of changes with a null key; one aggregate pass."""
    valid = changes.where(is_valid_op(op))
    group = [batch] if batch else []
    is_u = F.col(op) == "U"
    n_u = F.countDistinct(F.when(is_u, F.col(seq))) if seq else F.count(F.when(is_u, 1))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    dealt = spread(valid, [*group, *keys], changes.count())
    per_key = dealt.groupBy(*group, *keys).agg(n_u.alias("__n_u"), F.max(null_key.cast("int")).alias("__null"))
    return per_key.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.max("__n_u").alias("max_updates"),
        F.sum("__null").alias("null_keys"),
    )


def lacks_key(keys: Sequence[str]) -> Column:
    """Whether any of a row's key columns is null."""
    return reduce(Column.__or__, [F.col(k).isNull() for k in keys])


def check_batch(
    changes: DataFrame,
    keys: Sequence[str],
    batch: str | None = None,
    op: str = "op",
    seq: str | None = None,
    null_keys: str = "error",
) -> dict:
    """Raise ``ValueError`` when a batch holds two updates for a key or, with
    ``null_keys="error"``, a change with a null key.  Returns the number of keys each batch names
    (``{batch: n}``, or ``{None: n}`` without ``batch``), a measured bound
    for broadcasting its key tables."""
    rows = batch_stats(changes, keys, batch, op, seq).collect()
    for r in rows:
        if r["max_updates"] and r["max_updates"] > 1:
            dups = duplicate_updates(changes, keys, batch, op, seq).limit(5).collect()
            raise ValueError(f"batch holds several updates for one key, e.g. {dups}")
        if r["null_keys"] and null_keys == "error":
            raise ValueError(f"change with a null key in batch {r[batch] if batch else ''}")
    return {(r[batch] if batch else None): r["n_keys"] for r in rows}


class RowCount:
    """The number of a frame's rows, observed while a plan that holds it runs."""

    def __init__(self, name: str) -> None:
        self._seen = Observation(name)
        self._rows: DataFrame | None = None

    def watch(self, df: DataFrame) -> DataFrame:
        self._rows = df
        return df.observe(self._seen, F.count(F.lit(1)).alias("n"))

    def value(self) -> int:
        try:
            return int(self._seen.get["n"])
        except Py4JJavaError:
            # Adaptive execution drops a part of the plan, with its count, where a later part turns out to be empty.
            return self._rows.count()


class PhaseCounts:
    """Row counts observed while a merged table is written."""

    def __init__(self) -> None:
        self.before = RowCount("before")
        self.after_insert = RowCount("after_insert")
        self.after_delete = RowCount("after_delete")
        self.after_update = RowCount("after_update")
        # Rows merged outside the observed plan (for example rows of keys a
        # batch does not touch), added to every phase's count.
        self.offset: RowCount | None = None

    def rows(self) -> list[tuple[str, int]]:
        extra = self.offset.value() if self.offset is not None else 0
        return [
            (name, getattr(self, name).value() + extra)
            for name in ("before", "after_insert", "after_delete", "after_update")
        ]


def _count(df: DataFrame, count: RowCount | None) -> DataFrame:
    return df if count is None else count.watch(df)


def merge_batch(
    table: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    op: str = "op",
    counts: PhaseCounts | None = None,
    seq: str | None = None,
    null_keys: str = "ignore",
) -> DataFrame:
    """Apply one batch with the three phases; output in the table's columns.

    ``null_keys`` is that of :func:`apply_deletes`; with ``"ignore"`` leave
    changes without a key out beforehand, or their inserts are added.

    The distinct hashes whole rows, so a key holding a large share of the
    table still spreads over many tasks; the joins on the key that follow
    are left to adaptive execution, which broadcasts the small change side
    when its measured size allows and splits skewed partitions otherwise.
    """
    valid = changes.where(is_valid_op(op))
    inserts = filter_op(valid, "I", op).select(*table.columns)
    unioned = _count(table, counts and counts.before).unionByName(inserts)
    distinct = unioned.dropDuplicates()
    kept = apply_deletes(_count(distinct, counts and counts.after_insert), valid, keys, op, null_keys)
    updated = apply_updates(_count(kept, counts and counts.after_delete), valid, keys, op, seq, null_keys)
    return _count(updated, counts and counts.after_update)


FROM, TO, DELETED = "__from", "__to", "__deleted"
FOREVER = 2**62
_ORIGIN, _EVENTS, _STATES = "__origin", "__events", "__states"


def _timeline(
    valid: DataFrame, keys: Sequence[str], columns: Sequence[str], batch: str, op: str, seq: str | None
) -> DataFrame:
    """Per key its deletes and updates in batch order.  Copies collapse, so a
    key has at most two entries per batch."""
    is_u = F.col(op) == "U"
    entry = F.struct(
        F.col(batch).alias("at"),
        is_u.alias("is_u"),
        *([F.when(is_u, F.col(seq)).alias("seq")] if seq else []),
        *[F.when(is_u, F.col(c)).alias(_U + c) for c in columns],
    )
    return valid.groupBy(*keys).agg(F.sort_array(F.collect_set(entry)).alias(_EVENTS))


def _lives(origins: DataFrame, timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What becomes of every row of ``origins``: one row for each state it has.

    A state lasts from ``FROM`` until before ``TO``, the batch that updates or
    deletes the row.  ``__since`` is the key's last update before the state or
    the one that made it, ``__prev`` the cells that this update replaced.
    """
    types = {f.name: f.dataType for f in origins.schema.fields}
    payload = [c for c in origins.columns if c not in keys and c != _ORIGIN]
    born = F.col(_ORIGIN)

    def batches(which) -> Column:
        return F.transform(F.filter(_EVENTS, which), lambda e: e["at"])

    def state(since: Column, start: Column, cells: list[Column]) -> Column:
        named = [c.alias(name) for c, name in zip(cells, payload)]
        return F.struct(since.alias("since"), start.alias("start"), F.struct(*named).alias("cells"))

    def updated(states: Column, e: Column) -> Column:
        old = F.element_at(states, -1)["cells"]
        cells = [_keep_old(e[_U + c], old[c], types[c]) for c in payload]
        return F.concat(states, F.array(state(e["at"], e["at"], cells)))

    joined = origins.join(timeline, list(keys), "left").withColumn(
        "__dies", F.array_min(batches(lambda e: ~e["is_u"] & (e["at"] >= born)))
    )
    end = F.coalesce("__dies", F.lit(FOREVER))
    since = F.array_max(batches(lambda e: e["is_u"] & (e["at"] < born)))
    first = F.array(state(since, born, [F.col(c) for c in payload]))
    own_updates = F.filter(_EVENTS, lambda e: e["is_u"] & (e["at"] >= born) & (e["at"] < end))
    states = F.when(F.col(_EVENTS).isNull(), first).otherwise(F.aggregate(own_updates, first, updated))
    rows = joined.select(*keys, "__dies", states.alias(_STATES)).select(
        *keys, "__dies", _STATES, F.posexplode(_STATES).alias("__i", "__state")
    )
    later = F.get(_STATES, F.col("__i") + 1)["start"]
    return rows.select(
        *keys,
        *[F.col("__state")["cells"][c].alias(c) for c in payload],
        F.col("__state")["since"].alias("__since"),
        F.col("__state")["start"].alias(FROM),
        F.coalesce(later, end).alias(TO),
        (later.isNull() & F.col("__dies").isNotNull()).alias(DELETED),
        F.when(F.col("__i") > 0, F.get(_STATES, F.col("__i") - 1)["cells"]).alias("__prev"),
    )


def phased_versions(
    table: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    batch: str = "batch_no",
    op: str = "op",
    seq: str | None = None,
) -> DataFrame:
    """The tables after each batch in turn, every row with the batches it lasts.

    The table after batch ``b`` has the rows with ``FROM <= b < TO``, see
    :func:`at_batch`.  ``DELETED`` marks those that a delete in batch ``TO``
    removes; a row inserted and deleted in one batch is in no table.  Rows are
    shuffled once, by key, however many batches there are, and the result grows
    with the table and the changes.  A batch must hold at most one update per
    key.  Per key:

    * a row lasts until the first delete from its own batch on;
    * each update from its own batch on changes its non-null cells;
    * equal rows are one row, but those that an update made equal stay apart
      until the next batch.
    """
    cols = table.columns
    valid = changes.where(is_valid_op(op)).withColumn(batch, F.col(batch).cast("long"))
    origins = table.withColumn(_ORIGIN, F.lit(-FOREVER)).unionByName(
        filter_op(valid, "I", op).select(*cols, F.col(batch).alias(_ORIGIN))
    )
    n_rows = origins.count()
    later = valid.where((F.col(op) != "I") & ~lacks_key(keys))
    timeline = _timeline(spread(later, keys, n_rows), keys, _payload(table, keys), batch, op, seq)
    lives = _lives(spread(origins.where(~lacks_key(keys)), keys, n_rows), timeline, keys)

    same = [*cols, "__since", TO, DELETED]
    merged = lives.groupBy(*same, "__prev").agg(F.min(FROM).alias(FROM))
    merged = merged.groupBy(*same).agg(F.min(FROM).alias(FROM), F.count("__prev").alias("__copies"))
    copies = merged.where(F.col(DELETED) | (F.col(FROM) < F.col(TO))).withColumn(
        "__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.greatest("__copies", F.lit(1))))
    )
    is_first = F.col("__copy") == 1
    named = copies.select(
        *cols, FROM, F.when(is_first, F.col(TO)).otherwise(F.col(FROM) + 1).alias(TO), (is_first & F.col(DELETED)).alias(DELETED)
    )
    # No change meets a row without a key.
    keyless = origins.where(lacks_key(keys)).groupBy(*cols).agg(F.min(_ORIGIN).alias(FROM))
    return named.unionByName(keyless.select(*cols, FROM, F.lit(FOREVER).alias(TO), F.lit(False).alias(DELETED)))


def at_batch(versions: DataFrame, batch: int) -> DataFrame:
    """The table after ``batch``, from :func:`phased_versions`."""
    return versions.where((F.col(FROM) <= batch) & (F.col(TO) > batch)).drop(FROM, TO, DELETED)


def replay_phased(
    snapshot: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    batch: str = "batch_no",
    op: str = "op",
    last_batch: int | None = None,
    seq: str | None = None,
) -> DataFrame:
    """The table after applying every batch in turn, computed in one pass.

    Same result as folding :func:`merge_batch` over the batches in ascending
    order, without writing the table once per batch.  ``last_batch`` is the highest
    batch number of the feed, unknown or invalid change codes included; it is
    looked up when not given.  With no batch at all the snapshot is returned as
    it is.
    """
    if last_batch is None:
        last_batch = changes.agg(F.max(batch)).first()[0]
    if last_batch is None:
        return snapshot
    return at_batch(phased_versions(snapshot, changes, keys, batch, op, seq), last_batch)


_HAS_D = "__has_delete"
_HAS_U = "__has_update"


def batch_key_summary(
    changes: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    batch: str = "batch_no",
    op: str = "op",
    seq: str | None = None,
) -> DataFrame:
    """One row per batch and key named by a valid change of that batch.

    Carries whether the key has a delete and, when it has an update, the
    update's cells (``__u_<column>``).  Built in one aggregate over the
    whole feed, it lets each batch merge join a small pre-grouped table
    instead of re-aggregating its changes.  The batch must hold at most one
    update per key (copies with equal ``seq`` are one update).
    """
    valid = changes.where(is_valid_op(op))
    is_u = F.col(op) == "U"
    order = F.col(seq) if seq else F.lit(1)
    return valid.groupBy(batch, *keys).agg(
        F.max((F.col(op) == "D").cast("int")).cast("boolean").alias(_HAS_D),
        F.max(is_u.cast("int")).cast("boolean").alias(_HAS_U),
        *[F.max_by(F.col(c), F.when(is_u, order)).alias(_U + c) for c in columns],
    )


def merge_batch_touched(
    table: DataFrame,
    inserts: DataFrame,
    touched: DataFrame,
    keys: Sequence[str],
    counts: PhaseCounts | None = None,
) -> DataFrame:
    """One phased batch for a table that is distinct except where the
    previous batch's updates made rows equal.

    ``touched`` is a :func:`batch_key_summary` of the batch's keys and of those
    that the previous batch updated.  Rows of
    keys not in it pass through an anti join and are written as they are;
    only the rows of touched keys and the batch's inserts are shuffled for
    the distinct.  Pass ``touched`` as a written table: Spark then knows its
    bytes and, where they are few enough, broadcasts it once for all three
    joins, so that the untouched bulk of the table is not shuffled.
    """
    cols = table.columns
    payload = [c for c in cols if c not in keys]
    info = touched.select(*keys, _HAS_D, *[_U + c for c in payload])
    clean_rows = RowCount("clean") if counts is not None else None
    clean = _count(table.join(info, list(keys), "left_anti"), clean_rows)
    moved = _count(table.join(info, list(keys), "left_semi"), counts and counts.before)
    distinct = _count(moved.unionByName(inserts.select(*cols)).dropDuplicates(), counts and counts.after_insert)
    joined = distinct.join(info, list(keys), "left")
    kept = _count(joined.where(~F.coalesce(F.col(_HAS_D), F.lit(False))), counts and counts.after_delete)
    types = {f.name: f.dataType for f in table.schema.fields}
    patched = kept.select(
        *[_keep_old(F.col(_U + c), F.col(c), types[c]).alias(c) if c in payload else F.col(c) for c in cols]
    )
    if counts is not None:
        counts.offset = clean_rows
    return clean.unionByName(_count(patched, counts and counts.after_update))
