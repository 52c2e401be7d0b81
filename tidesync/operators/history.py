"""Row versions (type-2 history) of a table under a commit-order feed.

Each key starts with its distinct snapshot rows, open since an unknown time.
Changes then apply in sequence order: an insert replaces the key's rows, an
update patches them, a delete removes them.  A version closes when a change
removes its row or alters any value, and the new value opens a version at
the change's time.  A change that leaves a row exactly as it was opens and
closes nothing, so an insert equal to a current row continues that row.

The history is built without replaying events one by one:

* inserts and deletes cut each key's feed into segments; within a segment
  every row (a "lineage") starts from its base value and takes the
  segment's updates;
* a lineage's value after each update is a running last-non-null per column
  over its own positions;
* an insert that equals a lineage's final value continues that lineage, so
  chains of such inserts collapse to one lineage;
* a version starts wherever a lineage's value changes and ends at the next
  change, or where the lineage ends.

Rows and changes are shuffled once, by key, into tasks that can sort their rows
in memory.  Every step after that is a window within the key, so none of them
moves the rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidesync.functions.changes import is_valid_op
from tidesync.operators.layout import spread

_FLOOR = -(2**62)
#: The code of snapshot rows, next to those of changes.
_BASE = "S"


def _same_row(left: Sequence[Column], right: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond


def row_versions(
    snapshot: DataFrame,
    changes: DataFrame,
    key: str,
    seq: str = "change_seq",
    time_col: str = "changed_at",
    op: str = "op",
) -> DataFrame:
    """Every version of every row, with ``valid_from``, ``valid_to`` and
    ``is_current``.  ``changes`` carries the snapshot's columns and types
    plus the change code, sequence number and commit time."""
    cols = snapshot.columns
    payload = [c for c in cols if c != key]
    base, insert, update = (F.col(op) == code for code in (_BASE, "I", "U"))
    cuts = F.col(op).isin("I", "D")
    feed = changes.where(is_valid_op(op)).select(key, seq, time_col, op, *payload)
    table = snapshot.select(
        key,
        F.lit(_FLOOR).cast(changes.schema[seq].dataType).alias(seq),
        F.lit(None).cast(changes.schema[time_col].dataType).alias(time_col),
        F.lit(_BASE).alias(op),
        *payload,
    )
    events = spread(table.unionByName(feed).where(F.col(key).isNotNull()), [key], snapshot.count() + changes.count())
    # Snapshot rows are compared whole, changes by their number.
    copies = Window.partitionBy(key, seq, *[F.when(base, F.col(c)) for c in payload]).orderBy(time_col)
    events = events.withColumn("__copy", F.row_number().over(copies)).where("__copy = 1").drop("__copy")

    # Segments, the code that began each, and the insert or delete that ends it.
    so_far = Window.partitionBy(key).orderBy(seq, *payload).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy(key).orderBy(F.desc(seq)).rowsBetween(Window.unboundedPreceding, -1)
    cut = F.struct(F.col(time_col).alias("time"), F.col(op).alias("op"), *payload)
    events = events.select(
        "*",
        F.sum(cuts.cast("int")).over(so_far).alias("__seg"),
        F.last(F.when(cuts, F.col(op)), ignorenulls=True).over(so_far).alias("__began"),
        F.sum(base.cast("int")).over(so_far).cast("int").alias("__n_base"),
        F.last(F.when(cuts, cut), ignorenulls=True).over(later).alias("__cut"),
    )

    # Lineages: one per distinct snapshot row in segment 0, one per insert after.  Updates go to each of their segment.
    first = F.col("__seg") == 0
    events = events.where(base | insert | (update & F.when(first, F.col("__n_base") > 0).otherwise(F.col("__began") == "I")))
    lanes = F.when(base, F.array("__n_base")).when(first, F.sequence(F.lit(1), "__n_base")).otherwise(F.array(F.lit(1)))
    lineage = Window.partitionBy(key, "__seg", "__lane").orderBy(seq)
    running = lineage.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valued = events.withColumn("__lane", F.explode(lanes)).select(
        key, seq, time_col, op, "__seg", "__lane", "__cut",
        *[F.last(c, ignorenulls=True).over(running).alias(c) for c in payload],
        F.lead(seq).over(lineage).isNull().alias("__final"),
    )

    # An insert that equals a lineage's final value in the segment before
    # continues it; the lowest such lineage is the one continued.
    repeated = _same_row([F.col("__cut")[c] for c in payload], [F.col(c) for c in payload])
    goes_on = F.col("__final") & (F.col("__cut.op") == "I") & repeated
    along = Window.partitionBy(key).orderBy("__seg", "__lane", seq)
    upto = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    linked = valued.withColumn("__next", F.min(F.when(goes_on, F.col("__lane"))).over(Window.partitionBy(key, "__seg")))
    linked = linked.withColumn("__from", F.when(insert, F.lag("__next").over(along)))
    rooted = linked.select(
        "*",
        F.coalesce(F.max(F.when(insert & F.col("__from").isNull(), F.col("__seg"))).over(upto), F.lit(0)).alias("__rseg"),
        F.last(F.when(F.col("__seg") == 1, F.col("__from")), ignorenulls=True).over(upto).alias("__seg1_from"),
    ).withColumn(
        "__rlane",
        F.when(F.col("__seg") == 0, F.col("__lane")).when(F.col("__rseg") == 0, F.col("__seg1_from")).otherwise(1),
    )

    whole = Window.partitionBy(key, "__rseg", "__rlane")
    in_order = whole.orderBy(seq)
    marked = rooted.select(
        "*",
        F.lag(F.struct(*payload)).over(in_order).alias("__prev"),
        F.max(F.struct("__seg", F.col("__cut.time").alias("time"))).over(whole)["time"].alias("__end"),
    )
    versions = marked.where(
        F.col("__prev").isNull() | ~_same_row([F.col("__prev")[c] for c in payload], [F.col(c) for c in payload])
    )
    out = versions.select(
        *cols,
        F.col(time_col).alias("valid_from"),
        F.coalesce(F.lead(time_col).over(in_order), F.col("__end")).alias("valid_to"),
    )
    return out.withColumn("is_current", F.col("valid_to").isNull())


def present_per_day(versions: DataFrame, key: str, by: str, first_day: Column, last_day: Column) -> DataFrame:
    """How many keys have a row with each value of ``by`` at the end of each day.

    ``versions`` is a history as :func:`row_versions` gives it.  A version
    counts on the days between its start and the day before its end.  A key's
    versions with one value may overlap; they are merged first, so the key
    counts once.  Arrivals and departures are then added up along the days.
    Returns ``day``, ``by`` and ``n``; a value without keys has no row.
    """
    spans = versions.select(
        key,
        by,
        F.coalesce(F.col("valid_from").cast("date"), first_day).alias("start"),
        F.coalesce(F.col("valid_to").cast("date"), F.date_add(last_day, 1)).alias("end"),
    ).where("start < end")
    edges = F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("step")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("step")))
    steps = spans.select(key, by, F.explode(edges).alias("edge")).groupBy(key, by, F.col("edge.day").alias("day"))
    steps = steps.agg(F.sum("edge.step").alias("step"))
    rows = F.sum("step").over(Window.partitionBy(key, by).orderBy("day"))
    moves = steps.withColumn("rows", rows).select(
        by, "day", ((F.col("rows") > 0).cast("int") - (F.col("rows") > F.col("step")).cast("int")).alias("move")
    )
    # From here on there is one row for each value and day.
    days = Window.partitionBy(by).orderBy("day")
    totals = moves.groupBy(by, "day").agg(F.sum("move").alias("move"))
    totals = totals.select(by, "day", F.sum("move").over(days).alias("n"), F.lead("day").over(days).alias("next"))
    until = F.coalesce(F.date_sub("next", 1), last_day)
    return totals.where((F.col("n") > 0) & (F.col("day") <= last_day)).select(
        F.explode(F.sequence("day", until)).alias("day"), by, "n"
    )
