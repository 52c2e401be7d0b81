"""A replica kept in step with a change feed read as a stream.

Each micro-batch applies its changes in commit order (the rules of
:func:`tidesync.operators.ordered.merge_ordered`) to the current replica and
publishes the result as a new version, together with the per-key memory of
the highest sequence number seen.  A change whose sequence number is not
above what an earlier batch already brought for its key is late: it is not
applied and goes to the rejects table with changes of unknown code.

Lateness depends on batch numbers, not on how batches are grouped into
micro-batches: a batch that arrives in pieces is held back until it is whole.
So the replica is the same whether batches arrive one per micro-batch, several
at once or in several files each, and after any restart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidesync.functions.changes import is_valid_op
from tidesync.operators.compare import key_differences
from tidesync.operators.feed import prior_batch_max
from tidesync.operators.ordered import merge_ordered
from tidesync.sinks.parquet import publish_version, write_once
from tidesync.sources.parquet import complete_versions, finished, latest_version, read_finished, read_parts, version_name
from tidesync.streaming.barrier import WholeBatches


class ReplicaStream:
    """Folders of one replica: ``replica`` and ``keystate`` versions, and
    ``rejects`` partitioned by micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        work: str,
        base: DataFrame,
        keys: Sequence[str],
        seq: str = "change_seq",
        batch: str = "batch_no",
        op: str = "op",
    ) -> None:
        self.spark, self.work, self.base = spark, work, base
        self.keys, self.seq, self.batch, self.op = list(keys), seq, batch, op
        self.replica_root = f"{work}/replica"
        self.state_root = f"{work}/keystate"
        self.rejects = f"{work}/rejects"
        self.repairs = f"{work}/repairs"

    def _current(self) -> tuple[DataFrame, DataFrame]:
        versions = complete_versions(self.spark, self.replica_root)
        if not versions:
            state = self.spark.createDataFrame(
                [], ", ".join([f"{k} {self.base.schema[k].dataType.simpleString()}" for k in self.keys]) + ", last_seq bigint"
            )
            return self.base.dropDuplicates(), state
        v = versions[-1]
        repaired = f"{self.repairs}/{version_name(v)}/replica"
        whole = repaired if finished(self.spark, repaired) else f"{self.replica_root}/{version_name(v)}"
        return (
            read_finished(self.spark, whole, self.base.schema),
            read_finished(self.spark, f"{self.state_root}/{version_name(v)}"),
        )

    def process(self, changes: DataFrame, epoch_id: int) -> None:
        """Apply one micro-batch; a replayed micro-batch changes nothing."""
        version = epoch_id + 1
        if version in complete_versions(self.spark, self.replica_root):
            return
        replica, state = self._current()
        # The rejects, the key memory and the merge all start from these rows, so they are kept.
        judged = self._judged(changes, state).persist()
        try:
            refused = judged.where("__reason is not null")
            refused = refused.select(self.seq, self.batch, *self.keys, self.op, F.col("__reason").alias("reason"))
            write_once(self.spark, refused, f"{self.rejects}/epoch={epoch_id}")

            seen = judged.where(is_valid_op(self.op)).groupBy(*self.keys).agg(F.max(self.seq).alias("last_seq"))
            new_state = state.unionByName(seen).groupBy(*self.keys).agg(F.max("last_seq").alias("last_seq"))
            publish_version(self.spark, new_state, self.state_root, version)
            accepted = judged.where("__reason is null")
            merged = merge_ordered(replica, accepted, self.keys, self.seq, self.op, distinct_start=False)
            publish_version(self.spark, merged, self.replica_root, version)
        finally:
            judged.unpersist()

    def _judged(self, changes: DataFrame, state: DataFrame) -> DataFrame:
        """``changes`` with ``__reason``: why each one is refused, null if it applies."""
        valid = is_valid_op(self.op)
        within = prior_batch_max(changes.where(valid), self.keys, self.seq, self.batch)
        late = F.col(self.seq) <= F.greatest("prior_max", "last_seq")
        return (
            changes.join(within, self.keys + [self.batch], "left")
            .join(state, self.keys, "left")
            .withColumn("__reason", F.when(~valid, "unknown_op").when(late, "late"))
            .drop("prior_max", "last_seq")
        )

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        WholeBatches(self.spark, f"{self.work}/held", self.batch, self.process).run(stream, checkpoint)

    def replica(self) -> DataFrame:
        replica, _ = self._current()
        return replica

    def rejected(self) -> DataFrame:
        """Refused changes of every micro-batch (``epoch`` is the micro-batch)."""
        return read_parts(self.spark, self.rejects)

    def open_late(self) -> DataFrame | None:
        """Changes refused as late that no repair has taken up, each once."""
        refused = read_parts(self.spark, self.rejects)
        if refused is None:
            return None
        late = refused.where("reason = 'late'").select(self.seq, *self.keys).dropDuplicates([self.seq])
        settled = read_parts(self.spark, f"{self.rejects}-settled")
        return late if settled is None else late.join(settled, self.seq, "left_anti")

    def take_up_late(self, changes: DataFrame) -> DataFrame:
        """Give every key with an open late change the rows that all of its
        changes make in commit order.

        ``changes`` are those streamed so far.  Only these keys' rows are merged
        again.  The repaired replica takes the place of the version it was made
        from, and the stream goes on from it.  The late changes are then marked
        as settled.  Returns a row per repaired key: ``n_late``, its rows before
        and after, and whether they ``changed``.  What a repair found is written
        before it acts, so one that stopped midway ends with the same report.
        """
        schema = ", ".join(f"{k} {self.base.schema[k].dataType.simpleString()}" for k in self.keys)
        nothing = self.spark.createDataFrame([], f"{schema}, n_late bigint, rows_before bigint, rows_after bigint, changed boolean")
        late, version = self.open_late(), latest_version(self.spark, self.replica_root)
        if late is None or version is None or late.isEmpty():
            return nothing
        work = f"{self.repairs}/{version_name(version)}"
        write_once(self.spark, late, f"{work}/late")
        late = read_finished(self.spark, f"{work}/late")
        touched = late.groupBy(*self.keys).agg(F.count("*").alias("n_late"))
        keys = touched.select(*self.keys)
        replica = self.replica()
        # The merge uses its changes several times; those of the late keys are few of all that were streamed.
        theirs = changes.join(keys, self.keys, "left_semi").persist()
        try:
            rows = merge_ordered(self.base.join(keys, self.keys, "left_semi"), theirs, self.keys, self.seq, self.op)
            write_once(self.spark, rows.select(*self.base.columns), f"{work}/rows")
        finally:
            theirs.unpersist()
        rows = read_finished(self.spark, f"{work}/rows", self.base.schema)
        compared = key_differences(replica.join(keys, self.keys, "left_semi").select(*rows.columns), rows, self.keys, multiset=True)
        report = touched.join(compared, self.keys, "left").select(
            *self.keys,
            "n_late",
            F.coalesce("n_left", F.lit(0)).cast("long").alias("rows_before"),
            F.coalesce("n_right", F.lit(0)).cast("long").alias("rows_after"),
            F.coalesce("differs", F.lit(False)).alias("changed"),
        )
        write_once(self.spark, report, f"{work}/report")
        write_once(self.spark, replica.join(keys, self.keys, "left_anti").unionByName(rows), f"{work}/replica")
        write_once(self.spark, late.select(self.seq), f"{self.rejects}-settled/version={version}")
        return read_finished(self.spark, f"{work}/report")
