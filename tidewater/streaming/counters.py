"""Streaming counters: per-user state and grouped counts, updated per micro-batch.

The sink receives each micro-batch of silver rows through ``foreachBatch``.
It folds the batch's logical batches (the offset log's ``batch_id``, or the
micro-batch id of a stream without a log) into the stored state, upserts the state, merges the net signed changes into the counter table and
drops groups that fall to zero.  Empty batches are skipped.

State rows carry a version: the record's clock, then its batch, offset and
partition, ordered as a fold of the batches in ascending order would choose
between equal clocks.  So the answer does not depend on how the stream cuts or
orders its micro-batches.

State is append-only: each batch appends just its accepted rows, and a user's
current state row is the one with the greatest version over the initial state
and every complete batch.  Users are dealt into buckets by hash.  The initial state
and the later snapshots of the whole state are sorted by bucket, so that the scan
skips the parts of their files that hold none of the batch's users.  So a batch reads and writes in proportion to its own size.  The counter
table is small (one row per group) and is written whole per batch.  Outputs are versioned by micro-batch
id (:mod:`tidewater.streaming.epochs`): state first, counts last, and the
counts' marker makes the batch complete, so a crash between the two writes
is redone and applied once.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import incremental as inc
from tidewater.operators.latest import latest_per_key
from tidewater.streaming import epochs
from tidewater.streaming.hops import run_to_end

STATE, COUNTS, SNAPSHOT, INITIAL = "state", "counts", "state_snapshot", "state_initial"
DEFAULT_COMPACT_EVERY = 64
STATE_BUCKETS = 1 << 16
# A batch asks for its buckets by so many ranges at most.
MAX_RANGES = 32


def _version(earlier, offset, partition) -> Column:
    # Without a clock, state gives way to any later row.
    return F.struct(
        "injection_timestamp",
        F.when(F.col("injection_timestamp").isNull(), -earlier).otherwise(earlier).cast("bigint").alias("earlier"),
        offset.cast("bigint").alias("offset"),
        partition.cast("int").alias("partition"),
    )


def record_version() -> Column:
    """Greater for the row that wins: the later clock, then the earlier batch, the greater offset and partition.

    Of rows without a clock, which any later row replaces, the later batch wins.
    """
    return _version(-F.col("batch_id"), F.col("offset"), F.col("partition"))


def initial_version() -> Column:
    """The version of a row that was stored before the first batch: it wins every tie of clocks."""
    return _version(F.lit(1), F.lit(None), F.lit(None))


def bucketed(users: DataFrame) -> DataFrame:
    """Add the ``bucket`` in which a user's state is stored."""
    return users.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(STATE_BUCKETS)).cast("int"))


def in_buckets(buckets: list[int]) -> Column:
    """Whether a row may be in one of these buckets: ranges that a Parquet scan can test, parted at the widest gaps."""
    own = sorted(buckets)
    gaps = sorted(range(1, len(own)), key=lambda i: own[i - 1] - own[i])[: MAX_RANGES - 1]
    cuts = [0, *sorted(gaps), len(own)]
    return reduce(or_, (F.col("bucket").between(own[a], own[b - 1]) for a, b in zip(cuts, cuts[1:]) if a < b), F.lit(False))


class CounterSink:
    """``foreachBatch`` function keeping ``state`` and ``counts`` for one set of dimensions.

    ``initial_state`` (``user_id``, dims, ``injection_timestamp``) is the state
    before the first batch.  ``derive`` turns silver rows into rows holding
    the dims (for example adding ``age_group``).  With ``counted=False`` only
    the state is kept.  ``logged`` rows bring the ``batch_id`` of the offset log,
    and those outside every logged range are left out; otherwise each micro-batch
    is a batch.
    """

    def __init__(
        self,
        root: str,
        dims: list[str],
        initial_state: DataFrame,
        derive=None,
        counted: bool = True,
        compact_every: int | None = DEFAULT_COMPACT_EVERY,
        logged: bool = True,
    ):
        self.root = root
        self.dims = dims
        self.initial_state = initial_state
        self.derive = derive
        self.counted = counted
        self.compact_every = compact_every
        self.logged = logged

    def after_state_write(self, epoch_id: int) -> None:
        """Called between the state write and the counts write of a batch."""

    def _done_part(self) -> str:
        return COUNTS if self.counted else STATE

    def _position(self, spark: SparkSession, before: int | None) -> tuple[int | None, list[int]]:
        """The newest usable snapshot before ``before`` and the complete batches after it.

        Folder names are listed once; completion markers are checked only for
        the batches after the snapshot (at most about ``compact_every`` of them),
        so the cost per batch does not grow with the age of the stream.
        """
        done_part = self._done_part()
        ids = [e for e in epochs.epoch_ids(spark, self.root, done_part) if before is None or e < before]
        snap = None
        for e in sorted((e for e in epochs.epoch_ids(spark, self.root, SNAPSHOT) if before is None or e < before), reverse=True):
            if epochs.is_complete(spark, self.root, SNAPSHOT, e) and epochs.is_complete(spark, self.root, done_part, e):
                snap = e
                break
        later = [e for e in ids if (snap is None or e > snap) and epochs.is_complete(spark, self.root, done_part, e)]
        return snap, later

    def state_rows(self, spark: SparkSession, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """State rows as of the complete batches before ``before`` (all when None), of some ``buckets`` or all.

        The newest snapshot (or the initial state) plus the accepted rows of
        the complete batches after it; a user's state is its newest row.
        """
        snap, later_ids = self._position(spark, before)
        if snap is not None:
            rows = epochs.read_epoch(spark, self.root, SNAPSHOT, snap)
        elif epochs.is_complete(spark, self.root, INITIAL, 0):
            rows = epochs.read_epoch(spark, self.root, INITIAL, 0)
        else:
            rows = self.initial_rows()
        later = epochs.read_epochs(spark, self.root, STATE, later_ids)
        rows = rows if later is None else rows.unionByName(later)
        return rows if buckets is None else rows.where(in_buckets(buckets))

    def state_query(self, spark: SparkSession) -> str:
        """SQL for the per-user state after the newest complete batch, over the files that hold it."""
        snap, later = self._position(spark, None)
        parts = [(INITIAL, 0) if snap is None else (SNAPSHOT, snap), *((STATE, e) for e in later)]
        dims = ", ".join(self.dims)
        rows = " UNION ALL ".join(f"SELECT user_id, {dims}, version FROM parquet.`{epochs.attempt_path(spark, self.root, *part)}`" for part in parts)
        return f"SELECT user_id, s.* FROM (SELECT user_id, max_by(struct({dims}, version.injection_timestamp), version) AS s FROM ({rows}) GROUP BY user_id)"

    def initial_rows(self) -> DataFrame:
        return bucketed(self.initial_state.select("user_id", *self.dims, initial_version().alias("version")))

    def store_initial(self, spark: SparkSession) -> None:
        """Deal the initial state into buckets, once."""
        if not epochs.is_complete(spark, self.root, INITIAL, 0):
            epochs.write_epoch(self.initial_rows().sort("bucket"), self.root, INITIAL, 0)

    def maybe_compact(self, spark: SparkSession, epoch_id: int) -> None:
        """After every ``compact_every`` complete batches, store the whole current state as a snapshot.

        Later batches then read their buckets of the snapshot and only the batches after
        it, so reading state stays bounded however long the stream runs.  Nothing is
        deleted; older batch folders are simply no longer read.
        """
        if not self.compact_every:
            return
        _, since = self._position(spark, epoch_id + 1)
        if len(since) >= self.compact_every and epoch_id in since:
            epochs.write_epoch(current_state(self.state_rows(spark, epoch_id + 1)).sort("bucket"), self.root, SNAPSHOT, epoch_id)

    def counts_before(self, spark: SparkSession, epoch_id: int) -> DataFrame:
        prev = epochs.latest_complete(spark, self.root, COUNTS, before=epoch_id)
        if prev is None:
            return inc.recount(self.initial_state, self.dims)
        return epochs.read_epoch(spark, self.root, COUNTS, prev)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if epochs.is_complete(spark, self.root, self._done_part(), epoch_id):
            return
        if batch.isEmpty():
            return
        rows = self.derive(batch) if self.derive else batch
        rows = rows.where(F.col("batch_id").isNotNull()) if self.logged else rows.withColumn("batch_id", F.lit(epoch_id).cast("bigint"))
        self.store_initial(spark)
        candidates = bucketed(inc.newest_over_batches(rows, self.dims)).withColumn("version", record_version()).persist()
        try:
            # Only the batch's users matter; their newest stored row is their state.
            buckets = [r[0] for r in candidates.select("bucket").distinct().collect()]
            touched = self.state_rows(spark, epoch_id, buckets).join(candidates.select("user_id"), "user_id", "left_semi")
            accepted = inc.accept_updates(candidates, current_state(touched), self.dims, version="version").persist()
            try:
                upserts = accepted.select("user_id", *[F.col(f"new_{d}").alias(d) for d in self.dims], F.col("new_version").alias("version"))
                epochs.write_epoch(bucketed(upserts), self.root, STATE, epoch_id)
                self.after_state_write(epoch_id)
                if self.counted:
                    changes = inc.count_changes(accepted, self.dims)
                    epochs.write_epoch(inc.merge_counts(self.counts_before(spark, epoch_id), changes, self.dims), self.root, COUNTS, epoch_id)
            finally:
                accepted.unpersist()
        finally:
            candidates.unpersist()
        self.maybe_compact(spark, epoch_id)


def current_state(state_rows: DataFrame) -> DataFrame:
    """Each user's state row of the greatest version."""
    return latest_per_key(state_rows, ["user_id"], [F.col("version").desc()])


def sink_state(spark: SparkSession, sink: CounterSink) -> DataFrame:
    """The per-user state after the newest complete batch."""
    return current_state(sink.state_rows(spark)).select("user_id", *sink.dims, "version.injection_timestamp")


def latest(spark: SparkSession, root: str, part: str, fallback: DataFrame | None = None) -> DataFrame:
    e = epochs.latest_complete(spark, root, part)
    if e is None:
        if fallback is None:
            raise FileNotFoundError(f"no complete batch below {root}")
        return fallback
    return epochs.read_epoch(spark, root, part, e)


def run_counter_stream(
    silver_stream: DataFrame,
    sink: CounterSink,
    checkpoint: str,
    name: str,
    available_now: bool = True,
):
    """Start the counter stream over a silver stream; with ``available_now`` wait until it drains."""
    w = silver_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        q = w.trigger(availableNow=True).start()
        run_to_end(q)
        return q
    return w.start()


def customer_payload_columns(silver_columns: list[str]) -> list[str]:
    return [c for c in silver_columns if c not in ("user_id", "injection_timestamp")]
