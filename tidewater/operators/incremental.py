"""Incremental maintenance of per-user state and grouped counts.

Each micro-batch carries whole versions of customers.  Per batch, a user's
newest row (greatest ``injection_timestamp``, then offset, then partition) is
*accepted* when the user is unknown, its stored version time is NULL, or the
row is strictly newer than the stored version.  An accepted row replaces the
user's state row, adds +1 to its new group and -1 to the group it leaves.
Counters are merged additively, NULL dimensions matching each other, and groups
that fall to zero are removed.

The single-batch step (:func:`accept_updates`, :func:`count_changes`,
:func:`merge_counts`, :func:`upsert_state`) is what a streaming sink applies
to one micro-batch.  :func:`fold_batches` applies any number of ordered
batches at once and gives exactly the result of applying them one by one:
the stored version time after a batch is the running maximum of the batch
newest times (rejected rows are never newer), so a row is accepted exactly
when it is newer than the maximum over the initial state and all earlier
batches.  That turns the sequential fold into ordered prefix scans, which run
distributed and stay balanced when one customer is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import age_group
from tidewater.operators.latest import latest_per_key, newest_in_batch_order
from tidewater.operators.scan import prefix_scan

DEFAULT_BATCH_CHUNK = 256


def _group(dims: list[str], prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{d}").alias(d) for d in dims])


def _stays_in_state() -> Column:
    """Greater for the batch whose row stays in state when the clocks are equal, or are missing."""
    return F.when(F.col("injection_timestamp").isNull(), F.col("batch_id")).otherwise(-F.col("batch_id"))


def demographic_rows(parsed: DataFrame) -> DataFrame:
    """Silver rows with the demographic ``age_group`` derived from ``age``."""
    return parsed.withColumn("age_group", age_group("age"))


def newest_per_batch(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``(user_id, batch_id)``: the newest row of that user in that batch.

    Rows outside every batch (NULL ``batch_id``) are left out.
    """
    keep = ["user_id", "batch_id", *columns, "injection_timestamp", "offset", "partition"]
    r = rows.where(F.col("batch_id").isNotNull()).select(*dict.fromkeys(keep))
    return latest_per_key(r, ["user_id", "batch_id"], newest_in_batch_order())


def latest_in_batch(rows: DataFrame, batch_id: int | Column, dims: list[str]) -> DataFrame:
    """The newest row of each user within one batch, narrowed to key, dims and version time."""
    one = rows.where(F.col("batch_id") == (batch_id if isinstance(batch_id, Column) else F.lit(batch_id)))
    return newest_per_batch(one, dims).select("user_id", *dims, "injection_timestamp")


def accept_updates(batch_newest: DataFrame, state: DataFrame, dims: list[str], narrow_state: bool = False, version: str = "injection_timestamp") -> DataFrame:
    """Compare one batch's newest rows with stored state; keep the new and strictly newer ones.

    Returns ``user_id``, ``new_*`` and ``old_*`` for each dim and the ``version``
    column, by which rows are compared, and ``is_new`` (user absent from state).  State grows with users, so
    it is joined by shuffle on ``user_id``, never broadcast blindly; adaptive
    execution may still broadcast it when the run-time size allows.  With
    ``narrow_state`` (a micro-batch touching few users) the state is first
    cut to the batch's users by a semi-join, whose small side adaptive
    execution broadcasts once its measured size allows, so the whole state is
    scanned but not shuffled.
    """
    if narrow_state:
        state = state.join(batch_newest.select("user_id"), "user_id", "left_semi")
    new = batch_newest.select(
        "user_id", *[F.col(d).alias(f"new_{d}") for d in dims], F.col(version).alias(f"new_{version}")
    )
    old = state.select(
        F.col("user_id").alias("_old_user"),
        *[F.col(d).alias(f"old_{d}") for d in dims],
        F.col(version).alias(f"old_{version}"),
        F.lit(True).alias("_in_state"),
    )
    j = new.join(old, new["user_id"] == old["_old_user"], "left")
    accepted = j.where(
        F.col("_in_state").isNull()
        | F.col(f"old_{version}").isNull()
        | (F.col(f"new_{version}") > F.col(f"old_{version}"))
    )
    return accepted.select(
        "user_id",
        *[f"new_{d}" for d in dims],
        f"new_{version}",
        *[f"old_{d}" for d in dims],
        f"old_{version}",
        F.col("_in_state").isNull().alias("is_new"),
    )


def count_changes(accepted: DataFrame, dims: list[str], extra_keys: list[str] | None = None) -> DataFrame:
    """Net signed change per group: +1 for each accepted row's new group, -1 for the group a known user leaves.

    NULL dimensions match each other; groups whose changes cancel are dropped.
    ``extra_keys`` (such as ``batch_id``) are carried into the grouping.
    """
    keys = extra_keys or []
    plus = F.struct(*[F.col(f"new_{d}").alias(d) for d in dims], F.lit(1).cast("bigint").alias("delta"))
    minus = F.struct(*[F.col(f"old_{d}").alias(d) for d in dims], F.lit(-1).cast("bigint").alias("delta"))
    # One pass: each accepted row emits its +1 and, for a known user, its -1.
    signed = F.when(F.col("is_new"), F.array(plus)).otherwise(F.array(plus, minus))
    rows = accepted.select(*keys, F.explode(signed).alias("_c")).select(*keys, *[F.col(f"_c.{d}").alias(d) for d in dims], "_c.delta")
    net = rows.groupBy(*keys, *dims).agg(F.sum("delta").alias("delta"))
    return net.where(F.col("delta") != 0)


def merge_counts(counts: DataFrame, changes: DataFrame, dims: list[str], keep_empty: bool = False) -> DataFrame:
    """Null-safe additive merge of signed changes into a counter table.

    A matching group gets ``count + delta``; an unmatched one is inserted with
    the delta.  Expressed as a union and a grouped sum, so NULL dimensions
    match and every group appears once.  Groups at zero are removed unless
    ``keep_empty``.
    """
    both = counts.select(*dims, F.col("customer_count").cast("bigint").alias("_c")).unionByName(
        changes.select(*dims, F.col("delta").cast("bigint").alias("_c"))
    )
    merged = both.groupBy(*dims).agg(F.sum("_c").alias("customer_count"))
    return merged if keep_empty else merged.where(F.col("customer_count") != 0)


def upsert_state(state: DataFrame, accepted: DataFrame, dims: list[str]) -> DataFrame:
    """Replace the state rows of accepted users and insert unseen users."""
    rows = accepted.select("user_id", *[F.col(f"new_{d}").alias(d) for d in dims], F.col("new_injection_timestamp").alias("injection_timestamp"))
    kept = state.select("user_id", *dims, "injection_timestamp").join(rows.select("user_id"), "user_id", "left_anti")
    return kept.unionByName(rows)


# The demographic counter rebuilt from the stored per-user state.
RECOUNT_STATE_SQL = """
SELECT gender, age_group, nationality, count(*) AS customer_count
FROM demographic_state GROUP BY gender, age_group, nationality
"""


def recount(state: DataFrame, dims: list[str]) -> DataFrame:
    """Counter table rebuilt from per-user state."""
    return state.groupBy(*dims).agg(F.count(F.lit(1)).alias("customer_count"))


def newest_over_batches(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per user: the version a one-by-one fold of the batches would leave in state.

    That is the greatest ``injection_timestamp``; on a tie across batches the
    earliest batch (later equal versions are not strictly newer), and within a
    batch the greater offset, then partition.  State without a clock gives way to any
    later batch, so among rows without one the latest batch wins.
    """
    keep = ["user_id", "batch_id", *columns, "injection_timestamp", "offset", "partition"]
    r = rows.where(F.col("batch_id").isNotNull()).select(*dict.fromkeys(keep))
    order = [
        F.col("injection_timestamp").desc_nulls_last(),
        _stays_in_state().desc(),
        F.col("offset").desc_nulls_last(),
        F.col("partition").desc_nulls_last(),
    ]
    return latest_per_key(r, ["user_id"], order)


def fold_final(rows: DataFrame, state: DataFrame, dims: list[str], narrow_state: bool = False) -> tuple[DataFrame, DataFrame]:
    """Apply all batches of ``rows`` to ``state`` at once: ``(accepted updates, new state)``.

    The stored version time only grows, so folding the batches one by one
    ends with each user's overall newest version when that is strictly newer
    than the stored one; this is one accept step with that version as the
    candidate, followed by the usual upsert.
    """
    accepted = accept_updates(newest_over_batches(rows, dims), state, dims, narrow_state)
    return accepted, upsert_state(state, accepted, dims)


def fold_batches(
    newest: DataFrame,
    state: DataFrame,
    dims: list[str],
    chunk_batches: int = DEFAULT_BATCH_CHUNK,
) -> DataFrame:
    """Annotate every ``(user_id, batch_id)`` newest row with what the one-by-one fold does to it.

    ``newest`` comes from :func:`newest_per_batch`; ``state`` holds
    ``user_id``, the dims and ``injection_timestamp``.  Output columns:
    ``user_id, batch_id``, the row's dims, ``injection_timestamp``,
    ``state_timestamp`` (stored version time before this batch),
    ``accepted``, ``is_new`` (user unknown before this batch) and ``old_*``
    dims (the group the user leaves, for accepted rows of known users).

    One prefix scan carries the maximum of ``(version time, -batch_id,
    group)`` over earlier batches: its time is the stored version time unless
    the initial state is newer, and its group is the group of the last
    accepted row, because accepted rows are exactly the strict running maxima.
    """
    chunk = F.floor(F.col("batch_id") / F.lit(chunk_batches))
    n = newest.select("user_id", "batch_id", *dims, "injection_timestamp")
    best = F.struct(F.col("injection_timestamp").alias("ts"), _stays_in_state().alias("nb"), _group(dims).alias("g"))
    scanned = prefix_scan(n, ["user_id"], [F.col("batch_id")], chunk, {"_pm": ("max", best)})
    init = state.select(
        F.col("user_id").alias("_s_user"),
        _group(dims).alias("_init_group"),
        F.col("injection_timestamp").alias("_init_ts"),
        F.lit(True).alias("_init_present"),
    )
    j = scanned.join(init, scanned["user_id"] == init["_s_user"], "left").drop("_s_user")
    pm_ts, init_ts = F.col("_pm.ts"), F.col("_init_ts")
    earlier_won = F.col("_pm").isNotNull() & (init_ts.isNull() | (pm_ts > init_ts))
    state_ts = F.greatest(init_ts, pm_ts)
    old = F.when(earlier_won, F.col("_pm.g")).otherwise(F.col("_init_group"))
    out = j.select(
        "user_id",
        "batch_id",
        *dims,
        "injection_timestamp",
        state_ts.alias("state_timestamp"),
        (state_ts.isNull() | (F.col("injection_timestamp") > state_ts)).alias("accepted"),
        (F.col("_pm").isNull() & F.col("_init_present").isNull()).alias("is_new"),
        old.alias("_old"),
    )
    return out.select(*[c for c in out.columns if c != "_old"], *[F.col("_old").getField(d).alias(f"old_{d}") for d in dims])


def folded_changes(folded: DataFrame, dims: list[str]) -> DataFrame:
    """Net signed change per ``(batch_id, group)`` from folded rows; zero nets dropped."""
    acc = folded.where("accepted").select(
        "batch_id",
        "user_id",
        *[F.col(d).alias(f"new_{d}") for d in dims],
        *[F.col(f"old_{d}") for d in dims],
        "is_new",
    )
    return count_changes(acc, dims, extra_keys=["batch_id"])


def group_history(changes: DataFrame, initial_counts: DataFrame, dims: list[str], chunk_batches: int = DEFAULT_BATCH_CHUNK) -> DataFrame:
    """Per ``(batch_id, group)`` with a non-zero net change: the change and the count after the batch.

    The running total per group is a prefix sum over batches, chunked so a busy
    group is spread over many tasks, plus the group's initial count.
    """
    chunk = F.floor(F.col("batch_id") / F.lit(chunk_batches))
    run = prefix_scan(changes, dims, [F.col("batch_id")], chunk, {"_before": ("sum", F.col("delta"))}, null_safe=True)
    init = initial_counts.select(*[F.col(d).alias(f"_i_{d}") for d in dims], F.col("customer_count").alias("_init"))
    cond = [run[d].eqNullSafe(init[f"_i_{d}"]) for d in dims]
    j = run.join(init, cond, "left")
    return j.select(
        "batch_id",
        *dims,
        "delta",
        (F.coalesce(F.col("_init"), F.lit(0)) + F.col("_before") + F.col("delta")).cast("bigint").alias("customer_count"),
    )


def changelog(changes: DataFrame, initial_counts: DataFrame, dims: list[str], chunk_batches: int = DEFAULT_BATCH_CHUNK) -> DataFrame:
    """Count after each batch for every group the batch changed (0 when it emptied)."""
    return group_history(changes, initial_counts, dims, chunk_batches).drop("delta")


def state_growth(
    folded: DataFrame,
    history: DataFrame,
    state: DataFrame,
    batch_ids: DataFrame,
    dims: list[str],
    chunk_batches: int = DEFAULT_BATCH_CHUNK,
) -> DataFrame:
    """Per batch: users seen for the first time, per-user state rows and non-empty groups afterwards.

    ``history`` comes from :func:`group_history`.  Running totals over all
    batches use the chunked prefix scan with one constant key, so no single
    task holds every batch.
    """
    new_users = folded.where(F.col("accepted") & F.col("is_new")).groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_users"))
    opened = (F.col("customer_count") > 0) & (F.col("customer_count") == F.col("delta"))
    closed = F.col("customer_count") == 0
    groups = history.groupBy("batch_id").agg((F.count_if(opened) - F.count_if(closed)).alias("group_change"))
    b = batch_ids.select("batch_id").distinct().join(new_users, "batch_id", "left").join(groups, "batch_id", "left")
    b = b.select(
        "batch_id",
        F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
        F.coalesce("group_change", F.lit(0)).cast("bigint").alias("group_change"),
        F.lit(0).alias("_all"),
    )
    chunk = F.floor(F.col("batch_id") / F.lit(chunk_batches))
    run = prefix_scan(b, ["_all"], [F.col("batch_id")], chunk, {"_u": ("sum", F.col("new_users")), "_g": ("sum", F.col("group_change"))})
    init_rows = state.agg(F.count(F.lit(1))).scalar()
    init_groups = state.select(*dims).distinct().agg(F.count(F.lit(1))).scalar()
    return run.select(
        "batch_id",
        "new_users",
        (init_rows + F.col("_u") + F.col("new_users")).cast("bigint").alias("state_rows"),
        (init_groups + F.col("_g") + F.col("group_change")).cast("bigint").alias("groups"),
    )
