"""Demographic and geographic counters kept per micro-batch, as batch jobs.

The jobs here fold the offset log's batches, in ascending ``batch_id``, into
the stored per-user state (``demographic_state`` or ``geography_state``) and
report the final state, the per-batch counter history and the versions the
counter ignored.  The one-batch jobs show a single step of the streaming sink
against the stored state.  All of them give the answer the streaming sink in
:mod:`tidewater.streaming.counters` reaches after draining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import incremental as inc
from tidewater.operators.parse import parse_records
from tidewater.plans.gold import DEMOGRAPHIC_DIMS, GEOGRAPHY_DIMS
from tidewater.plans.jobs import parsed_records, stored_parsed_records
from tidewater.streaming import epochs
from tidewater.session import work_path
from tidewater.sources.tables import BATCH_OFFSETS, DEMOGRAPHIC_STATE, GEOGRAPHY_STATE, TOPIC_MESSAGES, read_table, store

STATE_TABLES = {"demographic": (DEMOGRAPHIC_STATE, DEMOGRAPHIC_DIMS), "geography": (GEOGRAPHY_STATE, GEOGRAPHY_DIMS)}


def counter_rows(spark: SparkSession, folder: str, kind: str, stored: bool = False) -> DataFrame:
    """Silver rows with the counter's dimensions (``age_group`` derived for demographics).

    ``stored`` writes the parsed rows once first, for plans that read them in
    several branches.
    """
    parsed = stored_parsed_records(spark, folder) if stored else parsed_records(spark, folder)
    return inc.demographic_rows(parsed) if kind == "demographic" else parsed


def stored_state(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    table, dims = STATE_TABLES[kind]
    return read_table(spark, folder, table).select("user_id", *dims, "injection_timestamp")


def folded(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    dims = STATE_TABLES[kind][1]
    newest = store(inc.newest_per_batch(counter_rows(spark, folder, kind), dims), work_path(spark, f"{kind}_batch_newest"))
    return inc.fold_batches(newest, stored_state(spark, folder, kind), dims)


def state_final(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    dims = STATE_TABLES[kind][1]
    return inc.fold_final(counter_rows(spark, folder, kind), stored_state(spark, folder, kind), dims)[1]


def demographic_state_final(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer demographic state after folding every batch into the stored state."""
    return state_final(spark, folder, "demographic")


def geography_state_final(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer geographic state after folding every batch into the stored state."""
    return state_final(spark, folder, "geography")


def counts_final(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Counter table after the last batch: the final state counted by group."""
    return inc.recount(state_final(spark, folder, kind), STATE_TABLES[kind][1])


def changelog(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    dims = STATE_TABLES[kind][1]
    changes = inc.folded_changes(folded(spark, folder, kind), dims)
    initial = inc.recount(stored_state(spark, folder, kind), dims)
    return inc.changelog(changes, initial, dims)


def demographics_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Count after each batch of every demographic group the batch changed."""
    return changelog(spark, folder, "demographic")


def geography_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Count after each batch of every geographic group the batch changed."""
    return changelog(spark, folder, "geography")


def state_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch of the offset log: new customers, per-user demographic state rows and non-empty groups after it."""
    dims = DEMOGRAPHIC_DIMS
    f = folded(spark, folder, "demographic")
    state = stored_state(spark, folder, "demographic")
    history = inc.group_history(inc.folded_changes(f, dims), inc.recount(state, dims), dims)
    return inc.state_growth(f, history, state, read_table(spark, folder, BATCH_OFFSETS), dims)


def stale_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-newest versions the demographic counter ignored because state was as new or newer."""
    f = folded(spark, folder, "demographic").where(~F.col("accepted"))
    return f.select(
        "batch_id",
        "user_id",
        "injection_timestamp",
        "state_timestamp",
        (F.col("injection_timestamp") == F.col("state_timestamp")).alias("is_tie"),
    )


def recount_state(spark: SparkSession, folder: str) -> DataFrame:
    """Demographic counter rebuilt from the stored per-user state alone."""
    return inc.recount(stored_state(spark, folder, "demographic"), DEMOGRAPHIC_DIMS)


def group_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per (from group, to group) between the stored and the final demographic state."""
    before = stored_state(spark, folder, "demographic").select("user_id", *[F.col(d).alias(f"from_{d}") for d in DEMOGRAPHIC_DIMS])
    after = demographic_state_final(spark, folder).select("user_id", *[F.col(d).alias(f"to_{d}") for d in DEMOGRAPHIC_DIMS])
    j = before.join(after, "user_id")
    same = None
    for d in DEMOGRAPHIC_DIMS:
        e = F.col(f"from_{d}").eqNullSafe(F.col(f"to_{d}"))
        same = e if same is None else same & e
    cols = [f"from_{d}" for d in DEMOGRAPHIC_DIMS] + [f"to_{d}" for d in DEMOGRAPHIC_DIMS]
    return j.where(~same).groupBy(*cols).agg(F.count(F.lit(1)).alias("customers"))


# --- one micro-batch against the stored demographic state -------------------------------------


def first_batch_id(spark: SparkSession, folder: str) -> int:
    """The least batch id of the offset log (the default batch of the one-batch jobs)."""
    return read_table(spark, folder, BATCH_OFFSETS).agg(F.min("batch_id")).first()[0]


def records_in(topic: DataFrame, ranges: DataFrame) -> DataFrame:
    """Topic records within the given offset ranges, so that only those are decoded.

    One batch has one range per partition of the topic.
    """
    r = ranges.select(F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "start_offset", "end_offset")
    same = (topic["topic"] == r["_topic"]) & (topic["partition"] == r["_partition"])
    return topic.join(r, same & (topic["offset"] >= r["start_offset"]) & (topic["offset"] < r["end_offset"]), "left_semi")


def _batch_newest(spark: SparkSession, folder: str, batch_id: int | None) -> DataFrame:
    b = first_batch_id(spark, folder) if batch_id is None else batch_id
    log = read_table(spark, folder, BATCH_OFFSETS).where(F.col("batch_id") == b)
    topic = records_in(read_table(spark, folder, TOPIC_MESSAGES), log)
    rows = parse_records(topic).withColumn("batch_id", F.lit(b).cast("bigint"))
    return inc.latest_in_batch(inc.demographic_rows(rows), b, DEMOGRAPHIC_DIMS)


def latest_in_batch(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Newest version of each customer within one batch, narrowed to key, demographic dims and version time."""
    return _batch_newest(spark, folder, batch_id)


def accepted_updates(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """One batch's newest versions that are new or strictly newer than the stored demographic state."""
    return inc.accept_updates(_batch_newest(spark, folder, batch_id), stored_state(spark, folder, "demographic"), DEMOGRAPHIC_DIMS)


def count_changes(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Net signed change per demographic group caused by one batch."""
    return inc.count_changes(accepted_updates(spark, folder, batch_id), DEMOGRAPHIC_DIMS)


def _write_once(df: DataFrame, root: str, part: str, batch_id: int) -> DataFrame:
    """Write one batch's output unless a complete one exists, so a retried batch applies once."""
    spark = df.sparkSession
    if not epochs.is_complete(spark, root, part, batch_id):
        epochs.write_epoch(df, root, part, batch_id)
    return epochs.read_epoch(spark, root, part, batch_id)


def merge_counts(spark: SparkSession, folder: str, batch_id: int | None = None, root: str | None = None) -> DataFrame:
    """The stored state's counter table with one batch's changes merged in, written once per batch."""
    b = first_batch_id(spark, folder) if batch_id is None else batch_id
    counts = inc.recount(stored_state(spark, folder, "demographic"), DEMOGRAPHIC_DIMS)
    merged = inc.merge_counts(counts, count_changes(spark, folder, b), DEMOGRAPHIC_DIMS)
    return _write_once(merged, root or work_path(spark, "gold_demographics"), "counts", b)


def upsert_state(spark: SparkSession, folder: str, batch_id: int | None = None, root: str | None = None) -> DataFrame:
    """The stored demographic state after upserting one batch's accepted versions, written once per batch."""
    b = first_batch_id(spark, folder) if batch_id is None else batch_id
    state = inc.upsert_state(stored_state(spark, folder, "demographic"), accepted_updates(spark, folder, b), DEMOGRAPHIC_DIMS)
    return _write_once(state, root or work_path(spark, "gold_demographic_state"), "state", b)
