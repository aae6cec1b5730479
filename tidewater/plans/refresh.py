"""Refresh the nine stored tables of the pipeline in one run.

Silver is parsed once and stored; every gold table is derived from the stored
silver (or the stored customer table), so nothing is recomputed and each
step starts from files rather than a long lineage.  ``gold_demographics`` and
``gold_geography`` are the counter tables the streaming sinks reach after
draining: the final per-user state counted by group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import incremental as inc
from tidewater.operators.parse import parse_records
from tidewater.plans import gold
from tidewater.plans.topic_checks import TOPIC_COLUMNS
from tidewater.session import footer_session
from tidewater.sources.tables import (
    BATCH_OFFSETS,
    DEMOGRAPHIC_STATE,
    GEOGRAPHY_STATE,
    TOPIC_MESSAGES,
    read_table,
    store,
)

TABLE_NAMES = [
    "users_bronze",
    "users_silver",
    "gold_customers",
    "gold_data_quality",
    "gold_pipeline_metrics",
    "gold_demographic_state",
    "gold_demographics",
    "gold_geography_state",
    "gold_geography",
]


def refresh_tables(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Build every stored table below ``out`` from the input tables in ``folder``."""
    t: dict[str, DataFrame] = {}
    topic = read_table(spark, folder, TOPIC_MESSAGES)
    t["users_bronze"] = store(topic.select(*TOPIC_COLUMNS), f"{out}/users_bronze")
    silver = store(parse_records(t["users_bronze"], read_table(spark, folder, BATCH_OFFSETS)), f"{out}/users_silver")
    t["users_silver"] = silver
    t["gold_customers"] = store(gold.current_customers(silver), f"{out}/gold_customers")
    t["gold_data_quality"] = store(gold.profile_quality(t["gold_customers"]), f"{out}/gold_data_quality")
    t["gold_pipeline_metrics"] = store(gold.processing_latency(t["gold_customers"]), f"{out}/gold_pipeline_metrics")
    for kind, table, dims in (("demographic", DEMOGRAPHIC_STATE, gold.DEMOGRAPHIC_DIMS), ("geography", GEOGRAPHY_STATE, gold.GEOGRAPHY_DIMS)):
        rows = inc.demographic_rows(silver) if kind == "demographic" else silver
        initial = read_table(spark, folder, table).select("user_id", *dims, "injection_timestamp")
        state = store(inc.fold_final(rows, initial, dims)[1], f"{out}/gold_{kind}_state")
        t[f"gold_{kind}_state"] = state
        counts_name = "gold_demographics" if kind == "demographic" else "gold_geography"
        t[counts_name] = store(inc.recount(state, dims), f"{out}/{counts_name}")
    return t


def read_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The stored tables below ``out`` as they are, for audits: plain counts read file footers alone."""
    spark = footer_session(spark)
    return {name: spark.read.parquet(f"{out.rstrip('/')}/{name}") for name in TABLE_NAMES}
