"""Retention: stored versions that no reader needs, and customers whose data has to go."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import incremental as inc
from tidewater.operators.parse import KEY_SCHEMA, decoded_records, is_valid
from tidewater.plans.audit import FRESHNESS_COLUMN
from tidewater.plans.gold import DEMOGRAPHIC_DIMS, GEOGRAPHY_DIMS
from tidewater.plans.topic_checks import TOPIC_COLUMNS
from tidewater.sources.tables import store

# Complete versions of each view that are kept in any case.
KEPT_VERSIONS = 2

# Versions that may go on 2026-03-30 with seven days of grace.
EXPIRED_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM view_versions),
newest AS (SELECT view, version FROM v WHERE completed_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY view ORDER BY version DESC) <= 2),
marked AS (SELECT v.*, n.version IS NOT NULL
             OR coalesce(created_at >= TIMESTAMPTZ '2026-03-23 00:00:00Z', false)
             OR coalesce(completed_at >= TIMESTAMPTZ '2026-03-23 00:00:00Z', false)
             OR coalesce(last_read_at >= TIMESTAMPTZ '2026-03-23 00:00:00Z', false) AS needed
           FROM v LEFT JOIN newest n USING (view, version))
SELECT view, version, path, timezone('UTC', created_at) AS created_at, timezone('UTC', last_read_at) AS last_read_at
FROM marked WHERE NOT needed AND path NOT IN (SELECT path FROM marked WHERE needed)
"""


def expired_versions(versions: DataFrame, now: Column, grace: str = "7 days") -> DataFrame:
    """Stored versions that can be deleted with their folders.

    Kept are the newest complete versions of each view, every version that was made,
    completed or read within ``grace`` before ``now``, and all that share a folder with
    one of them.
    """
    rows = versions.distinct()
    newest_first = F.row_number().over(Window.partitionBy("view").orderBy(F.col("version").desc()))
    newest = rows.where("completed_at IS NOT NULL").withColumn("rank", newest_first).where(F.col("rank") <= KEPT_VERSIONS).select("view", "version", F.lit(True).alias("newest"))
    recent = F.greatest("created_at", "completed_at", "last_read_at") >= now - F.expr(f"INTERVAL {grace}")
    marked = rows.join(newest, ["view", "version"], "left").withColumn("needed", F.coalesce("newest", F.lit(False)) | F.coalesce(recent, F.lit(False)))
    old = marked.where("NOT needed").join(marked.where("needed").select("path"), "path", "left_anti")
    return old.select("view", "version", "path", "created_at", "last_read_at")


def active_users(tables: dict[str, DataFrame], since: Column) -> DataFrame:
    """Customers with a version at or after ``since`` in any table that states one."""
    seen = [tables[t].where(F.col("injection_timestamp") >= since).select("user_id") for t in ("users_silver", "gold_demographic_state", "gold_geography_state")]
    return seen[0].unionByName(seen[1]).unionByName(seen[2]).distinct()


def without_inactive(tables: dict[str, DataFrame], active: DataFrame, since: Column) -> dict[str, DataFrame]:
    """The nine stored tables without the other customers; the counters are counted anew.

    A raw record without a known customer stays if its own clock is at or after ``since``.
    """
    kept = {name: tables[name].join(active, "user_id", "left_semi").select(*tables[name].columns) for name in tables if "user_id" in tables[name].columns}
    raw = decoded_records(tables["users_bronze"], TOPIC_COLUMNS, KEY_SCHEMA)
    raw = raw.withColumn("_user", F.when(is_valid(F.col("_p"), F.col("_obj")), F.col("_p.login.uuid")))
    known = active.select(F.col("user_id").alias("_user"), F.lit(True).alias("_active"))
    stays = F.when(F.col("_user").isNull(), F.col("timestamp") >= since).otherwise(F.col("_active"))
    kept["users_bronze"] = raw.join(known, "_user", "left").where(stays).select(*TOPIC_COLUMNS)
    kept["gold_demographics"] = inc.recount(kept["gold_demographic_state"], DEMOGRAPHIC_DIMS)
    kept["gold_geography"] = inc.recount(kept["gold_geography_state"], GEOGRAPHY_DIMS)
    return kept


def replace_without_inactive(spark: SparkSession, tables: dict[str, DataFrame], since: Column, out: str) -> dict[str, DataFrame]:
    """Write the tables without inactive customers below the new folder ``out``."""
    active = store(active_users(tables, since), f"{out}/active_users")
    return {name: store(table, f"{out}/{name}") for name, table in without_inactive(tables, active, since).items()}


def row_counts(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows of each stored table before and after."""
    rows = None
    for name in FRESHNESS_COLUMN:
        counts = [t[name].agg(F.count(F.lit(1)).alias("n")) for t in (before, after)]
        one = counts[0].select(F.lit(name).alias("table_name"), F.col("n").alias("rows_before"), counts[1].scalar().alias("rows_after"))
        rows = one if rows is None else rows.unionByName(one)
    return rows
