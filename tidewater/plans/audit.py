"""Audit queries over the stored tables.

They report table sizes and freshness, repeated and missing keys, negative
latencies and row counts side by side, and check the invariants that hold once
the streams have drained.  Each takes the dictionary of stored tables built by
:func:`tidewater.plans.refresh.refresh_tables`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import raw_latency_seconds
from tidewater.operators.parse import rejection_reason

FRESHNESS_COLUMN = {
    "users_bronze": "timestamp",
    "users_silver": "processing_timestamp",
    "gold_customers": "processing_timestamp",
    "gold_data_quality": "processing_timestamp",
    "gold_pipeline_metrics": "processing_timestamp",
    "gold_demographic_state": "injection_timestamp",
    "gold_demographics": None,
    "gold_geography_state": "injection_timestamp",
    "gold_geography": None,
}


def _count():
    return F.count(F.lit(1)).cast("bigint")


def audit_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and latest timestamp of each stored table, sorted by name.

    Parquet footers can give the count but no latest timestamp, so the two are asked for apart.
    """
    rows = None
    for name, col in FRESHNESS_COLUMN.items():
        latest = tables[name].agg(F.max(col)).scalar() if col else F.lit(None).cast("timestamp")
        one = tables[name].agg(_count().alias("record_count")).select(F.lit(name).alias("table_name"), "record_count", latest.alias("latest_timestamp"))
        rows = one if rows is None else rows.unionByName(one)
    status = F.when(F.col("record_count") >= 0, "PASS").otherwise("FAIL")
    return rows.withColumn("status", status).orderBy("table_name")


def audit_duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Customers with more than one silver row (versions and repeats alike)."""
    silver = tables["users_silver"]
    per = silver.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return per.where(F.col("n") > 1).agg(_count().alias("duplicate_user_id_groups"))


def audit_null_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Silver rows without a key (always 0), and raw records dropped for having none."""
    silver = tables["users_silver"].agg(F.count_if(F.col("user_id").isNull()).cast("bigint").alias("critical_null_records"))
    unkeyed = tables["users_bronze"].agg(F.count_if(rejection_reason("value").isNotNull()).cast("bigint"))
    return silver.select("critical_null_records", unkeyed.scalar().alias("unkeyed_records"))


def audit_negative_latency(tables: dict[str, DataFrame]) -> DataFrame:
    """Statistics over stored negative latencies (none after clamping), and customers negative before clamping."""
    m = tables["gold_pipeline_metrics"].where(F.col("processing_latency_seconds") < 0)
    stats = m.agg(
        F.min("processing_latency_seconds").alias("min_latency"),
        F.max("processing_latency_seconds").alias("max_latency"),
        F.avg("processing_latency_seconds").alias("avg_latency"),
        _count().alias("negative_records"),
    )
    raw = tables["gold_customers"].agg(
        F.count_if(raw_latency_seconds("injection_timestamp", "processing_timestamp") < 0).cast("bigint")
    )
    return stats.select("*", raw.scalar().alias("raw_negative_records"))


RECONCILIATION = [
    ("bronze_count", "users_bronze"),
    ("silver_count", "users_silver"),
    ("gold_customer_count", "gold_customers"),
    ("quality_count", "gold_data_quality"),
    ("metrics_count", "gold_pipeline_metrics"),
    ("demographic_state_count", "gold_demographic_state"),
    ("geography_state_count", "gold_geography_state"),
]


def audit_reconciliation(tables: dict[str, DataFrame]) -> DataFrame:
    """Seven table row counts side by side, as scalar subqueries of one row."""
    (first_name, first_table), *rest = RECONCILIATION
    base = tables[first_table].agg(_count().alias(first_name))
    return base.select(first_name, *[tables[t].agg(_count()).scalar().alias(n) for n, t in rest])


def _counts_match(counts: DataFrame, state: DataFrame, dims: list[str]) -> DataFrame:
    """One row: whether the counter equals the state counted by group (null-safe), with no zero rows."""
    expected = state.groupBy(*dims).agg(F.count(F.lit(1)).alias("_e"))
    c = counts.select(*[F.col(d).alias(f"_c_{d}") for d in dims], F.col("customer_count").alias("_c"))
    cond = [expected[d].eqNullSafe(c[f"_c_{d}"]) for d in dims]
    j = expected.join(c, cond, "full_outer")
    return j.agg(F.count_if(~F.coalesce(F.col("_e") == F.col("_c"), F.lit(False))).alias("bad"))


def audit_invariants(tables: dict[str, DataFrame]) -> DataFrame:
    """Invariants of drained tables, one row each with whether it holds."""
    n = {k: tables[k].agg(_count()).scalar() for k in ("users_silver", "gold_customers")}
    ids = {k: tables[k].select("user_id") for k in ("gold_customers", "gold_data_quality", "gold_pipeline_metrics")}
    a, b, c = (ids[k] for k in ids)
    views_bad = (
        a.exceptAll(b).unionByName(b.exceptAll(a)).unionByName(a.exceptAll(c)).unionByName(c.exceptAll(a)).agg(_count()).scalar()
    )
    demo_bad = _counts_match(tables["gold_demographics"], tables["gold_demographic_state"], ["gender", "age_group", "nationality"]).scalar()
    geo_bad = _counts_match(tables["gold_geography"], tables["gold_geography_state"], ["country", "state", "city"]).scalar()
    neg = tables["gold_demographics"].select("customer_count").unionByName(tables["gold_geography"].select("customer_count"))
    neg_bad = neg.agg(F.count_if(F.col("customer_count") < 1)).scalar()
    base = tables["users_bronze"].agg(_count().alias("_b"))
    checks = F.array(
        F.struct(F.lit("bronze_ge_silver").alias("invariant"), (F.col("_b") >= n["users_silver"]).alias("holds")),
        F.struct(F.lit("silver_ge_customers").alias("invariant"), (n["users_silver"] >= n["gold_customers"]).alias("holds")),
        F.struct(F.lit("views_equal").alias("invariant"), (views_bad == 0).alias("holds")),
        F.struct(F.lit("demographic_counts_match").alias("invariant"), (demo_bad == 0).alias("holds")),
        F.struct(F.lit("geography_counts_match").alias("invariant"), (geo_bad == 0).alias("holds")),
        F.struct(F.lit("no_negative_counts").alias("invariant"), (neg_bad == 0).alias("holds")),
    )
    return base.select(F.explode(checks).alias("c")).select("c.invariant", "c.holds")


# Customers on which the two stored per-user state tables disagree.
STORED_STATE_SQL = """
SELECT user_id,
  CASE WHEN g.g IS NULL THEN 'missing_in_geography' WHEN d.d IS NULL THEN 'missing_in_demographics'
       WHEN d.t IS NULL OR g.t IS NULL THEN 'no_version' ELSE 'version_differs' END AS issue,
  d.t AS demographic_timestamp, g.t AS geography_timestamp
FROM (SELECT user_id, injection_timestamp AS t, 1 AS d FROM demographic_state) d
FULL JOIN (SELECT user_id, injection_timestamp AS t, 1 AS g FROM geography_state) g USING (user_id)
WHERE d.d IS NULL OR g.g IS NULL OR d.t IS NULL OR g.t IS NULL OR d.t <> g.t
"""


def audit_stored_state(demographic: DataFrame, geography: DataFrame) -> DataFrame:
    """Users missing from one of the two state tables, or held there without a version or at different ones."""
    side = lambda df, name: df.select("user_id", F.struct(F.col("injection_timestamp").alias("t")).alias(name))
    both = side(demographic, "_d").join(side(geography, "_g"), "user_id", "full_outer")
    d, g = F.col("_d.t"), F.col("_g.t")
    issue = (
        F.when(F.col("_g").isNull(), "missing_in_geography")
        .when(F.col("_d").isNull(), "missing_in_demographics")
        .when(d.isNull() | g.isNull(), "no_version")
        .when(d != g, "version_differs")
    )
    found = both.select("user_id", issue.alias("issue"), d.alias("demographic_timestamp"), g.alias("geography_timestamp"))
    return found.where(F.col("issue").isNotNull())
