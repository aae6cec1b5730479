"""Gold results over the silver table: current customers and what derives from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import (
    age_group,
    completeness_score,
    full_name,
    latency_seconds,
    quality_label,
)
from tidewater.operators.latest import latest_per_key, newest_version_order

CUSTOMER_COLUMNS = [
    "user_id", "gender", "title", "first_name", "last_name", "full_name", "email", "street_info",
    "city", "state", "country", "postcode", "latitude", "longitude", "timezone_offset",
    "timezone_description", "nationality", "age", "birth_date", "registered_date", "registered_age",
    "phone_number", "cell_number", "id_name", "id_value", "picture_large", "picture_medium",
    "picture_thumbnail", "injection_timestamp", "processing_timestamp",
]

QUALITY_COLUMNS = [
    "user_id", "first_name", "last_name", "email", "phone_number", "country", "city", "age",
    "profile_completeness_score", "profile_quality", "injection_timestamp", "processing_timestamp",
]

DEMOGRAPHIC_DIMS = ["gender", "age_group", "nationality"]
GEOGRAPHY_DIMS = ["country", "state", "city"]


def customer_projection(rows: DataFrame) -> DataFrame:
    """Silver-shaped rows -> the customer table's columns, adding ``full_name``."""
    return rows.withColumn("full_name", full_name("first_name", "last_name")).select(*CUSTOMER_COLUMNS)


def current_customers(parsed: DataFrame) -> DataFrame:
    """Newest version of every customer.

    Newest means greatest ``injection_timestamp``, then ``processing_timestamp``,
    then source offset and partition.  ``user_id`` is compared exactly.
    ``parsed`` must carry the lineage columns ``offset`` and ``partition``.
    """
    return customer_projection(latest_per_key(parsed, ["user_id"], newest_version_order()))


def with_quality(customers: DataFrame) -> DataFrame:
    scored = customers.withColumn("profile_completeness_score", completeness_score())
    return scored.withColumn("profile_quality", quality_label("profile_completeness_score"))


def profile_quality(customers: DataFrame) -> DataFrame:
    """Completeness score (0-7) and quality label of every current customer."""
    return with_quality(customers).select(*QUALITY_COLUMNS)


def processing_latency(customers: DataFrame) -> DataFrame:
    """Whole seconds from ingest to processing of each customer's newest version, clamped at 0."""
    return customers.select(
        "user_id",
        "injection_timestamp",
        "processing_timestamp",
        latency_seconds("injection_timestamp", "processing_timestamp").alias("processing_latency_seconds"),
    )


def with_age_group(df: DataFrame) -> DataFrame:
    return df.withColumn("age_group", age_group("age"))


def group_counts(df: DataFrame, dims: list[str], name: str = "customer_count") -> DataFrame:
    """Rows per distinct dimension tuple; NULLs group together and text is compared exactly."""
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias(name))


def demographics(customers: DataFrame) -> DataFrame:
    """Current customers by gender, age group and nationality."""
    return group_counts(with_age_group(customers), DEMOGRAPHIC_DIMS)


def geography(customers: DataFrame) -> DataFrame:
    """Current customers by country, state and city."""
    return group_counts(customers, GEOGRAPHY_DIMS)


def changed_customers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or holds with other values; ``change`` is 'added' or 'replaced'."""
    row = F.struct(*CUSTOMER_COLUMNS)
    old = before.select(F.col("user_id").alias("_user"), row.alias("_old"))
    both = after.join(old, F.col("user_id") == F.col("_user"), "left").where(~row.eqNullSafe(F.col("_old")))
    return both.select(F.when(F.col("_user").isNull(), "added").otherwise("replaced").alias("change"), *CUSTOMER_COLUMNS)
