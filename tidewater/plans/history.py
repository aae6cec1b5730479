"""Version history of each customer.

A customer's versions are its silver rows in order of ingest time, processing
time, offset and partition; rows equal in every silver column but the
processing time are one version (redelivered copies and verbatim repeats),
keeping the first.  Ordered questions use the chunked prefix scan over
one-minute buckets of ingest time, so a customer with a large share of all
records is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import full_name
from tidewater.operators.parse import SILVER_COLUMNS
from tidewater.operators.scan import prefix_scan

VERSION_CHUNK_MICROS = 60 * 1_000_000
CONTENT_COLUMNS = [c for c in SILVER_COLUMNS if c != "processing_timestamp"]
CHANGE_COLUMNS = [c for c in SILVER_COLUMNS if c not in ("user_id", "injection_timestamp", "processing_timestamp")]
HISTORY_COLUMNS = [
    "user_id", "version", "valid_from", "valid_to", "is_current", "gender", "title", "first_name", "last_name",
    "full_name", "email", "street_info", "city", "state", "country", "postcode", "latitude", "longitude",
    "timezone_offset", "timezone_description", "nationality", "age", "birth_date", "registered_date",
    "registered_age", "phone_number", "cell_number", "id_name", "id_value", "picture_large", "picture_medium",
    "picture_thumbnail", "processing_timestamp",
]


def _order() -> list[Column]:
    return [F.col("injection_timestamp"), F.col("processing_timestamp"), F.col("offset"), F.col("partition")]


def _chunk() -> Column:
    return F.floor(F.unix_micros("injection_timestamp") / VERSION_CHUNK_MICROS)


def distinct_versions(parsed: DataFrame) -> DataFrame:
    """One row per distinct version: content columns plus the first copy's processing time, offset and partition."""
    first = F.min(F.struct("processing_timestamp", "offset", "partition")).alias("_first")
    g = parsed.groupBy(*CONTENT_COLUMNS).agg(first)
    return g.select(*CONTENT_COLUMNS, "_first.processing_timestamp", "_first.offset", "_first.partition")


def numbered_versions(parsed: DataFrame, with_previous: bool = False, with_next: bool = False) -> DataFrame:
    """Distinct versions with ``version`` (1-based), and optionally the previous version's row and next version's time."""
    v = distinct_versions(parsed)
    key = F.struct(*_order())
    aggs = {"_before": ("sum", F.lit(1))}
    if with_previous:
        aggs["_prev"] = ("max", F.struct(key.alias("k"), F.struct(*CHANGE_COLUMNS).alias("row")))
    v = prefix_scan(v, ["user_id"], _order(), _chunk(), aggs)
    v = v.withColumn("version", (F.col("_before") + 1).cast("int")).drop("_before")
    if with_next:
        v = prefix_scan(v, ["user_id"], _order(), _chunk(), {"_next": ("min", key)}, following=True)
        v = v.withColumn("valid_to", F.col("_next.injection_timestamp")).drop("_next")
    return v


def customer_history(parsed: DataFrame) -> DataFrame:
    """Type-2 history: every version with the period during which it was current."""
    v = numbered_versions(parsed, with_next=True)
    v = v.withColumn("valid_from", F.col("injection_timestamp")).withColumn("is_current", F.col("valid_to").isNull())
    return v.withColumn("full_name", full_name("first_name", "last_name")).select(*HISTORY_COLUMNS)


def plain_decimal(number: Column) -> Column:
    """A double's shortest exact text without an exponent: 1.0E30 is a one and thirty zeros."""
    text = number.cast("string")
    part = lambda i: F.regexp_extract(text, r"^(-?)(\d)\.(?:0|(\d+))E(-?\d+)$", i)
    sign, digits = part(1), F.concat(part(2), part(3))
    exponent = F.when(text.contains("E"), part(4).try_cast("int")).otherwise(F.lit(0))
    whole = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), F.lit("0"))
    rest = F.substring(whole, exponent + 2, F.length(whole))
    large = F.concat(sign, F.substring(whole, F.lit(1), exponent + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), F.greatest(-exponent - 1, F.lit(0))), digits)
    return F.when(~text.contains("E"), text).when(exponent < 0, small).otherwise(large)


def _as_text(c: Column, dtype: str) -> Column:
    return plain_decimal(c) if dtype == "double" else c.cast("string")


def field_changes(parsed: DataFrame) -> DataFrame:
    """One row per field that differs between consecutive versions (NULL equals NULL, text exact)."""
    v = numbered_versions(parsed, with_previous=True).where(F.col("_prev").isNotNull())
    types = dict(v.select(*CHANGE_COLUMNS).dtypes)
    changes = []
    for c in CHANGE_COLUMNS:
        old, new = F.col("_prev.row").getField(c), F.col(c)
        changes.append(
            F.when(
                ~old.eqNullSafe(new),
                F.struct(F.lit(c).alias("field"), _as_text(old, types[c]).alias("old_value"), _as_text(new, types[c]).alias("new_value")),
            )
        )
    e = v.select("user_id", "version", F.col("injection_timestamp").alias("changed_at"), F.explode(F.filter(F.array(*changes), lambda x: x.isNotNull())).alias("ch"))
    return e.select("user_id", "version", "ch.field", "ch.old_value", "ch.new_value", "changed_at")


def customer_moves(parsed: DataFrame) -> DataFrame:
    """Consecutive versions whose country, state or city differ, with the level of the move."""
    v = numbered_versions(parsed, with_previous=True).where(F.col("_prev").isNotNull())
    p = F.col("_prev.row")
    dc, ds, dy = (~p.getField(c).eqNullSafe(F.col(c)) for c in ("country", "state", "city"))
    level = F.when(dc, "country").when(ds, "state").when(dy, "city")
    return v.where(dc | ds | dy).select(
        "user_id",
        "version",
        level.alias("level"),
        p.getField("country").alias("from_country"),
        p.getField("state").alias("from_state"),
        p.getField("city").alias("from_city"),
        F.col("country").alias("to_country"),
        F.col("state").alias("to_state"),
        F.col("city").alias("to_city"),
        F.col("injection_timestamp").alias("moved_at"),
    )


def version_counts(parsed: DataFrame) -> DataFrame:
    """How many customers have each number of distinct versions."""
    per = distinct_versions(parsed).groupBy("user_id").agg(F.count(F.lit(1)).alias("versions"))
    return per.groupBy("versions").agg(F.count(F.lit(1)).alias("customers"))
