"""Reports over the silver table and the current-customer table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import (
    age_group,
    latency_seconds,
    raw_latency_seconds,
    utc_day,
    utc_hour_start,
)
from tidewater.plans import gold

TEXT_TYPES = ("string",)
FREQUENCY_COLUMNS = ["gender", "title", "nationality", "id_name", "timezone_offset"]
DEFAULT_AS_OF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
UUID_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\\z"


def instant(ts: dt.datetime):
    """A timestamp literal that does not depend on the session time zone."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    micros = int((ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def invalid_coordinates(customers: DataFrame) -> DataFrame:
    """Current customers whose coordinates are missing, unreadable or out of range."""
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull()
    out_of_range = (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
    return customers.where(missing | out_of_range).select(
        "user_id", "latitude", "longitude", F.when(missing, "missing").otherwise("out_of_range").alias("problem")
    )


def field_completeness(customers: DataFrame) -> DataFrame:
    """NULL and empty-string counts for every customer column but the key, in one pass."""
    cols = [f for f in customers.schema.fields if f.name != "user_id"]
    aggs = [F.count(F.lit(1)).alias("_total")]
    for f in cols:
        aggs.append(F.count_if(F.col(f.name).isNull()).cast("bigint").alias(f"n_{f.name}"))
        if f.dataType.typeName() in TEXT_TYPES:
            aggs.append(F.count_if(F.col(f.name) == "").cast("bigint").alias(f"e_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"e_{f.name}"))
    one = customers.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("nulls"), F.col(f"e_{f.name}").alias("empties")) for f in cols])
    return one.select(F.explode(rows).alias("r"), "_total").select("r.column_name", "r.nulls", "r.empties", F.col("_total").alias("total"))


def quality_label_counts(quality: DataFrame) -> DataFrame:
    """Current customers per profile quality label."""
    return quality.groupBy("profile_quality").agg(F.count(F.lit(1)).alias("customers"))


def age_group_counts(customers: DataFrame) -> DataFrame:
    """Current customers per age group, with how many of them have no age."""
    g = customers.select(age_group("age").alias("age_group"), "age")
    return g.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("age").isNull()).cast("bigint").alias("null_age")
    )


def value_frequencies(customers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw value counts of low-cardinality fields (case and white space kept, NULL its own value)."""
    cols = columns or FREQUENCY_COLUMNS
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    return customers.select(F.explode(pairs).alias("p")).groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("customers"))


def registration_year_counts(customers: DataFrame) -> DataFrame:
    """Current customers by registration year (first four characters when they are digits) and quality label."""
    year = F.when(F.substring("registered_date", 1, 4).rlike("^[0-9]{4}$"), F.substring("registered_date", 1, 4))
    labelled = gold.with_quality(customers).select(year.alias("registration_year"), "profile_quality")
    return labelled.groupBy("registration_year", "profile_quality").agg(F.count(F.lit(1)).alias("customers"))


def top_cities(geography: DataFrame, n: int = 10) -> DataFrame:
    """The places with most current customers, NULL cities excluded; ties by country, state, city."""
    order = [F.col("customer_count").desc(), F.col("country").asc_nulls_first(), F.col("state").asc_nulls_first(), F.col("city").asc_nulls_first()]
    top = geography.where(F.col("city").isNotNull()).orderBy(*order).limit(n)
    # At most n rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "country", "state", "city", "customer_count")


def hot_users(parsed: DataFrame, n: int = 20) -> DataFrame:
    """The customers with most silver rows and their share of all rows; ties by user_id."""
    per = parsed.groupBy("user_id").agg(F.count(F.lit(1)).alias("records"))
    total = parsed.agg(F.count(F.lit(1))).scalar()
    order = [F.col("records").desc(), F.col("user_id").asc()]
    top = per.orderBy(*order).limit(n)
    # At most n rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "user_id", "records", (F.col("records") / total).alias("share"))


def new_customers_daily(parsed: DataFrame) -> DataFrame:
    """Customers first seen per UTC day of ingest, with that day's silver rows."""
    first = parsed.groupBy("user_id").agg(F.min("injection_timestamp").alias("_first"))
    new = first.groupBy(utc_day("_first").alias("day")).agg(F.count(F.lit(1)).alias("new_customers"))
    rows = parsed.groupBy(utc_day("injection_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("versions"))
    return new.join(rows, "day", "left").select("day", "new_customers", F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"))


def approx_distinct_users(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per UTC day and overall (day NULL), with exact row counts."""
    d = parsed.select(utc_day("injection_timestamp").alias("day"), "user_id")
    r = d.rollup("day").agg(F.approx_count_distinct("user_id", rsd).alias("users"), F.count(F.lit(1)).alias("rows"), F.grouping("day").alias("_g"))
    return r.where(F.col("day").isNotNull() | (F.col("_g") == 1)).select("day", F.col("users").cast("bigint"), "rows")


def latency_percentiles(metrics: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of processing latency; rank error at most 1/accuracy of the count."""
    v = metrics.where(F.col("processing_latency_seconds").isNotNull())
    a = v.agg(
        F.percentile_approx("processing_latency_seconds", list(quantiles), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("customers"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    z = a.select(F.arrays_zip(qs.alias("quantile"), F.col("_v").alias("value")).alias("_z"), "customers")
    return z.select(F.explode("_z").alias("r"), "customers").select(
        F.col("r.quantile").alias("quantile"), F.col("r.value").cast("bigint").alias("value"), "customers"
    )


def latency_by_hour(parsed: DataFrame) -> DataFrame:
    """Per UTC hour of ingest: records, mean and max clamped latency, and records clamped."""
    lat = latency_seconds("injection_timestamp", "processing_timestamp")
    raw = raw_latency_seconds("injection_timestamp", "processing_timestamp")
    return parsed.groupBy(utc_hour_start("injection_timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(lat).alias("avg_latency"),
        F.max(lat).alias("max_latency"),
        F.count_if(raw < 0).cast("bigint").alias("clamped_records"),
    )


def batch_latency(parsed: DataFrame) -> DataFrame:
    """Per micro-batch: records parsed and their clamped latency range and mean."""
    lat = latency_seconds("injection_timestamp", "processing_timestamp")
    return parsed.where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"), F.min(lat).alias("min_latency"), F.max(lat).alias("max_latency"), F.avg(lat).alias("avg_latency")
    )


def key_anomalies(parsed: DataFrame) -> DataFrame:
    """Customer keys that are empty, padded with white space or not a lower-case UUID."""
    g = parsed.where(~F.col("user_id").rlike(UUID_PATTERN)).groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    issue = (
        F.when(F.col("user_id") == "", "empty")
        .when(F.col("user_id").rlike("^\\s|\\s$"), "padded")
        .otherwise("not_uuid")
    )
    return g.select("user_id", issue.alias("issue"), "rows")


def snapshot_as_of(parsed: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The current-customer table as it stood at an instant of ingest time."""
    return gold.current_customers(parsed.where(F.col("injection_timestamp") <= instant(as_of)))


def customers_sharing_email(customers: DataFrame) -> DataFrame:
    """Normalised emails (trimmed, lower-cased) held by two or more current customers."""
    norm = F.lower(F.regexp_replace("email", "^\\s+|\\s+$", ""))
    e = customers.where(F.col("email").isNotNull()).select(norm.alias("normalized_email"), "user_id").where(F.col("normalized_email") != "")
    g = e.groupBy("normalized_email").agg(F.count(F.lit(1)).alias("customers"), F.sort_array(F.collect_list("user_id")).alias("user_ids"))
    return g.where(F.col("customers") >= 2)
