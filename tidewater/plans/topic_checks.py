"""Checks on the raw topic and its offset log.

Topics have few partitions, so nothing here windows over a whole partition:
ordered questions (previous offset, greatest earlier timestamp) use the
chunked prefix scan, which spreads a partition's offsets over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import MICROS_PER_SECOND
from tidewater.operators.parse import KEY_SCHEMA, assign_batches, is_valid, decoded_records, rejection_reason
from tidewater.operators.scan import prefix_scan

TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
OFFSET_CHUNK = 1 << 16
DEFAULT_LATENESS_SECONDS = 3600


def _offset_chunk():
    return F.expr(f"offset div {OFFSET_CHUNK}")


# Runs of absent offsets between each partition's least and greatest offset.
OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
"""


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Maximal runs of absent offsets between each partition's least and greatest offset."""
    offsets = messages.select("topic", "partition", "offset").distinct()
    s = prefix_scan(offsets, ["topic", "partition"], [F.col("offset")], _offset_chunk(), {"_prev": ("max", F.col("offset"))})
    gaps = s.where(F.col("_prev").isNotNull() & (F.col("offset") - F.col("_prev") > 1))
    return gaps.select(
        "topic",
        "partition",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("_prev") - 1).alias("missing"),
    )


# Offsets read more than once, and whether all copies are equal in every column.
DUPLICATE_OFFSETS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT (key, value, topic, "partition", "offset", "timestamp", "timestampType")) = 1 AS identical
FROM topic_messages
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
"""


def row_fingerprint(df: DataFrame):
    """A narrow stand-in for a whole topic row: binary columns by SHA-256 digest and length, the rest as they are.

    Equal rows have equal fingerprints; the aggregation then carries a few
    dozen bytes per row instead of the payload.
    """
    parts = []
    for c in TOPIC_COLUMNS:
        if c in ("key", "value"):
            parts += [F.sha2(F.col(c), 256).alias(f"{c}_digest"), F.length(c).alias(f"{c}_len")]
        else:
            parts.append(F.col(c))
    return F.struct(*parts)


def duplicate_offsets(messages: DataFrame) -> DataFrame:
    """``(topic, partition, offset)`` present in more than one row, with copy count and whether copies are identical."""
    row = row_fingerprint(messages)
    g = messages.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    return g.where(F.col("copies") > 1).select(
        "topic", "partition", "offset", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


# Offsets per topic partition that no offset-log range covers, or several do.
BATCH_COVERAGE_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
h AS (
  SELECT o.topic, o."partition", o."offset", count(b.batch_id) AS n
  FROM o LEFT JOIN batch_offsets b
    ON b.topic = o.topic AND b."partition" = o."partition" AND o."offset" >= b.start_offset AND o."offset" < b.end_offset
  GROUP BY ALL
),
per AS (
  SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE n = 0) AS uncovered,
         count(*) FILTER (WHERE n > 1) AS multiply_covered
  FROM h GROUP BY ALL
),
nb AS (
  SELECT topic, "partition", count(DISTINCT batch_id) AS batches
  FROM batch_offsets WHERE end_offset > start_offset GROUP BY ALL
)
SELECT per.topic, per."partition", records, uncovered, multiply_covered, coalesce(batches, 0) AS batches
FROM per LEFT JOIN nb ON nb.topic = per.topic AND nb."partition" = per."partition"
"""


def batch_coverage(messages: DataFrame, offsets_log: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets, those in no log range, those in several, and batches touching it."""
    offsets = messages.select("topic", "partition", "offset").distinct()
    hits = assign_batches(offsets, offsets_log).groupBy("topic", "partition", "offset").agg(F.count("batch_id").alias("_n"))
    per = hits.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_n") == 0).cast("bigint").alias("uncovered"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("multiply_covered"),
    )
    batches = (
        offsets_log.where(F.col("end_offset") > F.col("start_offset"))
        .groupBy(F.col("topic").alias("_t"), F.col("partition").alias("_pt"))
        .agg(F.countDistinct("batch_id").alias("batches"))
    )
    j = per.join(batches, (per["topic"].eqNullSafe(batches["_t"])) & (per["partition"] == batches["_pt"]), "left")
    return j.select("topic", "partition", "records", "uncovered", "multiply_covered", F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"))


def batch_summary(messages: DataFrame, offsets_log: DataFrame) -> DataFrame:
    """Per micro-batch: records read, valid and rejected, distinct customers among valid ones, and its clock."""
    decoded = decoded_records(messages, ["topic", "partition", "offset"], KEY_SCHEMA)
    flagged = decoded.select(
        "topic",
        "partition",
        "offset",
        is_valid(F.col("_p"), F.col("_obj")).alias("_valid"),
        F.col("_p.login.uuid").alias("_user"),
    )
    stamped = assign_batches(flagged, offsets_log).where(F.col("batch_id").isNotNull())
    per = stamped.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("_valid").cast("bigint").alias("valid_records"),
        F.countDistinct(F.when(F.col("_valid"), F.col("_user"))).alias("users"),
    )
    batches = offsets_log.groupBy("batch_id").agg(F.max("batch_time").alias("batch_time"))
    j = batches.join(per, "batch_id", "left")
    rec = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    val = F.coalesce(F.col("valid_records"), F.lit(0)).cast("bigint")
    return j.select(
        "batch_id",
        rec.alias("records"),
        val.alias("valid_records"),
        (rec - val).alias("rejected"),
        F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
        "batch_time",
    )


# Records more than an hour behind the greatest timestamp at lower offsets of their partition.
LATE_ARRIVALS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages),
s AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM r
)
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       CAST(floor((epoch_us(ahead) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lateness_seconds
FROM s WHERE floor((epoch_us(ahead) - epoch_us("timestamp")) / 1000000) > 3600
"""


def late_arrivals(messages: DataFrame, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """Records whose timestamp trails the greatest timestamp at lower offsets of the partition by more than L seconds."""
    recs = messages.select("topic", "partition", "offset", "timestamp").distinct()
    s = prefix_scan(recs, ["topic", "partition"], [F.col("offset")], _offset_chunk(), {"_ahead": ("max", F.col("timestamp"))})
    late = F.floor((F.unix_micros(F.col("_ahead")) - F.unix_micros(F.col("timestamp"))) / MICROS_PER_SECOND).cast("bigint")
    out = s.withColumn("lateness_seconds", late)
    return out.where(F.col("lateness_seconds") > lateness_seconds).select("topic", "partition", "offset", "timestamp", "lateness_seconds")


# Records published at two or more distinct offsets with equal key, value and timestamp.
REDELIVERED_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT key, value, "timestamp", "partition", "offset" FROM topic_messages WHERE value IS NOT NULL),
g AS (
  SELECT min(("partition", "offset")) AS first, count(*) AS copies
  FROM d GROUP BY key, value, "timestamp"
)
SELECT first[1] AS first_partition, first[2] AS first_offset, copies FROM g WHERE copies >= 2
"""


def redelivered_records(messages: DataFrame) -> DataFrame:
    """Records published more than once: equal key, value and timestamp at two or more distinct offsets.

    Values are compared through their SHA-256 digest and length, which keeps
    the shuffle small; NULL keys are equal to each other.
    """
    m = messages.where(F.col("value").isNotNull()).select(
        "key", F.sha2(F.col("value"), 256).alias("_digest"), F.length("value").alias("_len"), "timestamp", "partition", "offset"
    )
    pairs = m.distinct()
    g = pairs.groupBy("key", "_digest", "_len", "timestamp").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("partition", "offset")).alias("_first")
    )
    return g.where(F.col("copies") >= 2).select(
        F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"), "copies"
    )


# Payload size per topic partition.
MESSAGE_SIZE_STATS_SQL = """
SELECT topic, "partition", count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       min(octet_length(value)) AS min_bytes, max(octet_length(value)) AS max_bytes,
       avg(octet_length(value)) AS avg_bytes, sum(octet_length(value))::BIGINT AS total_bytes
FROM topic_messages
GROUP BY topic, "partition"
"""


def message_size_stats(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, NULL values, and byte-length statistics of non-NULL values."""
    n = F.length("value").cast("bigint")
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("null_values"),
        F.min(n).alias("min_bytes"),
        F.max(n).alias("max_bytes"),
        F.avg(n).alias("avg_bytes"),
        F.sum(n).alias("total_bytes"),
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Records that fail validation, repeats kept, with the reason: 'empty', 'not_object' or 'missing_key'."""
    r = messages.select("partition", "offset", "timestamp", "value", rejection_reason("value").alias("reason"))
    return r.where(F.col("reason").isNotNull())
