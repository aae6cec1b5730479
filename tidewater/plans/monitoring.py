"""What a team watches: the customer dashboard, daily regressions and how far the counters trail the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import QUALITY_COMPLETE, completeness_score, latency_seconds, quality_label, utc_day
from tidewater.plans.gold import with_age_group

COUNTERS = ["demographics", "geography"]

# Seconds from each micro-batch's clock until each counter had first applied it.
COUNTER_LAG_SQL = """
SELECT b.batch_id, b.counter, b.batch_time, c.committed_at,
  greatest(0, floor(epoch(c.committed_at)) - floor(epoch(b.batch_time)))
    + CASE WHEN c.committed_at IS NULL THEN NULL ELSE 0 END AS lag_seconds
FROM (SELECT batch_id, counter, max(batch_time) AS batch_time
      FROM batch_offsets CROSS JOIN (VALUES ('demographics'), ('geography')) AS names(counter) GROUP BY ALL) b
LEFT JOIN (SELECT batch_id, counter, min(committed_at) AS committed_at FROM counter_commits GROUP BY ALL) c
  ON b.batch_id = c.batch_id AND b.counter = c.counter
"""


def counter_lag(offsets_log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per batch and counter: the batch's clock, the first successful commit and the seconds between them."""
    clocks = offsets_log.groupBy("batch_id").agg(F.max("batch_time").alias("batch_time"))
    batches = clocks.select("batch_id", F.explode(F.array(*map(F.lit, COUNTERS))).alias("counter"), "batch_time")
    done = commits.groupBy("batch_id", "counter").agg(F.min("committed_at").alias("committed_at"))
    lag = latency_seconds("batch_time", "committed_at").alias("lag_seconds")
    return batches.join(done, ["batch_id", "counter"], "left").select("batch_id", "counter", "batch_time", "committed_at", lag)


def customer_dashboard(customers: DataFrame) -> DataFrame:
    """Customers, complete profiles, mean completeness and mean latency for every subset of three dimensions."""
    dims = ["country", "gender", "age_group"]
    rows = with_age_group(customers).select(
        *dims, completeness_score().alias("_score"), latency_seconds("injection_timestamp", "processing_timestamp").alias("_latency")
    )
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in dims])
    cube = rows.cube(*dims).agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("customers"),
        F.count_if(quality_label("_score") == QUALITY_COMPLETE).alias("complete_customers"),
        F.avg("_score").alias("avg_completeness"),
        F.avg("_latency").alias("avg_latency_seconds"),
    )
    return cube.select("level", *dims, "customers", "complete_customers", "avg_completeness", "avg_latency_seconds")


def regression_alerts(topic: DataFrame, parsed: DataFrame, margin: float = 0.2) -> DataFrame:
    """Daily rejected share, completeness and latency against their means over the seven days before."""
    read = topic.groupBy(utc_day("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n_read"))
    kept = parsed.groupBy(utc_day("injection_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_kept"),
        F.avg(completeness_score()).alias("completeness"),
        F.avg(latency_seconds("injection_timestamp", "processing_timestamp")).alias("latency"),
    )
    rejected = (F.col("n_read") - F.coalesce("n_kept", F.lit(0))) / F.col("n_read")
    daily = read.join(kept, "day", "left").withColumn("rejected_share", rejected)
    values = daily.unpivot("day", ["rejected_share", "completeness", "latency"], "metric", "value").where(F.col("value").isNotNull())
    week = Window.partitionBy("metric").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    worse = F.when(F.col("metric") == "completeness", F.col("value") < F.col("baseline") * (1 - margin)).otherwise(
        F.col("value") > F.col("baseline") * (1 + margin)
    )
    compared = values.withColumn("baseline", F.avg("value").over(week))
    return compared.withColumn("alert", F.coalesce(worse, F.lit(False)))
