"""Stored customer, quality and latency views that a refresh brings up to date from new records alone.

A refresh reads the offset ranges that the log gained since the last one, decodes only
those records and merges the newest version of each customer into the stored table.  The
last batch read is kept with the result, so that no record is read by two refreshes.
The stored table also holds where each version came from, which decides between equal
clocks; readers of the view don't see it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import full_name, latency_seconds, utc_day
from tidewater.operators.latest import latest_per_key, newest_version_order
from tidewater.operators.parse import parse_records
from tidewater.plans import gold
from tidewater.sources.tables import create_schema, create_table, publish_table
from tidewater.streaming import epochs

CUSTOMERS, QUALITY, LATENCY, REFRESHES = "gold_customers", "gold_data_quality", "gold_pipeline_metrics", "refreshes"
VIEWS = {
    CUSTOMERS: "Newest version of every customer",
    QUALITY: "Profile completeness of every customer",
    LATENCY: "Seconds from ingest to processing of every customer's newest version",
}
PLACE = ["offset", "partition"]


def records_of(messages: DataFrame, log: DataFrame) -> tuple[DataFrame, int]:
    """The topic records in the log's offset ranges, and the mean length of a range.

    Ranges that touch are joined first.  What is left, one per topic partition unless
    the log has gaps, becomes a filter that the scan can use to skip other records.
    """
    by_offset = Window.partitionBy("topic", "partition").orderBy("start_offset")
    gap = F.when(F.col("start_offset") == F.lag("end_offset").over(by_offset), 0).otherwise(1)
    joined = log.where("end_offset > start_offset").withColumn("gap", gap).withColumn("run", F.sum("gap").over(by_offset))
    runs = joined.groupBy("topic", "partition", "run").agg(F.min("start_offset").alias("start"), F.max("end_offset").alias("end"), F.count(F.lit(1)).alias("n")).collect()
    inside = [(F.col("topic") == r.topic) & (F.col("partition") == r.partition) & (F.col("offset") >= r.start) & (F.col("offset") < r.end) for r in runs]
    mean = sum(r.end - r.start for r in runs) // max(1, sum(r.n for r in runs))
    return messages.where(reduce(or_, inside, F.lit(False))), max(1, mean)


def merged(stored: DataFrame | None, newest: DataFrame) -> DataFrame:
    """Stored customers with newer versions put in; ``change`` says whether a row was 'added' or 'replaced'."""
    if stored is None:
        return newest.select(*gold.CUSTOMER_COLUMNS, *PLACE, F.lit("added").alias("change"))
    parts = [F.struct(*gold.CUSTOMER_COLUMNS).alias("row"), F.struct("injection_timestamp", "processing_timestamp", *PLACE).alias("version")]
    both = stored.select("user_id", *parts).alias("old").join(newest.select("user_id", *parts).alias("new"), "user_id", "full_outer")
    wins = "old.row IS NULL OR coalesce(new.version > old.version, false)"
    change = f"CASE WHEN old.row IS NULL THEN 'added' WHEN ({wins}) AND NOT new.row <=> old.row THEN 'replaced' END"
    return both.selectExpr(f"if({wins}, new.row, old.row) AS row", f"if({wins}, new.version, old.version) AS version", f"{change} AS change").select("row.*", *[f"version.{c}" for c in PLACE], "change")


class CustomerViews:
    """The three views below ``root``, as tables of a schema called like its last part."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.columns = None  # of the stored customers, once known
        self.schema = "".join(c if c.isalnum() else "_" for c in self.root.rsplit("/", 1)[-1])

    def position(self) -> int | None:
        """The last batch of the offset log that a refresh has read."""
        return epochs.latest_complete(self.spark, self.root, REFRESHES)

    def new_batches(self, log: DataFrame) -> DataFrame:
        last = self.position()
        return log if last is None else log.where(F.col("batch_id") > last)

    def refresh(self, messages: DataFrame, batches: DataFrame, last: int, day) -> None:
        """Take the records of ``batches``, which end with ``last``, into the views, and note what changed under ``day``."""
        spark, before = self.spark, self.position()
        records, width = records_of(messages, batches)
        parsed = parse_records(records, batches, bin_width=width)
        newest = latest_per_key(parsed, ["user_id"], newest_version_order()).withColumn("full_name", full_name("first_name", "last_name"))
        stored = None if before is None else epochs.read_epoch(spark, self.root, CUSTOMERS, before, self.columns)
        table = merged(stored, newest)
        self.columns = table.schema
        epochs.write_epoch(table, self.root, CUSTOMERS, last)
        customers = gold.with_quality(epochs.read_epoch(spark, self.root, CUSTOMERS, last, self.columns))
        change = lambda kind: F.count_if(F.col("change") == kind)
        n_read = records.agg(F.count(F.lit(1)).alias("records_read"))
        summary = customers.agg(
            F.lit(day).cast("date").alias("day"),
            F.lit(last).cast("long").alias("batch_id"),
            n_read.scalar().alias("records_read"),
            change("added").alias("customers_added"),
            change("replaced").alias("customers_replaced"),
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("profile_quality") == "Complete").alias("complete_customers"),
            F.avg(latency_seconds("injection_timestamp", "processing_timestamp")).alias("avg_latency_seconds"),
        )
        views = {QUALITY: customers.select(*gold.QUALITY_COLUMNS), LATENCY: gold.processing_latency(customers)}
        with ThreadPoolExecutor(len(views)) as pool:
            list(pool.map(lambda name: epochs.write_epoch(views[name], self.root, name, last), views))
        epochs.write_epoch(summary, self.root, REFRESHES, last)

    def publish(self) -> None:
        """Show readers of the three tables the last complete refresh."""
        last = self.position()
        if last is None:
            return
        create_schema(self.spark, self.schema, f"{self.root}/schema")
        shown = {CUSTOMERS: gold.CUSTOMER_COLUMNS, QUALITY: gold.QUALITY_COLUMNS}
        for name, comment in VIEWS.items():
            table = f"{self.schema}.{name}"
            if not self.spark.catalog.tableExists(table):
                stored = epochs.read_epoch(self.spark, self.root, name, last)
                types = dict(stored.dtypes)
                ddl = ", ".join(f"{c} {types[c]}" for c in shown.get(name, stored.columns))
                create_table(self.spark, table, ddl, f"{self.root}/schema/{name}", comment)
            publish_table(self.spark, table, epochs.attempt_path(self.spark, self.root, name, last))

    def refresh_daily(self, messages: DataFrame, log: DataFrame) -> None:
        """One refresh for each UTC date on which the log has batches that no refresh has read, in their order."""
        new = self.new_batches(log).withColumn("day", utc_day("batch_time"))
        for own in new.groupBy("day").agg(F.max("batch_id").alias("last")).orderBy("last").collect():
            self.refresh(messages, new.where(F.col("day") == own.day).drop("day"), own.last, own.day)
            self.publish()

    def history(self) -> DataFrame:
        """One row per day with what its refreshes read and changed, and the views' figures after the last of them."""
        done = epochs.read_epochs(self.spark, self.root, REFRESHES, epochs.complete_epochs(self.spark, self.root, REFRESHES))
        if done is None:
            done = self.spark.createDataFrame([], "day date, batch_id long, records_read long, customers_added long, customers_replaced long, customers long, complete_customers long, avg_latency_seconds double")
        sums = [F.sum(c).alias(c) for c in ("records_read", "customers_added", "customers_replaced")]
        return done.groupBy("day").agg(*sums, *[F.max_by(c, "batch_id").alias(c) for c in ("customers", "complete_customers", "avg_latency_seconds")])
