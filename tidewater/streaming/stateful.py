"""Stateful streams kept in Spark's state store: deduplicating ingest and hourly ingest windows.

Both are streaming aggregations in update mode: the state store keeps one
entry per key (a published record, or a window and customer), so a
micro-batch costs work in proportion to its own rows however large the
history grows.  Each micro-batch's updated keys are appended by
``foreachBatch`` into a folder named by its id (:mod:`tidewater.streaming.epochs`),
so a retried batch is written once; readers combine the folders, keeping the
newest value per key.  On a cluster, use the RocksDB state store provider
(set by :func:`tidewater.session.build_session`) so state lives on local disk
rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import utc_hour_start
from tidewater.operators.latest import latest_per_key
from tidewater.operators.parse import KEY_SCHEMA, decoded_records, is_valid
from tidewater.streaming import epochs
from tidewater.streaming.sources import TOPIC_SCHEMA

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]
IDENTITY = ["key", "_digest", "_len", "timestamp"]
ROWS = "rows"


class UpdatesSink:
    """``foreachBatch`` function appending each micro-batch's updated aggregate rows, tagged with the batch id."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # Exactly one action runs the whole micro-batch, so the aggregation's
        # state commits: a no-op write when the batch is already stored (a
        # replay), otherwise the batch's own write (an empty batch writes an
        # empty, complete folder).
        if epochs.is_complete(spark, self.root, ROWS, epoch_id):
            batch.write.format("noop").mode("overwrite").save()
            return
        epochs.write_epoch(batch.withColumn("_epoch", F.lit(epoch_id).cast("bigint")), self.root, ROWS, epoch_id)

    def updates(self, spark: SparkSession) -> DataFrame | None:
        return epochs.read_epochs(spark, self.root, ROWS, epochs.complete_epochs(spark, self.root, ROWS))


def first_copies(topic_stream: DataFrame) -> DataFrame:
    """Per published record (key, value, timestamp; NULLs equal): the copy with the least partition, then offset.

    Values are compared through their SHA-256 digest and length, and only the place of
    the copy is kept in state, not its value.  The minimum
    only ever improves, so the result does not depend on batch boundaries or
    arrival order.
    """
    s = topic_stream.withColumn("_digest", F.sha2(F.col("value"), 256)).withColumn("_len", F.length("value"))
    best = F.min(F.struct("partition", "offset", "topic")).alias("_w")
    return s.groupBy(*IDENTITY).agg(best)


def deduplicated(spark: SparkSession, sink: UpdatesSink, raw: DataFrame) -> DataFrame:
    """The rows of ``raw`` that are their record's first copy, each once."""
    u = sink.updates(spark)
    if u is None:
        return spark.createDataFrame([], TOPIC_SCHEMA)
    places = u.groupBy(*IDENTITY).agg(F.min("_w").alias("_w")).select("_w.topic", "_w.partition", "_w.offset")
    place = ["topic", "partition", "offset"]
    return raw.join(places, place, "left_semi").dropDuplicates(place).select(*TOPIC_COLUMNS)


def window_user_counts(topic_stream: DataFrame) -> DataFrame:
    """Per one-hour window of record time and customer (NULL for rejected records): records and valid records."""
    d = decoded_records(topic_stream, ["timestamp"], KEY_SCHEMA)
    valid = is_valid(F.col("_p"), F.col("_obj"))
    keyed = d.select(
        utc_hour_start("timestamp").alias("window_start"),
        F.when(valid, F.col("_p.login.uuid")).alias("user_id"),
        valid.alias("_valid"),
    )
    return keyed.groupBy("window_start", "user_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("_valid").cast("bigint").alias("valid_records")
    )


def window_counts(spark: SparkSession, sink: UpdatesSink) -> DataFrame:
    """Records, valid records and distinct customers per window, from the newest update of each (window, customer)."""
    u = sink.updates(spark)
    if u is None:
        u = spark.createDataFrame([], "window_start timestamp, user_id string, records long, valid_records long, _epoch long")
    current = latest_per_key(u, ["window_start", "user_id"], [F.col("_epoch").desc()])
    g = current.groupBy("window_start").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("valid_records").cast("bigint").alias("valid_records"),
        F.count("user_id").alias("users"),
    )
    return g.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "records", "valid_records", "users")


def run_updates(aggregated: DataFrame, sink: UpdatesSink, checkpoint: str, name: str, available_now: bool = True):
    """Run a streaming aggregation in update mode into ``sink``; with ``available_now`` wait until it drains."""
    from tidewater.streaming.hops import run_to_end

    w = aggregated.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        q = w.trigger(availableNow=True).start()
        run_to_end(q)
        return q
    return w.start()
