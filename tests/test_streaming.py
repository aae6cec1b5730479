import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

import model
from tidewater.session import work_path
from tidewater.streaming.stateful import UpdatesSink


def _stage(topic, out, parts):
    """Write the topic as ``parts`` files in offset order, one write after another."""
    rows = topic.withColumn("_n", F.ntile(parts).over(Window.orderBy("partition", "offset")))
    for i in range(1, parts + 1):
        rows.where(F.col("_n") == i).drop("_n").coalesce(1).write.mode("append").parquet(out)


def test_ingest_windows_of_an_empty_topic(spark):
    from tidewater.streaming.stateful import window_counts

    assert window_counts(spark, UpdatesSink(work_path(spark, "no-windows"))).collect() == []
