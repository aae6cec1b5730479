"""Newest row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], newest_first: list[Column]) -> DataFrame:
    """Keep, for every key, the row that sorts first under ``newest_first``.

    ``row_number() == 1`` lets Catalyst insert a group limit on both sides of
    the shuffle, so each map task forwards at most one row per key: a key that
    holds a large share of all rows is reduced before it reaches one task.
    The chosen row wins whole; fields are not merged across rows.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def newest_version_order() -> list[Column]:
    """Newest first: ingest time, then processing time, then source offset and partition."""
    return [
        F.col("injection_timestamp").desc_nulls_last(),
        F.col("processing_timestamp").desc_nulls_last(),
        F.col("offset").desc_nulls_last(),
        F.col("partition").desc_nulls_last(),
    ]


def newest_in_batch_order() -> list[Column]:
    """Newest first within one micro-batch: ingest time, then source offset and partition."""
    return [
        F.col("injection_timestamp").desc_nulls_last(),
        F.col("offset").desc_nulls_last(),
        F.col("partition").desc_nulls_last(),
    ]
