"""Texts dealt into chunks that a task can hold.

Some results need a table lookup for every word of every text.  Instead of sending
each word through a join, all texts of one chunk share one list of their different
words.  A very common word then has one row per chunk, not one per use.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 16 << 20


def in_chunks(docs: DataFrame, id_column: str, text: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``chunk, id, text`` with about ``chunk_bytes`` of text per chunk, and no fewer chunks than shuffle partitions."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / chunk_bytes))
    return rows.select(F.pmod(F.xxhash64("id", "text"), F.lit(n)).cast("int").alias("chunk"), "id", "text")


def in_sample(place: Column | str, rows: Column | int, sample: int) -> Column:
    """Whether a row with the hash ``place`` is one of about ``sample`` among so many ``rows``."""
    return F.pmod(place, F.lit(1 << 32)).cast("double") * rows <= F.lit(float(sample << 32))
