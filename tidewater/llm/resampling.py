"""Importance resampling towards a target distribution of text.

Texts are described by their runs of one to three terms, hashed into buckets by CRC-32.
A bucket's gain is the logarithm of how much more often the target uses it than all
documents do.  A document's score is the sum of its gains plus Gumbel noise that depends
on its id alone, so that taking the highest scores draws documents without replacement,
in proportion to their importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.crc import run_crc32
from tidewater.llm.terms import Terms, terms
from tidewater.llm.words import slices
from tidewater.sources.tables import store

BUCKETS = 10_000
LONGEST = 3
PERCENT = 5
MIN_WORDS = 20
SEED = 42
# Features hashed at once, and rows that one task sorts.
PART = 1 << 12
TASK_ROWS = 1_000_000


def _features(found: Terms, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The text and the bucket of every run of terms, in parts."""
    for more in range(LONGEST):
        first = np.flatnonzero(found.text[: len(found.text) - more] == found.text[more:])
        for at in range(0, len(first), PART):
            own = first[at : at + PART]
            yield found.text[own], run_crc32(found.data, found.start[own], found.end[own + more]) % buckets


def bucket_counts(docs: DataFrame, text: str, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                for _, bucket in _features(terms(part), buckets):
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = docs.select(F.col(text)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return out


def bucket_gains(everything: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of the target's share of each bucket over its share of everything, both smoothed by one."""
    places = [float(n.sum() + len(n)) for n in (everything, target)]
    ratios = ((target + 1.0) * places[0]) / ((everything + 1.0) * places[1])
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def resampled(
    docs: DataFrame,
    target: DataFrame,
    work: str,
    id_column: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    buckets: int = BUCKETS,
) -> DataFrame:
    """``id, n_words, n_features, weight, score, rank`` for every row.

    ``percent`` of the rows with ``min_words`` terms or more are drawn; they have their
    place in the order of scores as ``rank``, and all others NULL.  Equal scores go by the
    smaller id.  Repeated rows count each.  NULL and empty texts have no features and
    weight 0.  ``work`` is a new folder.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, target_text, buckets))

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [np.zeros((3, 0), np.int64)]
            for part in slices(batch):
                found, n = terms(part), len(part.offsets) - 1
                total = np.zeros((3, n), np.int64)
                total[0] = np.bincount(found.text, minlength=n)
                for owner, bucket in _features(found, buckets):
                    total[1] += np.bincount(owner, minlength=n)
                    total[2] += np.bincount(owner, gains[bucket], n).astype(np.int64)
                rows.append(total)
            yield pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(rows, axis=1)], ["n_words", "n_features", "weight"])

    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 2.0**32)))
    found = docs.select(F.col(id_column).alias("id"), weighed(F.col(text)).alias("found")).select("id", "found.*")
    scored = store(found.withColumn("score", F.col("weight") + noise).withColumn("open", F.col("n_words") >= min_words), f"{work}/scores")

    rows, candidates = scored.agg(F.count(F.lit(1)), F.count_if("open")).first()
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // TASK_ROWS)
    order = [F.col("open").desc(), F.col("score").desc(), F.col("id").asc()]
    # A row's number holds its partition above bit 33 and its place there below.
    numbered = scored.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id())
    ordered = store(numbered.withColumn("part", F.shiftright("number", 33)).withColumn("place", F.col("number") % (1 << 33)), f"{work}/ordered")
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(earlier, F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place") + 1
    return ordered.join(before, "part").select("id", "n_words", "n_features", "weight", "score", F.when(rank <= candidates * percent // 100, rank).alias("rank"))
