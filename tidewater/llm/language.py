"""Language identification by nearest centroid.

A text becomes a vector of hashed byte trigrams over its letters, weighted by
TF-IDF and scaled to unit length.  Each language has several centroids, clustered
from a bounded sample of its labelled texts.  A text gets the language of the
centroid with the highest cosine, and is marked as rejected if it lies farther from
that centroid than nearly all texts the language was learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from tidewater.llm.chunks import in_sample
from tidewater.llm.words import Text, slices

FEATURES = 4096
CENTROIDS = 3
SAMPLE = 2000
FAR_SHARE = 0.001
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


class LanguageModel(NamedTuple):
    """``centroids`` has a row for each entry of ``languages``, which names a language once per centroid."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    farthest: np.ndarray


def trigram_counts(text: Text) -> np.ndarray:
    """One row of feature counts for each text.  Case and all ASCII characters but letters are ignored."""
    n = len(text.offsets) - 1
    data = _LETTERS[text.data].astype(np.uint32)
    out = np.zeros((n, FEATURES), np.float32)
    if len(data) < 3:
        return out
    gram = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    start = np.arange(len(gram))
    owner = np.repeat(np.arange(n), np.diff(text.offsets))[: len(gram)]
    real = (start + 3 <= text.offsets[owner + 1]) & (data[1:-1] != 32)
    feature = (gram[real] * np.uint32(0x9E3779B1)) >> np.uint32(32 - 12)
    return np.bincount(owner[real] * FEATURES + feature, minlength=n * FEATURES).reshape(n, FEATURES).astype(np.float32)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.sqrt(counts) * idf
    return x / np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-12)[:, None]


def _small(column: pa.Array | pa.ChunkedArray) -> Iterator[Text]:
    """Slices whose feature rows fit in memory, however short the texts are."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        for at in range(0, len(chunk), 1000):
            yield from slices(chunk.slice(at, 1000))


def _clustered(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart first centroids: centroids, and the least cosine of nearly all members."""
    centroids = x.mean(axis=0, keepdims=True)
    while len(centroids) < min(k, len(x)):
        centroids = np.concatenate([centroids, x[[np.argmin((x @ centroids.T).max(axis=1))]]])
    for _ in range(10):
        nearest = (x @ centroids.T).argmax(axis=1)
        sums = np.stack([x[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    best = x @ centroids.T
    nearest = best.argmax(axis=1)
    return centroids, np.array([np.quantile(best[nearest == i, i], FAR_SHARE) if (nearest == i).any() else 0.0 for i in range(len(centroids))])


def fit(labelled: DataFrame, text: str, language: str, key: str, sample: int = SAMPLE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from all rows with a text and a language.

    Document frequencies count every row.  Centroids are clustered from about
    ``sample`` texts per language, chosen by a hash of ``key``.  The model's size is
    the number of languages times ``centroids`` vectors.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language"), F.xxhash64(F.col(key)).alias("place")).where("text is not null and language is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for part in _small(batch["text"]):
                found += (trigram_counts(part) > 0).sum(axis=0)
                n += len(part.offsets) - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(np.append(found, n))], ["feature", "n"])

    totals = dict(rows.select("text").mapInArrow(frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect())
    n = totals.get(FEATURES, 0)
    idf = np.log((1 + n) / (1 + np.array([totals.get(i, 0) for i in range(FEATURES)]))).astype(np.float32) + np.float32(1)

    def cluster(table: pa.Table) -> pa.Table:
        x = np.concatenate([_vectors(trigram_counts(part), idf) for part in _small(table["text"])])
        found, farthest = _clustered(x[x.any(axis=1)], centroids) if x.any() else (np.zeros((0, FEATURES)), np.zeros(0))
        return pa.table({"language": [table["language"][0].as_py()] * len(found), "centroid": [c.tolist() for c in found], "farthest": farthest}, pa.schema([("language", pa.string()), ("centroid", pa.list_(pa.float64())), ("farthest", pa.float64())]))

    # The sample is cut before any shuffle: only its texts meet in one task per language.
    sizes = rows.groupBy("language").count().collect()
    its_rows = F.coalesce(*[F.when(F.col("language") == name, F.lit(n)) for name, n in sizes], F.lit(0))
    some = rows.where(in_sample("place", its_rows, sample))
    learned = sorted(some.select("language", "text").groupBy("language").applyInArrow(cluster, "language string, centroid array<double>, farthest double").collect())
    return LanguageModel(idf, [r.language for r in learned], np.array([r.centroid for r in learned], np.float32).reshape(-1, FEATURES), np.array([r.farthest for r in learned]))


def predicted(text: Column, model: LanguageModel) -> Column:
    """Struct of ``language``, ``score`` (cosine, 0 to 1) and ``rejected`` for each text.

    NULL, a text without any letter, and every text under a model without languages get
    ``und`` with score 0, rejected.
    """
    kind = StructType([StructField("language", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())])

    @F.arrow_udf(kind)
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([*model.languages, UNKNOWN], pa.string())
        for batch in batches:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for part in _small(batch) if model.languages else ():
                cosines = _vectors(trigram_counts(part), model.idf) @ model.centroids.T
                best.append(cosines.argmax(axis=1))
                score.append(np.clip(cosines.max(axis=1), 0, 1))
            if not model.languages:
                best, score = [np.full(len(batch), len(names) - 1)], [np.zeros(len(batch))]
            at, cosine = np.concatenate(best), np.concatenate(score).astype(np.float64)
            yield pa.StructArray.from_arrays([names.take(pa.array(at)), pa.array(cosine), pa.array(cosine < np.append(model.farthest, 2.0)[at])], ["language", "score", "rejected"])

    none = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), nearest(text)).otherwise(none)
