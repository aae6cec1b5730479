"""Corpus jobs over stored tables: each takes ``(spark, folder)`` and returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    boilerplate,
    contamination,
    hidden_states,
    language,
    mixing,
    passages,
    pieces,
    quality,
    resampling,
    simhash,
    token_counts,
    vectors,
)
from tidewater.session import work_path
from tidewater.sources.tables import read_table


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    judged = quality.ledger(docs).select("doc_id", "ledger.*")
    verdict = [(~quality.passes("base", F.col("failed"))).alias("base_failed"), quality.passes("v1", F.col("failed")).alias("kept")]
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *first, *verdict, F.col("failed").alias("failed_rules"), *[m for m in quality.MEASURES if m not in first])


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding; the least id of each group is kept."""
    found = vectors.near_duplicates(read_table(spark, folder, "embeddings"), work_path(spark, "near_vectors"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), work_path(spark, "near_documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def page_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every web page without the lines that are common on its host."""
    pages = read_table(spark, folder, "pages").select("page_id", boilerplate.host(F.col("url")).alias("host"), boilerplate.html_lines(F.col("html")).alias("text"))
    return boilerplate.drop_site_lines(pages, work_path(spark, "boilerplate"), "host", dropped="n_dropped")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    taken = mixing.mix(read_table(spark, folder, "documents"), work_path(spark, "source_mix"))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"))
    model = language.fit(docs.where(~F.col("held_out")), "text", "lang", "doc_id")
    found = docs.select("doc_id", "held_out", language.predicted(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them restores the text."""
    model = _tokenizer("piece_bpe_32k.model", tokenizers)
    ids = read_table(spark, folder, "documents").select("doc_id", "text", pieces.encode(F.col("text"), model).alias("pieces"))
    restored = pieces.decode(F.col("pieces"), model) == F.coalesce("text", F.lit(""))
    return ids.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), restored.alias("restored"), "pieces")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 2048) -> DataFrame:
    """Token count of every document, and whether it exceeds the context of a model."""
    count = token_counts.token_count(F.col("text"), _tokenizer("word_bpe_49k.json", tokenizers))
    counted = read_table(spark, folder, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that belong to passages found elsewhere, and a digest of what is left."""
    cleaned = passages.repeated_passages_removed(read_table(spark, folder, "documents"))
    return cleaned.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(7) == 2, F.lit(False))
    found = hidden_states.scored(docs, docs.where(~held_out), work_path(spark, "likelihood")).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by how much they resemble the benchmark's texts."""
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    drawn = resampling.resampled(docs, target, work_path(spark, "target_sample"))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank", "n_words")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that belong to passages of the benchmark, and the items they come from."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = contamination.benchmark_passages(docs, items, work_path(spark, "contamination"))
    digest = F.sha2(F.array_join(F.array_sort("items"), ","), 256)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
