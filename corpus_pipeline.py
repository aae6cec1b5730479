"""Prepare a training corpus from ``documents``: filter, clean, deduplicate, mix and encode.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written
and read again before the next stage.  All but the last return the columns of
``documents``, whatever those are beside ``doc_id``, ``text`` and ``source``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import boilerplate, mixing, pieces, quality, simhash
from tidewater.llm.columns import free_name, own_columns
from tidewater.session import work_path
from tidewater.sources.tables import read_table, store


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    ledger = free_name(docs, "_ledger")
    judged = quality.ledger(docs, column=ledger)
    return judged.where(quality.passes("v1", F.col(f"{ledger}.failed"))).select(own_columns(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that are common in their source; ``n_chars`` follows the text."""
    cleaned = boilerplate.drop_site_lines(docs, work_path(spark, "line_dedup"), "source")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.first_of_groups(docs, work_path(spark, "near_dedup"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    return mixing.mixed_documents(docs, work_path(spark, "mix"))


def sentence_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document in the mix, ready for training."""
    ids = pieces.encode(F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", "source", ids.alias("pieces")).withColumn("n_pieces", F.size("pieces"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("source mix", source_mix),
    ("SentencePiece encoding", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), work_path(spark, "corpus"))
    return docs
