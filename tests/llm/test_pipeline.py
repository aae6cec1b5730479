"""The stages of the corpus pipeline over tables with odd columns and rows."""

import os
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

import corpus_pipeline
from texts import TEXTS, rows
from tidewater.llm import mixing, simhash

EXTRA = ["id", "_key", "_place", "_ledger", "_taken", "_copy", "_boilerplate", "fp", "size", "site", "n_chars"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_other_columns_come_back_unchanged(spark, tmp_path, name, stage):
    plain = spark.createDataFrame(rows(), TEXTS)
    extra = plain.select("*", *[F.concat(F.lit(f"{c} "), F.col("doc_id")).alias(c) for c in EXTRA if c != "n_chars"], F.length("text").cast("long").alias("n_chars"))
    got, want = stage(spark, extra, ""), stage(spark, plain, "")
    assert got.columns == extra.columns
    found = got.collect()
    assert Counter(tuple(r)[:4] for r in found) == Counter(map(tuple, want.collect())) and found
    assert all(r[c] == f"{c} {r.doc_id}" for r in found for c in EXTRA if c != "n_chars")
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found)


def test_unlike_texts_of_one_id_both_stay(spark, tmp_path):
    texts = ["one two three four five six seven", "alpha beta gamma delta epsilon zeta eta"]
    made = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (None, texts[0]), (None, "none of the others has these words"), (0, None), (4, "")]
    kept = simhash.first_of_groups(spark.createDataFrame(made, "doc_id long, text string"), str(tmp_path / "a"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, texts[0]), (1, texts[1]), (None, made[5][1]), (0, None)])


def test_mix_returns_repeated_rows(spark, tmp_path):
    made = [(i, "a b c", "s") for i in range(8)] + [(3, "a b c", "s"), (3, "x y", None)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    got = mixing.mix(docs, str(tmp_path / "a")).collect()
    assert Counter((r.id, r.size, r.source) for r in got) == Counter((i, len(t.split()), s) for i, t, s in made)
    mixed = mixing.mixed_documents(docs, str(tmp_path / "b")).collect()
    assert Counter(r.doc_id for r in mixed) == sum((Counter({r.id: r.copies}) for r in got), Counter())
