"""Per-document operators against plain Python and the tokenizers' own libraries."""

import os
import sys
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from texts import TEXTS, rows, words
from tidewater.llm import boilerplate, language, mixing, pieces, quality, token_counts
from tidewater.llm.chunks import in_sample


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), TEXTS).repartition(3)


def test_quality_measures(docs):
    got = docs.select(*docs.columns, F.lit("old").alias("ledger"))
    for r in quality.ledger(got).collect():
        w = words(r.text)
        grams = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {i + j for i in range(len(w) - 4) if grams[tuple(w[i : i + 5])] > 1 for j in range(5)}
        lines = [x for x in (r.text or "").split("\n") if words(x)]
        own = r.ledger
        assert (own.n_words, own.word_chars, own.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert (own.n_symbols, own.n_dup_lines) == (sum(c in "#*$%&|<>" for c in r.text or ""), len(lines) - len(set(lines)))
        assert own.failed & 1 == (len(w) < 10)
        assert own.failed >> 1 & 1 == (100 * len(covered) > 20 * len(w))


def test_ablation_counts_rules_alone_and_together(spark):
    few, symbols = 1, 1 << [n for n, _ in quality.RULES].index("symbols")
    failed = spark.createDataFrame([(b,) for b in [0, few, few, few | symbols, symbols]], "failed long")
    got = {r.rule: (r.n_failed, r.n_only) for r in quality.ablation(failed, "v1").collect()}
    assert got["few_words"] == (3, 2) and got["symbols"] == (2, 1) and got["shouting"] == (0, 0)


@pytest.mark.parametrize("giant, chunk", [(1 << 30, 64), (0, 40)])
def test_pieces_equal_the_library_and_decode_to_the_text(docs, giant, chunk):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lib = SentencePieceProcessor(model_file=path)
    some = docs.where("text is null or length(text) < 1000")
    got = some.select("text", pieces.encode(F.col("text"), path, giant, chunk).alias("ids")).withColumn("back", pieces.decode(F.col("ids"), path)).collect()
    for r in got:
        assert r.ids == lib.encode(r.text or "")
        assert r.back == (r.text or "")


def test_decoding_of_null_empty_and_broken_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lone_byte = 3 + 0xC3  # half of a two-byte character
    df = spark.createDataFrame([(None,), ([],), ([264],), ([264, lone_byte],)], "ids array<int>").coalesce(1)
    assert [r[0] for r in df.select(pieces.decode(F.col("ids"), path)).collect()] == [None, "", "a", "a\ufffd"]


@pytest.mark.parametrize("chunk, overlap", [(1 << 30, 10), (100, 10)])
def test_token_counts_equal_the_library(docs, chunk, overlap):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    lib = Tokenizer.from_file(path)
    for r in docs.select("text", token_counts.token_count(F.col("text"), path, chunk, overlap).alias("n")).collect():
        assert r.n == len(lib.encode(r.text or "", add_special_tokens=False).ids)


def test_languages_of_held_out_texts(spark):
    """Two made-up languages with their own letters; NULL and letterless texts are undetermined."""
    import random

    rng = random.Random(4)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    made = [(i, text("abcdefg" if i % 2 else "nopqrst"), "one" if i % 2 else "two") for i in range(200)]
    df = spark.createDataFrame([*made, (900, None, "one"), (901, "12 %", None), (902, "", "two")], "id long, text string, lang string")
    model = language.fit(df.where("id < 150"), "text", "lang", "id")
    got = {r.id: r.p for r in df.select("id", language.predicted(F.col("text"), model).alias("p")).collect()}
    assert all(got[i].language == lang and 0 < got[i].score <= 1 for i, _, lang in made if i >= 150)
    assert all((got[i].language, got[i].score) == ("und", 0.0) for i in (900, 901, 902))
    untaught = language.fit(df.where("id < 0"), "text", "lang", "id")
    assert {r[0] for r in df.select(language.predicted(F.col("text"), untaught)["language"]).collect()} == {"und"}


def test_site_lines(spark, tmp_path):
    made = [(i, "big", f"menu\nown {i}\n\nmenu") for i in range(40)] + [(50 + i, None, f"foot\ntext {i}") for i in range(6)] + [(60, "small", "menu\nx"), (61, "big", None), (62, "big", "")]
    df = spark.createDataFrame(made, "id long, host string, text string").withColumn("site", F.lit(1)).withColumn("lines", F.lit(2))
    got = {r.id: r for r in boilerplate.drop_site_lines(df, str(tmp_path / "a"), "host", dropped="n", ratio=0.5).collect()}
    assert len(got) == len(made)
    assert (got[3].text, got[3].n) == ("own 3\n", 2) and (got[52].text, got[52].n) == ("text 2", 1)
    assert got[60].text == "menu\nx" and got[61].text is None and got[62].text == ""
    assert boilerplate.drop_site_lines(df.where("id < 0"), str(tmp_path / "b"), "host").collect() == []


def test_lines_of_small_sites(spark, tmp_path):
    """Repeated lines go from sites of a few pages too; chance repeats and copied pages stay."""
    made = [("two", f"menu\na{i}") for i in range(2)] + [("four", f"menu\nb{i}") for i in range(4)] + [("copied", "menu\nc")] * 3
    made += [("mixed", f"{'menu' if i < 3 else 'chance' if i < 5 else 'own'}{i if i > 4 else ''}\nd{i}") for i in range(20)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(made)], "id long, host string, text string")
    got = {r.id: r.text for r in boilerplate.drop_site_lines(df, str(tmp_path / "a"), "host").collect()}
    assert got == {i: t if h == "copied" else t.removeprefix("menu\n") for i, (h, t) in enumerate(made)}


def test_page_text(spark):
    page = '<html><head><title>t</title></head><nav><li>A</li><li>B</li></nav><!-- x --><p>one <b>two</b><br>three<script>var a="</p>";</script></p></html>'
    df = spark.createDataFrame([(page, "HTTPS://u@Www.Example.com:80/a"), (None, "no host")], "html string, url string")
    assert [tuple(r) for r in df.select(boilerplate.html_lines(F.col("html")), boilerplate.host(F.col("url"))).collect()] == [("A\nB\none two\nthree", "www.example.com"), (None, None)]


def test_long_white_space_takes_no_time(spark):
    page = f"<p>a{' ' * 1_000_000}b</p>{' ' * 1_000_000}<p>c</p>"
    start = time.monotonic()
    assert spark.range(1).select(boilerplate.html_lines(F.lit(page))).first()[0] == f"a{' ' * 1_000_000}b\nc"
    assert time.monotonic() - start < 5


def test_samples_of_very_large_tables(spark):
    """Ten billion rows overflow no number, and the sample keeps its size."""
    places = spark.range(100_000).select(F.xxhash64("id").alias("place"))
    assert places.where(in_sample("place", F.lit(10_000_000_000), 10**9)).count() == pytest.approx(10_000, rel=0.1)
    assert places.where(in_sample("place", 10_000_000_000, 1000)).count() <= 2


def test_mix_meets_targets_and_repeats_itself(spark, docs, tmp_path):
    got = mixing.mix(docs, str(tmp_path / "a")).collect()
    again = mixing.mix(docs.repartition(7), str(tmp_path / "b")).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == docs.count()
    sizes = {r[0]: len(words(r[1])) for r in rows()}
    assert all(r.size == sizes[r.id] and 0 <= r.copies <= 2 for r in got)
    by = {}
    for r in got:
        s = by.setdefault(r.source, [r.target, 0, 0, 0])
        s[1] += r.size * r.copies
        s[2], s[3] = s[2] + r.size, max(s[3], r.size)
    names = sorted((s for s in by if s is not None)) + [None]
    weights, open_, left = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, set(names), 1.5 * sum(sizes.values())
    want = {}
    while full := {s for s in open_ if left * weights[s] / sum(weights[x] for x in open_) > 2 * by[s][2]}:
        want |= {s: 2 * by[s][2] for s in full}
        left -= sum(want[s] for s in full)
        open_ -= full
    want |= {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
    for s, (target, taken, _, largest) in by.items():
        assert target == pytest.approx(want[s]) and abs(taken - target) <= 2 * max(largest, 100)
    mixed = mixing.mixed_documents(docs, str(tmp_path / "c"))
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    assert mixing.mix(docs.where("false"), str(tmp_path / "d")).collect() == []
