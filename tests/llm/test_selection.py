"""Resampling and decontamination against plain Python."""

import hashlib
import math
import os
import re
import sys
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from texts import TEXTS, rows
from tidewater.llm import contamination, jobs, resampling
from tidewater.llm.crc import run_crc32


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.fixture(scope="module")
def docs(spark):
    odd = [(900, "Über-straße 1st, ONE! two\nthree", "s", "e"), (901, "z" * 1000 + " " + "long" * 200 + " end", "s", "e"), (3, None, None, "e")]
    return spark.createDataFrame(rows() + odd, TEXTS).repartition(3).withColumn("id", F.lit("x")).withColumn("found", F.lit(0)).cache()


def test_sums_of_runs():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 5000, dtype=np.uint8)
    start = rng.integers(0, 4000, 500)
    end = start + np.concatenate([rng.integers(1, 30, 300), rng.integers(1, 1000, 195), [1, 63, 64, 65, 128]])
    assert run_crc32(data, start, end).tolist() == [crc32(data[a:b].tobytes()) for a, b in zip(start, end)]
    assert len(run_crc32(data, start[:0], end[:0])) == 0


def _features(text):
    w = terms(text)
    return [crc32(" ".join(w[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]


def test_resampling_draws_the_highest_scores(spark, docs, tmp_path):
    target = [r[1] for r in rows(seed=1)[:20]] + [None]
    everything = [(r.doc_id, r.text) for r in docs.collect()]
    s, t = (Counter(f for x in texts for f in _features(x)) for texts in ([x for _, x in everything], target))
    places = s.total() + 10000, t.total() + 10000
    want = []
    for i, text in everything:
        own = _features(text)
        weight = sum(math.floor(1000 * math.log((t[f] + 1) * places[0] / ((s[f] + 1) * places[1]))) for f in own)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want.append([i, len(terms(text)), len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    open_ = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    drawn = open_[: 40 * len(open_) // 100]
    ranked = sorted([*r, drawn.index(r) + 1 if r in drawn else 0] for r in want)
    target = spark.createDataFrame([(x,) for x in target], "words string")
    got = resampling.resampled(docs, target, str(tmp_path / "a"), target_text="words", percent=40)
    assert sorted([*r[:5], r["rank"] or 0] for r in got.collect()) == ranked and len(drawn) > 10


def test_resampling_of_copies_and_nothing(spark, docs, tmp_path):
    copies = spark.createDataFrame([(7, "a b c " * 10)] * 6 + [(8, "d")], "doc_id long, text string")
    got = resampling.resampled(copies, copies, str(tmp_path / "a"), percent=50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3] and len(got) == 7
    assert resampling.resampled(docs.where("false"), docs.where("false"), str(tmp_path / "b")).collect() == []


ITEMS = "item_id long, text string"


@pytest.mark.parametrize("automaton_chars", [8_000_000, 500])
def test_benchmark_passages(spark, docs, tmp_path, monkeypatch, automaton_chars):
    monkeypatch.setattr(contamination, "AUTOMATON_CHARS", automaton_chars)
    shared = terms(rows()[60][1])
    made = [(1, " ".join(shared[15:40])), (10, " ".join(shared[20:35]).upper()), (2, "über - STRASSE"), (3, "one two, three"), (4, "Über"), (5, "... !"), (6, None), (7, "aa " * 12), (8, "ne two"), (9, " ".join(terms(rows()[5][1])[:15]))]
    windows = {i: {tuple(w[k : k + 10]) for k in range(max(1, len(w) - 9))} for i, text in made if (w := terms(text))}
    got = contamination.benchmark_passages(docs, spark.createDataFrame(made, ITEMS), str(tmp_path / "a")).collect()
    texts = Counter((r.doc_id, r.text) for r in docs.collect())
    want = Counter()
    originals = {}
    for (i, text), n in texts.items():
        w = terms(text)
        hit, items = set(), set()
        for item, own in windows.items():
            for size in {len(x) for x in own}:
                for k in range(len(w) - size + 1):
                    if tuple(w[k : k + size]) in own:
                        hit.update(range(k, k + size))
                        items.add(str(item))
        want[i, len(w), len(hit), ",".join(sorted(items))] += n
        originals.setdefault((i, len(w)), text)
    assert Counter((r.id, r.n_words, r.n_hit, ",".join(r["items"])) for r in got) == want
    assert sum(r.n_hit > 0 for r in got) > 6
    for r in got:
        text, w = originals[r.id, r.n_words], terms(originals[r.id, r.n_words])
        assert sum(p.last - p.first + 1 for p in r.passages) == r.n_hit
        assert all(terms(text[p.start : p.end]) == w[p.first : p.last + 1] for p in r.passages)


def test_no_items_or_no_documents(spark, docs, tmp_path):
    none = spark.createDataFrame([], ITEMS)
    assert all((r.n_hit, r.passages, r["items"]) == (0, [], []) for r in contamination.benchmark_passages(docs, none, str(tmp_path / "a")).collect())
    assert contamination.benchmark_passages(docs.where("false"), none, str(tmp_path / "b")).collect() == []


def test_jobs_over_a_folder(spark, docs, tmp_path):
    """Ids of items are joined in the order of strings; rows without any have the digest of nothing."""
    made = [(i, "two three") for i in (9, 10)] + [(11, " ".join(terms(rows()[3][1])))]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(made, ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {(r.doc_id, r.n_words): r for r in jobs.contaminated_documents(spark, str(tmp_path)).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert tuple(got[900, 6])[2:] == (2, 2, digest("10,9"), True)
    assert tuple(got[3, 0])[2:] == (0, 0, digest(""), False)
    drawn = jobs.target_sample(spark, str(tmp_path))
    long = drawn.where("n_words >= 20").count()
    assert drawn.count() == docs.count() and sorted(r[0] for r in drawn.where("rank is not null").select("rank").collect()) == list(range(1, 5 * long // 100 + 1))
