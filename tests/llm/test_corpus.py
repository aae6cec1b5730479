"""Operators that compare documents with each other, against brute force."""

import math
import os
import random
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from texts import TEXTS, rows, words
from tidewater.llm import hidden_states, passages, simhash, vectors


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), TEXTS).repartition(3)


def _components(ids, linked):
    group = np.array(ids)
    while True:
        least = np.array([group[row].min() for row in linked])
        if (least == group).all():
            return least.tolist()
        group = least


def _fingerprint(text):
    w = words(text, lower=True)
    h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_simhash_groups(spark, docs, tmp_path):
    made = rows()
    prints = np.array([_fingerprint(r[1]) for r in made], np.uint64)
    want = _components([r[0] for r in made], np.bitwise_count(prints[:, None] ^ prints[None]) <= 4)
    got = {r.id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicates(docs, str(tmp_path / "a")).collect()}
    assert got == {r[0]: (int(p), c) for r, p, c in zip(made, prints, want)}
    kept = simhash.first_of_groups(docs.union(docs), str(tmp_path / "b"))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want))
    assert simhash.near_duplicates(docs.where("false"), str(tmp_path / "c")).collect() == []


def test_crowded_buckets_lose_no_link(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 20)
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(6)]
    prints = sorted({b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 6))) for b in base for _ in range(40)})
    df = spark.createDataFrame([(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(prints)], "id long, fp long")
    found = simhash.connected_components(simhash.linked_prints(df, 4), str(tmp_path / "w"))
    own = dict(found.collect())
    values = np.array(prints, np.uint64)
    assert [own.get(i, i) for i in range(len(prints))] == _components(range(len(prints)), np.bitwise_count(values[:, None] ^ values[None]) <= 4)


def test_vector_links(spark, tmp_path):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((12, 16))
    x = np.concatenate([c + s * rng.standard_normal((25, 16)) for c, s in zip(centres, [0, 0.02, 0.1, 0.2] * 3)])
    made = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [None] * 16), (903, [float("nan")] * 16), (904, []), (905, x[0, :8].tolist())]
    got = {r.id: r for r in vectors.near_duplicates(spark.createDataFrame(made, "vec_id long, embedding array<double>").repartition(3), str(tmp_path / "a")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(x))] == _components(range(len(x)), linked)
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(900, 906))


@pytest.mark.parametrize("window, part_rows", [(128, 50_000), (16, 300)])
def test_copies_hide_no_vector_link(spark, tmp_path, monkeypatch, window, part_rows):
    """Pairs just above the threshold, with each vector stored 40 times."""
    monkeypatch.setattr(vectors, "WINDOW", window)
    monkeypatch.setattr(vectors, "PART_ROWS", part_rows)
    rng = np.random.default_rng(9)
    x, away = rng.standard_normal((2, 300, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away -= np.einsum("ij,ij->i", x, away)[:, None] * x
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    pairs = np.stack([x, 0.951 * x + np.sqrt(1 - 0.951**2) * away], axis=1).reshape(600, 64)
    base = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(pairs)], "n long, embedding array<double>")
    copied = base.crossJoin(spark.range(40)).selectExpr("n * 40 + id as vec_id", "embedding")
    got = vectors.near_duplicates(copied, str(tmp_path / "a")).collect()
    assert len(got) == 24000 and all((r.n_links, r.component_id) == (79, r.id // 80 * 80) for r in got)


def test_neighbours_across_partitions(spark, tmp_path, monkeypatch):
    """A chain in which only sorted neighbours link stays whole where partitions end."""
    monkeypatch.setattr(vectors, "PART_ROWS", 100)
    angles = np.arange(0, 1.5, 0.005)
    chain = [(i, [math.cos(a), math.sin(a)]) for i, a in enumerate(angles.tolist())]
    df = spark.createDataFrame(chain, "vec_id long, embedding array<double>")
    want = [sum(abs(a - b) <= math.acos(0.9999) for b in angles) - 1 for a in angles]
    got = {r.id: r for r in vectors.near_duplicates(df, str(tmp_path / "a"), threshold=0.9999).collect()}
    assert [got[i].n_links for i in range(len(chain))] == want and {r.component_id for r in got.values()} == {0}


def test_repeated_ids_of_vectors(spark, tmp_path):
    """Each row counts as a vector, whatever others share its id."""
    made = [(5, [1.0, 0.0]), (5, [1.0, 0.0]), (5, [0.0, 1.0]), (3, [1.0, 0.01]), (8, [0.01, 1.0]), (None, [1.0, 0.0]), (9, [-1.0, 0.0])]
    df = spark.createDataFrame(made, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in vectors.near_duplicates(df, str(tmp_path / "a")).collect()]
    assert Counter(got) == Counter([(5, 2, 3), (5, 2, 3), (5, 1, 5), (3, 2, 3), (8, 1, 5), (None, 0, None), (9, 0, 9)])
    assert vectors.near_duplicates(df.where("false"), str(tmp_path / "b")).collect() == []


@pytest.mark.parametrize("crowded", [1000, 2])
def test_repeated_passages(docs, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    made = {r[0]: words(r[1]) for r in rows()}
    uses = Counter(tuple(w[i : i + 35]) for w in made.values() for i in range(len(w) - 34))
    got = passages.repeated_passages_removed(docs).collect()
    assert len(got) == len(made)
    for r in got:
        w = made[r.id]
        gone = {i + j for i in range(len(w) - 34) if uses[tuple(w[i : i + 35])] > 1 for j in range(35)}
        assert (r.n_words, r.n_removed, r.text) == (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))


def test_likelihood(spark, docs, tmp_path):
    training = docs.where("doc_id % 4 != 0")
    got = {r.id: r for r in hidden_states.scored(docs, training, str(tmp_path / "a"), states=2, rounds=1).collect()}
    learned = [words(r[1], lower=True) for r in rows() if r[0] % 4]
    count = Counter(w for text in learned for w in text)
    total, places = sum(count.values()) + len(learned), sum(count.values()) + len(learned) + len(count) + 2
    for i, text, *_ in rows():
        w = words(text, lower=True)
        base = sum(math.log10((count[x] + 1) / places) for x in w) + math.log10((len(learned) + 1) / places)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(w) + 1, sum(x in count for x in w) + 1, total)
        assert got[i].base_score == pytest.approx(base) and math.isfinite(got[i].score)
    untaught = hidden_states.scored(docs, docs.where("false"), str(tmp_path / "b")).collect()
    assert {(r.n_known, r.base_score, r.score) for r in untaught} == {(0, 0.0, 0.0)}


def test_words_of_one_class_keep_their_own_factors(spark, tmp_path):
    """A rare word of one topic scores alike whether or not it shares its class with a frequent word of the other topic."""
    rng = random.Random(5)
    names = [f"w{i}" for i in range(40000)]
    group = next(hidden_states._sequences_of(pa.array([" ".join(names)]))).symbol[:-1].tolist()
    one, two = names[:20], names[20:40]
    shares = next(w for w, g in zip(names[40:], group[40:]) if g == group[20])
    alone = next(w for w, g in zip(names[40:], group[40:]) if g not in group[:40])
    made = [" ".join(rng.choices(topic, k=60)) for _ in range(150) for topic in (one, two)]
    made[:10:2] = [f"{t} {shares} {t} {alone} {t}" for t in made[:10:2]]
    asked = " ".join(one)
    df = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    a, b = hidden_states.scored(df([f"{asked} {w} {asked}" for w in (shares, alone)]), df(made), str(tmp_path / "a"), states=2).orderBy("id").collect()
    assert a.base_score == pytest.approx(b.base_score) and a.score > a.base_score + 1
    assert a.score == pytest.approx(b.score, abs=0.02)


def test_every_training_text_shapes_the_states(spark, tmp_path):
    """Scores depend on the training texts alone, not on which ids they have."""
    rng = random.Random(7)
    topics = [[f"{t}{i}" for i in range(30)] for t in "abcd"]
    made = [" ".join(rng.choices(topics[i % 4], k=12) + rng.choices(topics[i * i % 3], k=12)) for i in range(4000)]
    asked = spark.createDataFrame(list(enumerate(made[:50])), "doc_id long, text string")
    found = []
    for first in (0, 10**6):
        training = spark.createDataFrame([(first + i, text) for i, text in enumerate(made)], "doc_id long, text string")
        found.append([r.score for r in hidden_states.scored(asked, training, str(tmp_path / str(first)), states=3).orderBy("id").collect()])
    assert found[0] == pytest.approx(found[1], abs=1e-6)


def test_training_goes_on_until_the_likelihood_settles():
    """Each round gains likelihood, and the one it reports is that of the scores."""
    rng = np.random.default_rng(4)
    size, n = 60, 2000
    text = np.repeat(np.arange(n), size)
    seq = hidden_states.sequences(rng.integers(0, 50, n * size) + 50 * (text % 2), text, n)
    share = (np.bincount(seq.symbol, minlength=hidden_states.END + 1) + 1e-9) / len(seq.symbol)
    model = hidden_states.HiddenStates(np.full(2, 0.5), np.array([[0.9, 0.1], [0.1, 0.9]]), np.exp(0.3 * rng.standard_normal((hidden_states.END + 2, 2))))
    reached = []
    while not hidden_states.settled(reached):
        counts = hidden_states.expected_counts(seq, model)
        assert counts[-1, 0] == pytest.approx(hidden_states.log_factor(seq, model).sum())
        assert counts[: hidden_states.END + 1].sum() == pytest.approx(len(seq.symbol))
        reached.append(counts[-1, 0] / len(seq.symbol))
        model = hidden_states.updated(counts, share)
    assert len(reached) > 3 and reached[-1] > 0.2
    assert not hidden_states.settled([0.0, 0.0001, 0.0004]) and hidden_states.settled([0.0, 0.3, 0.3001]) and hidden_states.settled([0.3, 0.2, 0.1999])


def test_long_texts_score_alike_however_they_are_cut(monkeypatch):
    rng = np.random.default_rng(11)
    model = hidden_states.HiddenStates(np.full(3, 1 / 3), rng.dirichlet(np.ones(3), 3), rng.random((hidden_states.NEW_WORD + 1, 3)) + 0.1)
    sizes = [700, 0, 5000, 99, 100, 1023, 1024]
    text = np.repeat(np.arange(len(sizes)), sizes)
    seq = hidden_states.sequences(rng.integers(0, hidden_states.END, len(text)), text, len(sizes))
    found = []
    for lead in (0, 100, hidden_states.LEAD, 10_000):
        monkeypatch.setattr(hidden_states, "LEAD", lead)
        found.append(hidden_states.log_factor(seq, model))
    assert all(f == pytest.approx(found[-1]) for f in found)


def test_forward_recursion_sums_over_all_paths():
    """Segment matrices give the same likelihood as the plain recursion, for texts longer than a segment as well."""
    rng = np.random.default_rng(8)
    k = 3
    model = hidden_states.HiddenStates(np.full(k, 1 / k), rng.dirichlet(np.ones(k), k), rng.random((hidden_states.NEW_WORD + 1, k)) + 0.1)
    sizes = [0, 1, 500, 127, 128]
    text = np.repeat(np.arange(len(sizes)), sizes)
    seq = hidden_states.sequences(rng.integers(0, hidden_states.END, len(text)), text, len(sizes))
    got = hidden_states.log_factor(seq, model)
    for i in range(len(sizes)):
        state, total = model.start, 0.0
        for s in seq.symbol[seq.text == i]:
            state = (state @ model.move) * model.factor[s]
            total += math.log10(state.sum())
            state = state / state.sum()
        assert got[i] == pytest.approx(total)
