"""Exact text likelihood under a hidden Markov language model.

A smoothed count of every word gives each token its base probability.  Hidden
states then shift it: in each state, a word is more or less likely than on average.
Every word has factors of its own, in a table that grows with the vocabulary like the
word counts.  Classes of words, formed by hash, only serve to find the states: the
last pass of Baum-Welch counts how often each state uses each single word.

Every round of Baum-Welch covers all training texts, and rounds go on until their
likelihood settles.  Every partition adds up its expected counts, and only their sums
leave the tasks.  The forward recursion is exact.  It reads the beginnings of many texts
side by side; what a long text has beyond that is cut into segments, each segment becomes
one scaled matrix, and a text's matrices are applied in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.chunks import in_chunks
from tidewater.llm.words import hashes, slices, words
from tidewater.sources.tables import store

STATES = 6
CLASS_BITS = 14
END = 1 << CLASS_BITS
NEW_WORD = END + 1
SEGMENT = 128
LEAD = 1024
#: Least gain of a round, in log10 likelihood per token, that calls for another one.
LEAST_GAIN = 0.001
TASKS_PER_CORE = 2


class HiddenStates(NamedTuple):
    """Start and transition probabilities, and per symbol and state the factor on a token's base probability.

    The last two symbols are the end of a text and a new word."""

    start: np.ndarray
    move: np.ndarray
    factor: np.ndarray


class Sequences(NamedTuple):
    """Symbols of several texts in order, each text closed by its end, and the text of every symbol."""

    symbol: np.ndarray
    text: np.ndarray
    n_texts: int


def word_class(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def sequences(symbol: np.ndarray, text: np.ndarray, n_texts: int, end: int = END) -> Sequences:
    """Add each text's end, empty texts included."""
    ends = np.cumsum(np.bincount(text, minlength=n_texts))
    return Sequences(np.insert(symbol, ends, end), np.insert(text, ends, np.arange(n_texts)), n_texts)


def _segments(seq: Sequences) -> tuple[np.ndarray, np.ndarray]:
    """First symbol and length of each segment, in order."""
    begin = np.searchsorted(seq.text, np.arange(seq.n_texts))
    first = np.flatnonzero((np.arange(len(seq.symbol)) - begin[seq.text]) % SEGMENT == 0)
    return first, np.diff(np.append(first, len(seq.symbol)))


def expected_counts(seq: Sequences, model: HiddenStates) -> np.ndarray:
    """One Baum-Welch step: expected uses of each symbol by state, then transitions, then starts.

    The last row begins with the log10 likelihood of all texts over their base probability.
    Segments count as sequences of their own, which bounds the number of steps.
    """
    k, end = len(model.start), len(model.factor) - 2
    first, length = _segments(seq)
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    active = np.searchsorted(-length, -np.arange(length.max(initial=0)), "left")
    begin = np.append(0, np.cumsum(active))
    step = [slice(*ends) for ends in zip(begin, begin[1:])]
    symbol = np.concatenate([np.zeros(0, np.int64), *[seq.symbol[first[:a] + t] for t, a in enumerate(active)]])
    likely = model.factor.take(symbol, axis=0)
    alpha = np.empty_like(likely)
    back = model.move.T.copy()
    starts = before = np.broadcast_to(model.start, (len(first), k))
    out = np.zeros((end + 1 + k + 2, k))
    for t, a in enumerate(active):
        before = np.matmul(before[:a], model.move, out=alpha[step[t]])
        before *= likely[step[t]]
        # Segments are scaled to a sum of one every few steps, and where they end.
        going_on = 0 if t % 8 == 7 or t + 1 == len(active) else active[t + 1]
        if going_on < a:
            scale = before[going_on:].sum(axis=1, keepdims=True)
            before[going_on:] /= scale
            likely[step[t]][going_on:] /= scale
            out[-1, 0] += np.log10(scale).sum()
    beta, moved = np.ones((0, k)), np.zeros((k, k))
    for t in range(len(active) - 1, -1, -1):
        if len(beta) < active[t]:
            beta = np.concatenate([beta, np.ones((active[t] - len(beta), k))])
        ahead = likely[step[t]] * beta
        before = alpha[step[t - 1]][: active[t]] if t else starts
        moved += before.T @ ahead
        alpha[step[t]] *= beta
        beta = ahead @ back
    out[end + 1 : -2] = model.move * moved
    out[-2] = (model.start * beta).sum(axis=0)
    for s in range(k):
        out[: end + 1, s] = np.bincount(symbol, alpha[:, s], end + 1)
    return out


def updated(counts: np.ndarray, share: np.ndarray) -> HiddenStates:
    """The model that expected counts give; ``share`` is the base probability of each class."""
    k = counts.shape[1]
    uses, moves, starts = counts[: END + 1], counts[END + 1 : -2] + 1.0, counts[-2] + 1.0
    smooth = uses + END * share[:, None]
    smooth *= share.sum() / smooth.sum(axis=0)
    factor = np.ones((END + 2, k))
    factor[: END + 1] = np.where(share[:, None] > 0, smooth / np.where(share > 0, share, 1)[:, None], 1.0)
    return HiddenStates(starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), factor)


def _after_lead(seq: Sequences, model: HiddenStates) -> tuple[np.ndarray, np.ndarray]:
    """State of each text after its first ``LEAD`` symbols, and their log10 factor."""
    begin = np.searchsorted(seq.text, np.arange(seq.n_texts + 1))
    order = np.argsort(-np.diff(begin), kind="stable")
    begin, length = begin[order], np.diff(begin)[order]
    state, total = np.tile(model.start, (seq.n_texts, 1)), np.zeros(seq.n_texts)
    steps = min(LEAD, int(length.max(initial=0)))
    for t, a in enumerate(np.searchsorted(-length, -np.arange(steps), "left")):
        state[:a] = (state[:a] @ model.move) * model.factor.take(seq.symbol[begin[:a] + t], axis=0)
        if t % 8 == 7 or t == steps - 1:
            top = state.sum(axis=1)
            state /= top[:, None]
            total += np.log10(top)
    place = np.argsort(order)
    return state[place], total[place]


def log_factor(seq: Sequences, model: HiddenStates) -> np.ndarray:
    """For each text, log10 of its likelihood over its base probability, summed over all state paths."""
    k = len(model.start)
    state, total = _after_lead(seq, model)
    begin = np.searchsorted(seq.text, np.arange(seq.n_texts))
    rest = np.arange(len(seq.symbol)) - begin[seq.text] >= LEAD
    seq = Sequences(seq.symbol[rest], seq.text[rest], seq.n_texts)
    first, length = _segments(seq)
    order = np.argsort(-length, kind="stable")
    matrix = np.broadcast_to(np.eye(k), (len(first), k, k)).copy()
    scale = np.zeros(len(first))
    for t in range(int(length.max(initial=0))):
        a = int(np.searchsorted(-length[order], -t, "left"))
        matrix[:a] = (matrix[:a].reshape(-1, k) @ model.move).reshape(a, k, k) * model.factor[seq.symbol[first[order[:a]] + t]][:, None]
        if t % 8 == 7 or t == length.max() - 1:
            top = matrix.max(axis=(1, 2))
            matrix /= top[:, None, None]
            scale += np.log10(top)
    place = np.empty(len(first), np.int64)
    place[order] = np.arange(len(first))
    begin = np.searchsorted(seq.text[first], np.arange(seq.n_texts + 1))
    for j in range(int(np.diff(begin).max(initial=0))):
        own = np.flatnonzero(np.diff(begin) > j)
        at = place[begin[own] + j]
        ahead = np.einsum("ij,ijk->ik", state[own], matrix[at])
        top = ahead.sum(axis=1)
        state[own] = ahead / top[:, None]
        total[own] += np.log10(top) + scale[at]
    return total


def _sequences_of(column: pa.Array | pa.ChunkedArray) -> Iterator[Sequences]:
    for part in slices(column):
        found = words(part)
        yield sequences(word_class(hashes(part, found, lower=True)), found.text, len(part.offsets) - 1)


def _word_counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [hashes(part, words(part), lower=True) for part in slices(batch["text"])]
            own, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _table(rows: DataFrame, states: int) -> np.ndarray:
    """Sum of the expected counts of all partitions; its size is fixed."""
    out = np.zeros((END + 1 + states + 2, states))
    for row, *values in rows.groupBy("row").agg(*[F.sum(f"s{i}") for i in range(states)]).collect():
        out[row] = values
    return out


def settled(likelihoods: list[float]) -> bool:
    """Whether the last round gained little.  Gains that still grow mean that the states have only begun to differ."""
    gains = np.diff(likelihoods[-3:])
    return len(gains) == 2 and gains[1] < LEAST_GAIN and gains[1] <= max(0, gains[0])


def _fit(texts: DataFrame, share: np.ndarray, states: int, rounds: int | None) -> HiddenStates:
    """States and factors per class, after ``rounds`` over all texts or as many as it takes."""
    names = [f"s{i}" for i in range(states)]
    schema = "row int, " + ", ".join(f"{s} double" for s in names)
    # Each task sends a whole table, so their number follows the cluster and not the texts.
    texts = texts.coalesce(TASKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism)
    rng = np.random.default_rng(3)
    move = np.full((states, states), 0.05 / max(1, states - 1))
    np.fill_diagonal(move, 0.95)
    model = HiddenStates(np.full(states, 1 / states), move, np.exp(0.3 * rng.standard_normal((END + 2, states))))
    likelihoods: list[float] = []
    while len(likelihoods) < rounds if rounds is not None else not settled(likelihoods):

        def step(batches: Iterator[pa.RecordBatch], model: HiddenStates = model) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((END + 1 + states + 2, states))
            for batch in batches:
                for seq in _sequences_of(batch["text"]):
                    counts += expected_counts(seq, model)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts), dtype=np.int32)), *map(pa.array, counts.T.copy())], ["row", *names])

        counts = _table(texts.mapInArrow(step, schema), states)
        likelihoods.append(counts[-1, 0] / counts[: END + 1].sum())
        model = updated(counts, share)
    return model


def _word_uses(texts: DataFrame, model: HiddenStates, work: str) -> tuple[DataFrame, HiddenStates, np.ndarray]:
    """``word, n, s0, s1...``: how often each state uses each word; the model after this pass, and each state's share of all tokens.

    The returned model has factors for the end of a text and for new words only.
    """
    k = len(model.start)
    names = [f"s{i}" for i in range(k)]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((k + 2, k))
        as_rows = lambda row, word, counts: pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), pa.array(word, pa.int64()), *map(pa.array, counts.T.copy())], ["row", "word", *names])
        for batch in batches:
            for part in slices(batch["text"]):
                found = words(part)
                own, symbol = np.unique(hashes(part, found, lower=True), return_inverse=True)
                local = model._replace(factor=np.concatenate([model.factor[word_class(own)], model.factor[END:]]))
                counts = expected_counts(sequences(symbol, found.text, len(part.offsets) - 1, len(own)), local)
                rest += counts[len(own) : -1]
                yield as_rows(np.zeros(len(own)), own.view(np.int64), counts[: len(own)])
        yield as_rows(np.arange(1, k + 3), np.zeros(k + 2), rest)

    found = texts.mapInArrow(step, "row int, word long, " + ", ".join(f"{s} double" for s in names))
    uses = found.groupBy("row", "word").agg(*[F.sum(s).alias(s) for s in names])
    n = F.round(sum(F.col(s) for s in names)).cast("long").alias("n")
    uses = store(uses.select("row", "word", n, *names), f"{work}/uses")
    sums = np.zeros((k + 3, k))
    for row, *values in uses.groupBy("row").agg(*[F.sum(s) for s in names]).collect():
        sums[row] = values
    mass = (sums[0] + sums[1]) / (sums[0] + sums[1]).sum()
    moves, starts = sums[2:-1] + 1.0, sums[-1] + 1.0
    factor = np.stack([word_factor(sums[1], sums[1].sum(), mass), np.ones(k)])
    return uses.where("row = 0").select("word", "n", *[F.col(s).cast("float") for s in names]), HiddenStates(starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), factor), mass


def word_factor(uses: np.ndarray, n: np.ndarray | float, mass: np.ndarray) -> np.ndarray:
    """Factor on the base probability by state; the one use that smoothing adds to ``n`` is dealt out by the states' ``mass``."""
    return (uses + mass) / (mass * (n + 1))


def scored(docs: DataFrame, training: DataFrame, work: str, id_column: str = "doc_id", text: str = "text", states: int = STATES, rounds: int | None = None) -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Tokens are the words of the text with A-Z in lower case, and one end.  Both scores
    are log10 probabilities of the whole text: ``base_score`` by add-one word counts of
    ``training``, ``score`` by the hidden Markov model on top.  NULL texts are empty.
    Counts and every round of Baum-Welch cover all of ``training``, and each word has its own factors.  Rounds end when the
    likelihood settles, or after ``rounds``.  Words are told apart by 64-bit hashes.  Without
    training texts both scores are zero.  ``work`` is a new folder.
    """
    texts = training.select(F.col(text).alias("text"))
    n_texts = texts.count()
    counts = store(_word_counts(texts), f"{work}/words")
    classes = counts.groupBy(F.shiftrightunsigned("word", 64 - CLASS_BITS).alias("class")).agg(F.sum("n"), F.count(F.lit(1))).collect()
    n_tokens = sum(n for _, n, _ in classes) + n_texts
    places = float(n_tokens + sum(v for _, _, v in classes) + (n_texts > 0) + 1)
    share = np.zeros(END + 1)
    for c, n, v in classes:
        share[c] = (n + v) / places
    share[END] = (n_texts + 1) / places
    if n_texts:
        uses, model, mass = _word_uses(texts, _fit(texts, share, states, None if rounds is None else rounds - 1), work)
    else:
        uses, model, mass = counts.withColumn("s0", F.col("n").cast("float")), HiddenStates(np.ones(1), np.ones((1, 1)), np.ones((2, 1))), np.ones(1)
    by_state = [c for c in uses.columns if c not in ("word", "n")]

    rows = in_chunks(docs, id_column, text)

    def different(table: pa.Table) -> pa.Table:
        own = np.unique(np.concatenate([np.zeros(0, np.uint64), *[np.unique(hashes(part, words(part), lower=True)) for part in slices(table["text"])]]))
        return pa.table({"chunk": np.full(len(own), table["chunk"][0].as_py(), np.int32), "word": own.view(np.int64)})

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        word = known["word"].to_numpy().view(np.uint64)
        order = np.argsort(word)
        word, n_uses = np.append(word[order], np.uint64(2**64 - 1)), np.append(known["n"].to_numpy()[order], 0)
        own = np.stack([known[s].to_numpy()[order] for s in by_state], axis=1).astype(np.float64)
        local = model._replace(factor=np.concatenate([word_factor(own, n_uses[:-1, None], mass), model.factor]))
        out = [np.zeros((0, 4))]
        for part in slices(texts["text"]):
            found, n = words(part), len(part.offsets) - 1
            keys = hashes(part, found, lower=True)
            place = np.searchsorted(word, keys)
            count = np.where(word[place] == keys, n_uses[place], 0)
            seq = sequences(np.where(count > 0, place, len(own) + 1), found.text, n, len(own))
            base = np.bincount(found.text, np.log10((count + 1) / places), n) + np.log10((n_texts + 1) / places)
            tokens = np.bincount(found.text, minlength=n) + 1
            out.append(np.stack([tokens, np.bincount(found.text, count > 0, n) + (n_texts > 0), base, base + log_factor(seq, local)], axis=1))
        tokens, seen, base, whole = np.concatenate(out).T
        return pa.table({"id": texts["id"], "n_tokens": tokens.astype(np.int64), "n_known": seen.astype(np.int64), "train_tokens": np.full(len(texts), n_tokens), "base_score": base, "score": whole})

    known = rows.groupBy("chunk").applyInArrow(different, "chunk int, word long").join(uses, "word").select("chunk", "word", "n", *by_state)
    schema = f"id {dict(rows.dtypes)['id']}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(score, schema)
