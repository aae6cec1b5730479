"""Benchmark questions and answers inside training documents.

The words of all benchmark items are cut into windows.  One Aho-Corasick automaton
holds every window, and each text is read once, whatever the number of windows.  Case,
punctuation and white space make no difference; what is found is mapped back to the
characters of the original text.

The automaton has to fit in a task.  Windows beyond ``AUTOMATON_CHARS`` characters are
dealt to several automata, which read the texts one after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.terms import Terms, terms
from tidewater.llm.words import Text, slices
from tidewater.sources.tables import store

WINDOW = 10
AUTOMATON_CHARS = 8_000_000
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PASSAGE = ["first", "last", "start", "end"]
FOUND = f"n_words long, passages array<struct<{', '.join(f'{name}: int' for name in PASSAGE)}>>, items array<string>"


def item_windows(items: DataFrame, id_column: str = "item_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """``window, n_words, items``: every run of ``size`` terms, or all terms of a shorter item, with the ids of its items."""
    lower = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    own = items.select(F.col(id_column).cast("string").alias("item"), F.regexp_extract_all(lower, F.lit(TERM_PATTERN), F.lit(0)).alias("terms")).where(F.size("terms") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - size + 1, F.lit(1)))
    cut = own.select("item", F.explode(F.transform(starts, lambda i: F.slice("terms", i, size))).alias("terms"))
    return cut.groupBy(F.array_join("terms", " ").alias("window"), F.size("terms").alias("n_words")).agg(F.collect_set("item").alias("items"))


@lru_cache(maxsize=1)
def _automaton(windows: tuple[str, ...]) -> ahocorasick.Automaton:
    """Each window stands between spaces, so that it only matches whole terms."""
    built = ahocorasick.Automaton()
    built.add_word("\0", 0)  # terms hold no such character; an automaton needs a word
    for i, window in enumerate(windows):
        built.add_word(f" {window} ", i)
    built.make_automaton()
    return built


def _merged(part: Text, own: Terms, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Passages covered by terms ``first`` to ``last``, in order: how many end before each text, and their four values."""
    change = np.bincount(first, minlength=len(own.text) + 1) - np.bincount(last + 1, minlength=len(own.text) + 1)
    hit = np.cumsum(change)[:-1] > 0
    joined = hit[1:] & hit[:-1] & (own.text[1:] == own.text[:-1])
    begin = np.flatnonzero(hit & ~np.append(False, joined)[: len(hit)])
    end = np.flatnonzero(hit & ~np.append(joined, False)[: len(hit)])
    owner = own.text[begin]
    chars = np.append(0, np.cumsum(part.data & 0xC0 != 0x80))
    origin, term = chars[part.offsets[owner]], np.searchsorted(own.text, owner)
    values = [begin - term, end - term, chars[own.source_start[begin]] - origin, chars[own.source_end[end]] - origin]
    return np.searchsorted(owner, np.arange(len(part.offsets))), values


def _scan(text: Column, known: Column | None, windows: tuple[str, ...], n_words: np.ndarray, items: list[list[str]]) -> Column:
    """Passages and items that one automaton finds, together with those already ``known``."""

    def found(texts: pa.Array, before: pa.StructArray | None) -> pa.StructArray:
        automaton = _automaton(windows)
        totals, ends, values, names, done = [], [np.zeros(1, np.int64)], [], [], 0
        for part in slices(texts):
            own, n = terms(part), len(part.offsets) - 1
            matches = np.array(list(automaton.iter(own.data.tobytes().decode())), np.int64).reshape(-1, 2)
            begins = np.flatnonzero(own.data & 0xC0 != 0x80) if len(matches) else matches[:, 0]
            last = np.searchsorted(own.end, begins[matches[:, 0]])
            first = last - n_words[matches[:, 1]] + 1
            named = [set() for _ in range(n)]
            for i, window in np.unique(np.stack([own.text[first], matches[:, 1]]), axis=1).T.tolist():
                named[i].update(items[window])
            if before is not None:
                rows = before.slice(done, n)
                for own_names, more in zip(named, rows.field("items").to_pylist()):
                    own_names.update(more)
                passages = rows.field("passages")
                term = np.repeat(np.searchsorted(own.text, np.arange(n)), pc.list_value_length(passages).to_numpy())
                flat = passages.flatten()
                first, last = (np.concatenate([x, term + flat.field(name).to_numpy()]) for x, name in ((first, "first"), (last, "last")))
            place, runs = _merged(part, own, first, last)
            totals.append(np.bincount(own.text, minlength=n))
            ends.append(place[1:] + ends[-1][-1])
            values.append(runs)
            names += map(sorted, named)
            done += n
        flat = [pa.array(np.concatenate([np.zeros(0, np.int64), *column]), pa.int32()) for column in zip([np.zeros(0, np.int64)] * 4, *values)]
        passages = pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.StructArray.from_arrays(flat, PASSAGE))
        total = pa.array(np.concatenate([np.zeros(0, np.int64), *totals]), pa.int64())
        return pa.StructArray.from_arrays([total, passages, pa.array(names, pa.list_(pa.string()))], ["n_words", "passages", "items"])

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield found(texts, None)

    @F.arrow_udf(FOUND)
    def scan_again(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            yield found(texts, before)

    return scan(text) if known is None else scan_again(text, known)


def benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    work: str,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    size: int = WINDOW,
) -> DataFrame:
    """``id, n_words, n_hit, passages, items`` for every row.

    A passage is a run of terms that windows of ``items`` cover: the numbers of its
    ``first`` and ``last`` term, and its ``start`` and ``end`` in characters of the text.
    ``n_hit`` counts the terms in passages, and ``items`` are the ids of the items with a
    window in the text, as sorted strings.  NULL and empty texts have no terms, and items
    without an id are found but not named.  ``work`` is a new folder.
    """
    windows = store(item_windows(items, item_id, item_text, size), f"{work}/windows")
    chars = windows.agg(F.sum(F.length("window") + 2)).first()[0] or 0
    n = chars // AUTOMATON_CHARS + 1
    rows, known = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")), None
    for i in range(n):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(n)) == i).orderBy("window").toArrow()
        found = _scan(F.col("text"), known, tuple(own["window"].to_pylist()), own["n_words"].to_numpy(), own["items"].to_pylist())
        rows, known = rows.select("id", "text", found.alias("found")), F.col("found")
        if i < n - 1:
            rows = store(rows, f"{work}/scan{i}")
    n_hit = F.aggregate("found.passages", F.lit(0).cast("long"), lambda total, p: total + p["last"] - p["first"] + 1)
    return rows.select("id", "found.n_words", n_hit.alias("n_hit"), "found.passages", "found.items")
