"""Spelling variants: words one letter apart, and the common form that each belongs to.

Two words are near if one inserted, deleted or replaced letter parts them.  Near words
agree on everything before the changed letter and everything after it, so words meet in
groups that share both.  Within a group, an index holds one bit set of words for each
position and letter.  For every word of the group, the index yields all words that match
so far without an error and those with one, letter by letter and many words at a time.

A group's changed letter lies in a stretch of letters: at first half of a word.  The
stretch of a crowded group is halved until the group is small or the stretch is one
letter, which leaves no more words than there are letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.linking import whole_keys
from tidewater.llm.terms import LOWER
from tidewater.llm.words import Text, hashes, slices, spans
from tidewater.sources.tables import store

MIN_LENGTH = 7
MIN_USES = 2
RATIO = 10
# A group with more words is cut.
CROWDED = 2048
# About so many words share one index, unless their group alone has more.
SET_ROWS = 512
_FIRST_BIT = np.array([8 - n.bit_length() for n in range(256)])


def letter_runs(text: Text) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of each run of A-Z, a-z and U+00C0 to U+00FF; the latter take two bytes, the first always C3."""
    lower = LOWER[text.data]
    lead = lower == 0xC3
    inside = ((lower >= 97) & (lower <= 122)) | lead
    inside[1:] |= lead[:-1]
    return spans(text, ~inside)


def joined(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all runs one after another, and where each ends."""
    length = end - start
    total = np.cumsum(length)
    return data[np.arange(length.sum()) + np.repeat(end - total, length)], total


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """``word, n``: uses of each word of ``min_length`` letters or more, with A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                runs = letter_runs(part)
                letters = np.append(0, np.cumsum(part.data & 0xC0 != 0x80))
                runs = runs._make(x[letters[runs.end] - letters[runs.start] >= min_length] for x in runs)
                _, first, n = np.unique(hashes(part, runs, lower=True), return_index=True, return_counts=True)
                data, ends = joined(LOWER[part.data], runs.start[first], runs.end[first])
                offsets = np.append(0, ends).astype(np.int32)
                words = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data))
                yield pa.RecordBatch.from_arrays([words, pa.array(n)], ["word", "n"])

    return docs.select(F.col(text)).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _groups(rows: DataFrame) -> DataFrame:
    """Add the group's ``key``, the letters of the stretch and the letter after it.

    ``size`` is the length of the longer word of a pair, and the changed letter is one of
    its letters from ``a`` to before ``b``.
    """
    after = F.length("word") - (F.col("size") - F.col("b")) + 1
    key = F.xxhash64("size", "a", "b", F.substring("word", F.lit(1), F.col("a")), F.substring("word", after, F.col("size")))
    return rows.select("word", "n", "size", "a", "b", key.alias("key"), F.substring("word", F.col("a") + 1, after - F.col("a") - 1).alias("middle"), F.substring("word", after, F.lit(1)).alias("next"))


def _stretch(a, b):
    return F.struct(a.cast("int").alias("a"), b.cast("int").alias("b"))


def _grouped(vocabulary: DataFrame, work: str) -> DataFrame:
    half = F.floor(F.col("size") / 2)
    sizes = vocabulary.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size"))
    rows = _groups(sizes.select("*", F.inline(F.array(_stretch(F.lit(0), half), _stretch(half, F.col("size"))))))
    turn = 0
    while True:
        crowded = store(rows.where("b - a > 1").groupBy("key").count().where(F.col("count") > CROWDED).select("key", F.lit(True).alias("crowded")), f"{work}/crowded{turn}")
        if crowded.isEmpty():
            return rows
        middle = F.floor((F.col("a") + F.col("b")) / 2)
        whole, cut = F.array(_stretch(F.col("a"), F.col("b"))), F.array(_stretch(F.col("a"), middle), _stretch(middle, F.col("b")))
        split = F.when(F.col("crowded") & (F.col("b") - F.col("a") > 1), cut).otherwise(whole)
        dealt = rows.join(crowded, "key", "left").select("word", "n", "size", F.inline(split))
        rows = store(_groups(dealt), f"{work}/groups{turn}")
        turn += 1


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as bit sets in 64-bit words."""
    packed = np.packbits(flags, axis=-1)
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def near_words(group: np.ndarray, middle: list[str], after: list[str], width: np.ndarray) -> np.ndarray:
    """A bit set per word: the words of its group that are near it and belong to this stretch.

    ``middle`` holds the letters of the stretch, whose full ``width`` only the longer word
    of a pair fills.  Pairs of two shorter words belong to another group.  If a letter can
    be taken from several places of a run of equal letters, the last place counts.
    """
    n, longest = len(middle), max(map(len, middle))
    # Two columns of zeros stand for the end of every word.
    letters = np.array([*middle, "x" * (longest + 2)]).view(np.uint32).reshape(n + 1, -1)[:-1]
    following = np.array([ord(x) if x else 0xFFFFFFFF for x in after], np.uint32)
    alphabet, codes = np.unique(np.column_stack([letters, following]), return_inverse=True)
    codes = codes.reshape(n, -1)
    codes, following = codes[:, :-1], codes[:, -1]
    numbers = np.arange(len(alphabet) + 1)[:, None]  # the last number stands for no letter
    index = lambda place: _bits(codes[:, place] == numbers)

    none = _bits(group[:, None] == group)
    start, one_replaced, one_more, one_less, elsewhere = none, *(np.zeros_like(none) for _ in range(4))
    before, here = np.zeros((len(numbers), none.shape[1]), np.uint64), index(0)
    for i in range(longest + 1):
        later = index(i + 1)
        letter = codes[:, i]
        same = here[letter]
        one_less = (one_less & before[letter]) | none
        one_more = (one_more | none) & later[letter]
        one_replaced = (one_replaced & same) | (none & ~same)
        ended = np.where(letter == 0, following, np.where(letter == following, 0, len(alphabet)))
        elsewhere |= none & here[ended]
        none = none & same
        before, here = here, later
    short = np.char.str_len(middle) < width
    found = (one_less | one_more | one_replaced) & ~none & ~elsewhere
    found[short] &= ~_bits(short)
    return found & start


def _compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """For each word with near words in its group: how many, and the most used of them."""
    key = table["key"].to_numpy()
    alone = np.append(True, key[1:] != key[:-1])
    table = table.filter(pa.array(~(alone & np.append(alone[1:], True))))
    width = table["b"].to_numpy().astype(np.int64) - table["a"].to_numpy()
    scale = np.ceil(np.log2(width)).astype(int)
    for own in np.unique(scale):  # so that one very long word does not widen the rows of all others
        alike = table.filter(pa.array(scale == own)).combine_chunks()
        key = alike["key"].to_numpy()
        ends = np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key))
        start = 0
        while start < len(key):
            end = int(ends[max(np.searchsorted(ends, start + SET_ROWS, "right") - 1, np.searchsorted(ends, start, "right"))])
            yield _most_used(alike.slice(start, end - start), key[start:end], width[scale == own][start:end])
            start = end


def _most_used(part: pa.Table, key: np.ndarray, width: np.ndarray) -> pa.RecordBatch:
    found = near_words(key, part["middle"].to_pylist(), part["next"].to_pylist(), width)
    count = np.bitwise_count(found).sum(axis=1)
    some = np.flatnonzero(count)
    octets = found[some].view(np.uint8)
    first = np.argmax(octets != 0, axis=1)
    best = part.take(pa.array(first * 8 + _FIRST_BIT[octets[np.arange(len(some)), first]]))
    columns = [part["word"].take(pa.array(some)), pa.array(count[some].astype(np.int64)), best["n"], best["word"]]
    return pa.RecordBatch.from_arrays([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns], ["word", "n_near", "form_n", "form"])


def _roots(forms: DataFrame, work: str) -> DataFrame:
    """``word, root`` for every word with a form; the way left to the root halves with each turn."""
    links = store(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), f"{work}/roots0")
    turn = 1
    while not links.where("open").isEmpty():
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = store(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")), f"{work}/roots{turn}")
        turn += 1
    return links.select("word", "root")


def spelling_variants(docs: DataFrame, work: str, text: str = "text", min_length: int = MIN_LENGTH, min_uses: int = MIN_USES, ratio: int = RATIO) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every word of enough letters and uses in all texts.

    ``n`` counts the uses and ``n_near`` the near words.  ``form`` is the near word of most
    uses (of equals, the first by code point) if it has at least ``ratio`` times those of
    the word, and NULL otherwise.  ``root`` is where following the forms ends: the word
    itself if it has none.  NULL and empty texts have no words.  ``work`` is a new folder.
    """
    vocabulary = store(word_counts(docs, text, min_length).where(F.col("n") >= min_uses), f"{work}/words")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "key", SET_ROWS):
            yield from _compared(table)

    ordered = _grouped(vocabulary, work).select("key", "a", "b", "middle", "next", "word", "n").repartition("key").sortWithinPartitions("key", F.col("n").desc(), "word")
    pairs = ordered.mapInArrow(compare, "word string, n_near long, form_n long, form string")
    near = pairs.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("most"))
    known = F.when(-F.col("most.less") >= ratio * F.col("n"), F.col("most"))
    chosen = vocabulary.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), known["form"].alias("form"), (-known["less"]).alias("form_n"))
    chosen = store(chosen, f"{work}/forms")
    roots = _roots(chosen.where("form is not null"), work)
    return chosen.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
