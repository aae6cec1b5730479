"""Quality rules kept as a bitmask ledger.

Every document is measured once and every rule is evaluated once.  The ledger
stores the measurements and one bit per failed rule, so that a new policy, which
is only a set of rules, needs no second look at any text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.words import IS_SPACE, Text, covered, hashes, mixed, repeated, slices, spans, window_hashes, words

REPEAT_WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stutter", "n_upper", "n_letters"]

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[0xC3:0xF5] = True  # the first byte of a non-ASCII character counts as a letter

#: Rule name and the condition under which a document fails it, in bit order.  Append new rules; never renumber.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 10"),
    ("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    ("repeated_lines", "n_dup_lines > 2 and 100 * n_dup_lines > 30 * n_lines"),
    ("symbols", "10 * n_symbols > n_words"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("shouting", "n_letters >= 20 and 100 * n_upper > 60 * n_letters"),
    ("few_letters", "100 * n_letters < 50 * word_chars"),
    ("stutter", "100 * n_stutter > 20 * n_words"),
]

#: Each policy version is the list of rules that reject a document.
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_words"],
    "v1": [name for name, _ in RULES],
}


def _measure(text: Text) -> np.ndarray:
    """One row for each text, with the columns of MEASURES."""
    n = len(text.offsets) - 1
    found = words(text)
    keys = hashes(text, found)
    start, window = window_hashes(keys, found.text, REPEAT_WINDOW)
    twice = start[repeated(mixed(window ^ mixed(found.text[start].astype(np.uint64))))]
    in_repeat = covered(twice, REPEAT_WINDOW, len(keys))

    stutter = (keys[1:] == keys[:-1]) & (found.text[1:] == found.text[:-1])

    def total(flag: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flag)])[text.offsets])

    space = IS_SPACE[text.data]
    lines = spans(text, text.data == 10)
    filled = np.concatenate([[0], np.cumsum(~space)])
    with_word = filled[lines.end] > filled[lines.start]
    owner = lines.text[with_word]
    line_keys = mixed(hashes(text, lines)[with_word] ^ mixed(owner.astype(np.uint64)))
    first = np.unique(line_keys, return_index=True)[1]
    n_lines = np.bincount(owner, minlength=n)
    return np.stack(
        [
            np.bincount(found.text, minlength=n),
            total(~space & ((text.data & 0xC0) != 0x80)),
            total(_SYMBOL[text.data]),
            n_lines,
            n_lines - np.bincount(owner[first], minlength=n),
            np.bincount(found.text[in_repeat], minlength=n),
            np.bincount(found.text[1:][stutter], minlength=n),
            total(_UPPER[text.data]),
            total(_LETTER[text.data]),
        ],
        axis=1,
    )


@F.arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def _measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        rows = np.concatenate([np.zeros((0, len(MEASURES)), np.int64), *map(_measure, slices(batch))])
        yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T.astype(np.int64)], MEASURES)


def _mask(rules: list[str]) -> int:
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in rules)


def ledger(docs: DataFrame, text: str = "text", column: str = "ledger") -> DataFrame:
    """Add the struct ``column``: every measurement, and ``failed``, with bit i set if rule i rejects the document.

    A NULL text measures as empty and so fails ``few_words``.  Rows are neither
    dropped nor merged, whatever else they hold; an existing ``column`` is replaced.
    """
    measured = docs.withColumn(column, _measures(F.col(text)))
    bits = F.lit(0).cast("long")
    for i, (_, condition) in enumerate(RULES):
        for m in sorted(MEASURES, key=len, reverse=True):
            condition = condition.replace(m, f"`{column}`.{m}")
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn(column, F.col(column).withField("failed", bits))


def passes(policy: str, failed: Column) -> Column:
    """Whether a document with these ``failed`` bits is kept by the policy."""
    return failed.bitwiseAND(F.lit(_mask(POLICIES[policy])).cast("long")) == 0


def ablation(failed: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``rule, n_failed, n_only``.

    ``failed`` has one column of failure bits.  ``n_failed`` counts the documents
    that fail the rule; ``n_only`` counts those that the policy would keep
    without it.  Documents are first counted by bits, of which there are at most
    2 to the number of rules, however many documents there are.
    """
    rules, mask = POLICIES[policy], _mask(POLICIES[policy])
    bits = failed.select(F.col(failed.columns[0]).bitwiseAND(F.lit(mask).cast("long")).alias("bits")).groupBy("bits").agg(F.count(F.lit(1)).alias("n"))
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(_mask([r])).cast("long").alias("bit")) for r in rules]))
    per = bits.select("bits", "n", each.alias("r")).select("r.rule", "n", (F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("fails"), (F.col("bits") == F.col("r.bit")).alias("alone"))
    return per.groupBy("rule").agg(F.sum(F.when(F.col("fails"), F.col("n")).otherwise(0)).alias("n_failed"), F.sum(F.when(F.col("alone"), F.col("n")).otherwise(0)).alias("n_only"))
