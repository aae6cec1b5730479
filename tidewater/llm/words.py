"""Words of Arrow text columns as NumPy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.  Everything here works on the UTF-8 buffer of a whole batch
at once.  Words, lines and word windows are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: The same words as a regular expression, for Spark SQL functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Text(NamedTuple):
    """UTF-8 bytes of several texts and the offset where each begins, plus the end."""

    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Runs of bytes: the text each belongs to, its first byte and the byte after its last."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Text]:
    """The texts in order, in slices of about ``limit`` bytes; a longer text gets a slice of its own.  NULL is empty."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        if not len(chunk):
            continue
        offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(chunk):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            own = offsets[first : last + 1]
            yield Text(data[own[0] : own[-1]], own - own[0])
            first = last


def spans(text: Text, separator: np.ndarray) -> Spans:
    """Maximal runs of bytes outside ``separator`` that stay within one text."""
    n = len(text.data)
    cut = np.zeros(n + 1, bool)
    cut[text.offsets] = True
    inside = ~separator
    before = np.ones(n, bool)
    before[1:] = separator[:-1]
    after = np.ones(n, bool)
    after[:-1] = separator[1:]
    start = np.flatnonzero(inside & (before | cut[:-1]))
    end = np.flatnonzero(inside & (after | cut[1:])) + 1
    return Spans(np.searchsorted(text.offsets, start, "right") - 1, start, end)


def words(text: Text) -> Spans:
    return spans(text, IS_SPACE[text.data])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of values."""
    power, inverse = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mixed((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def hashes(text: Text, of: Spans, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each run's bytes; ``lower`` makes A-Z equal to a-z."""
    return range_hashes((_LOWER_VALUES if lower else _BYTE_VALUES)[text.data], of.start, of.end)


def window_hashes(keys: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``size`` consecutive keys within one text: index of the first key, and a hash."""
    if len(keys) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    start = np.flatnonzero(owner[: len(keys) - size + 1] == owner[size - 1 :])
    return start, range_hashes(keys, start, start + size)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def covered(start: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window of ``size`` that begins at one of ``start``."""
    change = np.bincount(start, minlength=n + size + 1)[: n + size + 1].astype(np.int64)
    change[size:] -= change[:-size].copy() if size else 0
    return np.cumsum(change)[:n] > 0
