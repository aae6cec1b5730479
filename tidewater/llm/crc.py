"""CRC-32 of many byte runs at once, by a table of byte contributions per position.

CRC-32 is linear: the sum of a run is the XOR of what each byte adds at its distance
from the end, and a constant for the length.  Runs longer than the table are cut into
blocks from their end, and the blocks' sums are folded one after another.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

# Bytes that the table covers, a power of two.
BLOCK = 64

# Sum of so many zero bytes.
_ZEROS = np.array([crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
# What a byte adds at a distance from the end of its run.
_PLACES = np.array([[crc32(bytes([b]) + bytes(d)) ^ int(_ZEROS[d + 1]) for b in range(256)] for d in range(BLOCK)], np.uint32).ravel()
# What each byte of an earlier sum becomes when one more block follows.
_FOLDS = np.array([[crc32(bytes(BLOCK), b << 8 * k) ^ int(_ZEROS[BLOCK]) for b in range(256)] for k in range(4)], np.uint32)


def run_crc32(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for each pair; runs may overlap, and none may be empty."""
    if not len(start):
        return np.zeros(0, np.uint32)
    length = end - start
    total = np.cumsum(length)
    at = np.arange(total[-1])
    byte = data[at + np.repeat(end - total, length)]
    place = (np.repeat(total - 1, length) - at) & (BLOCK - 1)
    added = _PLACES[(place << 8) | byte]
    begin = total - length
    folded = length > BLOCK
    if folded.any():
        begin = np.union1d(begin, np.flatnonzero(place == BLOCK - 1))
    sums = np.bitwise_xor.reduceat(added, begin) ^ _ZEROS[np.diff(np.append(begin, total[-1]))]
    if not folded.any():
        return sums
    blocks = (length - 1) // BLOCK + 1
    first = np.cumsum(blocks) - blocks
    out = sums[first]
    for i in range(1, int(blocks.max())):
        more = np.flatnonzero(blocks > i)
        before = out[more]
        out[more] = sums[first[more] + i]
        for k in range(4):
            out[more] ^= _FOLDS[k][before >> np.uint32(8 * k) & np.uint32(255)]
    return out
