"""Lower-case terms of Arrow text columns, joined by single spaces in one buffer per slice.

A term is a run of ASCII letters and digits and of any characters beyond ASCII, with
A-Z in lower case.  Case, punctuation and white space between terms make no difference.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tidewater.llm.words import Text, spans

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_TERM = np.zeros(256, bool)
IS_TERM[48:58] = IS_TERM[97:123] = IS_TERM[128:] = True


class Terms(NamedTuple):
    """Joined terms of a slice; for each term its text, its place there and its place in ``data``.

    Every term has a space on either side, and a line break parts the texts.
    """

    data: np.ndarray
    text: np.ndarray
    source_start: np.ndarray
    source_end: np.ndarray
    start: np.ndarray
    end: np.ndarray


def terms(text: Text) -> Terms:
    lower = LOWER[text.data]
    inside = IS_TERM[lower]
    found = spans(text, ~inside)
    length = found.end - found.start
    first = np.ones(len(length), bool)
    first[1:] = found.text[1:] != found.text[:-1]
    end = np.cumsum(length + 1 + 2 * first)
    start = end - length
    data = np.full(int(end[-1]) + 1 if len(end) else 0, 32, np.uint8)
    own = np.flatnonzero(inside)
    data[own + np.repeat(start - found.start, length)] = lower[own]
    data[start[first] - 2] = 10
    return Terms(data, found.text, found.start, found.end, start, end)
