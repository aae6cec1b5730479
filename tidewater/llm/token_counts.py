"""Exact token counts for texts of any length.

The tokenizer never joins characters across ASCII white space, so every such gap
is a boundary that no context can move.  Ordinary texts are counted word by word,
and each different word is encoded once.  Huge texts are encoded in overlapping
chunks with offsets, so that the encodings of one chunk are all that memory holds.
Two chunks are spliced at a gap in their overlap at which both encodings begin a
token.  If there is none, the overlap is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from tidewater.llm.words import slices

CHUNK = 50_000
OVERLAP = 256
KNOWN_WORDS = 400_000
_GAPS = frozenset(" \t\n\v\f\r")


@lru_cache(maxsize=4)
def _loaded(model: str) -> tuple[Tokenizer, dict[bytes, int]]:
    """The tokenizer and the counts of words met so far, for as long as the worker lives."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker for each core
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def spliced_starts(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[int]:
    """Where each token of ``text`` begins, from overlapping chunks."""

    def encoded(first: int, last: int) -> list[int]:
        return [first + a for a, _ in tokenizer.encode(text[first:last], add_special_tokens=False).offsets]

    out: list[int] = []
    first, end = 0, min(len(text), chunk + overlap)
    own = encoded(first, end)
    while end < len(text):
        size, gap = overlap, None
        while gap is None:
            begin = max(first + 1, end - size)
            after = min(len(text), begin + chunk + size)
            following = encoded(begin, after)
            shared = set(own).intersection(following)
            gap = next((p for p in range(begin + 1, end) if text[p - 1] in _GAPS and p in shared), None)
            if gap is None:
                size *= 4
                if begin == first + 1:
                    end = min(len(text), end + size)
                    own = encoded(first, end)
                    if end == len(text):
                        return out + own
        out += [p for p in own if p < gap]
        own, first, end = [p for p in following if p >= gap], gap, after
    return out + own


def token_count(text: Column, tokenizer_json: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Column:
    """Number of tokens that the tokenizer file gives for the whole text, without added begin or end tokens.

    NULL and empty texts have none.  The file must describe a tokenizer that never
    joins text across white space; it is read here once and sent to the tasks.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        model = file.read()

    @F.arrow_udf(LongType())
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer, known = _loaded(model)
        for batch in batches:
            out: list[int] = []
            for part in slices(batch):
                whole, ends = part.data.tobytes(), part.offsets.tolist()
                texts = [whole[a:b] for a, b in zip(ends, ends[1:])]
                split = [[] if len(t) > chunk else t.split() for t in texts]
                if len(known) > KNOWN_WORDS:
                    known.clear()
                new = list({w for words in split for w in words if w not in known})
                for at in range(0, len(new), 10_000):
                    some = new[at : at + 10_000]
                    found = tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
                    known.update(zip(some, map(len, found)))
                out += [len(spliced_starts(tokenizer, t.decode(), chunk, overlap)) if len(t) > chunk else sum(map(known.__getitem__, w)) for t, w in zip(texts, split)]
            yield pa.array(np.array(out, np.int64))

    return counts(text)
