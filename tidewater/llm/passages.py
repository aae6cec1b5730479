"""Exact removal of repeated passages by super-k-mer partitioning.

A window is a fixed number of consecutive words.  Its minimiser is the least hash
among the short word sequences inside it, so equal windows have equal minimisers.
Minimisers are counted first; a window can only repeat if its minimiser does.  The
remaining consecutive windows that share a minimiser travel as one packed string
of window hashes to the minimiser's bucket, where sorting finds the repeats.
A minimiser with very many uses would crowd its bucket, so its windows get buckets
of their own.  Within a chunk of texts equal windows travel once.

Words, minimisers and windows are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.chunks import in_chunks
from tidewater.llm.linking import whole_keys
from tidewater.llm.words import Text, covered, hashes, mixed, repeated, slices, window_hashes, words

WINDOW = 35
ANCHOR = 8
CROWDED = 1000
TASK_ROWS = 200_000


def _windows(text: Text, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and hash of every window, and the position of its minimiser among all words of the slice."""
    found = words(text)
    keys = hashes(text, found)
    start, window = window_hashes(keys, found.text, size)
    return start, window, keys


def _minimisers(keys: np.ndarray, start: np.ndarray, size: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of the least short sequence in each window; of equals, the first."""
    if not len(start):
        return start, np.zeros(0, np.uint64)
    _, short = window_hashes(keys, np.zeros(len(keys), np.int8), anchor)
    at = np.arange(len(short))
    reach, span = 1, size - anchor + 1
    while reach < span:  # at[i] is the least of the next ``reach`` sequences
        step = min(reach, span - reach)
        left, right = at[:-step], at[step:]
        at = np.where(short[right] < short[left], right, left)
        reach += step
    at = at[start]
    return at, short[at]


def repeated_passages_removed(docs: DataFrame, id_column: str = "doc_id", text: str = "text", size: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``id, n_words, n_removed, text`` for every row.

    A word is removed if a window of ``size`` words covers it whose word sequence also
    begins anywhere else, in the same text or another.  The first use goes as well.
    ``text`` holds the remaining words joined by one space; it is empty for NULL.
    """
    rows = in_chunks(docs, id_column, text)

    def anchors(table: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.uint64)]
        for part in slices(table["text"]):
            start, _, keys = _windows(part, size)
            at, short = _minimisers(keys, start, size, anchor)
            found.append(short[np.unique(at, return_index=True)[1]])
        own, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.table({"chunk": np.full(len(own), table["chunk"][0].as_py(), np.int32), "anchor": own.view(np.int64), "n": n})

    def candidates(texts: pa.Table, shared: pa.Table) -> pa.Table:
        known = shared["anchor"].to_numpy().view(np.uint64)
        order = np.argsort(known)
        known, uses = known[order], shared["uses"].to_numpy()[order]
        buckets, windows = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for part in slices(texts["text"]) if len(known) else ():
            start, window, keys = _windows(part, size)
            _, short = _minimisers(keys, start, size, anchor)
            place = np.minimum(np.searchsorted(known, short), len(known) - 1)
            own = known[place] == short
            window, short, place = window[own], short[own], place[own]
            buckets.append(np.where(uses[place] > CROWDED, mixed(window), short))
            windows.append(window)
        bucket, window = np.concatenate(buckets), np.concatenate(windows)
        order = np.lexsort((window, bucket))
        bucket, window = bucket[order], window[order]
        new = np.ones(len(window), bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (window[1:] != window[:-1])
        first = np.flatnonzero(new)
        twice = np.diff(np.append(first, len(window))) > 1
        bucket, window = bucket[first], window[first]
        begin = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else first
        ends = np.append(begin, len(bucket))
        pack = lambda x: pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer((ends * x.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(x))])
        number = texts["chunk"][0].as_py() if len(texts) else 0
        return pa.table({"bucket": bucket[begin].view(np.int64), "chunk": np.full(len(begin), number, np.int32), "windows": pack(window), "twice": pack(twice.view(np.uint8))})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "bucket", TASK_ROWS):
            packed = b"".join(table["windows"].to_pylist())
            window = np.frombuffer(packed, np.uint64)
            twice = np.frombuffer(b"".join(table["twice"].to_pylist()), np.uint8) > 0
            length = np.diff(np.concatenate([[0], np.cumsum([len(x) // 8 for x in table["windows"].to_pylist()])]))
            bucket = np.repeat(table["bucket"].to_numpy().view(np.uint64), length)
            again = twice | repeated(mixed(window ^ mixed(bucket)))
            chunk = np.repeat(table["chunk"].to_numpy(), length)[again]
            order = np.argsort(chunk, kind="stable")
            chunk, window = chunk[order], window[again][order]
            first = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1])) if len(chunk) else np.zeros(0, np.int64)
            parts = [window[a:b].tobytes() for a, b in zip(first, np.append(first[1:], len(chunk)))]
            yield pa.RecordBatch.from_arrays([pa.array(chunk[first], pa.int32()), pa.array(parts, pa.binary())], ["chunk", "windows"])

    def remove(texts: pa.Table, again: pa.Table) -> pa.Table:
        gone = np.unique(np.frombuffer(b"".join(again["windows"].to_pylist()), np.uint64))
        n_words, n_removed, kept = [], [], []
        for part in slices(texts["text"]):
            found = words(part)
            keys = hashes(part, found)
            start, window = window_hashes(keys, found.text, size)
            place = np.minimum(np.searchsorted(gone, window), max(0, len(gone) - 1))
            hit = start[gone[place] == window] if len(gone) else start[:0]
            keep = ~covered(hit, size, len(keys))
            whole, ends = part.data.tobytes(), part.offsets.tolist()
            bounds = np.searchsorted(found.text, np.arange(len(ends))).tolist()
            for a, b, i, j in zip(ends, ends[1:], bounds, bounds[1:]):
                own = keep[i:j]
                n_words.append(j - i)
                n_removed.append(j - i - int(own.sum()))
                kept.append(b" ".join(compress(whole[a:b].split(), own.tolist()) if n_removed[-1] else whole[a:b].split()).decode())
        return pa.table({"id": texts["id"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "text": pa.array(kept, pa.string())})

    id_type = dict(rows.dtypes)["id"]
    own_anchors = rows.groupBy("chunk").applyInArrow(anchors, "chunk int, anchor long, n long")
    shared = own_anchors.withColumn("uses", F.sum("n").over(Window.partitionBy("anchor"))).where("uses > 1").select("chunk", "anchor", "uses")
    packed = rows.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(candidates, "bucket long, chunk int, windows binary, twice binary")
    again = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count, "chunk int, windows binary")
    return rows.groupBy("chunk").cogroup(again.groupBy("chunk")).applyInArrow(remove, f"id {id_type}, n_words long, n_removed long, text string")
