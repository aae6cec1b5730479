"""Groups of linked rows inside one task, and sorted streams cut at whole keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of each pair ``i, j`` in place; a group's label is its least position."""
    while len(i):
        a, b = label[i], label[j]
        open_ = a != b
        i, j, a, b = i[open_], j[open_], a[open_], b[open_]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := label[label], label):
            label[:] = up


def links(label: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
    """One edge ``a, b`` from each row to the first row of its group: as many as rows at most."""
    moved = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(moved)), ids.take(pa.array(label[moved]))], ["a", "b"])


def whole_keys(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows from batches sorted by ``key``, never cutting the rows of one key."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            count = table.num_rows - cut
    if count:
        yield pa.Table.from_batches(held)
