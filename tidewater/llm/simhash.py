"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Two fingerprints that differ in at most d bits agree on at least c of d + c bit
blocks.  Each distinct fingerprint therefore goes to one bucket for every choice
of c blocks, and all links are found inside buckets.  In a bucket, fingerprints
are sorted by Gray rank, so that neighbours share long bit patterns.  The shared
bits of each run of neighbours form an upper node.  Two nodes whose shared bits
already differ too much rule out all pairs below them at once.

A bucket returns one edge per fingerprint at most, not all pairs.  A crowded
bucket is cut into tiles, and every pair of tiles becomes a bucket of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidewater.llm.columns import free_name, own_columns
from tidewater.llm.linking import links, merge, whole_keys
from tidewater.llm.words import slices
from tidewater.operators.components import connected_components
from tidewater.sources.tables import store

SEED = 42
FANOUT = 8
BLOCK_PAIRS = 1 << 18
TASK_ROWS = 500_000
TILE_ROWS = 4096


def _bits_of(texts: list[bytes], shingle: int) -> np.ndarray:
    """The fingerprint of each text."""
    found: list[int] = []
    counts = []
    digest = xxhash.xxh64_intdigest
    for text in texts:
        parts = text.lower().split()
        joined = b" ".join(parts)
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
        starts = np.concatenate([[0], ends])[: max(1, len(parts) - shingle + 1)].tolist()
        ends = (ends[min(shingle, len(parts)) - 1 :] - 1).tolist() if parts else []
        found += [digest(joined[a:b], SEED) for a, b in zip(starts, ends)]
        counts.append(len(ends))
    hashes = np.array(found, np.uint64)
    size = np.array(counts)
    filled = size > 0
    out = np.zeros(len(texts), np.uint64)
    if len(hashes):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, (np.cumsum(size) - size)[filled], axis=0, dtype=np.int32)
        out[filled] = np.packbits(2 * ones > size[filled, None], axis=1).view(np.uint64)[:, 0]
    return out


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """64-bit SimHash of a text's word shingles, as a long.  A text without words, or NULL, gives zero."""

    @F.arrow_udf(LongType())
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [np.zeros(0, np.uint64)]
            for part in slices(batch):
                whole = part.data.tobytes()
                parts.append(_bits_of([whole[a:b] for a, b in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist())], shingle))
            yield pa.array(np.concatenate(parts).view(np.int64))

    return prints(text)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each fingerprint in the Gray code sequence."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_pairs(keys: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``i < j`` with equal keys whose fingerprints differ in at most ``distance`` bits.

    Rows are sorted by key and Gray rank.  Each level of the index holds, for every
    FANOUT nodes below, their range of keys and the bits on which all of them agree.
    """
    levels = [(keys, keys, prints, np.full(len(prints), ~np.uint64(0)))]
    while len(levels[-1][0]) > FANOUT:
        low, high, pattern, shared = levels[-1]
        first = np.arange(0, len(low), FANOUT)
        differ = np.bitwise_or.reduceat(pattern ^ np.repeat(pattern[first], FANOUT)[: len(pattern)], first)
        levels.append((low[first], high[np.minimum(first + FANOUT, len(high)) - 1], pattern[first], np.bitwise_and.reduceat(shared, first) & ~differ))
    i, j = np.triu_indices(len(levels[-1][0]))
    open_ = [(len(levels) - 1, i, j)]
    child = np.arange(FANOUT)
    while open_:
        depth, i, j = open_.pop()
        low, high, pattern, shared = levels[depth]
        near = (low[j] <= high[i]) & (np.bitwise_count((pattern[i] ^ pattern[j]) & shared[i] & shared[j]) <= distance)
        i, j = i[near], j[near]
        if not depth:
            yield i[i < j], j[i < j]
            continue
        n = len(levels[depth - 1][0])
        for at in range(0, len(i), BLOCK_PAIRS // FANOUT**2):
            part = slice(at, at + BLOCK_PAIRS // FANOUT**2)
            a = np.repeat(i[part, None] * FANOUT + child, FANOUT, axis=1).ravel()
            b = np.tile(j[part, None] * FANOUT + child, (1, FANOUT)).ravel()
            real = (a <= b) & (b < n)
            open_.append((depth - 1, a[real], b[real]))


def _masks(distance: int, blocks: int) -> list[int]:
    """One mask for each choice of ``blocks`` out of ``distance + blocks`` bit blocks, as signed longs."""
    cuts = [64 * i // (distance + blocks) for i in range(distance + blocks + 1)]
    each = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in map(sum, combinations(each, blocks))]


def linked_prints(prints: DataFrame, distance: int) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has distinct fingerprints ``fp`` and an ``id`` for each.  The number of
    shared blocks follows from their count, so that an even bucket stays small.
    """
    n, blocks = prints.count(), 1
    while blocks < 4 and n >> (64 * blocks // (distance + blocks)) > TILE_ROWS // 4:
        blocks += 1
    choices = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(_masks(distance, blocks))])
    keyed = prints.select("id", "fp", F.explode(choices).alias("key"))
    crowded = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > TILE_ROWS)
    tiles = F.ceil(F.col("rows") / F.lit(TILE_ROWS)).cast("int")
    own = F.pmod(F.xxhash64("fp"), tiles).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), tiles - 1), lambda t: F.xxhash64("key", F.least(t, own), F.greatest(t, own)))
    dealt = keyed.join(crowded, "key", "left").select("id", "fp", F.explode(F.when(F.col("rows").isNull(), F.array("key")).otherwise(pairs)).alias("key"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "key", TASK_ROWS):
            keys, values = table["key"].to_numpy(), table["fp"].to_numpy().view(np.uint64)
            order = np.lexsort((gray_rank(values), keys))
            label = np.arange(len(keys))
            for i, j in near_pairs(keys[order], values[order], distance):
                merge(label, i, j)
            yield links(label, table["id"].combine_chunks().take(pa.array(order)))

    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, work: str, id_column: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """``id, fp, component_id`` for every document.

    Documents link if their fingerprints differ in at most ``distance`` bits;
    component_id is the least id that links reach.  Empty and NULL texts have
    fingerprint zero and link like any other.  A NULL id takes part through its
    fingerprint, but is never a component_id unless no other id is there.
    ``work`` is a new folder for intermediate tables.
    """
    prints = store(docs.select(F.col(id_column).cast("long").alias("id"), fingerprint(F.col(text), shingle).alias("fp")), f"{work}/prints")
    distinct = store(prints.groupBy("fp").agg(F.min("id").alias("id")), f"{work}/distinct")
    groups = connected_components(linked_prints(distinct, distance), f"{work}/groups")
    least = distinct.join(groups, F.col("id") == F.col("node"), "left").select("fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(least, "fp").select("id", "fp", "component_id")


def first_of_groups(docs: DataFrame, work: str, id_column: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """The rows and columns of ``docs``, but only one row for each group of near-duplicates.

    The row with the least id of a group stays, whatever its other columns are called.
    Rows that share an id but not their text are told apart.  A row without an id stays
    only if its group has no id at all.
    """
    key = free_name(docs, "_key")
    keyed = docs.withColumn(key, F.struct(F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("text")))
    prints = keyed.select(F.struct(F.col(f"{key}.id").isNull().alias("unnamed"), F.col(key).alias("key")).alias("first"), fingerprint(F.col(text), shingle).alias("fp"))
    distinct = store(prints.groupBy("fp").agg(F.min("first").alias("first")), f"{work}/distinct")
    groups = connected_components(linked_prints(distinct.select(F.col("fp").alias("id"), "fp"), distance), f"{work}/groups")
    grouped = distinct.join(groups, F.col("fp") == F.col("node"), "left").groupBy(F.coalesce("component", "fp")).agg(F.min("first").alias("first"))
    return keyed.join(grouped.select(F.col("first.key").alias(key)), key, "left_semi").dropDuplicates([key]).select(own_columns(docs))
