"""Near-duplicate vectors by sorted projection passes.

Equal vectors are compared once.  Each pass hashes every different vector with its
own random hyperplanes and sorts all of them by the concatenated hash bits, so that
similar vectors tend to lie close together.  Each vector is compared with a bounded
window of neighbours, across the borders of partitions too, and the pairs that reach
the threshold connect groups across passes.

Passes run in rounds, until a round joins hardly any groups that earlier ones left
apart.  Larger tables thus get more passes: their number grows slowly, with a small
power of the number of vectors, and the work of each pass in proportion to them.

The number of links is then counted exactly within each connected group.  All
vectors within half the threshold's angle of one centre are linked with each
other, so they are counted without being compared.  Only the others are compared
with the whole group, tile by tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tidewater.llm.linking import links, merge
from tidewater.operators.components import connected_components
from tidewater.sources.tables import store

PASSES = 8  # in each round
WINDOW = 128
NEW_SHARE = 0.02
PART_ROWS = 50_000
TILE_ROWS = 2048
SEED = 7


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Unit vectors in double precision from lists of one length."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: it is filled, finite and not zero."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda v: v != 0), F.lit(False))


def _hashes(first: int, passes: int) -> Column:
    """63 hash bits of a vector for each pass, counted from ``first``."""

    @F.arrow_udf(ArrayType(LongType()))
    def signs(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().to_numpy()
        out = np.zeros((len(vectors), passes), np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            planes = np.concatenate([np.random.default_rng([SEED, size, first + p]).standard_normal((size, 63)) for p in range(passes)], axis=1)
            bits = (_matrix(vectors.take(pa.array(rows)), size) @ planes > 0).reshape(len(rows), passes, 63)
            out[rows] = bits @ (1 << np.arange(62, -1, -1, dtype=np.int64))
        return pa.ListArray.from_arrays(np.arange(0, out.size + 1, passes, dtype=np.int32), out.ravel())

    return signs(F.col("vector"))


def _window_links(table: pa.Table, threshold: float, window: int) -> pa.RecordBatch:
    """Edges that connect the linked rows among those at most ``window`` places apart in one series."""
    series, label = table["series"].to_numpy(), np.arange(table.num_rows)
    starts = np.flatnonzero(np.diff(series, prepend=series[:1] - 1))
    found = [np.zeros((2, 0), np.int64)]
    for start, end in zip(starts, np.append(starts[1:], len(series))):
        vectors = table["vector"].slice(start, end - start)
        x = _matrix(vectors, len(vectors[0]))
        for at in range(0, len(x), window):
            i, j = np.nonzero(x[at : at + window] @ x[at : at + 2 * window].T >= threshold)
            near = (i < j) & (j <= i + window)
            found.append(np.stack([i[near], j[near]]) + start + at)
    merge(label, *np.concatenate(found, axis=1))
    return links(label, table["node"].combine_chunks())


def _round(unlike: DataFrame, first: int, threshold: float, work: str) -> DataFrame:
    """Edges ``a, b`` between linked vectors that are neighbours in one of PASSES sorted orders."""
    window = WINDOW
    hashed = unlike.select("node", "vector", F.posexplode(_hashes(first, PASSES)).alias("pass", "bits"))
    keyed = hashed.withColumn("series", F.shiftleft(F.col("pass").cast("long"), 32) + F.size("vector"))
    order = ["series", "bits", "tie"]  # the tie-breaker deals out vectors with equal bits anew in each pass
    parts = 1 + unlike.count() * PASSES // PART_ROWS
    ranked = keyed.withColumn("tie", F.xxhash64(F.lit(first), "pass", "vector")).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    kind = dict(unlike.dtypes)["vector"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Edges within the partition, and its first and last rows for the borders before and after it."""
        part, seen, last = TaskContext.get().partitionId(), 0, None

        def at_border(rows: pa.Table, border: int, place: int) -> Iterator[pa.RecordBatch]:
            for b in rows.combine_chunks().to_batches():
                none = pa.nulls(len(b), pa.int64())
                places = pa.array(np.arange(place, place + len(b), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([none, none, pa.array(np.full(len(b), border, np.int32)), places, *b.columns], ["a", "b", "border", "place", *b.schema.names])

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if seen < window:
                yield from at_border(rows.slice(0, window - seen), part, seen)
            seen += len(batch)
            rows = (rows if last is None else pa.concat_tables([last, rows])).combine_chunks()
            edges = _window_links(rows, threshold, window)
            empty = [pa.nulls(len(edges), t) for t in (pa.int32(), pa.int32(), *rows.schema.types)]
            yield pa.RecordBatch.from_arrays([*edges.columns, *empty], ["a", "b", "border", "place", *rows.schema.names])
            last = rows.slice(max(0, len(rows) - window))
        if last is not None:
            yield from at_border(last, part + 1, -len(last))

    fields = f"a long, b long, border int, place int, node long, vector {kind}, series long"
    found = store(ranked.select("node", "vector", "series").mapInArrow(compare, fields), f"{work}/neighbours")

    def across(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_window_links(rows.sort_by("place"), threshold, window)])

    borders = found.where("border is not null").select("border", "place", "node", "vector", "series")
    return found.where("a is not null").select("a", "b").unionByName(borders.groupBy("border").applyInArrow(across, "a long, b long"))


def _groups(unlike: DataFrame, threshold: float, work: str) -> DataFrame:
    """``node, component`` for every vector; component is the least node that links reach."""
    groups = unlike.select("node", F.col("node").alias("component"))
    for number in count():
        here = f"{work}/round-{number}"
        group_of = lambda end, name: groups.select(F.col("node").alias(end), F.col("component").alias(name))
        edges = _round(unlike, number * PASSES, threshold, here).join(group_of("a", "u"), "a").join(group_of("b", "v"), "b")
        edges = store(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), f"{here}/edges")
        # A group counts once, however many links it has, so that crowds don't hide what other groups still miss.
        new, all_ = edges.agg(F.count_if(F.col("u") != F.col("v")), F.count(F.lit(1))).first()
        if new:
            joined = connected_components(edges.where("u != v"), f"{here}/joined").select(F.col("node").alias("component"), F.col("component").alias("least"))
            groups = store(groups.join(joined, "component", "left").select("node", F.coalesce("least", "component").alias("component")), f"{here}/groups")
        if new <= NEW_SHARE * all_:
            return groups


def _half(threshold: float) -> float:
    """Cosine with a centre from which on any two vectors are linked."""
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _cosine(a: str, b: str) -> Column:
    @F.arrow_udf("double")
    def cosine(x: pa.Array, y: pa.Array) -> pa.Array:
        sizes = x.value_lengths().to_numpy()
        out = np.zeros(len(x))
        for size in np.unique(sizes):
            rows = pa.array(np.flatnonzero(sizes == size))
            out[rows.to_numpy()] = np.einsum("ij,ij->i", _matrix(x.take(rows), size), _matrix(y.take(rows), size))
        return pa.array(out)

    return cosine(F.col(a), F.col(b))


def _link_counts(members: DataFrame, threshold: float, work: str) -> DataFrame:
    """``node, n_links`` from ``node, vector, copies, component``, for groups of several different vectors.

    A vector links with its own copies, and with every copy of the others.
    """
    centres = members.where(F.col("node") == F.col("component")).select("component", F.col("vector").alias("centre"))
    near = store(members.join(centres, "component").select("node", "vector", "copies", "component", (_cosine("vector", "centre") >= _half(threshold)).alias("core")), f"{work}/members")
    inner = F.sum(F.when(F.col("core"), F.col("copies")).otherwise(0)).alias("core_rows")
    sizes = near.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("core")).alias("n_outer"), inner)
    sized = near.join(sizes, "component")
    tiles_of = lambda rows: F.ceil(F.col(rows) / F.lit(TILE_ROWS)).cast("int")
    tile = lambda rows: F.pmod(F.xxhash64("node"), tiles_of(rows)).cast("int")
    every = lambda rows: F.explode(F.sequence(F.lit(0), tiles_of(rows) - 1))
    some = sized.where("n_outer > 0")
    columns = ["component", "node", "vector", "copies", "core"]
    whole = some.select(*columns, F.lit(False).alias("asks"), tile("n").alias("i"), every("n_outer").alias("j"))
    outer = some.where(~F.col("core")).select(*columns, F.lit(True).alias("asks"), every("n").alias("i"), tile("n_outer").alias("j"))

    def compare(table: pa.Table) -> pa.Table:
        asks, core = table["asks"].to_numpy(), table["core"].to_numpy()
        x, nodes, copies = _matrix(table["vector"], len(table["vector"][0])), table["node"].to_numpy(), table["copies"].to_numpy()
        linked = (x[asks] @ x[~asks].T >= threshold) & (nodes[asks][:, None] != nodes[~asks][None])
        inner = core[~asks]
        more = np.concatenate([linked @ copies[~asks], copies[asks] @ linked[:, inner]])
        return pa.table({"node": np.concatenate([nodes[asks], nodes[~asks][inner]]), "more": more.astype(np.int64)})

    # Without its own shuffle, all tiles of a group would stay where the join on component put them.
    tiles = whole.unionByName(outer).repartition("component", "i", "j")
    more = tiles.groupBy("component", "i", "j").applyInArrow(compare, "node long, more long").groupBy("node").agg(F.sum("more").alias("more"))
    own = F.when(F.col("core"), F.col("core_rows")).otherwise(F.col("copies")) - 1
    return sized.join(more, "node", "left").select("node", (own + F.coalesce("more", F.lit(0))).alias("n_links"))


def near_duplicates(vectors: DataFrame, work: str, id_column: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """``id, n_links, component_id`` for every row.

    Vectors link if their cosine is at least ``threshold`` (above 0).  component_id
    is the least id that links reach, the row's own included; n_links counts the
    other rows in that group whose vectors link with it directly.  Every row counts
    as a vector of its own, also if it repeats the id of another.  A vector that is
    NULL, zero or holds a NULL or non-finite number links with nothing, and vectors of
    different lengths never link.  A NULL id stays in the result without links.
    ``work`` is a new folder.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"))
    usable = F.col("id").isNotNull() & comparable(F.col("vector"))
    able = rows.where(usable)
    different = able.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    unlike = store(different.withColumn("node", F.monotonically_increasing_id()), f"{work}/unlike")
    members = store(unlike.join(_groups(unlike.select("node", "vector"), threshold, work), "node"), f"{work}/grouped")
    groups = members.groupBy("component").agg(F.min("id").alias("component_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    several = members.join(groups, "component")
    counted = several.select("node", "component_id").join(_link_counts(several.select("node", "vector", "copies", "component"), threshold, work), "node")
    found = members.join(counted, "node", "left").select("vector", F.coalesce("n_links", F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return able.join(found, "vector").select("id", "n_links", "component_id").unionByName(alone)
