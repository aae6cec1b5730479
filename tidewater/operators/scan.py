"""Ordered prefix scans that stay spread out when one key is hot.

Many results need, for each row, an aggregate over the rows of the same key
that come before it (a running maximum, a running count, the previous row) or
after it (the next row).  A window partitioned by the key alone sends every
row of a key to one task, so a key holding a third of the data would stall the
job.  Instead each key's ordered rows are cut into chunks by a column that
grows with the order (a batch number, a time bucket, an offset bin):

1. within each ``(key, chunk)`` a window computes the exclusive prefix;
2. each ``(key, chunk)`` is reduced to one total row;
3. a window over those totals, partitioned by key, gives each chunk the
   aggregate of all earlier chunks; this table is far smaller than the input;
4. the two parts are joined back on ``(key, chunk)`` and combined.

All aggregates are associative (max, min, sum), so the result equals the
single-window answer exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COMBINE = {"max": F.greatest, "min": F.least}


def _agg(kind: str, c: Column) -> Column:
    return {"max": F.max, "min": F.min, "sum": F.sum}[kind](c)


def prefix_scan(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    chunk: Column,
    aggs: dict[str, tuple[str, Column]],
    following: bool = False,
    null_safe: bool = False,
) -> DataFrame:
    """Add one column per entry of ``aggs``: the aggregate over earlier rows of the key.

    ``order`` lists ascending sort columns that make the order total within a
    key; ``chunk`` must never decrease along that order.  ``aggs`` maps an
    output name to ``(kind, value)`` with kind ``max``, ``min`` or ``sum``;
    struct values work with max and min (compare field by field, so a struct led
    by the order columns yields the previous or next row).  With
    ``following=True`` the aggregate runs over later rows instead.  Rows with no
    earlier (later) row get NULL, or 0 for ``sum``.
    """
    names = list(aggs)
    base = df.withColumn("_chunk", chunk)
    for n in names:
        base = base.withColumn(f"_v_{n}", aggs[n][1])
    # Both branches start from ``base`` and need it partitioned by (keys, chunk),
    # so the shuffle feeding them is the same exchange and can be reused.
    d = base
    # Later rows are the earlier ones of the reversed order.  A frame that ends with
    # the partition would be computed anew for every row.
    turned = (lambda c: c.desc()) if following else (lambda c: c.asc())
    earlier_rows = (Window.unboundedPreceding, -1)
    w_in = Window.partitionBy(*keys, "_chunk").orderBy(*map(turned, order)).rowsBetween(*earlier_rows)
    for n in names:
        d = d.withColumn(f"_in_{n}", _agg(aggs[n][0], F.col(f"_v_{n}")).over(w_in))
    totals = base.groupBy(*keys, "_chunk").agg(*[_agg(aggs[n][0], F.col(f"_v_{n}")).alias(f"_t_{n}") for n in names])
    w_chunk = Window.partitionBy(*keys).orderBy(turned(F.col("_chunk"))).rowsBetween(*earlier_rows)
    earlier = totals.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_chunk").alias("_k_chunk"),
        *[_agg(aggs[n][0], F.col(f"_t_{n}")).over(w_chunk).alias(f"_p_{n}") for n in names],
    )
    match = (lambda a, b: a.eqNullSafe(b)) if null_safe else (lambda a, b: a == b)
    cond = [match(d[k], earlier[f"_k_{k}"]) for k in keys] + [d["_chunk"] == earlier["_k_chunk"]]
    j = d.join(earlier, cond, "left")
    out = j
    for n in names:
        kind = aggs[n][0]
        p, i = F.col(f"_p_{n}"), F.col(f"_in_{n}")
        if kind == "sum":
            val = F.coalesce(p, F.lit(0)) + F.coalesce(i, F.lit(0))
        else:
            val = _COMBINE[kind](p, i)
        out = out.withColumn(n, val)
    drop = ["_chunk"] + [f"_k_{k}" for k in keys] + ["_k_chunk"]
    for n in names:
        drop += [f"_v_{n}", f"_in_{n}", f"_p_{n}"]
    return out.drop(*drop)
