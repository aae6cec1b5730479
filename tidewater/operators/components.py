"""Connected components of a graph held as a table of edges.

Every round applies two steps to all edges.  The first links each node's larger
neighbours to the least node it knows; the second links each node and its
smaller neighbours to the least of them.  Both keep components whole, and the
graph soon consists of stars around the least node of each component.  The
number of rounds grows with the logarithm of a component's size, not with the
length of its longest chain.  A node with very many neighbours is reduced
map-side, and its join can be split by adaptive execution.

Each round is written to the shared checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.tables import store


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node ``u`` to its smaller node ``v``; loops are dropped."""
    return edges.where(F.col("u") != F.col("v")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1_000_003)).first())


def connected_components(edges: DataFrame, work: str) -> DataFrame:
    """``(node, component)`` for every node with an edge to another node; component is the least node reached.

    ``edges`` has two columns of one type, whose order and names do not matter.
    NULL ends are ignored.  ``work`` is a new folder for the rounds.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    step = store(_distinct_edges(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull())), f"{work}/edges-0")
    state, number = _state(step), 0
    while state[0]:
        number += 1
        both = step.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(step.select(F.col("v").alias("x"), F.col("u").alias("y")))
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        large = _distinct_edges(both.join(least, "x").where("y > x").select(F.col("y").alias("u"), F.col("m").alias("v")))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        pair = F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct(F.col("u").alias("u"), F.col("m").alias("v"))))
        step = store(_distinct_edges(large.join(low, "u").select(pair.alias("e")).select("e.u", "e.v")), f"{work}/edges-{number}")
        before, state = state, _state(step)
        if state == before:
            break
    return step.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(step.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def contact_edges(customers: DataFrame, columns: list[str]) -> DataFrame:
    """``(user_id, contact)`` for every non-NULL, non-empty contact value, tagged by column."""
    parts = [
        customers.where(F.col(c).isNotNull() & (F.col(c) != "")).select("user_id", F.concat(F.lit(f"{c}:"), F.col(c)).alias("contact"))
        for c in columns
    ]
    edges = parts[0]
    for p in parts[1:]:
        edges = edges.unionByName(p)
    return edges.distinct()


def shared_contact_components(customers: DataFrame, work: str, columns: tuple[str, ...] = ("email", "phone_number")) -> DataFrame:
    """Users in components of two or more, linked through equal contact values.

    Users and contact values are the nodes of one graph, so that a contact shared
    by many users adds one edge per user instead of all pairs.  Users sort before
    contacts, which makes every component's least node a user.
    """
    edges = contact_edges(customers, list(columns)).select(F.concat(F.lit("0"), "user_id").alias("a"), F.concat(F.lit("1"), "contact").alias("b"))
    comp = connected_components(edges, work).where(F.col("node").startswith("0"))
    comp = comp.select(F.substring("node", 2, 1 << 30).alias("user_id"), F.substring("component", 2, 1 << 30).alias("component_id"))
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").where(F.col("component_size") >= 2).select("user_id", "component_id", "component_size")
