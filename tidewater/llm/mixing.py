"""Mixing of sources to target weights by weighted fair queueing.

Within each source, documents queue in a fixed shuffled order, and the whole queue
may pass several times.  A document's virtual finish time is the number of words
its source has sent by then, divided by the source's weight.  All documents are
sorted by finish time across all sources, and the mix ends where the word budget
is used up.  A source whose passes are over leaves its share to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.columns import free_name, own_columns
from tidewater.llm.words import WORD_PATTERN
from tidewater.operators.scan import prefix_scan
from tidewater.sources.tables import store

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
PASSES = 2
PART_ROWS = 1_000_000


def _targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, passes: int) -> DataFrame:
    """One row per source: weight, words, rows and target.  The windows below run over sources, not documents."""
    sources = sizes.groupBy("source").agg(F.sum("words").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")))
    by_fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy(F.lit(1))
    most = F.col("source_size") * passes
    filled = F.coalesce(F.sum(most).over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = weighed.withColumn("level", (budget * F.sum("source_size").over(whole) - filled) / open_weight).withColumn("full", F.col("level") * F.col("weight") >= most)
    final = F.max(F.when(~F.col("full"), F.col("level"))).over(whole)
    return level.select("source", "source_size", "rows", "weight", F.when(F.col("full"), most).otherwise(final * F.col("weight")).cast("double").alias("target"))


def _served(units: DataFrame, work: str, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, passes: int = PASSES) -> DataFrame:
    """``copies`` and the source's figures for every distinct ``id, source, size`` of the documents."""
    sizes = store(units.groupBy("id", "source", "size").agg(F.sum("size").alias("words")), f"{work}/sizes")
    targets = store(_targets(sizes, weights, budget, passes), f"{work}/targets")
    names = targets.select(F.struct(*targets.columns).alias("s"))
    queue = sizes.join(names, F.col("source").eqNullSafe(F.col("s.source"))).select("id", sizes["source"], "size", "words", "s.source_size", "s.rows", "s.weight", "s.target", F.xxhash64("id", F.lit("mix")).alias("place"))

    # As many chunks as rows in each: neither a large source nor its list of chunks gathers in one task.
    chunk = F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * F.ceil(F.sqrt("rows")))
    sent = prefix_scan(queue, ["source"], [F.col("place"), F.col("id"), F.col("size")], chunk, {"before": ("sum", F.col("words"))}, null_safe=True)
    finish = F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), lambda p: (p * F.col("source_size") + F.col("before") + F.col("words")) / F.col("weight"))
    queued = store(sent.select("id", "source", "size", "words", "source_size", "target", finish.alias("finish")), f"{work}/queue")

    total, rows = queued.agg(F.sum("words"), F.count(F.lit(1))).first()
    ordered = queued.select("words", F.explode("finish").alias("finish")).groupBy("finish").agg(F.sum("words").alias("words"))
    parts = max(int(units.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // PART_ROWS)
    ranged = store(ordered.repartitionByRange(parts, "finish").withColumn("part", F.spark_partition_id()), f"{work}/ordered")
    served = prefix_scan(ranged.withColumn("all", F.lit(0)), ["all"], [F.col("finish")], F.col("part"), {"before": ("sum", F.col("words"))})
    last = served.where(F.col("before") < budget * (total or 0)).agg(F.max("finish")).first()[0]
    copies = F.size(F.filter("finish", lambda f: f <= F.lit(last).cast("double")))
    return queued.select("id", "source", "size", "source_size", "target", copies.alias("copies"))


def _units(docs: DataFrame, id_column: str, source: str, text: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))


def mix(docs: DataFrame, work: str, id_column: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """``id, source, size, source_size, target, copies`` for every row of ``docs``.

    ``size`` is the number of words of the text (NULL: 0) and ``copies`` how often the
    mix takes the document, from 0 to ``passes``.  Sources sorted by code point, NULL
    last, get ``weights`` in turn.  The mix holds ``budget`` times all words.  Rows that
    agree in id, source and size are taken equally often.  The same rows always give the
    same mix, in any order and partitioning.  ``work`` is a new folder.
    """
    units = store(_units(docs, id_column, source, text), f"{work}/units")
    served = _served(units, work, **options).select(F.struct("*").alias("s"))
    same = F.col("id").eqNullSafe(F.col("s.id")) & F.col("source").eqNullSafe(F.col("s.source")) & (F.col("size") == F.col("s.size"))
    return units.join(served, same).select("id", "source", "size", "s.source_size", "s.target", "s.copies")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mixed_documents(docs: DataFrame, work: str, id_column: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with its columns unchanged."""
    name, copy = free_name(docs, "_taken"), free_name(docs, "_copy")
    taken = _served(_units(docs, id_column, source, text), work, **options).where("copies > 0").select(F.struct("id", "source", "size", "copies").alias(name))
    same = F.col(f"`{id_column}`").eqNullSafe(F.col(f"{name}.id")) & F.col(f"`{source}`").eqNullSafe(F.col(f"{name}.source")) & (word_count(F.col(f"`{text}`")) == F.col(f"{name}.size"))
    repeated = docs.join(taken, same).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(f"{name}.copies"))))
    return repeated.select(own_columns(docs))
