"""Per-user state of the streaming counters: what a batch reads, and rows without a clock."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.operators import incremental as inc
from tidewater.session import work_path
from tidewater.streaming import counters
from tidewater.streaming.counters import COUNTS, CounterSink, latest, sink_state

ROWS = "user_id string, city string, injection_timestamp timestamp, batch_id long, offset long, partition int"
STATE = "user_id string, city string, injection_timestamp timestamp"


def _clock(second):
    return None if second is None else dt.datetime(2026, 3, 2, 0, 0, second)


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1], [1, 2, 0]])
def test_missing_clocks_in_any_order_of_batches(spark, order):
    """Made-up versions: state without a clock gives way to each later batch, and a clock beats none."""
    state = spark.createDataFrame([("a", "old", None), ("b", "old", None), ("c", "old", _clock(5)), ("d", "old", None)], STATE)
    made = [("a", "a0", None, 0), ("a", "a1", None, 1), ("b", "b0", 3, 0), ("b", "b1", None, 1), ("c", "c1", None, 1), ("c", "c2", 5, 2), ("e", "e0", None, 0), ("e", "e2", None, 2)]
    rows = spark.createDataFrame([(u, c, _clock(s), b, i, 0) for i, (u, c, s, b) in enumerate(made)], ROWS)
    sink = CounterSink(work_path(spark, "clocks"), ["city"], state)
    for epoch, batch in enumerate(order):
        sink(rows.where(F.col("batch_id") == batch), epoch)
    want = {"a": "a1", "b": "b0", "c": "old", "d": "old", "e": "e2"}
    assert {r.user_id: r.city for r in sink_state(spark, sink).collect()} == want
    assert {r.user_id: r.city for r in inc.fold_final(rows, state, ["city"])[1].collect()} == want
    assert {r.city: r.customer_count for r in latest(spark, sink.root, COUNTS).collect()} == Counter(want.values())
    changes = inc.folded_changes(inc.fold_batches(inc.newest_per_batch(rows, ["city"]), state, ["city"]), ["city"])
    totals = Counter({r.city: r.n for r in changes.groupBy("city").agg(F.sum("delta").alias("n")).collect()})
    totals.update(Counter(r.city for r in state.collect()))
    assert +totals == Counter(want.values())


def _rows_scanned(df):
    """Rows that left the file scans when the query ran."""
    df.write.format("noop").mode("overwrite").save()
    execution = df._jdf.queryExecution()
    execution.executedPlan().executeCollect()
    leaves = execution.executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_a_batch_reads_only_the_buckets_of_its_users(spark):
    n = 300_000
    state = spark.range(n).selectExpr("concat('u', id) as user_id", "'x' as city", "timestamp'2026-03-01' as injection_timestamp")
    sink = CounterSink(work_path(spark, "buckets"), ["city"], state, compact_every=2)
    for epoch in range(4):
        sink(spark.createDataFrame([(f"u{epoch}", "y", _clock(epoch), epoch, epoch, 0), ("u7", "z", _clock(epoch), epoch, epoch, 1)], ROWS), epoch)
    some = [counters.bucketed(spark.createDataFrame([(u,) for u in users], "user_id string")).select("bucket").collect() for users in (["u1"], [f"u{i}" for i in range(100)])]
    for before in (1, 4):  # from the initial state and from a snapshot
        few = sink.state_rows(spark, before, [r[0] for r in some[0]])
        assert "PushedFilters: [GreaterThanOrEqual(bucket" in few._jdf.queryExecution().executedPlan().toString().replace("IsNotNull(bucket), ", "")
        assert 0 < _rows_scanned(few) < n / 4
        assert few.where("user_id = 'u1'").count() == 1
        assert sink.state_rows(spark, before, [r[0] for r in some[1]]).where("user_id in ('u1', 'u50', 'u99')").select("user_id").distinct().count() == 3
    assert sink_state(spark, sink).count() == n
    assert {r.city: r.customer_count for r in latest(spark, sink.root, COUNTS).collect()} == {"x": n - 5, "y": 4, "z": 1}


def test_ranges_hold_every_bucket(spark):
    many = list(range(0, 4000, 7)) + [60000]
    numbers = spark.range(1 << 16).selectExpr("cast(id as int) as bucket")
    got = {r[0] for r in numbers.where(counters.in_buckets(many)).collect()}
    assert got >= set(many) and 30000 not in got
    assert numbers.where(counters.in_buckets([5, 9])).count() == 2 and numbers.where(counters.in_buckets([])).count() == 0
