import random

from pyspark.sql import functions as F

from tidewater.operators.scan import prefix_scan


def test_prefix_scan_matches_brute_force(spark):
    # Made-up ordered rows: one hot key spanning many chunks, a few small keys, a NULL key.
    rnd = random.Random(7)
    rows = [("hot", i, rnd.randint(0, 50)) for i in range(200)]
    rows += [(k, i, rnd.randint(0, 50)) for k in ("a", "b", None) for i in range(0, 40, 3)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    out = prefix_scan(
        df,
        ["k"],
        [F.col("o")],
        F.floor(F.col("o") / 16),
        {"mx": ("max", F.col("v")), "n": ("sum", F.lit(1)), "prev": ("max", F.struct("o", "v"))},
        null_safe=True,
    )
    nxt = prefix_scan(df, ["k"], [F.col("o")], F.floor(F.col("o") / 16), {"next": ("min", F.struct("o", "v"))}, following=True, null_safe=True)
    got = {(r.k, r.o): (r.mx, r.n, None if r.prev is None else tuple(r.prev)) for r in out.collect()}
    got_next = {(r.k, r.o): None if r.next is None else tuple(r.next) for r in nxt.collect()}
    for k, o, _ in rows:
        before = [(oo, vv) for kk, oo, vv in rows if kk == k and oo < o]
        after = [(oo, vv) for kk, oo, vv in rows if kk == k and oo > o]
        want = (max((v for _, v in before), default=None), len(before), max(before, default=None))
        assert got[(k, o)] == want
        assert got_next[(k, o)] == min(after, default=None)


def test_no_frame_ends_with_the_partition(spark, capsys):
    """Such a frame is computed anew for every row, which a key with many rows can't afford."""
    df = spark.range(10).select(F.lit(1).alias("k"), "id")
    prefix_scan(df, ["k"], [F.col("id")], F.expr("id div 3"), {"next": ("min", F.col("id"))}, following=True).explain()
    plan = capsys.readouterr().out
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
