from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidewater.operators.parse import SILVER_COLUMNS
from tidewater.plans import history, jobs

CONTENT = [c for c in SILVER_COLUMNS if c != "processing_timestamp"]
CHANGED = [c for c in SILVER_COLUMNS if c not in ("user_id", "injection_timestamp", "processing_timestamp")]


def _versions(spark, folder):
    rows = jobs.parsed_records(spark, folder).collect()
    first = {}
    for r in rows:
        key = tuple(r[c] for c in CONTENT)
        k = (r.processing_timestamp, r.offset, r.partition)
        if key not in first or k < first[key][0]:
            first[key] = (k, r)
    per_user = defaultdict(list)
    for key, (k, r) in first.items():
        per_user[r.user_id].append(((r.injection_timestamp, *k), r))
    return {u: [r for _, r in sorted(v, key=lambda x: x[0])] for u, v in per_user.items()}


def test_history_and_changes_match_brute_force(spark, odd):
    versions = _versions(spark, odd)
    parsed = jobs.parsed_records(spark, odd)
    got = {(r.user_id, r.version): (r.valid_from, r.valid_to, r.is_current, r.email) for r in history.customer_history(parsed).collect()}
    want = {}
    changes = Counter()
    moves = {}
    for u, vs in versions.items():
        for i, r in enumerate(vs):
            nxt = vs[i + 1].injection_timestamp if i + 1 < len(vs) else None
            want[(u, i + 1)] = (r.injection_timestamp, nxt, i + 1 == len(vs), r.email)
            if i:
                p = vs[i - 1]
                for c in CHANGED:
                    if p[c] != r[c]:
                        changes[(u, i + 1, c)] += 1
                if (p.country, p.state, p.city) != (r.country, r.state, r.city):
                    level = "country" if p.country != r.country else "state" if p.state != r.state else "city"
                    moves[(u, i + 1)] = level
    assert got == want
    got_changes = Counter((r.user_id, r.version, r.field) for r in history.field_changes(parsed).collect())
    assert got_changes == changes
    assert {(r.user_id, r.version): r.level for r in history.customer_moves(parsed).collect()} == moves
    dist = Counter(len(v) for v in versions.values())
    assert {r.versions: r.customers for r in history.version_counts(parsed).collect()} == dict(dist)


def test_change_values_are_text(spark):
    # Made-up consecutive versions of one customer differing in a number and a coordinate.
    from pyspark.sql import functions as F
    from tidewater.operators.parse import parse_records

    values = [
        '{"login":{"uuid":"u"},"dob":{"age":30},"location":{"coordinates":{"latitude":"0.00001"}}}',
        '{"login":{"uuid":"u"},"dob":{"age":31},"location":{"coordinates":{"latitude":"12.25"}}}',
    ]
    import datetime as dt

    rows = [(None, v.encode(), "t", 0, i, dt.datetime(2026, 3, 2, 0, 0, i), 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    parsed = parse_records(df, clock=F.lit(None).cast("timestamp"))
    got = {r.field: (r.old_value, r.new_value) for r in history.field_changes(parsed).collect()}
    assert got == {"age": ("30", "31"), "latitude": ("0.00001", "12.25")}


def test_plain_decimals(spark):
    from tidewater.plans.history import plain_decimal

    values = {1e30: "1" + "0" * 30 + ".0", 1e-14: "0.00000000000001", -1.25e-5: "-0.0000125", 12345678.5: "12345678.5", 1.5e8: "150000000.0", 12.5: "12.5", -0.5: "-0.5", 0.0: "0.0"}
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_decimal(F.col("v")).alias("t")).collect()
    assert {r.v: r.t for r in rows} == values
