import json
from collections import Counter, defaultdict

import duckdb
import pytest

from tidewater.plans import topic_checks
from tidewater.plans.topic_checks import DUPLICATE_OFFSETS_SQL, MESSAGE_SIZE_STATS_SQL
from tidewater.sources.tables import read_table, table_path


def _duck(folder, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("topic_messages", "api_responses", "batch_offsets"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_duplicate_offsets_against_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = Counter(tuple(r) for r in topic_checks.duplicate_offsets(read_table(spark, folder, "topic_messages")).collect())
    want = Counter(tuple(r) for r in _duck(folder, DUPLICATE_OFFSETS_SQL))
    assert got == want


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_message_size_stats_against_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {tuple(r[:2]): tuple(r[2:]) for r in topic_checks.message_size_stats(read_table(spark, folder, "topic_messages")).collect()}
    want = {tuple(r[:2]): tuple(r[2:]) for r in _duck(folder, MESSAGE_SIZE_STATS_SQL)}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][:4] == want[k][:4] and got[k][5] == want[k][5]
        assert got[k][4] == pytest.approx(want[k][4])


def test_offset_checks_brute_force(spark, odd):
    topic = read_table(spark, odd, "topic_messages")
    rows = topic.select("topic", "partition", "offset", "timestamp").collect()
    by_part = defaultdict(dict)
    for r in rows:
        by_part[(r.topic, r.partition)][r.offset] = r.timestamp
    gaps, late = set(), set()
    for (t, p), offs in by_part.items():
        ordered = sorted(offs)
        for a, b in zip(ordered, ordered[1:]):
            if b - a > 1:
                gaps.add((t, p, a + 1, b - 1, b - a - 1))
        ahead = None
        for o in ordered:
            ts = offs[o]
            if ahead is not None:
                lag = (ahead - ts).total_seconds()
                if lag > 3600:
                    late.add((t, p, o, int(lag // 1)))
            ahead = ts if ahead is None else max(ahead, ts)
    assert {tuple(r) for r in topic_checks.offset_gaps(topic).collect()} == gaps
    assert {(r.topic, r.partition, r.offset, r.lateness_seconds) for r in topic_checks.late_arrivals(topic).collect()} == late


def test_batch_coverage_brute_force(spark, odd):
    topic = read_table(spark, odd, "topic_messages")
    log = read_table(spark, odd, "batch_offsets")
    ranges = [(r.topic, r.partition, r.start_offset, r.end_offset, r.batch_id) for r in log.collect()]
    offsets = {(r.topic, r.partition, r.offset) for r in topic.select("topic", "partition", "offset").collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for t, p, o in offsets:
        n = sum(1 for rt, rp, s, e, _ in ranges if rt == t and rp == p and s <= o < e)
        w = want[(t, p)]
        w[0] += 1
        w[1] += n == 0
        w[2] += n > 1
    got = {(r.topic, r.partition): (r.records, r.uncovered, r.multiply_covered, r.batches) for r in topic_checks.batch_coverage(topic, log).collect()}
    for k, (rec, unc, mul) in want.items():
        batches = len({b for rt, rp, s, e, b in ranges if rt == k[0] and rp == k[1] and e > s})
        assert got[k] == (rec, unc, mul, batches)


def test_redelivered_brute_force(spark, odd):
    topic = read_table(spark, odd, "topic_messages")
    groups = defaultdict(set)
    for r in topic.collect():
        if r.value is not None:
            groups[(r.key, bytes(r.value), r.timestamp)].add((r.partition, r.offset))
    want = {(min(v)[0], min(v)[1], len(v)) for v in groups.values() if len(v) >= 2}
    assert {tuple(r) for r in topic_checks.redelivered_records(topic).collect()} == want
