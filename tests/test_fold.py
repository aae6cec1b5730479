import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

import model
from tidewater.operators import incremental as inc
from tidewater.plans import counters
from tidewater.sources.tables import read_table

DEMO = ["gender", "age_group", "nationality"]


def _inputs(spark, folder):
    rows = counters.counter_rows(spark, folder, "demographic").where(F.col("batch_id").isNotNull())
    rows = [r.asDict() for r in rows.select("user_id", "batch_id", "injection_timestamp", "offset", "partition", *DEMO).collect()]
    state = {r.user_id: r.asDict() for r in read_table(spark, folder, "demographic_state").collect()}
    return rows, state


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_fold_matches_sequential_model(spark, request, which):
    folder = request.getfixturevalue(which)
    rows, state = _inputs(spark, folder)
    final, changelog, stale = model.fold(rows, state, DEMO)

    got_state = {r.user_id: (r.gender, r.age_group, r.nationality, r.injection_timestamp) for r in counters.demographic_state_final(spark, folder).collect()}
    assert got_state == {u: (v["gender"], v["age_group"], v["nationality"], v["injection_timestamp"]) for u, v in final.items()}

    got_log = {(r.batch_id, r.gender, r.age_group, r.nationality): r.customer_count for r in counters.demographics_changelog(spark, folder).collect()}
    want_log = {(b, *g): c for b, groups in changelog.items() for g, c in groups.items()}
    assert got_log == want_log

    got_stale = sorted((r.batch_id, r.user_id, r.injection_timestamp, r.state_timestamp) for r in counters.stale_updates(spark, folder).collect())
    assert got_stale == sorted(stale)

    want_counts = Counter(tuple(v[d] for d in DEMO) for v in final.values())
    got_counts = {tuple(r[:3]): r.customer_count for r in counters.counts_final(spark, folder, "demographic").collect()}
    assert got_counts == dict(want_counts)


def _t(sec):
    return dt.datetime(2026, 3, 2, 0, 0, sec)


def test_hand_worked_micro_batches(spark):
    # Made-up users and versions: collapse within a batch, a stale row, moves, a new user,
    # an update inside a group and an equal timestamp that must be ignored.
    data = [
        ("a", 0, 10, "female", 25, "US"), ("a", 0, 12, "female", 26, "US"), ("b", 0, 11, "male", 17, "GB"), ("c", 0, 11, None, None, "FR"),
        ("a", 2, 11, "female", 40, "US"), ("b", 2, 20, "male", 18, "GB"), ("c", 2, 20, None, 30, "FR"), ("d", 2, 20, "female", 35, "US"),
        ("a", 3, 30, "female", 27, "US"), ("d", 3, 20, "female", 36, "US"),
    ]
    rows = spark.createDataFrame(
        [(u, b, _t(s), g, a, n, i, 0) for i, (u, b, s, g, a, n) in enumerate(data)],
        "user_id string, batch_id bigint, injection_timestamp timestamp, gender string, age int, nationality string, offset bigint, partition int",
    )
    rows = inc.demographic_rows(rows)
    empty = spark.createDataFrame([], "user_id string, gender string, age_group string, nationality string, injection_timestamp timestamp")
    folded = inc.fold_batches(inc.newest_per_batch(rows, DEMO), empty, DEMO, chunk_batches=2)
    state = inc.fold_final(rows, empty, DEMO)[1]
    counts = Counter(tuple(r) for r in inc.recount(state, DEMO).collect())
    assert counts == Counter([(None, "26-35", "FR", 1), ("female", "26-35", "US", 2), ("male", "18-25", "GB", 1)])
    by_user = {r.user_id: r for r in state.collect()}
    assert by_user["a"].injection_timestamp == _t(30) and by_user["d"].age_group == "26-35"
    stale = sorted((r.batch_id, r.user_id) for r in folded.where(~F.col("accepted")).collect())
    assert stale == [(2, "a"), (3, "d")]


def test_single_batch_step_and_merge(spark, sf01):
    b = counters.first_batch_id(spark, sf01)
    acc = counters.accepted_updates(spark, sf01, b)
    state = read_table(spark, sf01, "demographic_state")
    upserted = counters.upsert_state(spark, sf01, b)
    assert upserted.count() == state.count() + acc.where("is_new").count()
    merged = Counter(tuple(r) for r in counters.merge_counts(spark, sf01, b).collect())
    recounted = Counter(tuple(r) for r in inc.recount(upserted, DEMO).collect())
    assert merged == recounted


def test_state_growth_matches_sequential_model(spark, odd):
    rows, state = _inputs(spark, odd)
    batches = sorted({r.batch_id for r in read_table(spark, odd, "batch_offsets").select("batch_id").collect()})
    want = {}
    seen = dict(state)
    for b in batches:
        upto = [r for r in rows if r["batch_id"] <= b]
        final, _, _ = model.fold(upto, state, DEMO)
        groups = {tuple(v[d] for d in DEMO) for v in final.values()}
        new = len(set(final) - set(seen))
        seen = final
        want[b] = (new, len(final), len(groups))
    got = {r.batch_id: (r.new_users, r.state_rows, r.groups) for r in counters.state_growth(spark, odd).collect()}
    assert got == want


def test_one_batch_decodes_only_its_own_records(spark, odd):
    b = counters.first_batch_id(spark, odd)
    got = {(r.user_id, r.gender, r.age_group, r.nationality, r.injection_timestamp) for r in counters.latest_in_batch(spark, odd).collect()}
    rows = counters.counter_rows(spark, odd, "demographic").where(F.col("batch_id") == b)
    want = {r.user_id: r for r in sorted(rows.collect(), key=lambda r: (r.injection_timestamp, r.offset, r.partition))}
    assert got == {(r.user_id, r.gender, r.age_group, r.nationality, r.injection_timestamp) for r in want.values()}
    plan = counters.latest_in_batch(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("from_json") < plan.index("LeftSemi")  # the plan prints its last step first
