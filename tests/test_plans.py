import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from tidewater.functions.columns import age_group
from tidewater.operators import incremental as inc
from tidewater.operators.parse import parse_records
from tidewater.sources.tables import ensure_tables, read_table, register_table
from tidewater.session import work_path

PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_to_silver_has_no_shuffle_and_no_python(spark, odd):
    plan = _plan(parse_records(read_table(spark, odd, "topic_messages")))
    assert "Exchange" not in plan
    assert not any(p in plan for p in PYTHON_EVAL)


def test_no_python_in_gold_plans(spark, odd):
    from tidewater.plans import counters, jobs

    for df in (jobs.current_customers(spark, odd), jobs.demographics(spark, odd), counters.demographic_state_final(spark, odd)):
        assert not any(p in _plan(df) for p in PYTHON_EVAL)


def test_keys_are_those_of_the_silver_table(spark, odd, sf01):
    from tidewater.operators.parse import keyed_records

    for folder in (odd, sf01):
        topic = read_table(spark, folder, "topic_messages")
        keys, whole = keyed_records(topic), parse_records(topic).select("user_id", "injection_timestamp")
        assert keys.exceptAll(whole).isEmpty() and whole.exceptAll(keys).isEmpty()
        assert "gender" not in _plan(keys)


def test_response_bodies_are_not_shuffled(spark, odd):
    from tidewater.plans import jobs

    for df in (jobs.ingest_counts(spark, odd), jobs.response_errors(spark, odd)):
        above_scan = _plan(df).split("Exchange hashpartitioning(response_id")[0]
        assert "body" not in above_scan


def test_age_groups_and_null_label(spark):
    df = spark.createDataFrame([(a,) for a in (-3, 17, 18, 25, 26, 35, 36, 50, 51, None)], "age int")
    got = [r[0] for r in df.select(age_group("age")).collect()]
    assert got == ["Under 18", "Under 18", "18-25", "18-25", "26-35", "26-35", "36-50", "36-50", "51+", "51+"]
    assert df.select(age_group("age", "Unknown")).collect()[-1][0] == "Unknown"


def test_catalog_helpers(spark):
    root = work_path(spark, "catalog")
    ensure_tables(spark, "customer_gold", root)
    assert spark.table("customer_gold.gold_demographics").columns == ["gender", "age_group", "nationality", "customer_count"]
    spark.range(3).write.parquet(f"{root}/bronze")
    register_table(spark, "users_bronze_named", f"{root}/bronze", "Raw topic records, unparsed")
    assert spark.table("users_bronze_named").count() == 3


DEMO = ["gender", "age_group", "nationality"]
versions = st.lists(
    st.tuples(st.sampled_from("abcd"), st.integers(0, 5), st.integers(0, 6), st.sampled_from(["f", "m", None]), st.sampled_from([17, 30, None])),
    min_size=1,
    max_size=14,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions, st.sampled_from([1, 2, 64]))
def test_any_batch_split_gives_the_sequential_answer(spark, rows, chunk):
    # Made-up versions: user, batch, ingest second, gender, age; offsets make the order total.
    t0 = dt.datetime(2026, 3, 2)
    data = [(u, b, t0 + dt.timedelta(seconds=s), g, a, "X", i, 0) for i, (u, b, s, g, a) in enumerate(rows)]
    df = inc.demographic_rows(
        spark.createDataFrame(data, "user_id string, batch_id bigint, injection_timestamp timestamp, gender string, age int, nationality string, offset bigint, partition int")
    )
    state_rows = [("a", "f", "26-35", "X", t0 + dt.timedelta(seconds=3)), ("c", None, "51+", "X", None)]
    state = spark.createDataFrame(state_rows, "user_id string, gender string, age_group string, nationality string, injection_timestamp timestamp")
    py_rows = [dict(user_id=u, batch_id=b, injection_timestamp=t, gender=g, age_group=model.age_group(a), nationality=n, offset=o, partition=p) for u, b, t, g, a, n, o, p in data]
    py_state = {r[0]: dict(gender=r[1], age_group=r[2], nationality=r[3], injection_timestamp=r[4]) for r in state_rows}
    final, changelog, stale = model.fold(py_rows, py_state, DEMO)

    _, new_state = inc.fold_final(df, state, DEMO)
    assert {r.user_id: (r.gender, r.age_group, r.nationality, r.injection_timestamp) for r in new_state.collect()} == {
        u: (v["gender"], v["age_group"], v["nationality"], v["injection_timestamp"]) for u, v in final.items()
    }
    folded = inc.fold_batches(inc.newest_per_batch(df, DEMO), state, DEMO, chunk_batches=chunk)
    log = inc.changelog(inc.folded_changes(folded, DEMO), inc.recount(state, DEMO), DEMO, chunk_batches=chunk)
    assert Counter((r.batch_id, r.gender, r.age_group, r.nationality, r.customer_count) for r in log.collect()) == Counter(
        (b, *g, c) for b, groups in changelog.items() for g, c in groups.items()
    )
    assert sorted(r.user_id for r in folded.where(~F.col("accepted")).collect()) == sorted(u for _, u, _, _ in stale)
