from collections import Counter

import pytest
from pyspark.sql import functions as F

import model
from tidewater.operators.parse import parse_records, rejection_reason, silver_table, SILVER_COLUMNS
from tidewater.plans import jobs
from tidewater.plans.topic_checks import rejected_messages
from tidewater.sources.tables import read_table

COMPARED = ["user_id", "gender", "first_name", "last_name", "street_info", "city", "state", "country", "latitude", "email", "age", "registered_age", "nationality"]


@pytest.mark.parametrize("which", ["odd", "sf001", "sf01"])
def test_silver_matches_python_model(spark, request, which):
    folder = request.getfixturevalue(which)
    topic = read_table(spark, folder, "topic_messages").select("value").collect()
    expected = Counter()
    for r in topic:
        row = model.silver_row(r.value)
        if row is not None:
            expected[tuple(row[c] for c in COMPARED)] += 1
    got = Counter(tuple(r) for r in jobs.silver_parse(spark, folder).select(*COMPARED).collect())
    assert got == expected


def test_silver_columns_and_clock(spark, odd):
    parsed = jobs.parsed_records(spark, odd)
    assert silver_table(parsed).columns == SILVER_COLUMNS
    # Every record of the promised data falls in one log range, so every row gets a clock.
    assert parsed.where(F.col("processing_timestamp").isNull()).count() == 0


def test_rejections_partition_the_input(spark, odd):
    topic = read_table(spark, odd, "topic_messages")
    rejected = rejected_messages(topic)
    assert rejected.count() + jobs.silver_parse(spark, odd).count() == topic.count()
    expected = Counter()
    for r in topic.select("value").collect():
        obj = model.decode(r.value)
        if r.value is None or len(r.value) == 0:
            expected["empty"] += 1
        elif obj is None:
            expected["not_object"] += 1
        elif model.user_id(r.value) is None:
            expected["missing_key"] += 1
    got = Counter(r.reason for r in rejected.select("reason").collect())
    assert got == expected


def test_edge_case_values(spark):
    # Made-up records covering the parse rules.
    values = [
        None,
        "",
        "junk",
        "null",
        "{}",
        "[]",
        '[{"login":{"uuid":"a"}}]',
        '{"LOGIN":{"uuid":"a"}}',
        '{"login":{"uuid":"a"},"nat":',
        '{"login":{"uuid":""},"nat":"XX"}',
        '{"login":{"uuid":7}}',
        '{"login":{"uuid":"b"},"location":{"postcode":123,"street":{"number":"12B","name":"Elm"}}}',
        '{"login":{"uuid":"c"},"dob":{"age":"30"},"registered":{"age":30.5}}',
        '{"login":{"uuid":"d"},"dob":"x","gender":"female"} trailing text',
        '{"login":{"uuid":"e"},"location":{"coordinates":{"latitude":"abc","longitude":"12.25"},"street":{"number":3,"name":"Oak"}}}',
    ]
    rows = [(None, None if v is None else v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    out = {r.user_id: r for r in silver_table(parse_records(df, clock=F.lit(None).cast("timestamp"))).collect()}
    assert sorted(out) == ["", "7", "b", "c", "d", "e"]
    assert out[""].nationality == "XX"
    assert out["b"].postcode == "123" and out["b"].street_info is None
    assert out["c"].age is None and out["c"].registered_age is None
    assert out["d"].birth_date is None and out["d"].gender == "female"
    assert out["e"].latitude is None and out["e"].longitude == 12.25 and out["e"].street_info == "3, Oak"
    got = [r[0] for r in df.orderBy("offset").select(rejection_reason("value")).collect()]
    assert got[:9] == ["empty", "empty", "not_object", "not_object", "missing_key", "not_object", "not_object", "missing_key", "not_object"]
    assert got[9:] == [None] * 6


def test_text_that_only_looks_like_json_or_a_number(spark):
    """The payloads are made up for this test."""
    from tidewater.operators.parse import flatten_payload, decoded_records, rejection_reason

    record = '{"login": {"uuid": "a"}, "location": {"coordinates": {"latitude": "%s", "longitude": "%s"}}}'
    texts = ["{'login':{'uuid':'a'}}", record % ("12.5d", "0x1p3"), record % ("-12.5", " 1e1 ")]
    df = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "i int, value binary")
    assert [r[0] for r in df.orderBy("i").select(rejection_reason()).collect()] == ["not_object", None, None]
    flat = decoded_records(df, ["i"]).select("i", *flatten_payload("_p")).orderBy("i").collect()
    assert [(r.latitude, r.longitude) for r in flat[1:]] == [(None, None), (-12.5, 10.0)]


def test_key_with_a_final_newline_is_an_anomaly(spark):
    from tidewater.plans.reports import UUID_PATTERN

    key = "0a1b2c3d-0000-4000-8000-0123456789ab"
    got = spark.createDataFrame([(key,), (key + "\n",)], "k string").select(F.col("k").rlike(UUID_PATTERN)).collect()
    assert [r[0] for r in got] == [True, False]
