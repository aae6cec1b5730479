import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions.columns import (
    completeness_score,
    full_name,
    latency_seconds,
    quality_label,
    raw_latency_seconds,
    street_info,
    utc_day,
    utc_hour_start,
)


def test_names(spark):
    df = spark.createDataFrame([("Ada", None, 12, "Elm Road"), (None, None, None, "Oak"), ("Ada", "Lo", 3, None)], "f string, l string, n int, s string")
    got = df.select(full_name("f", "l"), street_info("n", "s")).collect()
    assert [tuple(r) for r in got] == [("Ada", "12, Elm Road"), ("", None), ("Ada Lo", None)]


def test_latency_cuts_each_clock_to_its_second(spark):
    t = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = [
        (t + dt.timedelta(milliseconds=900), t + dt.timedelta(seconds=1, milliseconds=100)),
        (t + dt.timedelta(seconds=5), t + dt.timedelta(seconds=2)),
        (t, None),
    ]
    df = spark.createDataFrame(rows, "i timestamp, p timestamp")
    got = [tuple(r) for r in df.select(latency_seconds("i", "p"), raw_latency_seconds("i", "p")).collect()]
    assert got == [(1, 1), (0, -3), (None, None)]


def test_quality_thresholds(spark):
    df = spark.createDataFrame([(s,) for s in range(8)], "s int")
    got = [r[0] for r in df.select(quality_label("s")).collect()]
    assert got == ["Poor", "Poor", "Poor", "Partially Complete", "Partially Complete", "Mostly Complete", "Mostly Complete", "Complete"]


def test_empty_string_earns_a_point(spark):
    # Made-up profile with an empty email and every other field present.
    df = spark.createDataFrame([("A", "B", "", "555", "C", "D", 30)], "first_name string, last_name string, email string, phone_number string, country string, city string, age int")
    assert df.select(completeness_score()).first()[0] == 7


def test_utc_buckets_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        r = df.select(utc_day("t").alias("d"), F.unix_micros(utc_hour_start("t")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert r.d == dt.date(2026, 3, 2)
    assert r.h == int(dt.datetime(2026, 3, 2, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
