"""Erased customers, expired versions and cleaned rows."""

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from tidewater.operators.clean import WHITE_SPACE, clean_customers
from tidewater.operators.parse import parse_records
from tidewater.operators.shape import mistyped_fields
from tidewater.plans import gold, jobs, refresh, retention
from tidewater.session import work_path

SINCE = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def test_erased_customers_are_in_no_table(spark, odd):
    since = F.lit(SINCE)
    work = work_path(spark, "erase")
    before = refresh.refresh_tables(spark, odd, f"{work}/before")
    after = retention.replace_without_inactive(spark, before, since, f"{work}/after")
    dated = ["users_silver", "gold_demographic_state", "gold_geography_state"]
    local = SINCE.astimezone().replace(tzinfo=None)
    active = {r.user_id for t in dated for r in before[t].collect() if r.injection_timestamp and r.injection_timestamp >= local}
    users = {name for name, table in before.items() if "user_id" in table.columns}
    for name in users:
        want = sorted((r for r in before[name].collect() if r.user_id in active), key=str)
        assert sorted(after[name].collect(), key=str) == want and len(want) < before[name].count()
    parsed = parse_records(after["users_bronze"])
    assert parsed.count() == after["users_silver"].count() and {r.user_id for r in parsed.select("user_id").collect()} <= active
    unknown = lambda tables: tables["users_bronze"].join(parse_records(tables["users_bronze"]), ["topic", "partition", "offset"], "left_anti")
    assert unknown(after).count() == unknown(before).where(F.col("timestamp") >= since).count()
    for counts, state in (("gold_demographics", "gold_demographic_state"), ("gold_geography", "gold_geography_state")):
        assert after[counts].agg(F.sum("customer_count")).first()[0] == after[state].count()
    again = retention.replace_without_inactive(spark, after, since, f"{work}/again")
    assert all(r.rows_before == r.rows_after for r in retention.row_counts(after, again).collect())
    rows = {r.table_name: (r.rows_before, r.rows_after) for r in jobs.erase_inactive(spark, odd).collect()}
    assert rows == {name: (before[name].count(), after[name].count()) for name in before}


def test_versions_that_share_a_needed_folder_stay(spark):
    """Made-up inventory: v1 shares the folder of v2, v5 never finished, and v3 was read within the grace period."""
    at = lambda day: None if day is None else dt.datetime(2026, 3, day)
    made = [(1, "a", 1, 1, None), (2, "a", 2, 2, 20), (3, "b", 3, 3, 29), (4, "c", 4, 4, 5), (5, "d", 5, None, None), (6, "e", 6, 6, None), (7, "f", 7, 7, None)]
    rows = [("v", n, path, *map(at, days)) for n, path, *days in made] + [("w", 1, "a", at(1), at(1), None)]
    df = spark.createDataFrame(rows * 2, "view string, version long, path string, created_at timestamp, completed_at timestamp, last_read_at timestamp")
    got = retention.expired_versions(df, F.lit(dt.datetime(2026, 3, 30)))
    assert sorted(r.version for r in got.collect()) == [4, 5]


def test_cleaned_customers(spark, odd):
    space = " \x85 \t　"
    customers = jobs.current_customers(spark, odd)
    odd_ones = {"u1": (f"{space}FEMALE{space}", "José", f"{space}", 91.0, -3), "u2": ("ma le", None, None, float("nan"), None), "u3": (None, "x" + " " * 50_000 + "y", "Ada ", -90.0, 0)}
    base = customers.limit(1)
    for user, (gender, first, last, latitude, age) in odd_ones.items():
        changed = {"user_id": user, "gender": gender, "first_name": first, "last_name": last, "latitude": latitude, "age": age}
        customers = customers.unionByName(base.withColumns({c: F.lit(v).cast(dict(base.dtypes)[c]) for c, v in changed.items()}))
    cleaned = clean_customers(customers)
    got = {r.user_id: r for r in cleaned.collect()}
    assert cleaned.columns == gold.CUSTOMER_COLUMNS and cleaned.dtypes == customers.dtypes

    def text(value):
        return unicodedata.normalize("NFC", value).strip(WHITE_SPACE) or None if value is not None else None

    for r in customers.collect():
        own = got.pop(r.user_id)
        for c, kind in customers.dtypes:
            value = r[c]
            if kind == "string" and c not in ("user_id", "full_name"):
                value = text(value.lower() if value and c in ("gender", "email") else value)
            elif c in ("latitude", "longitude"):
                value = value if value is not None and abs(value) <= (90 if c == "latitude" else 180) else None
            elif c in ("age", "registered_age"):
                value = value if value is not None and value >= 0 else None
            elif c == "full_name":
                value = " ".join(x for x in (text(r.first_name), text(r.last_name)) if x is not None)
            assert own[c] == value, c
    assert not got
    assert sorted(map(str, clean_customers(cleaned).collect())) == sorted(map(str, cleaned.collect()))
