"""Views refreshed from new records alone, and the publishing stream across restarts."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.functions.columns import utc_day
from tidewater.plans import gold, jobs
from tidewater.plans.customer_views import CustomerViews, records_of
from tidewater.session import work_path
from tidewater.sources.tables import read_table


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_daily_refresh_equals_rebuilding_each_day(spark, odd):
    topic, log = read_table(spark, odd, "topic_messages"), read_table(spark, odd, "batch_offsets")
    days = sorted({r.batch_time.astimezone(dt.timezone.utc).date() for r in log.collect()})
    views = CustomerViews(spark, f"{work_path(spark, 'daily')}/day-views")
    # Days of one log: the first run knows six of them, the second adds three more.
    views.refresh_daily(topic, log.where(utc_day("batch_time") <= days[5]))
    seen = []
    plain, views.refresh = views.refresh, lambda *a: (seen.append(a[3]), plain(*a))
    views.refresh_daily(topic, log.where(utc_day("batch_time") <= days[8]))
    assert seen == days[6:9]
    got = {r.day: r for r in views.history().collect()}
    assert sorted(got) == days[:9]
    parsed = jobs.stored_parsed_records(spark, odd)
    before = {}
    for day in days[:9]:
        known = parsed.where(utc_day("processing_timestamp") <= day)
        customers = gold.current_customers(known)
        now = {r.user_id: r for r in customers.collect()}
        r = got[day]
        own = records_of(topic, log.where(utc_day("batch_time") == day))[0]
        added, replaced = len(now.keys() - before.keys()), sum(now[u] != before[u] for u in before)
        assert (r.records_read, r.customers_added, r.customers_replaced, r.customers) == (own.count(), added, replaced, len(now))
        before = now
    assert sum(r.records_read for r in got.values()) == topic.join(log.where(utc_day("batch_time") <= days[8]), ["topic", "partition"]).where("offset >= start_offset and offset < end_offset").count()
    assert r.complete_customers == gold.profile_quality(customers).where("profile_quality = 'Complete'").count()
    assert r.avg_latency_seconds == pytest.approx(gold.processing_latency(customers).agg(F.avg("processing_latency_seconds")).first()[0])
    for name, want in (("gold_customers", customers), ("gold_data_quality", gold.profile_quality(customers)), ("gold_pipeline_metrics", gold.processing_latency(customers))):
        assert _rows(spark.table(f"day_views.{name}")) == _rows(want) and spark.table(f"day_views.{name}").columns == want.columns


def test_refresh_reads_only_new_offsets(spark, odd):
    log = read_table(spark, odd, "batch_offsets").where("batch_id between 3 and 5")
    spark.conf.set("spark.sql.maxMetadataStringLength", 100_000)
    plan = records_of(read_table(spark, odd, "topic_messages"), log)[0]._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: ")[1]
    assert "GreaterThanOrEqual(offset," in pushed and "LessThan(offset," in pushed
    assert jobs.daily_refresh(spark, odd, work_path(spark, "nothing")).count() > 0
