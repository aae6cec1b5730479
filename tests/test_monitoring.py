"""Dashboard, alerts and refreshes against plain Python over the current-customer rows."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

import model
from tidewater.functions.columns import COMPLETENESS_FIELDS
from tidewater.plans import gold, jobs
from tidewater.session import lasting_path
from tidewater.sources.tables import read_table


def _score(r):
    return sum(r[c] is not None for c in COMPLETENESS_FIELDS)


def _latency(r):
    if r.processing_timestamp is None:
        return None
    return max(0, int(r.processing_timestamp.timestamp() // 1) - int(r.injection_timestamp.timestamp() // 1))


def _mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def test_dashboard_has_every_subtotal(spark, odd):
    groups = defaultdict(list)
    dims = ["country", "gender", "age_group"]
    for r in jobs.current_customers(spark, odd).collect():
        own = {"country": r.country, "gender": r.gender, "age_group": model.age_group(r.age)}
        for n in range(4):
            for level in combinations(dims, n):
                groups[(",".join(level), *[own[d] if d in level else None for d in dims])].append(r)
    got = {tuple(r[:4]): tuple(r[4:]) for r in jobs.customer_dashboard(spark, odd).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        assert got[key][:2] == (len(rows), sum(_score(r) == 7 for r in rows))
        assert got[key][2:] == pytest.approx((_mean(map(_score, rows)), _mean(map(_latency, rows))))


def test_alerts_compare_each_day_with_the_week_before(spark, odd):
    read = Counter(r.timestamp.date() for r in read_table(spark, odd, "topic_messages").collect())
    kept = defaultdict(list)
    for r in jobs.silver_parse(spark, odd).collect():
        kept[r.injection_timestamp.date()].append(r)
    values = {(d, "rejected_share"): (n - len(kept[d])) / n for d, n in read.items()}
    values |= {(d, "completeness"): _mean(map(_score, kept[d])) for d in read}
    values |= {(d, "latency"): _mean(map(_latency, kept[d])) for d in read}
    values = {k: v for k, v in values.items() if v is not None}
    got = {(r.day, r.metric): r for r in jobs.regression_alerts(spark, odd).collect()}
    assert set(got) == set(values)
    for (day, metric), value in values.items():
        base = _mean(values.get((day - dt.timedelta(n), metric)) for n in range(1, 8))
        worse = base is not None and (value < base * 0.8 if metric == "completeness" else value > base * 1.2)
        r = got[day, metric]
        assert r.value == pytest.approx(value) and r.alert == worse
        assert r.baseline == (None if base is None else pytest.approx(base))


def test_refresh_hands_on_the_difference_and_replaces_the_table(spark, odd):
    changed = {r.user_id: r for r in jobs.customer_refresh(spark, odd).collect()}
    parsed = jobs.parsed_records(spark, odd)
    old = {r.user_id: r for r in gold.current_customers(parsed.where("processing_timestamp <= timestamp'2026-03-16 00:00:00Z'")).collect()}
    new = {r.user_id: r for r in gold.current_customers(parsed).collect()}
    assert {u: tuple(r[1:]) for u, r in changed.items()} == {u: tuple(r) for u, r in new.items() if old.get(u) != r}
    assert all(r.change == ("replaced" if u in old else "added") for u, r in changed.items())
    name = lasting_path(spark, "gold_customers", odd).rsplit("/", 1)[-1].replace("-", "_")
    assert Counter(map(tuple, spark.table(name).collect())) == Counter(map(tuple, new.values()))
