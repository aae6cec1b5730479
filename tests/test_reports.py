import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

import model
from tidewater.plans import audit, gold, jobs, refresh, reports
from tidewater.session import work_path


@pytest.fixture(scope="module")
def base(spark, sf01):
    parsed = jobs.parsed_records(spark, sf01)
    rows = parsed.collect()
    newest = {}
    for r in rows:
        k = (r.injection_timestamp, r.processing_timestamp, r.offset, r.partition)
        if r.user_id not in newest or k > newest[r.user_id][0]:
            newest[r.user_id] = (k, r)
    return parsed, rows, {u: r for u, (_, r) in newest.items()}


def test_current_customers(spark, sf01, base):
    parsed, _, cur = base
    got = {r.user_id: r for r in gold.current_customers(parsed).collect()}
    assert set(got) == set(cur)
    for u, r in cur.items():
        g = got[u]
        assert (g.injection_timestamp, g.processing_timestamp, g.email, g.age) == (r.injection_timestamp, r.processing_timestamp, r.email, r.age)
        assert g.full_name == " ".join(x for x in (r.first_name, r.last_name) if x is not None)


def test_quality_latency_and_groups(spark, sf01, base):
    parsed, _, cur = base
    customers = gold.current_customers(parsed)
    q = {r.user_id: (r.profile_completeness_score, r.profile_quality) for r in gold.profile_quality(customers).collect()}
    labels = {7: "Complete", 6: "Mostly Complete", 5: "Mostly Complete", 4: "Partially Complete", 3: "Partially Complete"}
    for u, r in cur.items():
        score = sum(v is not None for v in (r.first_name, r.last_name, r.email, r.phone_number, r.country, r.city, r.age))
        assert q[u] == (score, labels.get(score, "Poor"))
    lat = {r.user_id: r.processing_latency_seconds for r in gold.processing_latency(customers).collect()}
    for u, r in cur.items():
        d = int(r.processing_timestamp.timestamp() // 1) - int(r.injection_timestamp.timestamp() // 1)
        assert lat[u] == max(d, 0)
    demo = Counter((r.gender, model.age_group(r.age), r.nationality) for r in cur.values())
    assert Counter({tuple(r[:3]): r.customer_count for r in gold.demographics(customers).collect()}) == demo
    ages = Counter(model.age_group(r.age) for r in cur.values())
    nulls = Counter(model.age_group(r.age) for r in cur.values() if r.age is None)
    assert {r.age_group: (r.customers, r.null_age) for r in reports.age_group_counts(customers).collect()} == {g: (n, nulls.get(g, 0)) for g, n in ages.items()}


def test_customer_reports(spark, sf01, base):
    parsed, rows, cur = base
    customers = gold.current_customers(parsed)
    bad = {}
    for u, r in cur.items():
        if r.latitude is None or r.longitude is None:
            bad[u] = "missing"
        elif not (-90 <= r.latitude <= 90 and -180 <= r.longitude <= 180):
            bad[u] = "out_of_range"
    assert {r.user_id: r.problem for r in reports.invalid_coordinates(customers).collect()} == bad
    fc = {r.column_name: (r.nulls, r.empties, r.total) for r in reports.field_completeness(customers).collect()}
    assert fc["email"] == (sum(r.email is None for r in cur.values()), sum(r.email == "" for r in cur.values()), len(cur))
    assert fc["age"][1] == 0 and len(fc) == 29
    emails = defaultdict(set)
    for u, r in cur.items():
        if r.email is not None and r.email.strip().lower():
            emails[r.email.strip().lower()].add(u)
    want = {e: sorted(us) for e, us in emails.items() if len(us) >= 2}
    assert {r.normalized_email: r.user_ids for r in reports.customers_sharing_email(customers).collect()} == want
    uuid = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")
    keys = Counter(r.user_id for r in rows if not uuid.fullmatch(r.user_id))
    assert {r.user_id: r.rows for r in reports.key_anomalies(parsed).collect()} == dict(keys)


def test_rankings_and_daily(spark, sf01, base):
    parsed, rows, cur = base
    per = Counter(r.user_id for r in rows)
    top = sorted(per.items(), key=lambda x: (-x[1], x[0]))[:20]
    got = [(r.rank, r.user_id, r.records) for r in reports.hot_users(parsed).orderBy("rank").collect()]
    assert got == [(i + 1, u, n) for i, (u, n) in enumerate(top)]
    first = {}
    for r in rows:
        first[r.user_id] = min(first.get(r.user_id, r.injection_timestamp), r.injection_timestamp)
    day = lambda ts: ts.astimezone(dt.timezone.utc).date() if ts.tzinfo else ts.date()
    new = Counter(day(ts) for ts in first.values())
    vers = Counter(day(r.injection_timestamp) for r in rows)
    got = {r.day: (r.new_customers, r.versions) for r in reports.new_customers_daily(parsed).collect()}
    assert got == {d: (n, vers[d]) for d, n in new.items()}
    approx = {r.day: (r.users, r.rows) for r in reports.approx_distinct_users(parsed).collect()}
    users_by_day = defaultdict(set)
    for r in rows:
        users_by_day[day(r.injection_timestamp)].add(r.user_id)
    users_by_day[None] = set(per)
    for d, us in users_by_day.items():
        est, n = approx[d]
        assert abs(est - len(us)) <= 0.05 * len(us)
        assert n == (len(rows) if d is None else vers[d])


def test_latency_percentiles_rank_bounds(spark, sf01, base):
    parsed, _, cur = base
    metrics = gold.processing_latency(gold.current_customers(parsed))
    vals = sorted(r.processing_latency_seconds for r in metrics.collect() if r.processing_latency_seconds is not None)
    n = len(vals)
    for r in reports.latency_percentiles(metrics).collect():
        assert r.customers == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        lo, hi = (r.quantile - 0.01) * n, (r.quantile + 0.01) * n
        assert any(lo <= k <= hi for k in ranks) or (min(ranks) <= lo and max(ranks) >= hi)


def test_audits_on_stored_tables(spark, sf01):
    tables = refresh.refresh_tables(spark, sf01, work_path(spark, "audit-test"))
    assert all(r.holds for r in audit.audit_invariants(tables).collect())
    counts = tables["gold_demographics"]
    broken = {
        "gold_demographics": counts.withColumn("customer_count", counts["customer_count"] + 1),
        "gold_geography": tables["gold_geography"].withColumn("customer_count", -tables["gold_geography"]["customer_count"]),
        "gold_data_quality": tables["gold_data_quality"].limit(1),
    }
    for name, df in broken.items():
        assert not all(r.holds for r in audit.audit_invariants(tables | {name: df}).collect())
    names = [r.table_name for r in audit.audit_tables(tables).collect()]
    assert names == sorted(refresh.TABLE_NAMES)
    neg = audit.audit_negative_latency(tables).first()
    assert (neg.min_latency, neg.negative_records) == (None, 0)
    rec = audit.audit_reconciliation(tables).first()
    assert rec.gold_customer_count == rec.quality_count == rec.metrics_count
    assert audit.audit_null_keys(tables).first().critical_null_records == 0


def test_contact_components(spark, sf01, base):
    parsed, _, cur = base
    parent = {u: u for u in cur}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = defaultdict(list)
    for u, r in cur.items():
        for c in ("email", "phone_number"):
            if r[c]:
                by_value[(c, r[c])].append(u)
    for us in by_value.values():
        for u in us[1:]:
            a, b = find(us[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(set)
    for u in cur:
        comps[find(u)].add(u)
    want = {u: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for u in c}
    got = {r.user_id: (r.component_id, r.component_size) for r in jobs.shared_contact_components(spark, sf01).collect()}
    assert got == want
