"""Audits of stored tables take plain counts from file footers."""

from collections import Counter

from tidewater.plans import audit, refresh
from tidewater.session import work_path


def test_counts_come_from_footers(spark, odd):
    out = work_path(spark, "footers")
    built = refresh.refresh_tables(spark, odd, out)
    stored = refresh.read_tables(spark, out)
    for fn in (audit.audit_tables, audit.audit_reconciliation, audit.audit_invariants, audit.audit_negative_latency):
        assert Counter(map(tuple, fn(stored).collect())) == Counter(map(tuple, fn(built).collect())), fn.__name__
    for fn, n in ((audit.audit_tables, 9), (audit.audit_reconciliation, 7)):
        plan = fn(stored)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("PushedAggregation: [COUNT(*)]") == n, fn.__name__
    largest = stored["gold_demographics"].agg({"customer_count": "max"})
    assert "PushedAggregation: [MAX(customer_count)]" in largest._jdf.queryExecution().executedPlan().toString()
