"""Clickstream metrics checked against independent SQL over the same logs."""

import pytest

from ebbflow import jobs
from ebbflow.operators import traffic
from ebbflow.tables import load
from tests.conftest import assert_same

CASES = [
    (jobs.hot_items, traffic.HOT_ITEMS_SQL),
    (jobs.windowed_page_views, traffic.WINDOWED_PAGE_VIEWS_SQL),
    (jobs.windowed_category_page_views, traffic.WINDOWED_CATEGORY_PAGE_VIEWS_SQL),
    (jobs.windowed_unique_visitors, traffic.WINDOWED_UNIQUE_VISITORS_SQL),
    (jobs.hourly_traffic_summary, traffic.HOURLY_TRAFFIC_SUMMARY_SQL),
    (jobs.page_view_count, traffic.PAGE_VIEW_COUNT_SQL),
    (jobs.page_view_trace, traffic.PAGE_VIEW_TRACE_SQL),
    (jobs.unique_visitor_count, traffic.UNIQUE_VISITOR_COUNT_SQL),
    (jobs.behavior_late_views, traffic.BEHAVIOR_LATE_VIEWS_SQL),
    (jobs.dedupe_redelivered_behavior, traffic.DEDUPE_REDELIVERED_BEHAVIOR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)


def test_small_buckets_change_nothing(spark, sf_small):
    behavior = load(spark, sf_small, "behavior_log")
    a = traffic.page_view_trace(behavior, target_rows=50)
    assert_same(a, traffic.PAGE_VIEW_TRACE_SQL, sf_small)
    b = traffic.behavior_late_views(behavior, target_rows=37)
    assert_same(b, traffic.BEHAVIOR_LATE_VIEWS_SQL, sf_small)
    c = traffic.windowed_unique_visitors(behavior)
    assert_same(c, traffic.WINDOWED_UNIQUE_VISITORS_SQL, sf_small)


def test_approx_uv_within_bounds(spark, sf_mid):
    from tests.conftest import duck
    got = {r[0]: r[2] for r in jobs.approx_windowed_unique_visitors(
        spark, sf_mid).collect()}
    exact = {r[0]: r[2] for r in duck(traffic.WINDOWED_UNIQUE_VISITORS_SQL, sf_mid)}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] + 1 for k in exact)
    assert close >= 0.95 * len(exact)
    assert all(abs(got[k] - exact[k]) <= 0.15 * exact[k] + 2 for k in exact)


def test_redistribute_keeps_rows(spark, sf_small):
    behavior = load(spark, sf_small, "behavior_log")
    base = sorted(behavior.collect())
    for how, p in [("rebalance", 5), ("shuffle", 3), ("rescale", 1)]:
        out = traffic.redistribute(behavior, p, how)
        assert out.rdd.getNumPartitions() == p
        assert sorted(out.collect()) == base
