"""Extra shop, fraud and order reports checked against SQL or exact values."""

import numpy as np
import pytest

from ebbflow import jobs
from ebbflow.operators import fraud, journeys, lateness, topics, traffic, windows
from ebbflow.tables import load
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("job,sql", [
    (jobs.item_funnel_daily, traffic.ITEM_FUNNEL_DAILY_SQL),
    (jobs.login_fail_address_bursts, fraud.LOGIN_FAIL_ADDRESS_BURSTS_SQL),
    (jobs.read_topic_stream, topics.COMMITTED_MESSAGES_SQL),
    (jobs.account_takeover_review, journeys.SUSPECT_LOGINS_SQL),
    (jobs.ad_conversion_daily, journeys.AD_CONVERSIONS_SQL),
    (jobs.bot_pair_days, fraud.BOT_PAIR_DAYS_SQL),
    (jobs.cart_abandonment, journeys.CART_ABANDONMENT_SQL),
    (jobs.daily_visit_report, journeys.DAILY_VISITS_SQL),
    (jobs.install_cohort_retention, journeys.COHORT_RETENTION_SQL),
    (jobs.next_item_paths, journeys.NEXT_ITEMS_SQL),
    (jobs.revised_traffic_hours, traffic.REVISED_HOURS_SQL),
    (jobs.app_installed_base, journeys.INSTALLED_BASE_SQL),
    (jobs.bought_together, journeys.BOUGHT_TOGETHER_SQL),
    (jobs.log_delay_profile, lateness.DELAY_PROFILE_SQL),
    (jobs.wall_clock_sensor_sessions, windows.WALL_CLOCK_SESSIONS_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data = f"{data_root}/{folder}"
    assert_same(job(spark, data), sql, data)


def test_delay_quantiles_close_to_exact(spark, sf_mid):
    rows = duck("""
        SELECT CAST(to_timestamp(c) AS DATE) AS day, p - c AS d FROM (
          SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS c,
                 min(ts) FILTER (WHERE event_type = 'pay') AS p
          FROM order_log GROUP BY order_id) WHERE c IS NOT NULL AND p IS NOT NULL
    """, sf_mid)
    by_day = {}
    for day, d in rows:
        by_day.setdefault(day, []).append(d)
    got = {r.day: r for r in jobs.order_pay_delay_quantiles(spark, sf_mid).collect()}
    assert set(got) == set(by_day)
    for day, ds in by_day.items():
        ds = np.sort(np.array(ds))
        r = got[day]
        assert r.orders == len(ds)
        assert r.on_time == int((ds <= 1800).sum())
        for q, v in [(0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)]:
            low = np.searchsorted(ds, v, side="left") / len(ds)
            high = np.searchsorted(ds, v, side="right") / len(ds)
            eps = 0.01 + 1.0 / len(ds)
            assert low - eps <= q <= high + eps


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_account_rings_match_merging_by_hand(spark, data_root, folder):
    ring, first = {}, {}

    def root(user):
        while ring.setdefault(user, user) != user:
            user = ring[user]
        return user

    for ip, ts, user in duck("SELECT ip, ts, user_id FROM login_log WHERE event_type = 'success' "
                             "AND ip IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL",
                             f"{data_root}/{folder}"):
        low, high = sorted((root(user), root(first.setdefault((ip, ts // 86400), user))))
        ring[high] = low
    sizes = {}
    for user in ring:
        sizes.setdefault(root(user), []).append(user)
    want = sorted((u, r, len(users)) for r, users in sizes.items() for u in users if len(users) > 1)
    assert sorted(map(tuple, jobs.account_rings(spark, f"{data_root}/{folder}").collect())) == want


def test_delay_profile_scans_the_logs_once(spark):
    log = spark.range(100).selectExpr("id as seq", "id - 9 * int(id % 10 = 0) as ts")
    profile = lateness.delay_profile({"a": (log, 1000)}, target_rows=30)
    assert "Range (" not in profile._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in profile.collect()] == [("a", 100, 9, 9, 8000, 8000, 8000)]
