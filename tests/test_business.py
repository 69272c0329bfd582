"""Order, fraud and activity jobs checked against SQL and hand-made rows."""

import pytest

from ebbflow import jobs
from ebbflow.operators import activity, fraud, orders
from ebbflow.tables import load
from tests.conftest import assert_same

CASES = [
    (jobs.payment_reconciliation, orders.PAYMENT_RECONCILIATION_SQL),
    (jobs.order_payment_audit, orders.ORDER_PAYMENT_AUDIT_SQL),
    (jobs.receipt_match_by_channel, orders.RECEIPT_MATCH_BY_CHANNEL_SQL),
    (jobs.order_status_by_session, orders.ORDER_STATUS_BY_SESSION_SQL),
    (jobs.order_status_by_pattern, orders.ORDER_STATUS_BY_PATTERN_SQL),
    (jobs.ad_click_blacklist, fraud.AD_CLICK_BLACKLIST_SQL),
    (jobs.ad_clicks_by_province_clean, fraud.AD_CLICKS_BY_PROVINCE_CLEAN_SQL),
    (jobs.login_fail_pairs, fraud.LOGIN_FAIL_PAIRS_SQL),
    (jobs.login_fail_bursts, fraud.LOGIN_FAIL_BURSTS_SQL),
    (jobs.channel_behavior_counts, activity.CHANNEL_BEHAVIOR_COUNTS_SQL),
    (jobs.union_streams, activity.UNION_STREAMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("job,sql", CASES[:9], ids=[c[0].__name__ for c in CASES[:9]])
def test_matches_sql_mid(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sql, sf_mid)


def test_small_buckets_change_nothing(spark, sf_small):
    o = load(spark, sf_small, "order_log")
    assert_same(orders.status_by_session(o, target_rows=9),
                orders.ORDER_STATUS_BY_SESSION_SQL, sf_small)
    assert_same(orders.status_by_pattern(o, target_rows=9),
                orders.ORDER_STATUS_BY_PATTERN_SQL, sf_small)
    c = load(spark, sf_small, "ad_click_log")
    assert_same(fraud.ad_click_blacklist(c, target_rows=13),
                fraud.AD_CLICK_BLACKLIST_SQL, sf_small)
    lg = load(spark, sf_small, "login_log")
    assert_same(fraud.login_fail_bursts(lg, target_rows=13),
                fraud.LOGIN_FAIL_BURSTS_SQL, sf_small)


def _orders(spark, rows):
    return spark.createDataFrame(rows, "seq long, order_id long, event_type string,"
                                       " tx_id string, ts long")


def test_pay_exactly_at_limit(spark):
    rows = [(1, 7, "create", None, 0), (2, 7, "pay", "t", 1800)]
    sess = orders.status_by_session(_orders(spark, rows)).collect()
    assert [r.status for r in sess] == ["paid"]
    pat = orders.status_by_pattern(_orders(spark, rows)).collect()
    assert [r.status for r in pat] == ["paid_late"]


def test_unpaid_and_lone_pay(spark):
    rows = [(1, 1, "create", None, 0), (2, 2, "pay", "t2", 50),
            (3, 3, "create", None, 0), (4, 3, "pay", "t3", 4000)]
    pat = {(r.order_id, r.status) for r in
           orders.status_by_pattern(_orders(spark, rows)).collect()}
    assert pat == {(1, "unpaid"), (2, "pay_without_create"), (3, "paid_late")}
    sess = {(r.order_id, r.status) for r in
            orders.status_by_session(_orders(spark, rows)).collect()}
    assert sess == {(1, "unpaid"), (2, "pay_without_create"), (3, "paid_late")}


def test_login_burst_example(spark):
    rows = [(1, 9, "ip", "fail", 0), (2, 9, "ip", "fail", 2), (3, 9, "ip", "fail", 5),
            (4, 9, "ip", "success", 5), (5, 9, "ip", "fail", 6)]
    df = spark.createDataFrame(rows, "seq long, user_id long, ip string,"
                                     " event_type string, ts long")
    got = [(r.first_seq, r.last_seq) for r in fraud.login_fail_bursts(df).collect()]
    assert got == [(1, 2)]


def test_blacklist_once_per_day(spark, sf_mid):
    out = jobs.ad_click_blacklist(spark, sf_mid)
    dup = (out.where("status = 'blacklisted'").groupBy("user_id", "ad_id", "day")
           .count().where("count > 1"))
    assert dup.count() == 0
