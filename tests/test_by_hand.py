"""Jobs over a few made-up rows, with answers worked out by hand."""

from datetime import date

import pytest

from ebbflow import jobs
from ebbflow.tables import SCHEMAS, table_path

H = 3600
DAY = date(1970, 1, 1)
LOGS = {
    "behavior_log": [  # seq, user, item, category, behavior, ts
        (1, 1, 10, 7, "pv", H), (2, 2, 10, 7, "pv", 2 * H - 1), (3, 1, 20, 8, "pv", 2 * H),
        (4, 1, 10, 7, "buy", 2 * H + 5), (5, 3, 10, 7, "PV", 2 * H + 5), (6, 2, 30, None, "pv", 3 * H),
        (7, 2, 30, None, "pv", None)],
    "order_log": [  # seq, order, type, tx, ts
        (1, 1, "create", None, 100), (2, 1, "pay", "a", 1900), (3, 2, "pay", "b", 500),
        (4, 3, "create", "c", 600), (5, 1, "pay", "a", 1900), (6, 4, "PAY", "d", 700)],
    "receipt_log": [  # seq, tx, channel, ts
        (1, "a", "wechat", 50), (2, "c", "wechat", 60), (3, "A", None, 70), (4, "b", None, 80)],
    "ad_click_log": [(i, 5, 9, "x" if i % 2 else None, "c", i) for i in range(1, 104)],
    "login_log": [  # seq, user, ip, type, ts
        (1, 1, "i", "fail", 10), (2, 2, "i", "fail", 10), (3, 1, "i", "fail", 8), (4, 1, "i", "FAIL", 9),
        (5, 1, "i", "fail", 9), (6, 1, "i", "fail", 12), (7, 2, "i", "fail", 12)],
    "sensor_readings": [  # seq, id, ts, vc
        (1, "sensor_1", 1000, 5), (2, "sensor_1", 3000, None), (3, "sensor_2", 4500, 30),
        (4, "sensor_1", 9000, 7), (5, "sensor_1", 2000, 8), (6, "x", 9500, 21), (7, "sensor_2", 9600, 1)],
}
WANT = {
    "hot_items": [(0, 2 * H, 1, 10, 2), (H, 3 * H, 1, 10, 2), (H, 3 * H, 2, 20, 1),
                  (2 * H, 4 * H, 1, 20, 1), (2 * H, 4 * H, 2, 30, 1), (3 * H, 5 * H, 1, 30, 1)],
    "windowed_page_views": [(0, 2 * H, 2), (H, 3 * H, 3), (2 * H, 4 * H, 2), (3 * H, 5 * H, 1)],
    "windowed_unique_visitors": [(0, 2 * H, 2, 2), (H, 3 * H, 2, 2), (2 * H, 4 * H, 2, 2),
                                 (3 * H, 5 * H, 1, 2)],
    "hourly_traffic_summary": [(H, 2, 0, 0, 0, 0, 2, 0), (2 * H, 1, 0, 0, 1, 1, 2, 1),
                               (3 * H, 1, 0, 0, 0, 0, 1, 0)],
    "unique_visitor_count": [(1, 1, 1), (2, 2, 2)],
    "payment_reconciliation": [(2, 1, 1, "a", "wechat", 1900, 50), (3, 4, 2, "b", None, 500, 80),
                               (5, 1, 1, "a", "wechat", 1900, 50)],
    "order_payment_audit": [(1, True, True, 100, 1900, 1800, True, True),
                            (2, False, True, None, 500, None, None, True),
                            (3, True, False, 600, None, None, None, False),
                            (4, False, False, None, None, None, None, False)],
    "receipt_match_by_channel": [(DAY, None, 2, 1, 1), (DAY, "wechat", 2, 1, 1)],
    "ad_clicks_by_province_clean": [(DAY, None, 9, 50, 1), (DAY, "x", 9, 50, 1)],
    "login_fail_pairs": [(1, 1, 3, 10, 8), (2, 2, 7, 10, 12)],
    "watermark_trace": [(1, "sensor_1", 1000, None, None, None), (2, "sensor_1", 3000, 1000, -2000, -2000),
                        (3, "sensor_2", 4500, 3000, 0, -1500), (4, "sensor_1", 9000, 4500, 1500, -4500),
                        (5, "sensor_1", 2000, 9000, 6000, 7000), (6, "x", 9500, 9000, 6000, -500),
                        (7, "sensor_2", 9600, 9500, 6500, -100)],
    # sensor_1 in order of time: rows 1, 5, 2, then sensor_2, then row 4.
    "pattern_times": [(1, 5, 1000, 2000), (2, 4, 3000, 9000), (5, 2, 2000, 3000)],
    "pattern_until": [(1, 1, 1, 1000, 1000), (1, 2, 3, 1000, 3000), (1, 5, 2, 1000, 2000),
                      (2, 2, 1, 3000, 3000), (4, 4, 1, 9000, 9000), (5, 2, 2, 2000, 3000),
                      (5, 5, 1, 2000, 2000)],
    "pattern_repeat": [(1, 2, 3, 1000, 3000), (1, 4, 4, 1000, 9000), (1, 5, 2, 1000, 2000),
                       (2, 4, 2, 3000, 9000), (5, 2, 2, 2000, 3000), (5, 4, 3, 2000, 9000)],
    "pattern_any": [(1, "sensor_1", 1000, 5), (2, "sensor_1", 3000, None), (3, "sensor_2", 4500, 30),
                    (4, "sensor_1", 9000, 7), (5, "sensor_1", 2000, 8), (6, "x", 9500, 21)],
    "pattern_next_within": [("matched", 2, 3000, 3, 4500)],
    "tumbling_window_rows": [("sensor_1", 0, 5000, 3, [1, 2, 5], [5, None, 8]),
                             ("sensor_1", 5000, 10000, 1, [4], [7]), ("sensor_2", 0, 5000, 1, [3], [30]),
                             ("sensor_2", 5000, 10000, 1, [7], [1]), ("x", 5000, 10000, 1, [6], [21])],
    "tumbling_window_sum": [("sensor_1", 0, 5000, 1000, 13), ("sensor_1", 5000, 10000, 9000, 7),
                            ("sensor_2", 0, 5000, 4500, 30), ("sensor_2", 5000, 10000, 9600, 1),
                            ("x", 5000, 10000, 9500, 21)],
}


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("logs"))
    for name, rows in LOGS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("name", WANT)
def test_answers(spark, logs, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, logs).collect()]
    assert sorted(got, key=repr) == sorted(WANT[name], key=repr)
