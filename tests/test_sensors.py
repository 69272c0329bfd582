"""Sensor jobs checked against SQL, small hand-made rows and brute force."""

import json

import pytest

from ebbflow import jobs
from ebbflow.operators import sensors
from ebbflow.tables import load
from tests.conftest import assert_same, duck, normalise

CASES = [
    (jobs.sensor_running_sum, sensors.SENSOR_RUNNING_SUM_SQL),
    (jobs.sensor_running_avg, sensors.SENSOR_RUNNING_AVG_SQL),
    (jobs.sensor_running_distinct, sensors.SENSOR_RUNNING_DISTINCT_SQL),
    (jobs.sensor_running_top3, sensors.SENSOR_RUNNING_TOP3_SQL),
    (jobs.consecutive_high_alert, sensors.CONSECUTIVE_HIGH_ALERT_SQL),
    (jobs.sliding_count_window, sensors.SLIDING_COUNT_WINDOW_SQL),
    (jobs.tumbling_count_window, sensors.TUMBLING_COUNT_WINDOW_SQL),
    (jobs.sensor_upsert_to_database, sensors.SENSOR_UPSERT_TO_DATABASE_SQL),
    (jobs.route_by_sensor, sensors.ROUTE_BY_SENSOR_SQL),
    (jobs.table_filter_project, sensors.TABLE_FILTER_PROJECT_SQL),
    (jobs.merge_streams, sensors.MERGE_STREAMS_SQL),
    (jobs.config_switch_routing, sensors.CONFIG_SWITCH_ROUTING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)


JSON_CASES = [
    (jobs.sensor_json_to_topic, sensors.SENSOR_JSON_TO_TOPIC_SQL),
    (jobs.sensor_history_to_kv, sensors.SENSOR_HISTORY_TO_KV_SQL),
    (jobs.sensor_latest_to_kv, sensors.SENSOR_LATEST_TO_KV_SQL),
    (jobs.sensor_to_search_index, sensors.SENSOR_TO_SEARCH_INDEX_SQL),
]


def _parsed(rows):
    return normalise([tuple(json.dumps(json.loads(v), sort_keys=True)
                            if isinstance(v, str) and v.startswith("{") else v
                            for v in r) for r in rows])


@pytest.mark.parametrize("job,sql", JSON_CASES,
                         ids=[c[0].__name__ for c in JSON_CASES])
def test_payloads_match_sql(spark, sf_small, job, sql):
    assert _parsed(job(spark, sf_small).collect()) == _parsed(duck(sql, sf_small))


@pytest.mark.parametrize("target", [7, 100])
def test_small_buckets_change_nothing(spark, sf_small, target):
    r = load(spark, sf_small, "sensor_readings")
    assert_same(sensors.running_sum(r, target), sensors.SENSOR_RUNNING_SUM_SQL,
                sf_small)
    assert_same(sensors.running_top(r, 3, target),
                sensors.SENSOR_RUNNING_TOP3_SQL, sf_small)
    assert_same(sensors.running_distinct(r, target),
                sensors.SENSOR_RUNNING_DISTINCT_SQL, sf_small)
    assert_same(sensors.count_windows(r, 3, 2, target),
                sensors.SLIDING_COUNT_WINDOW_SQL, sf_small)
    assert_same(sensors.apply_config(r, load(spark, sf_small, "config_updates"),
                                     target_rows=target),
                sensors.CONFIG_SWITCH_ROUTING_SQL, sf_small)


def _readings(spark, values, sensor="s"):
    rows = [(i + 1, sensor, 1000 * (i + 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq long, id string, ts long, vc int")


def test_hand_made_rows(spark):
    top = sensors.running_top(_readings(spark, [5, 9, 9, 2, 7]), 3)
    assert [r.top for r in top.orderBy("seq").collect()] == [
        [5], [9, 5], [9, 9, 5], [9, 9, 5], [9, 9, 7]]
    high = sensors.consecutive_high(_readings(spark, [11, 12, 10, 13, 14, 15]))
    assert [r.seq for r in high.orderBy("seq").collect()] == [2, 5, 6]
    win = sensors.count_windows(_readings(spark, [1, 2, 3, 4, 5]), 3, 2)
    assert [r.vcs for r in win.orderBy("seq").collect()] == [[1, 2], [2, 3, 4]]
    tum = sensors.count_windows(_readings(spark, [1, 2, 3, 4, 5]), 3, 3)
    assert [r.vcs for r in tum.orderBy("seq").collect()] == [[1, 2, 3]]
    sums = sensors.running_sum(_readings(spark, [None, 4, None, 6]))
    assert [r.total for r in sums.orderBy("seq").collect()] == [None, 4, 4, 10]


def test_config_example(spark):
    readings = spark.createDataFrame(
        [(1, "s", 1000, 1), (2, "s", 2000, 1), (3, "s", 5000, 1)],
        "seq long, id string, ts long, vc int")
    configs = spark.createDataFrame([(10, "1", 2000), (11, "9", 4000)],
                                    "seq long, value string, ts long")
    out = sensors.apply_config(readings, configs)
    assert [r.logic for r in out.orderBy("seq").collect()] == [
        "default", "branch_1", "default"]


def test_routes_cover_every_reading(spark, sf_small):
    r = load(spark, sf_small, "sensor_readings")
    assert sensors.route(r).count() == r.count()
