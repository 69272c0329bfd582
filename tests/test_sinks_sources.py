"""Sinks and sources: payload shaping, replay safety and a JDBC round trip.

The store and index clients here are in-process fakes written for the test;
they keep their contents in files so executor-side writes are visible.
"""

import json
import os
import tempfile

from pyspark.sql import functions as F

from ebbflow import jobs
from ebbflow.sinks import writers
from ebbflow.sources import readers
from ebbflow.tables import load


class FileKV:
    """Fake key-value store made up for the test, one JSON file per key."""

    def __init__(self, root):
        self.root = root

    def _path(self, key):
        return os.path.join(self.root, key + ".json")

    def _load(self, key):
        try:
            with open(self._path(key)) as f:
                return json.load(f)
        except FileNotFoundError:
            return None

    def _save(self, key, data):
        tmp = self._path(key) + ".tmp"
        with open(tmp, "w") as f:
            json.dump(data, f)
        os.replace(tmp, self._path(key))

    def set_if_newer(self, key, version, value):
        cur = self._load(key)
        if cur is None or cur["v"] < version:
            self._save(key, {"v": version, "value": value})

    def put_at(self, key, pos, value):
        self._save(f"{key}@{pos}", {"value": value})

    def history(self, key):
        names = [n for n in os.listdir(self.root) if n.startswith(f"{key}@")]
        names.sort(key=lambda n: int(n[len(key) + 1:-5]))
        return [self._load(n[:-5])["value"] for n in names]

    def bulk(self, pairs):
        for doc_id, doc in pairs:
            self._save(doc_id, {"doc": doc})


def test_kv_latest_and_replay(spark, sf_small):
    root = tempfile.mkdtemp(prefix="kv-", dir="/tmp")
    recs = jobs.sensor_json_to_topic(spark, sf_small).join(
        load(spark, sf_small, "sensor_readings").select("seq", "id"), "seq")
    writers.write_kv_latest(recs, "id", "seq", "value", lambda: FileKV(root))
    old = recs.where(F.col("seq") < 500)
    writers.write_kv_latest(old, "id", "seq", "value", lambda: FileKV(root))
    want = {r.key: r.value for r in jobs.sensor_latest_to_kv(spark, sf_small).collect()}
    kv = FileKV(root)
    got = {k: json.loads(kv._load(k)["value"]) for k in want}
    assert got == {k: json.loads(v) for k, v in want.items()}


def test_kv_history_holds_each_record_once(spark, sf_small):
    root = tempfile.mkdtemp(prefix="kvh-", dir="/tmp")
    hist = jobs.sensor_history_to_kv(spark, sf_small)
    for _ in range(2):
        writers.write_kv_history(hist, "key", "pos", "value", lambda: FileKV(root))
    kv = FileKV(root)
    want = {}
    for r in hist.orderBy("key", "pos").collect():
        want.setdefault(r.key, []).append(r.value)
    assert {k: kv.history(k) for k in want} == want


def test_search_index_bulk(spark, sf_small):
    root = tempfile.mkdtemp(prefix="idx-", dir="/tmp")
    recs = jobs.sensor_json_to_topic(spark, sf_small).join(
        load(spark, sf_small, "sensor_readings").select("seq", "id"), "seq")
    writers.write_search_index(recs, "id", "seq", "value", lambda: FileKV(root),
                               bulk_size=2)
    want = {r.doc_id: r.document for r in
            jobs.sensor_to_search_index(spark, sf_small).collect()}
    kv = FileKV(root)
    assert {k: json.loads(kv._load(k)["doc"]) for k in want} == {
        k: json.loads(v) for k, v in want.items()}


def test_jdbc_upsert_round_trip(spark, sf_small):
    url = "jdbc:derby:memory:ebbflow_upsert;create=true"
    writers.run_jdbc(spark, url, [
        'CREATE TABLE sensor_state ("id" VARCHAR(64) PRIMARY KEY, '
        '"ts" BIGINT, "vc" BIGINT)'])
    rows = jobs.sensor_upsert_to_database(spark, sf_small)
    half = rows.where(F.col("id") < "sensor_2").withColumn("vc", F.lit(-1).cast("long"))
    types = "id VARCHAR(64)"
    writers.upsert_jdbc(half, url, "sensor_state", ["id"], column_types=types)
    for _ in range(2):
        writers.upsert_jdbc(rows, url, "sensor_state", ["id"], column_types=types)
    stored = spark.read.jdbc(url, "sensor_state")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))


def test_topic_payload_and_options(spark, sf_small):
    r = load(spark, sf_small, "sensor_readings")
    p = writers.topic_payload(r.limit(5), ["id", "ts", "vc"], topic_col="id")
    assert p.columns == ["value", "topic"]
    first = json.loads(p.first().value)
    assert set(first) == {"id", "ts", "vc"}
    assert writers.topic_writer_options("h:9092") == {"kafka.bootstrap.servers": "h:9092"}
    opts = readers.topic_options("h:9092", "lines")
    assert opts["startingOffsets"] == "latest"
    assert opts["kafka.isolation.level"] == "read_committed"


def test_labelled_output(spark, sf_small):
    out = tempfile.mkdtemp(prefix="route-", dir="/tmp")
    routed = jobs.route_by_sensor(spark, sf_small)
    writers.write_labelled(routed, "route", out)
    folders = sorted(n for n in os.listdir(out) if n.startswith("route="))
    assert folders == ["route=main", "route=other", "route=s2"]
    assert spark.read.parquet(out).count() == routed.count()


def test_latest_rows_keeps_newest(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "z"), ("b", 2, "y")],
                               "k string, v long, p string")
    got = sorted(map(tuple, writers.latest_rows(df, ["k"], "v").collect()))
    assert got == [("a", 3, "z"), ("b", 2, "y")]


def test_read_records_and_lines(spark):
    root = tempfile.mkdtemp(prefix="rec-", dir="/tmp")
    with open(os.path.join(root, "a.csv"), "w") as f:
        f.write("sensor_1,1000,5\nsensor_2,2000,7\n")
    recs = readers.read_records(spark, root, "sensor")
    assert [tuple(r) for r in recs.orderBy("ts").collect()] == [
        ("sensor_1", 1000, 5), ("sensor_2", 2000, 7)]
    assert readers.read_lines(spark, root).count() == 2


def test_read_records_fails_fast_on_malformed_line(spark):
    import pytest
    root = tempfile.mkdtemp(prefix="bad-", dir="/tmp")
    with open(os.path.join(root, "a.csv"), "w") as f:
        f.write("sensor_1,1000,5\nsensor_2,x,7\n")
    with pytest.raises(Exception):
        readers.read_records(spark, root, "sensor").collect()
    kept = readers.read_records(spark, root, "sensor", mode="DROPMALFORMED")
    assert len(kept.collect()) == 1


def test_fixed_topic_payload_keeps_nulls(spark):
    df = spark.createDataFrame([("s", 1, None)], "id string, ts long, vc int")
    p = writers.topic_payload(df, ["id", "ts", "vc"], topic="levels")
    row = p.first()
    assert row.topic == "levels"
    assert json.loads(row.value) == {"id": "s", "ts": 1, "vc": None}
    assert writers.topic_writer_options("h:1", "levels")["topic"] == "levels"
