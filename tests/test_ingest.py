"""Raw-feed parsing: SQL agreement, hand-made odd lines and table writing."""

import os
import tempfile

import pytest

from ebbflow import jobs
from ebbflow.sources import ingest
from tests.conftest import assert_same


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_matches_sql(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    assert_same(jobs.ingest_raw_records(spark, d), ingest.INGEST_RAW_RECORDS_SQL, d)


def test_odd_lines(spark):
    # Made-up landing lines covering each rule, not real feed content.
    rows = [
        (1, "sensor", "sensor_1,1000,5", True),
        (2, "sensor", "\ufeffsensor_1,1000,5", False),
        (3, "sensor", "sensor_1,1000", False),
        (4, "sensor", "sensor_1,-1,5", False),
        (5, "sensor", "sensor_1,1000,5,", False),
        (6, "sensor", "sensor_1, 1000,5", False),
        (7, "order", "7,create,,1700000000", True),
        (8, "order", "7,pay,tx1,1700000000", True),
        (9, "receipt", ",card,1700000000", False),
        (10, "behavior", "1,2,99999999999,pv,1700000000", False),
        (11, "behavior", "1,2,3,pv,99999999999999999999", False),
        (12, "login", "1,10.0.0.1 ,fail,1700000000", False),
        (13, "login", "1,10.0.0.1,fail,17000a0000", False),
        (14, "ad_click", "1,2,Prov,City,1700000000", True),
        (15, "mystery", "1,2,3", False),
        (16, "sensor", "sensor_1,1000,-5", True),
        (17, "sensor", "", False),
    ]
    raw = spark.createDataFrame([(s, src, line) for s, src, line, _ in rows],
                                "seq long, source string, line string")
    got = {r.seq: (r.valid, r.ts_ms) for r in ingest.validate_feed(raw).collect()}
    for seq, source, _, ok in rows:
        assert got[seq][0] is ok, seq
    assert got[1][1] == 1000 and got[7][1] == 1700000000000
    assert got[2][1] is None


def test_writes_tables_and_quarantine(spark, sf_small):
    from ebbflow.tables import load
    raw = load(spark, sf_small, "raw_feed")
    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    ingest.write_ingested(raw, out)
    total = sum(spark.read.parquet(os.path.join(out, s)).count()
                for s in ingest.LAYOUTS)
    bad = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert total + bad == raw.count() and bad > 0
    orders = spark.read.parquet(os.path.join(out, "order"))
    assert [f.name for f in orders.schema.fields] == ["seq", "order_id",
                                                      "event_type", "tx_id", "ts"]
    with pytest.raises(Exception):
        ingest.write_ingested(raw, os.path.join(out, "strict"), strict=True)


def test_second_run_appends_its_own_rows_only(spark, tmp_path):
    # Made-up landing lines, one of them from a file with CRLF line ends.
    raw = spark.createDataFrame([(1, "sensor", "s,1000,5"), (2, "sensor", "s,2000,6"),
                                 (3, "sensor", "s,3000,7\r")], "seq long, source string, line string")
    for _ in range(2):
        ingest.write_ingested(raw, str(tmp_path / "out"), mode="append")
    assert spark.read.parquet(str(tmp_path / "out/sensor")).count() == 4
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 2
