"""Shared fixtures: one local Spark session and the test-table folder."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from ebbflow.session import build_session

LOGS = ["behavior_log", "ad_click_log", "login_log", "order_log",
        "receipt_log", "sensor_readings", "config_updates", "marketing_log",
        "text_lines", "raw_feed", "topic_log"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="ebbflow-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def normalise(rows) -> list:
    """Rows as sorted tuples with floats rounded, for multiset comparison."""
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def duck(sql: str, data_dir: str) -> list:
    con = duckdb.connect()
    for name in LOGS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same(df, sql: str, data_dir: str):
    got = normalise(df.collect())
    want = normalise(duck(sql, data_dir))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
