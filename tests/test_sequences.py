"""Patterns over one global sequence, streamed with restarts and compared with the batch jobs."""

import pytest
from pyspark.sql import functions as F

from ebbflow.operators import patterns
from ebbflow.streaming import sequences

SCHEMA = "seq long, id string, ts long, vc int"


def one():
    return F.col("id") == "s1"


def two():
    return F.col("id") == "s2"


CASES = {
    "times": (lambda *a, **k: sequences.start_times(*a, one(), 3, **k),
              lambda df: patterns.match_times(df, one(), 3)),
    "repeats": (lambda *a, **k: sequences.start_repeats(*a, one(), **k),
                lambda df: patterns.match_repeat(df, one())),
    "until": (lambda *a, **k: sequences.start_until(*a, one(), two(), **k),
              lambda df: patterns.match_until(df, one(), two())),
    "next": (lambda *a, **k: sequences.start_next_within(*a, one(), two(), **k),
             lambda df: patterns.match_next_within(df, one(), two())),
}


def made_up(n=240):
    """Readings in bursts with ties in time, up to 2.5 s out of order, some without a time."""
    rows = []
    for i in range(n):
        ts = i // 3 * 900 + (i // 40) * 4000 - i * 7919 % 2500
        rows.append((i, "s1" if i * 31 % 7 < 4 else "s2" if i % 5 else None,
                     None if i % 50 == 49 else ts // 500 * 500, i % 20))
    return rows


@pytest.mark.parametrize("kind", CASES)
def test_stream_equals_batch_after_restarts(spark, tmp_path, kind):
    start, batch = CASES[kind]
    rows = made_up()
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    # A last reading far ahead stands for the end of input, and one behind it is late.
    parts = [rows[:90], rows[90:100], rows[100:], [(998, "s3", 10**9, 0)], [(999, "s1", 5, 0)]]
    for part in parts:
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        query = start(spark.readStream.schema(SCHEMA).parquet(source), out,
                      checkpoint=str(tmp_path / "checkpoint"), target_rows=60)
        query.awaitTermination()
        assert query.exception() is None
    # The reading that ends the input comes after every follower in time.
    want = batch(spark.createDataFrame(rows + parts[3], SCHEMA))
    got = spark.read.parquet(f"{out}/rows").drop("batch")
    assert got.columns == want.columns and want.count() > 20
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert [r.seq for r in spark.read.parquet(f"{out}/late").collect()] == [999]
