"""Streams whose rows arrive hours late, put right afterwards, equal the batch jobs."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ebbflow import jobs
from ebbflow.operators import orders
from ebbflow.streaming import repair
from ebbflow.tables import load
from tests.conftest import normalise
from tests.test_streaming import run, scratch


def with_late_rows(sf_dir, name):
    """A copy of a log in which, made up for the test, every 40th row arrives at the end."""
    table = pq.read_table(os.path.join(sf_dir, f"{name}.parquet")).sort_by("seq")
    seq = table["seq"]
    late = pc.equal(pc.subtract(seq, pc.multiply(pc.divide(seq, 40), 40)), 0)
    moved = pc.if_else(late, pc.add(seq, 10**9), seq)
    folder = scratch()
    pq.write_table(table.set_column(0, table.schema.field("seq"), moved), os.path.join(
        folder, f"{name}.parquet"))
    return folder


def test_only_what_late_rows_reach_is_computed_again(spark):
    log = spark.createDataFrame([(i, "a", i * 100, 11) for i in range(1000)], "seq long, id string, ts long, vc int")
    seen = []

    def job(rows):
        seen.append(rows.count())
        return rows.selectExpr("id", "ts as at")

    stream = log.where("seq != 500").selectExpr("id", "ts as at")
    found = repair.repaired(stream, log, log.where("seq = 500"), ["id"], job, repair.Nearby("at", 1000))
    assert normalise(found.collect()) == normalise(log.select("id", "ts").collect())
    assert seen[0] <= 60
    nothing = repair.repaired(stream, log, log.where("false"), ["id"], job, repair.Nearby("at", 1000))
    assert normalise(nothing.collect()) == normalise(stream.collect())
