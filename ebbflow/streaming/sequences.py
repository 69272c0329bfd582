"""Event patterns over one global sequence of readings, as a stream.

Without a key, Spark's keyed state would put the whole sequence into one task.
Here each micro-batch runs the batch job, which spreads a long sequence over many
tasks, on the readings that time has passed. Beside its results it leaves the few
readings that later ones may still complete, and those not yet due.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbflow.operators import patterns
from ebbflow.plans.ordered import DEFAULT_TARGET_ROWS as T
from ebbflow.streaming import streams

#: Before all times, in epoch milliseconds.
NEVER = -(1 << 62)


def _last(rows: DataFrame, n: int) -> DataFrame:
    """The last ``n`` rows of the sequence."""
    return rows.orderBy(F.desc("ts"), F.desc("seq")).limit(n)


def _start(readings: DataFrame, out: str, name: str, delay: int,
           find: Callable[[DataFrame, int, int], DataFrame],
           still_open: Callable[[DataFrame, int], DataFrame],
           checkpoint: str | None, trigger: dict | None) -> StreamingQuery:
    """Run ``find`` on the readings that fall due in each micro-batch.

    Readings are due once the newest is more than ``delay`` ms ahead. ``find`` gets
    them after the ones kept by ``still_open``, with the times since which and until
    which they are new. Everything is written per batch id, so a replayed batch
    leaves the same files.
    """
    spark = readings.sparkSession
    waiting = os.path.join(out, "_waiting")

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = streams._carried(spark, out, batch_id)
        newest = max((t for t in (before, batch.agg(F.max("ts")).first()[0]) if t is not None),
                     default=None)
        since = NEVER if before is None else before - delay
        until = NEVER if newest is None else newest - delay
        rows = batch.where(F.col("ts") >= since)
        if batch_id:
            rows = rows.union(spark.read.schema(batch.schema).parquet(
                streams._batch_dir(waiting, batch_id - 1)))
        rows = rows.persist()
        due = rows.where(F.col("ts") < until)
        streams.write_batch(find(due, since, until), os.path.join(out, "rows"), batch_id)
        streams.write_batch(batch.where(F.col("ts") < since), os.path.join(out, "late"), batch_id)
        streams.write_batch(rows.where(F.col("ts") >= until).union(still_open(due, until)),
                            waiting, batch_id)
        streams._carry(spark, out, batch_id, newest)
        rows.unpersist()

    checkpoint = streams.checkpoint_for(spark, name, checkpoint)
    return streams._start(readings.writeStream.foreachBatch(sink), checkpoint, trigger)


def start_times(readings: DataFrame, out: str, match: Column, n: int = 2, delay: int = 3000,
                checkpoint: str | None = None, trigger: dict | None = None,
                target_rows: int = T) -> StreamingQuery:
    """Write every matching reading with the next ``n - 1`` ones to ``out/rows``.

    As :func:`patterns.match_times` over all readings but those that arrive more than
    ``delay`` ms behind the newest of earlier micro-batches; these go to ``out/late``.
    So do those of the other patterns here.
    """
    return _start(readings, out, "pattern_times", delay,
                  lambda due, since, until: patterns.match_times(due, match, n, target_rows=target_rows),
                  lambda due, until: _last(due.where(match), n - 1), checkpoint, trigger)


def start_repeats(readings: DataFrame, out: str, match: Column, min_n: int = 2, max_n: int = 4,
                  delay: int = 3000, checkpoint: str | None = None, trigger: dict | None = None,
                  target_rows: int = T) -> StreamingQuery:
    """Write runs of ``min_n`` to ``max_n`` matching readings, each when complete."""
    return _start(readings, out, "pattern_repeat", delay,
                  lambda due, since, until: patterns.match_repeat(
                      due, match, min_n, max_n, target_rows=target_rows).where(F.col("last_ts") >= since),
                  lambda due, until: _last(due.where(match), max_n - 1), checkpoint, trigger)


def start_until(readings: DataFrame, out: str, match: Column, stop: Column, delay: int = 3000,
                checkpoint: str | None = None, trigger: dict | None = None,
                target_rows: int = T) -> StreamingQuery:
    """Write every run of matching readings that crosses no ``stop`` reading.

    All matches since the last stop are kept, since each can begin a further run.
    """
    place = F.struct("ts", "seq")

    def since_stop(due: DataFrame, until: int) -> DataFrame:
        last = due.where(stop).agg(F.max(place)).first()[0]
        hits = due.where(match & ~F.coalesce(stop, F.lit(False)))
        if last is None:
            return hits
        return hits.where((F.col("ts") > last.ts) | ((F.col("ts") == last.ts) & (F.col("seq") > last.seq)))

    return _start(readings, out, "pattern_until", delay,
                  lambda due, since, until: patterns.match_until(
                      due, match, stop, target_rows=target_rows).where(F.col("last_ts") >= since),
                  since_stop, checkpoint, trigger)


def start_next_within(readings: DataFrame, out: str, first: Column, second: Column,
                      within: int = 2000, delay: int = 3000, checkpoint: str | None = None,
                      trigger: dict | None = None, target_rows: int = T) -> StreamingQuery:
    """Write ``first`` readings directly followed by a ``second`` one, and timeouts.

    The last reading waits until its follower arrives or can no longer be in time.
    """
    def undecided(first_ts: str, until: int) -> Column:
        return F.col(first_ts) + within > until

    return _start(readings, out, "pattern_next_within", delay,
                  lambda due, since, until: patterns.match_next_within(
                      due, first, second, within, target_rows=target_rows).where(
                      (F.col("status") != "timeout") | ~undecided("first_ts", until)),
                  lambda due, until: _last(due, 1).where(first & undecided("ts", until)),
                  checkpoint, trigger)
