"""Event-time windows over keyed readings: tumbling, sliding and sessions.

Windows are epoch-aligned and half-open ``[window_start, window_end)``; empty
windows produce nothing. Lists of rows inside a window are ordered by
``seq`` (arrival). Times are epoch numbers; ``unit`` says which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.functions.time import floor_to
from ebbflow.plans import ordered


def with_windows(df: DataFrame, size: int, slide: int, time_col: str = "ts",
                 unit: str = "s") -> DataFrame:
    """Add ``window_start``/``window_end`` (epoch, same unit as ``time_col``).

    ``size`` and ``slide`` are in that unit too. One output row per window
    holding the row; rows with a null time are dropped. Uses Spark's
    ``window`` so batch and streaming plans agree.
    """
    if unit == "s":
        to_ts, from_ts, word = F.timestamp_seconds, F.unix_seconds, "seconds"
    else:
        to_ts, from_ts, word = F.timestamp_millis, F.unix_millis, "milliseconds"
    w = F.window(to_ts(F.col(time_col)), f"{size} {word}", f"{slide} {word}")
    return (df.where(F.col(time_col).isNotNull())
            .withColumn("_w", w)
            .withColumn("window_start", from_ts(F.col("_w.start")))
            .withColumn("window_end", from_ts(F.col("_w.end")))
            .drop("_w"))


def with_panes(df: DataFrame, slide: int, time_col: str = "ts") -> DataFrame:
    """Add ``pane``: the start of the ``slide``-long tumbling pane of a row.

    Rows with a null time are dropped. Sliding windows whose size is a
    multiple of the slide are unions of consecutive panes, so a job can
    aggregate panes first and expand only the pane aggregates.
    """
    return (df.where(F.col(time_col).isNotNull())
            .withColumn("pane", floor_to(time_col, slide)))


def expand_panes(panes: DataFrame, size: int, slide: int) -> DataFrame:
    """Each pane row once per sliding window containing it.

    Adds ``window_start``/``window_end``; ``size`` must be a multiple of
    ``slide``. Windows are the epoch-aligned ones Spark's ``window`` makes.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    starts = F.array(*[F.col("pane") - F.lit(k * slide)
                       for k in range(size // slide)])
    return (panes.withColumn("window_start", F.explode(starts))
            .withColumn("window_end", F.col("window_start") + F.lit(size)))


def _rows_in(df: DataFrame, keys: list[str]) -> DataFrame:
    listed = F.sort_array(F.collect_list(F.struct("seq", "vc")))
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                  listed.alias("_rows"))
            .withColumn("seqs", F.col("_rows.seq"))
            .withColumn("vcs", F.col("_rows.vc")).drop("_rows"))


def window_rows(readings: DataFrame, key: str = "id", size: int = 5000,
                slide: int | None = None, unit: str = "ms") -> DataFrame:
    """Per key and window: the count and the rows' ``seq``/``vc`` lists."""
    w = with_windows(readings, size, slide or size, unit=unit)
    return _rows_in(w, [key, "window_start", "window_end"]).select(
        key, "window_start", "window_end", F.col("n").cast("long"),
        "seqs", "vcs")


def window_sum(readings: DataFrame, key: str = "id", size: int = 5000,
               unit: str = "ms") -> DataFrame:
    """Per key and tumbling window: first row's ``ts`` (by seq) and level sum."""
    w = with_windows(readings, size, size, unit=unit)
    return (w.groupBy(key, "window_start", "window_end")
            .agg(F.min_by("ts", "seq").cast("long").alias("first_ts"),
                 F.sum(F.col("vc").cast("long")).alias("total")))


def window_avg(readings: DataFrame, key: str = "id", size: int = 5000,
               unit: str = "ms") -> DataFrame:
    """Per key and tumbling window: mean of non-null levels."""
    w = with_windows(readings, size, size, unit=unit)
    return (w.groupBy(key, "window_start", "window_end")
            .agg(F.avg("vc").alias("avg")))


def session_rows(readings: DataFrame, key: str = "id", gap: int = 3000,
                 target_rows: int = ordered.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Sessions per key: a gap of more than ``gap`` starts a new one.

    A row opens a session when it is the key's first or lies more than
    ``gap`` after the previous row in ``(ts, seq)`` order. The labelling is
    one range-bucketed scan, so a busy key does not land in one task; the
    sessions are then an ordinary aggregate.
    """
    timed = readings.where(F.col("ts").isNotNull())
    d = ordered.neighbors(timed, key, ["ts", "seq"], ["ts", "seq"],
                          opens=lambda p, c: c["ts"] - p["ts"] > gap,
                          target_rows=target_rows)
    listed = F.sort_array(F.collect_list(F.struct("seq", "vc")))
    return (d.groupBy(key, F.col("seg_start.ts").alias("_start"))
            .agg(F.count(F.lit(1)).alias("n"), listed.alias("_rows"),
                 F.max("ts").alias("_last"))
            .select(key, F.col("_start").cast("long").alias("window_start"),
                    (F.col("_last") + gap).cast("long").alias("window_end"),
                    F.col("n").cast("long"), F.col("_rows.seq").alias("seqs"),
                    F.col("_rows.vc").alias("vcs")))


TUMBLING_WINDOW_ROWS_SQL = """
SELECT id, CAST(floor(ts / 5000.0) AS BIGINT) * 5000 AS window_start,
       CAST(floor(ts / 5000.0) AS BIGINT) * 5000 + 5000 AS window_end,
       count(*) AS n, list(seq ORDER BY seq) AS seqs, list(vc ORDER BY seq) AS vcs
FROM sensor_readings GROUP BY 1, 2, 3
"""

TUMBLING_WINDOW_SUM_SQL = """
SELECT id, CAST(floor(ts / 5000.0) AS BIGINT) * 5000 AS window_start,
       CAST(floor(ts / 5000.0) AS BIGINT) * 5000 + 5000 AS window_end,
       arg_min(ts, seq) AS first_ts, sum(vc) AS total
FROM sensor_readings GROUP BY 1, 2, 3
"""

TUMBLING_WINDOW_AVG_SQL = """
SELECT id, CAST(floor(ts / 5000.0) AS BIGINT) * 5000 AS window_start,
       CAST(floor(ts / 5000.0) AS BIGINT) * 5000 + 5000 AS window_end,
       avg(vc) AS avg
FROM sensor_readings GROUP BY 1, 2, 3
"""

SLIDING_WINDOW_ROWS_SQL = """
WITH w AS (
  SELECT r.*, s AS window_start FROM sensor_readings r,
    unnest(range(CAST(floor((ts - 5000) / 2000.0) AS BIGINT) * 2000 + 2000,
                 ts + 1, 2000)) AS t(s)
  WHERE s <= ts AND ts < s + 5000)
SELECT id, window_start, window_start + 5000 AS window_end, count(*) AS n,
       list(seq ORDER BY seq) AS seqs, list(vc ORDER BY seq) AS vcs
FROM w GROUP BY id, window_start
"""

SESSION_WINDOW_ROWS_SQL = """
WITH o AS (SELECT *, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS pts
           FROM sensor_readings),
s AS (SELECT *, sum(CASE WHEN pts IS NULL OR ts - pts > 3000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY id ORDER BY ts, seq
                     ROWS UNBOUNDED PRECEDING) AS sn FROM o)
SELECT id, min(ts) AS window_start, max(ts) + 3000 AS window_end, count(*) AS n,
       list(seq ORDER BY seq) AS seqs, list(vc ORDER BY seq) AS vcs
FROM s GROUP BY id, sn
"""


def wall_clock_sessions(readings: DataFrame, gap: int = 3000,
                        target_rows: int = ordered.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Sessions of readings by when they arrive, ended by more than ``gap`` of silence.

    Logs carry no arrival times. The clock is the newest reading time seen so far,
    over all sensors, so it never runs backwards.
    """
    clocked = ordered.running(readings, None, "seq", {"clock": ("max", F.col("ts"))},
                              target_rows=target_rows)
    d = ordered.neighbors(clocked.select("id", "seq", "clock"), "id", "seq", ["seq", "clock"],
                          opens=lambda p, c: c["clock"] - p["clock"] > gap, target_rows=target_rows)
    return d.groupBy("id", "seg_start").agg(
        F.min("clock").alias("window_start"), (F.max("clock") + gap).alias("window_end"),
        F.count("*").alias("n"), F.sort_array(F.collect_list("seq")).alias("seqs")).drop("seg_start")


WALL_CLOCK_SESSIONS_SQL = """
WITH c AS (SELECT id, seq, max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS clock
           FROM sensor_readings),
p AS (SELECT *, lag(clock) OVER (PARTITION BY id ORDER BY seq) AS before FROM c),
s AS (SELECT *, sum(CASE WHEN clock - before <= 3000 THEN 0 ELSE 1 END) OVER (
        PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS part FROM p)
SELECT id, min(clock) AS window_start, max(clock) + 3000 AS window_end, count(*) AS n,
       list(seq ORDER BY seq) AS seqs FROM s GROUP BY id, part
"""
