"""Disorder audit and late-data handling for readings (ts in epoch ms).

The watermark in force when a reading arrives is the largest ``ts`` among
readings with a smaller ``seq`` (over all keys), minus the allowed delay;
the first reading sees none (minus infinity). This is a deterministic
version of a bounded-out-of-orderness watermark that advances after every
row. A reading is late when its *window* has closed: ``wm >= window_end``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.functions.time import floor_to
from ebbflow.plans import ordered
from ebbflow.session import shared_folder

T = ordered.DEFAULT_TARGET_ROWS


def watermark_trace(readings: DataFrame, delay: int = 3000,
                    target_rows: int = T) -> DataFrame:
    """Per reading: ``max_ts`` seen before it, the ``watermark`` and lag."""
    out = ordered.running(readings.select("seq", "id", "ts"), None, "seq",
                          {"max_ts": ("max", F.col("ts"))}, exclusive=True,
                          target_rows=target_rows)
    return out.select("seq", "id", "ts", F.col("max_ts").cast("long"),
                      (F.col("max_ts") - delay).cast("long").alias("watermark"),
                      (F.col("max_ts") - F.col("ts")).cast("long")
                      .alias("lag_ms"))


WATERMARK_TRACE_SQL = """
SELECT seq, id, ts, max_ts, max_ts - 3000 AS watermark, max_ts - ts AS lag_ms
FROM (SELECT seq, id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED
                                        PRECEDING AND 1 PRECEDING) AS max_ts
      FROM sensor_readings)
"""


def tag_late(readings: DataFrame, size: int = 5000, delay: int = 3000,
             target_rows: int = T, seen: int | None = None) -> DataFrame:
    """Readings with ``wm``, their tumbling ``window_start`` and ``is_late``.

    ``seen`` is the largest ``ts`` that arrived before these readings, if any.
    """
    out = ordered.running(readings, None, "seq",
                          {"_max": ("max", F.col("ts"))}, exclusive=True,
                          target_rows=target_rows)
    start = floor_to("ts", size)
    largest = F.greatest("_max", F.lit(seen).cast("long"))
    return (out.withColumn("wm", largest - delay).drop("_max")
            .withColumn("window_start", start)
            .withColumn("is_late", F.coalesce(F.col("wm") >= start + size,
                                              F.lit(False))))


def split_late_rows(readings: DataFrame, size: int = 5000, delay: int = 3000,
                    target_rows: int = T) -> DataFrame:
    """Every reading with its window start and whether it arrived late.

    Filter on ``is_late`` for the late output; the rest feed the window job.
    """
    return tag_late(readings, size, delay, target_rows).select(
        "seq", "id", "ts", "vc", "window_start", "is_late")


SPLIT_LATE_ROWS_SQL = """
SELECT seq, id, ts, vc, CAST(floor(ts / 5000.0) AS BIGINT) * 5000 AS window_start,
       coalesce(max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                              AND 1 PRECEDING) - 3000
                >= CAST(floor(ts / 5000.0) AS BIGINT) * 5000 + 5000, false)
       AS is_late
FROM sensor_readings
"""


def window_with_lateness(readings: DataFrame, key: str = "id",
                         size: int = 5000, delay: int = 3000,
                         lateness: int = 2000, target_rows: int = T
                         ) -> DataFrame:
    """Window firings with allowed lateness.

    Firing 0 of a (key, window) holds its on-time readings. Each reading
    that arrives after the window closed but within ``lateness`` more of
    watermark progress adds a firing holding everything admitted so far.
    Readings later than that are dropped. Since the watermark never falls,
    every on-time reading of a window arrives before its first late one.
    """
    tagged = tag_late(readings, size, delay, target_rows)
    end = F.col("window_start") + size
    wm = F.col("wm")
    tagged = tagged.withColumn(
        "_state", F.when(wm.isNull() | (wm < end), "on_time")
        .when(wm < end + lateness, "admitted").otherwise("dropped"))
    state = F.col("_state")
    grouped = tagged.groupBy(key, "window_start").agg(
        F.sort_array(F.collect_list(F.when(state == "on_time", F.col("seq"))))
        .alias("_base"),
        F.sort_array(F.collect_list(F.when(state == "admitted", F.col("seq"))))
        .alias("_late"))
    fired = F.sequence(F.when(F.size("_base") > 0, 0).otherwise(1), F.size("_late"))
    firings = grouped.where(F.size("_base") + F.size("_late") > 0).withColumn("firing", F.explode(fired))
    return firings.select(
        key, F.col("window_start").cast("long"), (F.col("window_start") + size).cast("long").alias("window_end"),
        F.col("firing").cast("int"), F.concat("_base", F.slice("_late", 1, F.col("firing"))).alias("seqs")).select(
        key, "window_start", "window_end", "firing", F.size("seqs").cast("long").alias("n"), "seqs")


WINDOW_WITH_LATENESS_SQL = """
WITH t AS (
  SELECT seq, id, ts, CAST(floor(ts / 5000.0) AS BIGINT) * 5000 AS ws,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                       AND 1 PRECEDING) - 3000 AS wm
  FROM sensor_readings),
s AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 5000 THEN 0
                     WHEN wm < ws + 7000 THEN 1 ELSE 2 END AS st FROM t),
base AS (SELECT id, ws, list(seq ORDER BY seq) AS seqs FROM s WHERE st = 0
         GROUP BY id, ws),
late AS (SELECT id, ws, row_number() OVER (PARTITION BY id, ws ORDER BY seq) AS f,
                list(seq) OVER (PARTITION BY id, ws ORDER BY seq
                                ROWS UNBOUNDED PRECEDING) AS ls
         FROM s WHERE st = 1)
SELECT id, ws AS window_start, ws + 5000 AS window_end, 0 AS firing,
       len(seqs) AS n, seqs FROM base
UNION ALL
SELECT l.id, l.ws, l.ws + 5000, CAST(l.f AS INTEGER),
       len(coalesce(b.seqs, []) || l.ls), coalesce(b.seqs, []) || l.ls
FROM late l LEFT JOIN base b ON l.id = b.id AND l.ws = b.ws
"""


def delay_profile(logs: Mapping[str, tuple[DataFrame, int]], target_rows: int = T) -> DataFrame:
    """How far the rows of each log arrive behind its newest one, in milliseconds.

    ``logs`` maps a name to the log and the milliseconds in a unit of its ``ts``. The
    quantiles are exact: rows are counted by lag, and the counts summed up in order.
    The counts are written down once, so the logs are not scanned again for each use.
    """
    rows = reduce(DataFrame.unionByName, (
        log.where(F.col("ts").isNotNull()).select(F.lit(name).alias("log"), "seq", (
            F.col("ts").cast("long") * unit).alias("ts")) for name, (log, unit) in logs.items()))
    newest = ordered.running(rows, "log", "seq", {"newest": ("max", F.col("ts"))}, exclusive=True,
                             target_rows=target_rows)
    lag = F.greatest(F.coalesce(F.col("newest") - F.col("ts"), F.lit(0)), F.lit(0)).cast("long")
    shared_folder(rows.sparkSession)
    counts = newest.groupBy("log", lag.alias("lag")).agg(F.count("*").alias("n")).checkpoint()
    summed = ordered.running(counts, "log", "lag", {"upto": ("sum", F.col("n"))}, target_rows=target_rows)
    totals = counts.groupBy("log").agg(
        F.sum("n").alias("total"), F.sum(F.when(F.col("lag") > 0, F.col("n")).otherwise(0)).alias("behind"),
        F.sum(F.when(F.col("lag") > 3000, F.col("n")).otherwise(0)).alias("over_3s"),
        F.max("lag").alias("lag_max"))
    reached = summed.join(F.broadcast(totals), "log").groupBy("log", "total", "behind", "over_3s", "lag_max").agg(
        F.min(F.when(F.col("upto") * 100 >= F.col("total") * 99, F.col("lag"))).alias("lag_99"),
        F.min(F.when(F.col("upto") * 1000 >= F.col("total") * 999, F.col("lag"))).alias("lag_999"))
    return reached.select("log", "total", "behind", "over_3s", "lag_99", "lag_999", "lag_max")


#: Milliseconds in a unit of each log's times.
LOG_UNITS = {"behavior_log": 1000, "ad_click_log": 1000, "login_log": 1000, "order_log": 1000,
             "receipt_log": 1000, "sensor_readings": 1, "config_updates": 1, "marketing_log": 1}

DELAY_PROFILE_SQL = "WITH r AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS log, seq, ts * {unit} AS ts FROM {name} WHERE ts IS NOT NULL"
    for name, unit in LOG_UNITS.items()) + """),
l AS (SELECT log, greatest(coalesce(max(ts) OVER (
        PARTITION BY log ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts, 0), 0) AS lag
      FROM r)
SELECT log, count(*) AS total, count(*) FILTER (lag > 0) AS behind, count(*) FILTER (lag > 3000) AS over_3s,
       quantile_disc(lag, 0.99) AS lag_99, quantile_disc(lag, 0.999) AS lag_999, max(lag) AS lag_max
FROM l GROUP BY log
"""
