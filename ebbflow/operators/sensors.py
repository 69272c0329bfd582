"""Water-level sensor jobs: rolling state per sensor, count windows, routing.

Readings are ``seq, id, ts, vc`` with ``ts`` in epoch milliseconds and ``vc``
the water level. "Arrival order" is ``seq`` order. Every per-sensor scan goes
through :mod:`ebbflow.plans.ordered`, so a sensor that reports far more than
the others is still split over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.plans import ordered

T = ordered.DEFAULT_TARGET_ROWS


def running_sum(readings: DataFrame, target_rows: int = T) -> DataFrame:
    """Per reading: the sensor's first ``ts`` and its running ``vc`` total."""
    out = ordered.running(readings, "id", "seq", {
        "first_ts": ("first", F.col("ts")),
        "total": ("sum", F.col("vc").cast("long")),
    }, target_rows=target_rows)
    return out.select("seq", "id", F.col("first_ts").cast("long"),
                      F.col("total").cast("long"))


SENSOR_RUNNING_SUM_SQL = """
SELECT seq, id,
       first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS first_ts,
       sum(vc) OVER (PARTITION BY id ORDER BY seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM sensor_readings
"""


def running_avg(readings: DataFrame, target_rows: int = T) -> DataFrame:
    """Per reading: mean of the sensor's non-null levels so far."""
    out = ordered.running(readings, "id", "seq", {
        "_s": ("sum", F.col("vc").cast("long")),
        "_n": ("count", F.col("vc")),
    }, target_rows=target_rows)
    avg = F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n"))
    return out.select("seq", "id", avg.alias("avg"))


SENSOR_RUNNING_AVG_SQL = """
SELECT seq, id,
       avg(vc) OVER (PARTITION BY id ORDER BY seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg
FROM sensor_readings
"""


def running_distinct(readings: DataFrame, target_rows: int = T) -> DataFrame:
    """Per reading: sorted distinct levels the sensor has reported so far."""
    out = ordered.running_set(readings, "id", "seq", "vc", "levels",
                              target_rows=target_rows)
    return out.select("seq", "id", "levels")


SENSOR_RUNNING_DISTINCT_SQL = """
SELECT seq, id,
       list_sort(list_distinct(list(vc) OVER (PARTITION BY id ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))) AS levels
FROM sensor_readings
"""


def running_top(readings: DataFrame, k: int = 3, target_rows: int = T
                ) -> DataFrame:
    """Per reading: the sensor's ``k`` highest levels so far, descending."""
    out = ordered.running_top(readings, "id", "seq", "vc", k, "top",
                              target_rows=target_rows)
    return out.select("seq", "id", "top")


SENSOR_RUNNING_TOP3_SQL = """
SELECT seq, id,
       list_slice(list_reverse_sort(list_filter(list(vc) OVER (
                  PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                  AND CURRENT ROW), lambda x: x IS NOT NULL)), 1, 3) AS top
FROM sensor_readings
"""


def consecutive_high(readings: DataFrame, threshold: int = 10,
                     target_rows: int = T, keep: list[str] | None = None) -> DataFrame:
    """Readings above ``threshold`` whose previous reading was above it too.

    ``keep`` names further columns of the reading to return.
    """
    keep = keep or []
    d = ordered.neighbors(readings.select("seq", "id", "vc", *keep), "id", "seq",
                          ["vc"], before=1, target_rows=target_rows)
    prev = F.get("prev_rows", 0)["vc"]
    return (d.where((F.col("vc") > threshold) & (prev > threshold))
            .select("seq", "id", prev.alias("prev"), F.col("vc").alias("value"), *keep))


CONSECUTIVE_HIGH_ALERT_SQL = """
SELECT seq, id, prev, vc AS value FROM (
  SELECT seq, id, vc, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev
  FROM sensor_readings) WHERE vc > 10 AND prev > 10
"""


def count_windows(readings: DataFrame, size: int = 3, slide: int = 2,
                  target_rows: int = T) -> DataFrame:
    """Per sensor, every ``slide``-th reading emits its last ``size`` readings.

    With ``slide == size`` the windows are disjoint batches and an incomplete
    tail is never emitted; otherwise early windows may hold fewer rows.
    """
    d = ordered.neighbors(readings.select("seq", "id", "vc"), "id", "seq",
                          ["seq", "vc"], before=size - 1, position="k",
                          target_rows=target_rows)
    rows = F.concat(F.col("prev_rows"),
                    F.array(F.struct(F.col("seq"), F.col("vc"))))
    keep = (F.col("k") % slide == 0)
    if slide >= size:
        keep = keep & (F.col("k") >= size)
    return (d.where(keep)
            .select("id", "seq", F.size(rows).cast("int").alias("n"),
                    F.transform(rows, lambda r: r["seq"]).alias("seqs"),
                    F.transform(rows, lambda r: r["vc"]).alias("vcs")))


SLIDING_COUNT_WINDOW_SQL = """
SELECT id, seq, CAST(len(seqs) AS INTEGER) AS n, seqs, vcs FROM (
  SELECT id, seq,
         row_number() OVER w AS k,
         list(seq) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS seqs,
         list(vc) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS vcs
  FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY seq))
WHERE k % 2 = 0
"""

TUMBLING_COUNT_WINDOW_SQL = """
SELECT id, seq, CAST(len(seqs) AS INTEGER) AS n, seqs, vcs FROM (
  SELECT id, seq,
         row_number() OVER w AS k,
         list(seq) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS seqs,
         list(vc) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS vcs
  FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY seq))
WHERE k % 3 = 0
"""


def record_json(id_col: Column, ts_col: Column, vc_col: Column) -> Column:
    """Compact JSON ``{"id":..,"ts":..,"vc":..}`` keeping a null ``vc``."""
    return F.to_json(F.struct(id_col.alias("id"), ts_col.alias("ts"),
                              vc_col.alias("vc")),
                     {"ignoreNullFields": "false"})


def running_records(readings: DataFrame, target_rows: int = T) -> DataFrame:
    """Per reading: ``seq, id, pos`` and the running record as JSON ``value``.

    The running record of a sensor is its id, the ts of its first reading and
    the running level total.
    """
    out = ordered.running(readings, "id", "seq", {
        "first_ts": ("first", F.col("ts")),
        "total": ("sum", F.col("vc").cast("long")),
        "pos": ("count", F.lit(1)),
    }, target_rows=target_rows)
    return out.select("seq", "id", F.col("pos").cast("long"),
                      record_json(F.col("id"), F.col("first_ts").cast("long"),
                                  F.col("total").cast("long")).alias("value"))


SENSOR_JSON_TO_TOPIC_SQL = """
SELECT seq, CAST(json_object('id', id, 'ts', first_ts, 'vc', total) AS VARCHAR)
       AS value FROM (
  SELECT seq, id,
         first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS first_ts,
         sum(vc) OVER (PARTITION BY id ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM sensor_readings)
"""

SENSOR_HISTORY_TO_KV_SQL = """
SELECT id AS key, row_number() OVER (PARTITION BY id ORDER BY seq) AS pos,
       CAST(json_object('id', id, 'ts', first_ts, 'vc', total) AS VARCHAR)
       AS value FROM (
  SELECT seq, id,
         first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS first_ts,
         sum(vc) OVER (PARTITION BY id ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM sensor_readings)
"""


def latest_records(readings: DataFrame) -> DataFrame:
    """Per sensor: the running record after its last reading.

    That is the first reading's ts and the total over all readings, so it is
    one map-side-combined aggregate rather than a scan.
    """
    return (readings.groupBy("id")
            .agg(F.min_by("ts", "seq").cast("long").alias("ts"),
                 F.sum(F.col("vc").cast("long")).alias("vc")))


SENSOR_UPSERT_TO_DATABASE_SQL = """
SELECT id, arg_min(ts, seq) AS ts, sum(vc) AS vc FROM sensor_readings GROUP BY id
"""

SENSOR_LATEST_TO_KV_SQL = """
SELECT id AS key, CAST(json_object('id', id, 'ts', arg_min(ts, seq),
                                   'vc', sum(vc)) AS VARCHAR) AS value
FROM sensor_readings GROUP BY id
"""

SENSOR_TO_SEARCH_INDEX_SQL = """
SELECT id AS doc_id, CAST(json_object('id', id, 'ts', arg_min(ts, seq),
                                      'vc', sum(vc)) AS VARCHAR) AS document
FROM sensor_readings GROUP BY id
"""


def latest_json(readings: DataFrame, key: str = "key",
                value: str = "value") -> DataFrame:
    """Per sensor: ``key`` = id and ``value`` = latest running record JSON."""
    latest = latest_records(readings)
    return latest.select(F.col("id").alias(key),
                         record_json(F.col("id"), F.col("ts"), F.col("vc"))
                         .alias(value))


def route(readings: DataFrame,
          rules: Sequence[tuple[Column, str]] | None = None,
          default: str = "other") -> DataFrame:
    """Label each reading with the first rule it matches, else ``default``."""
    if rules is None:
        rules = [(F.col("id") == "sensor_1", "main"),
                 (F.col("id") == "sensor_2", "s2")]
    label = None
    for cond, name in rules:
        label = (F.when(cond, name) if label is None
                 else label.when(cond, name))
    label = F.lit(default) if label is None else label.otherwise(default)
    return readings.select("seq", label.alias("route"), "id", "ts", "vc")


ROUTE_BY_SENSOR_SQL = """
SELECT seq, CASE WHEN id = 'sensor_1' THEN 'main' WHEN id = 'sensor_2' THEN 's2'
                 ELSE 'other' END AS route, id, ts, vc FROM sensor_readings
"""


def table_filter_project(spark: SparkSession, readings: DataFrame,
                         sensor: str = "sensor_1") -> DataFrame:
    """SQL text over the reading stream: one sensor's ids and levels.

    Works the same on a streaming DataFrame (an append-only result).
    """
    return spark.sql("SELECT id, vc FROM {readings} WHERE id = {sensor}",
                     readings=readings, sensor=sensor)


TABLE_FILTER_PROJECT_SQL = """
SELECT id, vc FROM sensor_readings WHERE id = 'sensor_1'
"""


def merge_streams(readings: DataFrame, configs: DataFrame) -> DataFrame:
    """Readings and switch updates mapped into one typed stream."""
    left = readings.select(F.lit("reading").alias("side"), "seq", "ts",
                           F.col("id").alias("text"), F.col("vc").alias("level"))
    right = configs.select(F.lit("config").alias("side"), "seq", "ts",
                           F.col("value").alias("text"),
                           F.lit(None).cast("int").alias("level"))
    return left.unionByName(right)


MERGE_STREAMS_SQL = """
SELECT 'reading' AS side, seq, ts, id AS text, vc AS level FROM sensor_readings
UNION ALL
SELECT 'config', seq, ts, value, CAST(NULL AS INTEGER) FROM config_updates
"""


def apply_config(readings: DataFrame, configs: DataFrame,
                 branches: Sequence[str] = ("1", "2", "3"),
                 target_rows: int = T) -> DataFrame:
    """Pick each reading's branch from the latest switch value at its time.

    Readings and switch rows are merged on one time line, ordered by time
    with a switch row before a reading at the same time, and a running
    maximum of ``(ts, seq, value)`` over switch rows gives the switch in
    force. The switch table grows with the logs, so it is scanned with the
    readings rather than broadcast.
    """
    cfg_type = "struct<ts:bigint,seq:bigint,value:string>"
    line = (readings.select("seq", "id", "ts", F.lit(1).alias("_k"),
                            F.lit(None).cast(cfg_type).alias("_cfg"))
            .unionByName(configs.select(
                F.col("seq"), F.lit(None).cast("string").alias("id"), "ts",
                F.lit(0).alias("_k"),
                F.struct("ts", "seq", "value").cast(cfg_type).alias("_cfg"))))
    line = line.where(F.col("ts").isNotNull())
    scanned = ordered.running(line, None, ["ts", "_k", "seq"],
                              {"_cur": ("max", F.col("_cfg"))},
                              target_rows=target_rows)
    value = F.col("_cur.value")
    logic = F.lit("default")
    for b in reversed(list(branches)):
        logic = F.when(value == b, F.lit(f"branch_{b}")).otherwise(logic)
    timed = scanned.where(F.col("_k") == 1).select("seq", "id", "ts",
                                                   logic.alias("logic"))
    untimed = readings.where(F.col("ts").isNull()).select(
        "seq", "id", "ts", F.lit("default").alias("logic"))
    return timed.unionByName(untimed)


CONFIG_SWITCH_ROUTING_SQL = """
SELECT r.seq, r.id, r.ts,
       CASE c.value WHEN '1' THEN 'branch_1' WHEN '2' THEN 'branch_2'
                    WHEN '3' THEN 'branch_3' ELSE 'default' END AS logic
FROM sensor_readings r
LEFT JOIN LATERAL (SELECT value FROM config_updates c
                   WHERE c.ts <= r.ts ORDER BY c.ts DESC, c.seq DESC LIMIT 1) c
  ON TRUE
"""
