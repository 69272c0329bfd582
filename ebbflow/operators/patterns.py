"""Event-sequence patterns over readings in event-time order.

The sequence is ordered by ``(ts, seq)`` (ts in epoch ms). Without ``key``
the whole log is one sequence, as in a single unkeyed pattern stream; the
order-dependent steps still run bucketed by time ranges, so the log is not
funnelled into one task. Predicates are Spark columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbflow.plans import ordered

T = ordered.DEFAULT_TARGET_ROWS
ORDER = ["ts", "seq"]


def _keys(key: str | None) -> list[str]:
    return [key] if key else []


def _sensor(name: str) -> Column:
    return F.col("id") == name


def match_times(df: DataFrame, pred: Column, n: int = 2, key: str | None = None,
                target_rows: int = T) -> DataFrame:
    """Every matching row with the next ``n - 1`` matching rows.

    Non-matching rows in between are skipped; matches overlap.
    """
    hits = df.where(pred & F.col("ts").isNotNull())
    d = ordered.neighbors(hits, _keys(key), ORDER, ["seq", "ts"], after=n - 1,
                          target_rows=target_rows)
    last = F.get("next_rows", n - 2)
    return d.where(F.size("next_rows") == n - 1).select(
        *_keys(key), F.col("seq").alias("first_seq"),
        last["seq"].alias("second_seq"), F.col("ts").alias("first_ts"),
        last["ts"].alias("second_ts"))


PATTERN_TIMES_SQL = """
SELECT first_seq, second_seq, first_ts, second_ts FROM (
  SELECT seq AS first_seq, ts AS first_ts,
         lead(seq) OVER (ORDER BY ts, seq) AS second_seq,
         lead(ts) OVER (ORDER BY ts, seq) AS second_ts
  FROM sensor_readings WHERE id = 'sensor_1') WHERE second_seq IS NOT NULL
"""


def match_repeat(df: DataFrame, pred: Column, min_n: int = 2, max_n: int = 4,
                 key: str | None = None, target_rows: int = T) -> DataFrame:
    """Runs of ``min_n`` to ``max_n`` consecutive matching rows, from every
    matching row (non-matching rows in between are skipped)."""
    hits = df.where(pred & F.col("ts").isNotNull())
    d = ordered.neighbors(hits, _keys(key), ORDER, ["seq", "ts"],
                          after=max_n - 1, target_rows=target_rows)
    d = d.withColumn("n", F.explode(F.sequence(F.lit(min_n), F.lit(max_n))))
    d = d.where(F.size("next_rows") >= F.col("n") - 1)
    last = F.get("next_rows", F.col("n") - 2)
    return d.select(*_keys(key), F.col("seq").alias("first_seq"),
                    last["seq"].alias("last_seq"), F.col("n").cast("int"),
                    F.col("ts").alias("first_ts"), last["ts"].alias("last_ts"))


PATTERN_REPEAT_SQL = """
WITH m AS (SELECT seq, ts, row_number() OVER (ORDER BY ts, seq) AS k
           FROM sensor_readings WHERE id = 'sensor_1')
SELECT a.seq AS first_seq, b.seq AS last_seq, CAST(b.k - a.k + 1 AS INTEGER) AS n,
       a.ts AS first_ts, b.ts AS last_ts
FROM m a JOIN m b ON b.k - a.k + 1 BETWEEN 2 AND 4
"""


def match_until(df: DataFrame, pred: Column, stop: Column,
                key: str | None = None, target_rows: int = T) -> DataFrame:
    """Every run of consecutive matching rows that crosses no stop row.

    Stop rows cut the sequence into segments; a segment with m matching rows
    yields m(m+1)/2 matches. Each match is produced once, by exploding its
    start row into its possible lengths and joining the end position on
    (segment, position), an equi-join spread by position.
    """
    timed = df.where(F.col("ts").isNotNull())
    flagged = timed.withColumn("_stop", F.coalesce(stop, F.lit(False)))
    flagged = flagged.withColumn("_hit", F.coalesce(pred, F.lit(False))
                                 & ~F.col("_stop"))
    seg = ordered.running(flagged, _keys(key), ORDER, {
        "_seg": ("count", F.when(F.col("_stop"), 1)),
        "_hits": ("count", F.when(F.col("_hit"), 1)),
    }, target_rows=target_rows)
    hits = seg.where(F.col("_hit"))
    group = _keys(key) + ["_seg"]
    sizes = hits.groupBy(*group).agg(F.min("_hits").alias("_base"),
                                     F.count(F.lit(1)).alias("_m"))
    hits = (hits.join(sizes, group)
            .withColumn("_pos", F.col("_hits") - F.col("_base") + 1))
    starts = (hits.withColumn("n", F.explode(F.sequence(
                  F.lit(1), F.col("_m") - F.col("_pos") + 1)))
              .withColumn("_end", F.col("_pos") + F.col("n") - 1)
              .select(*group, "_end", "n", F.col("seq").alias("first_seq"),
                      F.col("ts").alias("first_ts")))
    ends = hits.select(*group, F.col("_pos").alias("_end"),
                       F.col("seq").alias("last_seq"),
                       F.col("ts").alias("last_ts"))
    return starts.join(ends, group + ["_end"]).select(
        *_keys(key), "first_seq", "last_seq", F.col("n").cast("long"),
        "first_ts", "last_ts")


PATTERN_UNTIL_SQL = """
WITH s AS (SELECT *, sum(CASE WHEN id = 'sensor_2' THEN 1 ELSE 0 END)
                     OVER (ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS seg
           FROM sensor_readings),
m AS (SELECT seq, ts, seg, row_number() OVER (PARTITION BY seg ORDER BY ts, seq) AS k
      FROM s WHERE id = 'sensor_1')
SELECT a.seq AS first_seq, b.seq AS last_seq, b.k - a.k + 1 AS n,
       a.ts AS first_ts, b.ts AS last_ts
FROM m a JOIN m b ON a.seg = b.seg AND b.k >= a.k
"""


def match_any(df: DataFrame, preds: Sequence[Column]) -> DataFrame:
    """Single-row pattern: rows matching any of ``preds``."""
    cond = preds[0]
    for p in preds[1:]:
        cond = cond | p
    return df.where(cond)


PATTERN_ANY_SQL = """
SELECT seq, id, ts, vc FROM sensor_readings WHERE id = 'sensor_1' OR vc > 20
"""


def match_next_within(df: DataFrame, first: Column, second: Column,
                      within: int = 2000, key: str | None = None,
                      target_rows: int = T) -> DataFrame:
    """A ``first`` row directly followed by a ``second`` row within bound.

    ``matched`` when the very next row satisfies ``second`` less than
    ``within`` later; ``timeout`` when there is no next row or it comes at
    or after the bound; nothing otherwise.
    """
    timed = (df.where(F.col("ts").isNotNull())
             .withColumn("_second", F.coalesce(second, F.lit(False))))
    d = ordered.neighbors(timed, _keys(key), ORDER, ["seq", "ts", "_second"],
                          after=1, target_rows=target_rows)
    d = d.where(F.coalesce(first, F.lit(False)))
    nxt = F.get("next_rows", 0)
    gap = nxt["ts"] - F.col("ts")
    timeout = nxt.isNull() | (gap >= within)
    matched = ~timeout & F.coalesce(nxt["_second"], F.lit(False))
    status = F.when(timeout, "timeout").when(matched, "matched")
    out = d.withColumn("status", status).where(F.col("status").isNotNull())
    return out.select(
        "status", *_keys(key), F.col("seq").alias("first_seq"),
        F.col("ts").alias("first_ts"),
        F.when(F.col("status") == "matched", nxt["seq"]).alias("second_seq"),
        F.when(F.col("status") == "matched", nxt["ts"]).alias("second_ts"))


PATTERN_NEXT_WITHIN_SQL = """
WITH o AS (SELECT seq, id, ts, lead(seq) OVER w AS nseq, lead(ts) OVER w AS nts,
                  lead(id) OVER w AS nid
           FROM sensor_readings WINDOW w AS (ORDER BY ts, seq))
SELECT CASE WHEN nseq IS NULL OR nts - ts >= 2000 THEN 'timeout' ELSE 'matched' END
         AS status, seq AS first_seq, ts AS first_ts,
       CASE WHEN nseq IS NULL OR nts - ts >= 2000 THEN NULL ELSE nseq END AS second_seq,
       CASE WHEN nseq IS NULL OR nts - ts >= 2000 THEN NULL ELSE nts END AS second_ts
FROM o WHERE id = 'sensor_1'
  AND (nseq IS NULL OR nts - ts >= 2000 OR nid = 'sensor_2')
"""


def sensor_is(name: str) -> Column:
    """Exact test of the reading's sensor id (null for a null id, which
    filters drop; flags built from it are null-safe)."""
    return _sensor(name)
