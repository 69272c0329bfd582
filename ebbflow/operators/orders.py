"""Order monitoring and payment reconciliation.

``order_log`` rows are ``seq, order_id, event_type, tx_id, ts`` (ts in epoch
seconds); ``receipt_log`` rows are the payment provider's ``seq, tx_id,
pay_channel, ts``. Event types compare exactly: only ``create`` and ``pay``
mean anything, and a create carrying a tx_id is still not a pay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.functions.time import day_of_seconds, is_exactly
from ebbflow.plans import ordered

T = ordered.DEFAULT_TARGET_ROWS


def _is_pay():
    return is_exactly("event_type", "pay")


def _is_create():
    return is_exactly("event_type", "create")


def pays(orders: DataFrame) -> DataFrame:
    """Pay rows that carry a transaction id."""
    return orders.where((F.col("event_type") == "pay")
                        & F.col("tx_id").isNotNull())


def reconcile_payments(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every (pay, receipt) pair sharing a transaction id, either order.

    An inner equi-join on ``tx_id``: with no time bound either side may come
    first. Repeated deliveries are separate rows, so they pair separately.
    """
    p = pays(orders).select(F.col("seq").alias("pay_seq"), "order_id", "tx_id",
                            F.col("ts").alias("pay_ts"))
    r = receipts.select(F.col("seq").alias("receipt_seq"), "tx_id",
                        "pay_channel", F.col("ts").alias("receipt_ts"))
    return p.join(r, "tx_id").select("pay_seq", "receipt_seq", "order_id",
                                     "tx_id", "pay_channel", "pay_ts",
                                     "receipt_ts")


PAYMENT_RECONCILIATION_SQL = """
SELECT p.seq AS pay_seq, r.seq AS receipt_seq, p.order_id, p.tx_id,
       r.pay_channel, p.ts AS pay_ts, r.ts AS receipt_ts
FROM order_log p JOIN receipt_log r ON p.tx_id = r.tx_id
WHERE p.event_type = 'pay'
"""


def payment_audit(orders: DataFrame, receipts: DataFrame,
                  limit: int = 1800) -> DataFrame:
    """Per order: created, paid, delay, on time and receipted flags."""
    per_order = orders.groupBy("order_id").agg(
        (F.count_if(_is_create()) > 0).alias("created"),
        (F.count_if(_is_pay()) > 0).alias("paid"),
        F.min(F.when(_is_create(), F.col("ts"))).alias("create_ts"),
        F.min(F.when(_is_pay(), F.col("ts"))).alias("pay_ts"))
    receipted = (pays(orders).select("order_id", "tx_id")
                 .join(receipts.select("tx_id"), "tx_id", "left_semi")
                 .select("order_id").distinct()
                 .withColumn("receipted", F.lit(True)))
    delay = F.col("pay_ts") - F.col("create_ts")
    return (per_order.join(receipted, "order_id", "left")
            .select("order_id", "created", "paid",
                    F.col("create_ts").cast("long"),
                    F.col("pay_ts").cast("long"),
                    delay.cast("long").alias("pay_delay_s"),
                    (delay <= limit).alias("on_time"),
                    F.coalesce("receipted", F.lit(False)).alias("receipted")))


ORDER_PAYMENT_AUDIT_SQL = """
WITH o AS (
  SELECT order_id,
         count(*) FILTER (WHERE event_type = 'create') > 0 AS created,
         count(*) FILTER (WHERE event_type = 'pay') > 0 AS paid,
         min(ts) FILTER (WHERE event_type = 'create') AS create_ts,
         min(ts) FILTER (WHERE event_type = 'pay') AS pay_ts
  FROM order_log GROUP BY order_id),
r AS (SELECT DISTINCT p.order_id FROM order_log p
      WHERE p.event_type = 'pay' AND p.tx_id IN (SELECT tx_id FROM receipt_log))
SELECT o.order_id, created, paid, create_ts, pay_ts,
       pay_ts - create_ts AS pay_delay_s, pay_ts - create_ts <= 1800 AS on_time,
       r.order_id IS NOT NULL AS receipted
FROM o LEFT JOIN r ON o.order_id = r.order_id
"""


def receipts_by_channel(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Daily receipts per channel, split into matched and unmatched.

    A receipt is matched when some pay row has its tx_id. Pay tx_ids are
    reduced to distinct values first, so the left join adds no rows.
    """
    paid = (pays(orders).select("tx_id").distinct().withColumn("_m", F.lit(1)))
    tagged = receipts.join(paid, "tx_id", "left")
    out = (tagged.withColumn("day", day_of_seconds("ts"))
           .groupBy("day", "pay_channel")
           .agg(F.count(F.lit(1)).alias("receipts"),
                F.count("_m").alias("matched")))
    return out.select("day", "pay_channel", F.col("receipts").cast("long"),
                      F.col("matched").cast("long"),
                      (F.col("receipts") - F.col("matched")).cast("long")
                      .alias("unmatched"))


RECEIPT_MATCH_BY_CHANNEL_SQL = """
WITH m AS (SELECT r.*, r.tx_id IN (SELECT tx_id FROM order_log
                                   WHERE event_type = 'pay' AND tx_id IS NOT NULL)
                  AS matched FROM receipt_log r)
SELECT CAST(to_timestamp(ts) AS DATE) AS day, pay_channel, count(*) AS receipts,
       count(*) FILTER (WHERE matched) AS matched,
       count(*) FILTER (WHERE NOT matched) AS unmatched
FROM m GROUP BY 1, 2
"""


def status_by_session(orders: DataFrame, gap: int = 1800,
                      target_rows: int = T) -> DataFrame:
    """Order status from event-time sessions, remembering creates.

    Sessions per order split where rows lie more than ``gap`` apart. A
    session of exactly two rows is ``paid``. Otherwise its first row by seq
    decides: a create is remembered (``unpaid`` if no later session
    follows), a pay is ``paid_late`` after a remembered create and
    ``pay_without_create`` otherwise. What a session needs from its order's
    other sessions (the first remembered create, the last session) is one
    per-order aggregate joined back.
    """
    d = ordered.neighbors(orders, "order_id", ["ts", "seq"], ["ts", "seq"],
                          opens=lambda p, c: c["ts"] - p["ts"] > gap,
                          target_rows=target_rows)
    sessions = d.groupBy("order_id", F.col("seg_start.ts").alias("session_start")
                         ).agg(F.count(F.lit(1)).alias("_n"),
                               F.min_by("event_type", "seq").alias("_first"),
                               F.max("ts").alias("_last"))
    remembered = (F.col("_n") != 2) & is_exactly("_first", "create")
    sessions = sessions.withColumn("_rem", remembered)
    per_order = sessions.groupBy("order_id").agg(
        F.min(F.when(F.col("_rem"), F.col("session_start"))).alias("_first_rem"),
        F.max("session_start").alias("_final"))
    sessions = sessions.join(per_order, "order_id")
    lone_pay = (F.col("_n") != 2) & is_exactly("_first", "pay")
    status = (F.when(F.col("_n") == 2, "paid")
              .when(F.col("_rem") & (F.col("session_start") == F.col("_final")),
                    "unpaid")
              .when(lone_pay & (F.col("_first_rem") < F.col("session_start")),
                    "paid_late")
              .when(lone_pay, "pay_without_create"))
    return (sessions.withColumn("status", status)
            .where(F.col("status").isNotNull())
            .select("order_id", F.col("session_start").cast("long"),
                    (F.col("_last") + gap).cast("long").alias("session_end"),
                    "status"))


ORDER_STATUS_BY_SESSION_SQL = """
WITH o AS (SELECT *, lag(ts) OVER (PARTITION BY order_id ORDER BY ts, seq) AS pts
           FROM order_log),
s AS (SELECT *, sum(CASE WHEN pts IS NULL OR ts - pts > 1800 THEN 1 ELSE 0 END)
               OVER (PARTITION BY order_id ORDER BY ts, seq
                     ROWS UNBOUNDED PRECEDING) AS sn FROM o),
g AS (SELECT order_id, sn, count(*) AS c, arg_min(event_type, seq) AS ft,
             min(ts) AS st, max(ts) AS et FROM s GROUP BY order_id, sn),
h AS (SELECT *, c <> 2 AND coalesce(ft = 'create', false) AS rem FROM g),
k AS (SELECT *, coalesce(sum(CASE WHEN rem THEN 1 ELSE 0 END) OVER (
                  PARTITION BY order_id ORDER BY sn
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior,
             lead(sn) OVER (PARTITION BY order_id ORDER BY sn) AS nxt FROM h),
z AS (SELECT order_id, st AS session_start, et + 1800 AS session_end,
             CASE WHEN c = 2 THEN 'paid'
                  WHEN rem AND nxt IS NULL THEN 'unpaid'
                  WHEN ft = 'pay' AND prior > 0 THEN 'paid_late'
                  WHEN ft = 'pay' THEN 'pay_without_create' END AS status FROM k)
SELECT * FROM z WHERE status IS NOT NULL
"""


def status_by_pattern(orders: DataFrame, within: int = 1800,
                      target_rows: int = T) -> DataFrame:
    """Classify pays and creates by a create-then-pay pattern per order.

    In ``(ts, seq)`` order a pay directly after a create less than
    ``within`` earlier is ``paid``; any other pay is ``paid_late`` when a
    create came before it, else ``pay_without_create``; a create after which
    no pay follows at all is ``unpaid``. A paired pay is never also a lone
    pay. "Before" and "after" compare with the order's first create and
    last pay, one per-order aggregate joined back.
    """
    d = ordered.neighbors(orders, "order_id", ["ts", "seq"],
                          ["event_type", "ts"], before=1,
                          target_rows=target_rows)
    key = F.struct("ts", "seq")
    per_order = orders.groupBy("order_id").agg(
        F.min(F.when(_is_create(), key)).alias("_first_create"),
        F.max(F.when(_is_pay(), key)).alias("_last_pay"))
    d = d.join(per_order, "order_id")
    prev = F.get("prev_rows", 0)
    paired = (is_exactly(prev["event_type"], "create")
              & (F.col("ts") - prev["ts"] < within))
    created_before = F.coalesce(F.col("_first_create") < key, F.lit(False))
    pay_after = F.coalesce(F.col("_last_pay") > key, F.lit(False))
    status = (F.when(_is_pay() & paired, "paid")
              .when(_is_pay() & created_before, "paid_late")
              .when(_is_pay(), "pay_without_create")
              .when(_is_create() & ~pay_after, "unpaid"))
    return (d.withColumn("status", status).where(F.col("status").isNotNull())
            .select("seq", "order_id", "ts", "status"))


ORDER_STATUS_BY_PATTERN_SQL = """
WITH o AS (
  SELECT seq, order_id, event_type AS et, ts,
         lag(event_type) OVER w AS pet, lag(ts) OVER w AS pts,
         sum(CASE WHEN event_type = 'create' THEN 1 ELSE 0 END)
           OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cb,
         sum(CASE WHEN event_type = 'pay' THEN 1 ELSE 0 END)
           OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS pa
  FROM order_log WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq)),
z AS (SELECT seq, order_id, ts, CASE
        WHEN et = 'pay' AND pet = 'create' AND ts - pts < 1800 THEN 'paid'
        WHEN et = 'pay' AND coalesce(cb, 0) > 0 THEN 'paid_late'
        WHEN et = 'pay' THEN 'pay_without_create'
        WHEN et = 'create' AND coalesce(pa, 0) = 0 THEN 'unpaid' END AS status
      FROM o)
SELECT * FROM z WHERE status IS NOT NULL
"""


def pay_delay_quantiles(orders: DataFrame, receipts: DataFrame,
                        accuracy: int = 10000) -> DataFrame:
    """Per UTC day of creation: paid orders and create-to-pay delay quantiles.

    Quantiles are approximate (``percentile_approx`` sketches merge
    map-side, so a busy day needs no sort); ``accuracy`` bounds the rank
    error at about 1/accuracy of the day's orders.
    """
    audit = payment_audit(orders, receipts).where(
        F.col("pay_delay_s").isNotNull())
    q = F.percentile_approx("pay_delay_s", [0.5, 0.9, 0.99], accuracy)
    return (audit.withColumn("day", day_of_seconds("create_ts"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("orders"),
                                q.alias("_q"),
                                F.count_if("on_time").alias("on_time"))
            .select("day", F.col("orders").cast("long"),
                    F.col("on_time").cast("long"),
                    F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"),
                    F.col("_q")[2].alias("p99_s")))
