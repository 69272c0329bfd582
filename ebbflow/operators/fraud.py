"""Fraud checks: ad-click blacklisting and failed-login detection.

Click and login times are epoch seconds. Types compare exactly: ``FAIL`` or
``fail `` is not a failure and breaks a run like a success does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.functions.time import day_of_seconds, is_exactly
from ebbflow.plans import ordered
from ebbflow.plans.graphs import connected_components

T = ordered.DEFAULT_TARGET_ROWS


def number_daily_clicks(clicks: DataFrame, target_rows: int = T) -> DataFrame:
    """Clicks with ``day`` and ``_k``: position in (user, ad, day) by seq.

    A bot pair clicking one ad all day is split into seq ranges, so it does
    not end up as one task's sort.
    """
    d = clicks.withColumn("day", day_of_seconds("ts"))
    return ordered.row_number(d, ["user_id", "ad_id", "day"], "seq", "_k",
                              target_rows)


def ad_click_blacklist(clicks: DataFrame, threshold: int = 100,
                       target_rows: int = T) -> DataFrame:
    """Every click with its capped daily count and status.

    ``normal`` below the threshold, ``blacklisted`` at exactly the
    threshold (once per user, ad and day), ``blocked`` after it.
    """
    d = number_daily_clicks(clicks, target_rows)
    k = F.col("_k")
    status = (F.when(k < threshold, "normal").when(k == threshold, "blacklisted")
              .otherwise("blocked"))
    return d.select("user_id", "ad_id", "day", "seq",
                    F.least(k, F.lit(threshold)).cast("long").alias("n"),
                    status.alias("status"))


AD_CLICK_BLACKLIST_SQL = """
SELECT user_id, ad_id, day, seq, least(k, 100) AS n,
       CASE WHEN k < 100 THEN 'normal' WHEN k = 100 THEN 'blacklisted'
            ELSE 'blocked' END AS status
FROM (SELECT *, CAST(to_timestamp(ts) AS DATE) AS day,
             row_number() OVER (PARTITION BY user_id, ad_id,
                                CAST(to_timestamp(ts) AS DATE) ORDER BY seq) AS k
      FROM ad_click_log)
"""


def bot_pair_days(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """Per user and ad, the days with at least ``threshold`` clicks."""
    return (clicks.groupBy("user_id", "ad_id", day_of_seconds("ts").alias("day"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= threshold)
            .groupBy("user_id", "ad_id")
            .agg(F.array_sort(F.collect_list("day")).alias("days")))


BOT_PAIR_DAYS_SQL = """
SELECT user_id, ad_id, list(day ORDER BY day) AS days FROM (
  SELECT user_id, ad_id, CAST(to_timestamp(ts) AS DATE) AS day
  FROM ad_click_log GROUP BY ALL HAVING count(*) >= 100)
GROUP BY user_id, ad_id
"""


def clean_province_clicks(clicks: DataFrame, threshold: int = 100,
                          target_rows: int = T) -> DataFrame:
    """Daily clicks and users per province and ad, blocked clicks left out."""
    d = number_daily_clicks(clicks, target_rows).where(F.col("_k") <= threshold)
    return (d.groupBy("day", "province", "ad_id")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count_distinct("user_id").alias("users"))
            .select("day", "province", "ad_id", F.col("clicks").cast("long"),
                    F.col("users").cast("long")))


AD_CLICKS_BY_PROVINCE_CLEAN_SQL = """
SELECT day, province, ad_id, count(*) AS clicks, count(DISTINCT user_id) AS users
FROM (SELECT *, CAST(to_timestamp(ts) AS DATE) AS day,
             row_number() OVER (PARTITION BY user_id, ad_id,
                                CAST(to_timestamp(ts) AS DATE) ORDER BY seq) AS k
      FROM ad_click_log) WHERE k <= 100
GROUP BY day, province, ad_id
"""


def _fail_pairs(logins: DataFrame, order: list[str], max_gap: int,
                absolute: bool, target_rows: int) -> DataFrame:
    d = ordered.neighbors(logins, "user_id", order, ["seq", "ts", "event_type"],
                          before=1, target_rows=target_rows)
    prev = F.get("prev_rows", 0)
    gap = F.col("ts") - prev["ts"]
    if absolute:
        gap = F.abs(gap)
    hit = (is_exactly("event_type", "fail") & is_exactly(prev["event_type"], "fail")
           & (gap <= max_gap))
    return d.where(hit).select("user_id", prev["seq"].alias("first_seq"),
                               F.col("seq").alias("second_seq"),
                               prev["ts"].alias("first_ts"),
                               F.col("ts").alias("second_ts"))


def login_fail_pairs(logins: DataFrame, max_gap: int = 2,
                     target_rows: int = T) -> DataFrame:
    """Adjacent attempts of a user, in arrival order, both failed within
    ``max_gap`` seconds of each other (absolute difference)."""
    return _fail_pairs(logins, ["seq"], max_gap, True, target_rows)


LOGIN_FAIL_PAIRS_SQL = """
SELECT user_id, pseq AS first_seq, seq AS second_seq, pts AS first_ts,
       ts AS second_ts FROM (
  SELECT *, lag(seq) OVER w AS pseq, lag(ts) OVER w AS pts,
         lag(event_type) OVER w AS pet
  FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY seq))
WHERE event_type = 'fail' AND pet = 'fail' AND abs(ts - pts) <= 2
"""


def login_fail_bursts(logins: DataFrame, max_gap: int = 2,
                      target_rows: int = T) -> DataFrame:
    """Consecutive failed logins of a user in event-time order, at most
    ``max_gap`` seconds apart; overlapping matches are all reported."""
    out = _fail_pairs(logins.where(F.col("ts").isNotNull()), ["ts", "seq"],
                      max_gap, False, target_rows)
    return out.select("user_id", "first_seq",
                      F.col("second_seq").alias("last_seq"), "first_ts",
                      F.col("second_ts").alias("last_ts"))


LOGIN_FAIL_BURSTS_SQL = """
SELECT user_id, pseq AS first_seq, seq AS last_seq, pts AS first_ts,
       ts AS last_ts FROM (
  SELECT *, lag(seq) OVER w AS pseq, lag(ts) OVER w AS pts,
         lag(event_type) OVER w AS pet
  FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
WHERE event_type = 'fail' AND pet = 'fail' AND ts - pts <= 2
"""


def address_fail_bursts(logins: DataFrame, max_gap: int = 2,
                        target_rows: int = T) -> DataFrame:
    """Consecutive failed logins from one address, across users, in
    event-time order and at most ``max_gap`` seconds apart.

    Catches one host trying many accounts, which per-user checks miss.
    Rows without an address are left out.
    """
    d = logins.where(F.col("ip").isNotNull() & F.col("ts").isNotNull())
    d = ordered.neighbors(d, "ip", ["ts", "seq"],
                          ["seq", "ts", "event_type", "user_id"], before=1,
                          target_rows=target_rows)
    prev = F.get("prev_rows", 0)
    hit = ((F.col("event_type") == "fail") & (prev["event_type"] == "fail")
           & (F.col("ts") - prev["ts"] <= max_gap))
    return d.where(hit).select(
        "ip", prev["seq"].alias("first_seq"), F.col("seq").alias("last_seq"),
        prev["user_id"].alias("first_user"), F.col("user_id").alias("last_user"),
        prev["ts"].alias("first_ts"), F.col("ts").alias("last_ts"))


LOGIN_FAIL_ADDRESS_BURSTS_SQL = """
SELECT ip, pseq AS first_seq, seq AS last_seq, puser AS first_user,
       user_id AS last_user, pts AS first_ts, ts AS last_ts FROM (
  SELECT *, lag(seq) OVER w AS pseq, lag(ts) OVER w AS pts,
         lag(event_type) OVER w AS pet, lag(user_id) OVER w AS puser
  FROM login_log WHERE ip IS NOT NULL
  WINDOW w AS (PARTITION BY ip ORDER BY ts, seq))
WHERE event_type = 'fail' AND pet = 'fail' AND ts - pts <= 2
"""


def account_rings(logins: DataFrame) -> DataFrame:
    """Accounts connected by logins from one address on one day, directly or through others.

    Each user is linked to the smallest one of an address and day, which connects
    the same users as all pairs would, however many share the address.
    """
    seen = logins.where(is_exactly("event_type", "success") & F.col("ip").isNotNull()
                        & F.col("ts").isNotNull()).select(
        "ip", day_of_seconds("ts").alias("day"), "user_id").distinct()
    shared = seen.groupBy("ip", "day").agg(F.min("user_id").alias("first"), F.count("*").alias("n"))
    links = seen.join(shared.where("n > 1"), ["ip", "day"]).select(
        F.col("user_id").alias("a"), F.col("first").alias("b"))
    members = connected_components(links).toDF("user_id", "ring_id")
    rings = members.groupBy("ring_id").agg((F.count("*") + 1).alias("accounts"))
    return members.unionByName(rings.select(F.col("ring_id").alias("user_id"), "ring_id")).join(
        rings, "ring_id").select("user_id", "ring_id", "accounts")
