"""What users do over time: visits, paths, abandoned carts, cohorts, ads and takeovers.

Shop, ad and login times are epoch seconds, marketing times epoch
milliseconds. Behaviours and event types compare exactly. Rows count however
late they arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbflow.functions.time import day_of_millis, day_of_seconds, is_exactly
from ebbflow.plans import ordered

T = ordered.DEFAULT_TARGET_ROWS
DAY = 86_400


def cart_abandonment(behavior: DataFrame, within: int = DAY) -> DataFrame:
    """Items put in the cart on a day and not bought ``within`` seconds of the
    last time that day."""
    timed = behavior.where(F.col("ts").isNotNull())
    carts = (timed.where(is_exactly("behavior", "cart"))
             .groupBy(day_of_seconds("ts").alias("day"), "user_id", "item_id")
             .agg(F.max("ts").alias("cart_ts")))
    buys = timed.where(is_exactly("behavior", "buy")).select(
        F.col("user_id").alias("_user"), F.col("item_id").alias("_item"), F.col("ts").alias("_ts"))
    return carts.join(buys, (F.col("user_id") == F.col("_user")) & (F.col("item_id") == F.col("_item"))
                      & F.col("_ts").between(F.col("cart_ts"), F.col("cart_ts") + within), "left_anti")


CART_ABANDONMENT_SQL = """
WITH c AS (SELECT CAST(to_timestamp(ts) AS DATE) AS day, user_id, item_id, max(ts) AS cart_ts
           FROM behavior_log WHERE behavior = 'cart' AND ts IS NOT NULL GROUP BY ALL)
SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM behavior_log b WHERE b.behavior = 'buy' AND b.user_id = c.user_id
  AND b.item_id = c.item_id AND b.ts BETWEEN c.cart_ts AND c.cart_ts + 86400)
"""


def daily_visits(behavior: DataFrame, gap: int = 1800, target_rows: int = T) -> DataFrame:
    """Per day of its start: visits, visitors, one-item and buying visits, seconds.

    A user's visit ends when no row follows for more than ``gap`` seconds.
    """
    rows = ordered.neighbors(
        behavior.where(F.col("ts").isNotNull()).select("user_id", "ts", "seq", "item_id", "behavior"),
        "user_id", ["ts", "seq"], ["ts", "seq"], opens=lambda p, c: c["ts"] - p["ts"] > gap,
        target_rows=target_rows)
    visits = rows.groupBy("user_id", "seg_start").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"),
        (F.min("item_id") == F.max("item_id")).cast("long").alias("single"),
        F.max(is_exactly("behavior", "buy")).cast("long").alias("bought"))
    return visits.groupBy(day_of_seconds("first").alias("day")).agg(
        F.count("*").alias("visits"), F.count_distinct("user_id").alias("visitors"),
        F.sum("single").alias("single_item"), F.sum("bought").alias("buying"),
        F.sum(F.col("last") - F.col("first")).alias("seconds"))


DAILY_VISITS_SQL = """
WITH r AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS gap
           FROM behavior_log WHERE ts IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit FROM r),
v AS (SELECT user_id, min(ts) AS a, max(ts) AS b, count(DISTINCT item_id) AS items,
             coalesce(bool_or(behavior = 'buy'), false) AS bought FROM n GROUP BY user_id, visit)
SELECT CAST(to_timestamp(a) AS DATE) AS day, count(*) AS visits, count(DISTINCT user_id) AS visitors,
       count(*) FILTER (WHERE items = 1) AS single_item, count(*) FILTER (WHERE bought) AS buying,
       CAST(sum(b - a) AS BIGINT) AS seconds
FROM v GROUP BY 1
"""


def next_items(behavior: DataFrame, within: int = 1800, top: int = 3,
               target_rows: int = T) -> DataFrame:
    """For each item, the ``top`` other items that users view directly after it."""
    views = behavior.where(is_exactly("behavior", "pv") & F.col("ts").isNotNull())
    follow = F.get("next_rows", 0)
    steps = (ordered.neighbors(views.select("user_id", "ts", "seq", "item_id"), "user_id",
                               ["ts", "seq"], ["ts", "item_id"], after=1, target_rows=target_rows)
             .where((follow["item_id"] != F.col("item_id")) & (follow["ts"] - F.col("ts") <= within))
             .groupBy("item_id", follow["item_id"].alias("next_item_id"))
             .agg(F.count("*").alias("steps")))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(
        F.desc("steps"), "next_item_id"))
    return steps.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "item_id", "rank", "next_item_id", "steps")


NEXT_ITEMS_SQL = """
WITH v AS (SELECT item_id, ts, lead(item_id) OVER w AS next_item_id, lead(ts) OVER w AS next_ts
           FROM behavior_log WHERE behavior = 'pv' AND ts IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
s AS (SELECT item_id, next_item_id, count(*) AS steps FROM v
      WHERE next_item_id <> item_id AND next_ts - ts <= 1800 GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY steps DESC, next_item_id)
                     AS INTEGER) AS rank, next_item_id, steps
FROM s QUALIFY rank <= 3
"""


def cohort_retention(marketing: DataFrame, behavior: DataFrame) -> DataFrame:
    """Per install day and channel, the users active in the shop at each age in days."""
    installs = (marketing.where(is_exactly("behavior", "install")).groupBy("user_id")
                .agg(F.min(F.struct("ts", "seq", "channel")).alias("first"))
                .select("user_id", day_of_millis("first.ts").alias("install_day"), "first.channel"))
    days = behavior.where(F.col("ts").isNotNull()).select(
        F.col("user_id"), day_of_seconds("ts").alias("on")).distinct()
    later = days.join(installs, "user_id").select(
        "install_day", "channel", F.date_diff("on", "install_day").alias("age")).where("age >= 1")
    active = later.unionByName(installs.select("install_day", "channel", F.lit(0).alias("age"))
                               ).groupBy("install_day", "channel", "age").agg(
        F.count("*").alias("active"))
    cohort = F.max(F.when(F.col("age") == 0, F.col("active"))).over(
        Window.partitionBy("install_day", "channel"))
    return active.select("install_day", "channel", "age", cohort.alias("cohort"), "active")


COHORT_RETENTION_SQL = """
WITH i AS (SELECT user_id, CAST(to_timestamp(ts / 1000) AS DATE) AS install_day, channel
           FROM marketing_log WHERE behavior = 'install'
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) = 1),
c AS (SELECT install_day, channel, count(*) AS cohort FROM i GROUP BY ALL),
a AS (SELECT DISTINCT user_id, CAST(to_timestamp(ts) AS DATE) AS d FROM behavior_log
      WHERE ts IS NOT NULL),
k AS (SELECT install_day, channel, 0 AS age, user_id FROM i UNION ALL
      SELECT install_day, channel, CAST(d - install_day AS INTEGER), user_id
      FROM i JOIN a USING (user_id) WHERE d > install_day)
SELECT k.install_day, k.channel, age, any_value(cohort) AS cohort, count(*) AS active
FROM k JOIN c ON k.install_day = c.install_day AND k.channel IS NOT DISTINCT FROM c.channel
GROUP BY ALL
"""


def ad_conversions(clicks: DataFrame, behavior: DataFrame, within: int = 7 * DAY,
                   target_rows: int = T) -> DataFrame:
    """Per ad and day of the click: clicks, users, and the purchases they led to.

    A purchase counts for the user's last click up to it, if that is at most
    ``within`` seconds older. Clicks and purchases form one time line, on which
    each purchase reads the latest click so far.
    """
    kinds = ["user_id", "ts", "buys", "seq", "ad_id"]
    line = clicks.withColumn("buys", F.lit(0)).select(*kinds).unionByName(
        behavior.where(is_exactly("behavior", "buy") & F.col("ts").isNotNull())
        .select("user_id", "ts", F.lit(1).alias("buys"), "seq",
                F.lit(None).cast("long").alias("ad_id")))
    click = F.when(F.col("buys") == 0, F.struct("ts", "seq", "ad_id"))
    credited = (ordered.running(line, "user_id", ["ts", "buys", "seq"], {"click": ("max", click)},
                                target_rows=target_rows)
                .where((F.col("buys") == 1) & (F.col("ts") - F.col("click.ts") <= within))
                .groupBy(day_of_seconds("click.ts").alias("_day"), F.col("click.ad_id").alias("_ad"))
                .agg(F.count("*").alias("purchases"), F.count_distinct("user_id").alias("buyers")))
    return (clicks.groupBy(day_of_seconds("ts").alias("day"), "ad_id")
            .agg(F.count("*").alias("clicks"), F.count_distinct("user_id").alias("users"))
            .join(credited, (F.col("day") == F.col("_day")) & (F.col("ad_id") == F.col("_ad")), "left")
            .select("day", "ad_id", "clicks", "users",
                    *(F.coalesce(c, F.lit(0)).alias(c) for c in ("purchases", "buyers"))))


AD_CONVERSIONS_SQL = """
WITH b AS (SELECT seq, user_id, ts FROM behavior_log WHERE behavior = 'buy' AND ts IS NOT NULL),
m AS (SELECT b.user_id, c.ts AS cts, c.ad_id, b.ts - c.ts AS age
      FROM b JOIN ad_click_log c ON b.user_id = c.user_id AND c.ts <= b.ts
      QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.ts DESC, c.seq DESC) = 1),
p AS (SELECT CAST(to_timestamp(cts) AS DATE) AS day, ad_id, count(*) AS purchases,
             count(DISTINCT user_id) AS buyers FROM m WHERE age <= 604800 GROUP BY ALL),
c AS (SELECT CAST(to_timestamp(ts) AS DATE) AS day, ad_id, count(*) AS clicks,
             count(DISTINCT user_id) AS users FROM ad_click_log GROUP BY ALL)
SELECT c.day, c.ad_id, clicks, users, coalesce(purchases, 0) AS purchases,
       coalesce(buyers, 0) AS buyers
FROM c LEFT JOIN p ON c.day = p.day AND c.ad_id = p.ad_id
"""


def suspect_logins(logins: DataFrame, behavior: DataFrame, gap: int = 2, fails: int = 2,
                   within: int = 3600, target_rows: int = T) -> DataFrame:
    """Logins that succeed right after ``fails`` failures or more, with what the
    account bought ``within`` seconds.

    A row belongs to the run before it if that one failed at most ``gap``
    seconds earlier, so only the last row of a run can be a success.
    """
    runs = ordered.neighbors(
        logins, "user_id", ["ts", "seq"], ["ts", "seq", "event_type"],
        opens=lambda p, c: ~is_exactly(p["event_type"], "fail") | (c["ts"] - p["ts"] > gap),
        target_rows=target_rows)
    suspects = (runs.groupBy("user_id", "seg_start").agg(
        F.max(F.struct("ts", "seq", "event_type", "ip")).alias("last"),
        (F.count("*") - 1).alias("fails"))
        .where(is_exactly("last.event_type", "success") & (F.col("fails") >= fails))
        .select("last.seq", "user_id", "last.ip", "last.ts", "fails"))
    # Joined by stretches of time too, so a busy account's purchases part company.
    def stretch(ts: Column) -> Column:
        return F.floor(ts / within)

    buys = behavior.where(is_exactly("behavior", "buy")).select(
        F.col("user_id").alias("_user"), F.col("ts").alias("_ts"), stretch(F.col("ts")).alias("_at"))
    near = suspects.withColumn("_near", F.explode(F.array(
        stretch(F.col("ts")), stretch(F.col("ts")) + 1)))
    return (near.join(buys, (F.col("user_id") == F.col("_user")) & (F.col("_near") == F.col("_at"))
                          & F.col("_ts").between(F.col("ts"), F.col("ts") + within), "left")
            .groupBy("seq", "user_id", "ip", "ts", "fails").agg(F.count("_ts").alias("buys")))


SUSPECT_LOGINS_SQL = """
WITH l AS (SELECT *, CASE WHEN lag(event_type) OVER w = 'fail' AND ts - lag(ts) OVER w <= 2
                          THEN 0 ELSE 1 END AS opens
           FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
g AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts, seq) AS run FROM l),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, run ORDER BY ts, seq) - 1 AS fails FROM g)
SELECT seq, user_id, ip, ts, fails,
       (SELECT count(*) FROM behavior_log b WHERE b.user_id = n.user_id AND b.behavior = 'buy'
        AND b.ts BETWEEN n.ts AND n.ts + 3600) AS buys
FROM n WHERE event_type = 'success' AND fails >= 2
"""


def installed_base(marketing: DataFrame, target_rows: int = T) -> DataFrame:
    """Per day and channel, app users gained, lost and standing at the end of the day.

    A user's events fall into stretches that begin with the install that gains the
    user; the first uninstall after it loses the user for that install's channel. Equal
    events at one time are one, delivered again.
    """
    events = (marketing.where((is_exactly("behavior", "install") | is_exactly("behavior", "uninstall"))
                              & F.col("ts").isNotNull())
              .groupBy("user_id", "behavior", "channel", "ts").agg(F.min("seq").alias("seq")))
    d = ordered.neighbors(events, "user_id", ["ts", "seq"], ["ts", "seq", "behavior"], target_rows=target_rows,
                          opens=lambda p, c: (c["behavior"] == "install") & (p["behavior"] == "uninstall"))
    at = F.struct("ts", "seq")
    held = d.groupBy("user_id", "seg_start").agg(
        F.min_by("behavior", at).alias("first"), F.min_by("channel", at).alias("channel"),
        F.min("ts").alias("gained"), F.min(F.when(F.col("behavior") == "uninstall", F.col("ts"))).alias("lost"))
    had = held.where("first = 'install'")
    changes = had.select("channel", F.lit(1).alias("change"), F.col("gained").alias("ts")).unionByName(
        had.select("channel", F.lit(-1).alias("change"), F.col("lost").alias("ts"))).where("ts is not null")
    days = changes.groupBy(day_of_millis("ts").alias("day"), "channel").agg(
        F.count_if(F.col("change") > 0).alias("gained"), F.count_if(F.col("change") < 0).alias("lost"))
    upto = Window.partitionBy("channel").orderBy("day")
    return days.withColumn("installed", F.sum(F.col("gained") - F.col("lost")).over(upto))


INSTALLED_BASE_SQL = """
WITH e AS (SELECT user_id, behavior, channel, ts, min(seq) AS seq FROM marketing_log
           WHERE behavior IN ('install', 'uninstall') AND ts IS NOT NULL GROUP BY ALL),
p AS (SELECT *, coalesce(lag(behavior) OVER w, 'uninstall') AS before FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
c AS (SELECT * FROM p WHERE behavior <> before),
g AS (SELECT ts, behavior, CASE WHEN behavior = 'install' THEN channel ELSE lag(channel) OVER (
        PARTITION BY user_id ORDER BY ts, seq) END AS channel FROM c),
d AS (SELECT CAST(to_timestamp(ts / 1000) AS DATE) AS day, channel,
             count(*) FILTER (behavior = 'install') AS gained,
             count(*) FILTER (behavior = 'uninstall') AS lost FROM g GROUP BY ALL)
SELECT *, CAST(sum(gained - lost) OVER (PARTITION BY channel ORDER BY day) AS BIGINT) AS installed FROM d
"""


def bought_together(behavior: DataFrame, least: int = 2) -> DataFrame:
    """Pairs of items that users buy on the same day, and how far that exceeds chance.

    ``lift`` is the share of baskets with both items over what independent purchases
    would give. Pairs in fewer than ``least`` baskets are left out.
    """
    bought = behavior.where(is_exactly("behavior", "buy") & F.col("ts").isNotNull()).select(
        "user_id", day_of_seconds("ts").alias("day"), "item_id").distinct()
    alone = bought.groupBy("item_id").agg(F.count("*").alias("n"))
    # An item in too few baskets is in no pair that counts.
    often = bought.join(alone.where(F.col("n") >= least), "item_id").withColumnsRenamed(
        {"item_id": "item_a", "n": "baskets_a"})
    other = often.withColumnsRenamed({"item_a": "item_b", "baskets_a": "baskets_b"})
    pairs = often.join(other, ["user_id", "day"]).where("item_a < item_b").groupBy("item_a", "item_b").agg(
        F.count("*").alias("baskets"), F.first("baskets_a").alias("baskets_a"),
        F.first("baskets_b").alias("baskets_b")).where(F.col("baskets") >= least)
    every = bought.select("user_id", "day").distinct().agg(F.count("*").alias("_all"))
    lift = F.col("baskets") * F.col("_all") / (F.col("baskets_a") * F.col("baskets_b"))
    return pairs.crossJoin(F.broadcast(every)).withColumn("lift", lift.cast("double")).drop("_all")


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, CAST(to_timestamp(ts) AS DATE) AS day, item_id FROM behavior_log
           WHERE behavior = 'buy' AND ts IS NOT NULL),
n AS (SELECT item_id, count(*) AS n FROM b GROUP BY item_id),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS baskets
      FROM b x JOIN b y USING (user_id, day) WHERE x.item_id < y.item_id GROUP BY ALL HAVING count(*) >= 2)
SELECT item_a, item_b, baskets, u.n AS baskets_a, v.n AS baskets_b,
       baskets * (SELECT count(*) FROM (SELECT DISTINCT user_id, day FROM b)) / (u.n * v.n) AS lift
FROM p JOIN n u ON u.item_id = item_a JOIN n v ON v.item_id = item_b
"""
