"""Shop traffic metrics over the clickstream (``behavior_log``).

A page view is a row whose ``behavior`` is exactly ``pv``: case and blanks
matter. Event times are epoch seconds. Sliding windows are epoch-aligned and
half-open, so with the defaults every row falls into two 2-hour windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbflow.functions.time import day_of_seconds, floor_to, is_exactly
from ebbflow.operators import lateness
from ebbflow.operators.windows import expand_panes, with_panes, with_windows
from ebbflow.plans import ordered

HOUR = 3600


def page_views(behavior: DataFrame) -> DataFrame:
    """Rows whose behaviour is exactly ``pv``.

    A plain equality, so the filter is pushed into the parquet scan.
    """
    return behavior.where(F.col("behavior") == "pv")


def _pane_counts(views: DataFrame, keys: list[str], size: int,
                 slide: int) -> DataFrame:
    """Rows per (window, keys), counted per pane first.

    Counting per (pane, keys) with a map-side partial aggregate shrinks the
    data before each pane is expanded into the windows that contain it.
    """
    panes = (with_panes(views, slide).groupBy("pane", *keys)
             .agg(F.count(F.lit(1)).alias("_c")))
    return (expand_panes(panes, size, slide)
            .groupBy("window_start", "window_end", *keys)
            .agg(F.sum("_c").alias("_n")))


def hot_items(behavior: DataFrame, size: int = 2 * HOUR, slide: int = HOUR,
              n: int = 3) -> DataFrame:
    """Top ``n`` most viewed items per sliding window.

    Views are counted per (pane, item), expanded into windows and summed,
    then ranked by views descending and item id; the ``rank <= n`` filter
    lets Spark keep only ``n`` candidates per window before the ranking
    exchange.
    """
    counts = _pane_counts(page_views(behavior).select("item_id", "ts"),
                          ["item_id"], size, slide)
    rank = F.row_number().over(Window.partitionBy("window_start")
                               .orderBy(F.desc("_n"), F.asc("item_id")))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= n)
            .select(F.col("window_start").cast("long"),
                    F.col("window_end").cast("long"),
                    F.col("rank").cast("int"), F.col("item_id").cast("long"),
                    F.col("_n").cast("long").alias("views")))


HOT_ITEMS_SQL = """
WITH v AS (SELECT item_id, ts FROM behavior_log
           WHERE behavior = 'pv' AND ts IS NOT NULL),
w AS (SELECT CAST(floor(ts / 3600.0) AS BIGINT) * 3600 AS s, item_id FROM v
      UNION ALL
      SELECT CAST(floor(ts / 3600.0) AS BIGINT) * 3600 - 3600, item_id FROM v),
c AS (SELECT s, item_id, count(*) AS views FROM w GROUP BY s, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY s
                                   ORDER BY views DESC, item_id) AS rk FROM c)
SELECT s AS window_start, s + 7200 AS window_end, CAST(rk AS INTEGER) AS rank,
       item_id, views FROM r WHERE rk <= 3
"""


def windowed_page_views(behavior: DataFrame, size: int = 2 * HOUR,
                        slide: int = HOUR) -> DataFrame:
    """Page views of the whole shop per sliding window."""
    counts = _pane_counts(page_views(behavior).select("ts"), [], size, slide)
    return counts.select("window_start", "window_end",
                         F.col("_n").cast("long").alias("pv"))


WINDOWED_PAGE_VIEWS_SQL = """
WITH v AS (SELECT ts FROM behavior_log WHERE behavior = 'pv' AND ts IS NOT NULL),
w AS (SELECT CAST(floor(ts / 3600.0) AS BIGINT) * 3600 AS s FROM v
      UNION ALL SELECT CAST(floor(ts / 3600.0) AS BIGINT) * 3600 - 3600 FROM v)
SELECT s AS window_start, s + 7200 AS window_end, count(*) AS pv
FROM w GROUP BY s
"""


def windowed_category_page_views(behavior: DataFrame, size: int = 2 * HOUR,
                                 slide: int = HOUR) -> DataFrame:
    """Page views per product category per sliding window (null is a group)."""
    counts = _pane_counts(page_views(behavior).select("category_id", "ts"),
                          ["category_id"], size, slide)
    return counts.select("window_start", "window_end", "category_id",
                         F.col("_n").cast("long").alias("views"))


WINDOWED_CATEGORY_PAGE_VIEWS_SQL = """
WITH v AS (SELECT category_id, ts FROM behavior_log
           WHERE behavior = 'pv' AND ts IS NOT NULL),
w AS (SELECT CAST(floor(ts / 3600.0) AS BIGINT) * 3600 AS s, category_id FROM v
      UNION ALL
      SELECT CAST(floor(ts / 3600.0) AS BIGINT) * 3600 - 3600, category_id FROM v)
SELECT s AS window_start, s + 7200 AS window_end, category_id, count(*) AS views
FROM w GROUP BY s, category_id
"""


def windowed_unique_visitors(behavior: DataFrame, size: int = 2 * HOUR,
                             slide: int = HOUR) -> DataFrame:
    """Distinct viewers per sliding window, plus the cumulative count.

    ``uv`` counts distinct users within the window: (pane, user) pairs are
    made distinct first, then expanded into windows and counted. ``cum_uv``
    counts users whose first view is before the window end. Windows end where
    panes do, so new users are counted per pane and summed over the panes,
    of which even years of views have few.
    """
    views = page_views(behavior).where(F.col("ts").isNotNull())
    pairs = with_panes(views.select("user_id", "ts"), slide).select(
        "pane", "user_id").distinct()
    per_window = (expand_panes(pairs, size, slide)
                  .groupBy("window_start", "window_end")
                  .agg(F.count_distinct("user_id").alias("uv")))
    ends = (pairs.groupBy("user_id").agg(F.min("pane").alias("pane"))
            .groupBy((F.col("pane") + slide).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("n"))
            .unionByName(per_window.select("window_end", F.lit(0).cast("long").alias("n")))
            .groupBy("window_end").agg(F.sum("n").alias("n")))
    cum = ends.select("window_end", F.sum("n").over(Window.orderBy("window_end")).alias("cum_uv"))
    return (per_window.join(cum, "window_end")
            .select("window_start", "window_end",
                    F.col("uv").cast("long"), F.col("cum_uv").cast("long")))


WINDOWED_UNIQUE_VISITORS_SQL = """
WITH v AS (SELECT user_id, ts FROM behavior_log
           WHERE behavior = 'pv' AND ts IS NOT NULL),
w AS (SELECT CAST(floor(ts / 3600.0) AS BIGINT) * 3600 AS s, user_id FROM v
      UNION ALL
      SELECT CAST(floor(ts / 3600.0) AS BIGINT) * 3600 - 3600, user_id FROM v),
u AS (SELECT s, count(DISTINCT user_id) AS uv FROM w GROUP BY s),
f AS (SELECT user_id, min(ts) AS t FROM v GROUP BY user_id)
SELECT s AS window_start, s + 7200 AS window_end, uv,
       (SELECT count(*) FROM f WHERE f.t < u.s + 7200) AS cum_uv
FROM u
"""


def approx_windowed_unique_visitors(behavior: DataFrame, size: int = 2 * HOUR,
                                    slide: int = HOUR,
                                    lg_k: int = 14) -> DataFrame:
    """Estimated distinct viewers per sliding window (HyperLogLog sketches).

    One sketch per pane (``2^lg_k`` buckets, about 0.8% relative error at
    the default) is built map-side; a window's estimate is the union of its
    panes' sketches, so memory per window is fixed however many users it
    has and no user list is ever shuffled per window.
    """
    panes = (with_panes(page_views(behavior).select("user_id", "ts"), slide)
             .groupBy("pane").agg(F.hll_sketch_agg("user_id", lg_k)
                                  .alias("_sk")))
    return (expand_panes(panes, size, slide)
            .groupBy("window_start", "window_end")
            .agg(F.hll_union_agg("_sk").alias("_sk"))
            .select("window_start", "window_end",
                    F.hll_sketch_estimate("_sk").cast("long")
                    .alias("uv_approx")))


def hourly_traffic_summary(behavior: DataFrame, hour: int = HOUR) -> DataFrame:
    """Per hour: rows of each behaviour, other rows, users and buyers.

    Rows are first reduced to one per (hour, user) with per-behaviour
    counts, then summed per hour; distinct users become plain counts, so no
    distinct-aggregate expansion of the raw rows is needed.
    """
    kinds = ["pv", "cart", "fav", "buy"]
    per_user = (behavior.where(F.col("ts").isNotNull())
                .withColumn("hour_start", floor_to("ts", hour))
                .groupBy("hour_start", "user_id")
                .agg(*[F.count_if(is_exactly("behavior", k)).alias(k)
                       for k in kinds],
                     F.count(F.lit(1)).alias("_rows")))
    agg = [F.sum(k).alias(k) for k in kinds]
    agg += [F.sum("_rows").alias("_rows"),
            F.count_if(F.col("user_id").isNotNull()).alias("users"),
            F.count_if(F.col("user_id").isNotNull() & (F.col("buy") > 0))
            .alias("buyers")]
    out = per_user.groupBy("hour_start").agg(*agg)
    other = F.col("_rows") - sum((F.col(k) for k in kinds), F.lit(0))
    return out.select("hour_start", *[F.col(k).cast("long") for k in kinds],
                      other.cast("long").alias("other"),
                      F.col("users").cast("long"), F.col("buyers").cast("long"))


HOURLY_TRAFFIC_SUMMARY_SQL = """
SELECT CAST(floor(ts / 3600.0) AS BIGINT) * 3600 AS hour_start,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(*) FILTER (WHERE behavior IS NULL
                        OR behavior NOT IN ('pv', 'cart', 'fav', 'buy')) AS other,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
FROM behavior_log WHERE ts IS NOT NULL GROUP BY 1
"""


def page_view_count(behavior: DataFrame) -> DataFrame:
    """Total number of page-view rows (one row, column ``pv``)."""
    return page_views(behavior).agg(F.count(F.lit(1)).cast("long").alias("pv"))


PAGE_VIEW_COUNT_SQL = """
SELECT count(*) AS pv FROM behavior_log WHERE behavior = 'pv'
"""


def page_view_trace(behavior: DataFrame,
                    target_rows: int = ordered.DEFAULT_TARGET_ROWS) -> DataFrame:
    """The running page-view count after every view, in arrival order."""
    views = page_views(behavior).select("seq")
    return (ordered.row_number(views, None, "seq", "pv", target_rows)
            .select("seq", F.col("pv").cast("long")))


PAGE_VIEW_TRACE_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) AS pv
FROM behavior_log WHERE behavior = 'pv'
"""


def unique_visitor_count(behavior: DataFrame,
                         target_rows: int = ordered.DEFAULT_TARGET_ROWS
                         ) -> DataFrame:
    """Running distinct-viewer count, one row per user at first appearance."""
    views = page_views(behavior)
    firsts = views.groupBy("user_id").agg(F.min("seq").alias("first_seq"))
    return (ordered.row_number(firsts, None, "first_seq", "uv", target_rows)
            .select("user_id", "first_seq", F.col("uv").cast("long")))


UNIQUE_VISITOR_COUNT_SQL = """
WITH f AS (SELECT user_id, min(seq) AS first_seq FROM behavior_log
           WHERE behavior = 'pv' GROUP BY user_id)
SELECT user_id, first_seq, row_number() OVER (ORDER BY first_seq) AS uv FROM f
"""


def watermark_before(df: DataFrame, time_col: str, delay: int,
                     target_rows: int = ordered.DEFAULT_TARGET_ROWS
                     ) -> DataFrame:
    """Add ``wm``: the largest ``time_col`` over earlier ``seq``, minus delay.

    Rows with a null time neither get nor move a watermark (``wm`` null).
    The first row's ``wm`` is null, standing for minus infinity.
    """
    timed = df.where(F.col(time_col).isNotNull())
    out = ordered.running(timed, None, "seq",
                          {"_max": ("max", F.col(time_col))},
                          exclusive=True, target_rows=target_rows)
    return out.withColumn("wm", F.col("_max") - F.lit(delay)).drop("_max")


def tag_late_views(behavior: DataFrame, size: int = 2 * HOUR,
                   slide: int = HOUR, delay: int = 3,
                   target_rows: int = ordered.DEFAULT_TARGET_ROWS) -> DataFrame:
    """One row per (view, window) with ``is_late``: the window had closed.

    The watermark comes from every timed row of the log, whatever its
    behaviour, as a bounded-delay watermark assigned before filtering would.
    """
    timed = watermark_before(behavior.select("seq", "behavior", "ts"), "ts",
                             delay, target_rows)
    views = with_windows(page_views(timed), size, slide)
    return views.withColumn("is_late", F.coalesce(
        F.col("wm") >= F.col("window_end"), F.lit(False)))


def behavior_late_views(behavior: DataFrame, size: int = 2 * HOUR,
                        slide: int = HOUR, delay: int = 3,
                        target_rows: int = ordered.DEFAULT_TARGET_ROWS
                        ) -> DataFrame:
    """Views per window and those a ``delay`` watermark would drop as late."""
    tagged = tag_late_views(behavior, size, slide, delay, target_rows)
    return (tagged.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.count_if("is_late").alias("late"))
            .select("window_start", "window_end", F.col("views").cast("long"),
                    F.col("late").cast("long")))


BEHAVIOR_LATE_VIEWS_SQL = """
WITH t AS (SELECT seq, behavior, ts,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                AND 1 PRECEDING) - 3 AS wm
           FROM behavior_log WHERE ts IS NOT NULL),
v AS (SELECT wm, CAST(floor(ts / 3600.0) AS BIGINT) * 3600 AS s FROM t
      WHERE behavior = 'pv'
      UNION ALL
      SELECT wm, CAST(floor(ts / 3600.0) AS BIGINT) * 3600 - 3600 FROM t
      WHERE behavior = 'pv')
SELECT s AS window_start, s + 7200 AS window_end, count(*) AS views,
       count(*) FILTER (WHERE wm >= s + 7200) AS late
FROM v GROUP BY s
"""


def dedupe_redelivered(behavior: DataFrame,
                       record_cols: tuple[str, ...] = (
                           "user_id", "item_id", "category_id", "behavior",
                           "ts")) -> DataFrame:
    """Keep the first arrival (smallest ``seq``) of each repeated record.

    Grouping treats nulls as equal, and the aggregate is combined map-side,
    so a record delivered many times never gathers in one task.
    """
    cols = list(record_cols)
    return (behavior.groupBy(*cols).agg(F.min("seq").alias("seq"))
            .select("seq", *cols))


DEDUPE_REDELIVERED_BEHAVIOR_SQL = """
SELECT min(seq) AS seq, user_id, item_id, category_id, behavior, ts
FROM behavior_log GROUP BY user_id, item_id, category_id, behavior, ts
"""


def redistribute(df: DataFrame, partitions: int = 8, how: str = "rebalance",
                 seed: int = 0) -> DataFrame:
    """Spread rows over ``partitions`` without changing them.

    ``rebalance`` is round-robin, ``shuffle`` hashes a seeded random number,
    and ``rescale`` merges neighbouring partitions locally with no shuffle
    (it can only shrink the partition count).
    """
    if how == "rebalance":
        return df.repartition(partitions)
    if how == "shuffle":
        return (df.withColumn("_r", F.rand(seed))
                .repartition(partitions, "_r").drop("_r"))
    if how == "rescale":
        return df.coalesce(partitions)
    raise ValueError(f"unknown redistribution {how!r}")


def item_funnel_daily(behavior: DataFrame) -> DataFrame:
    """Per item and UTC day: views, carts, favourites, buys and buy rate.

    Behaviours compare exactly; ``conversion`` is buys over views (null on
    a day without views). One partial aggregate, so a hot item is reduced
    map-side.
    """
    kinds = ["pv", "cart", "fav", "buy"]
    d = (behavior.where(F.col("ts").isNotNull())
         .withColumn("day", day_of_seconds("ts")))
    out = d.groupBy("item_id", "day").agg(
        *[F.count_if(F.col("behavior") == k).alias(k) for k in kinds])
    rate = F.when(F.col("pv") > 0, F.col("buy") / F.col("pv"))
    return out.select("item_id", "day", *[F.col(k).cast("long") for k in kinds],
                      rate.alias("conversion"))


ITEM_FUNNEL_DAILY_SQL = """
SELECT item_id, CAST(to_timestamp(ts) AS DATE) AS day,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'buy') AS buy,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN count(*) FILTER (WHERE behavior = 'buy')
                 / count(*) FILTER (WHERE behavior = 'pv') END AS conversion
FROM behavior_log WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def revised_hours(behavior: DataFrame, delay: int = 3,
                  target_rows: int = ordered.DEFAULT_TARGET_ROWS) -> DataFrame:
    """Hours with rows that arrived after the hour's figures were published.

    An hour is published once a row ``delay`` seconds or more past its end has arrived.
    Users are counted over one row for each hour and user, so a busy user costs no more.
    """
    timed = behavior.where(F.col("ts").isNotNull()).select("seq", "user_id", "behavior", "ts")
    tagged = lateness.tag_late(timed, HOUR, delay, target_rows).withColumnRenamed(
        "window_start", "hour_start")
    on_time = ~F.col("is_late")
    users = tagged.groupBy("hour_start", "user_id").agg(
        F.count_if("is_late").alias("late"), F.count_if(on_time).alias("on_time"),
        *(count for name in ("pv", "buy") for count in (
            F.count_if(on_time & is_exactly("behavior", name)).alias(f"{name}_published"),
            F.count_if(is_exactly("behavior", name)).alias(name))))
    counts = ["late", "pv_published", "pv", "buy_published", "buy"]
    return users.groupBy("hour_start").agg(
        *(F.sum(c).alias(c) for c in counts), F.count_if(F.col("on_time") > 0).alias("users_published"),
        F.count("user_id").alias("users")).where("late > 0")


REVISED_HOURS_SQL = """
WITH t AS (SELECT *, CAST(floor(ts / 3600.0) AS BIGINT) * 3600 AS hour_start,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                AND 1 PRECEDING) - 3 AS wm
           FROM behavior_log WHERE ts IS NOT NULL),
l AS (SELECT *, coalesce(wm >= hour_start + 3600, false) AS is_late FROM t)
SELECT hour_start, count(*) FILTER (is_late) AS late,
       count(*) FILTER (NOT is_late AND behavior = 'pv') AS pv_published,
       count(*) FILTER (behavior = 'pv') AS pv,
       count(*) FILTER (NOT is_late AND behavior = 'buy') AS buy_published,
       count(*) FILTER (behavior = 'buy') AS buy,
       count(DISTINCT user_id) FILTER (NOT is_late) AS users_published,
       count(DISTINCT user_id) AS users
FROM l GROUP BY hour_start HAVING count(*) FILTER (is_late) > 0
"""
