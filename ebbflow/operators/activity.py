"""App marketing counts and the merged user-activity stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def channel_behavior_counts(marketing: DataFrame) -> DataFrame:
    """Rows per (channel, behaviour), values exactly as written."""
    return (marketing.groupBy("channel", "behavior")
            .agg(F.count(F.lit(1)).cast("long").alias("n")))


CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT channel, behavior, count(*) AS n FROM marketing_log
GROUP BY channel, behavior
"""


def union_activity(behavior: DataFrame, clicks: DataFrame, logins: DataFrame,
                   marketing: DataFrame) -> DataFrame:
    """One stream of user actions from four logs, times in epoch ms.

    A plain ``unionByName``: no rows are dropped or merged.
    """
    def part(df, source, action, millis=False):
        ts = F.col("ts") if millis else F.col("ts") * 1000
        return df.select(F.lit(source).alias("source"), "seq", "user_id",
                         ts.cast("long").alias("ts_ms"), action.alias("action"))
    return (part(behavior, "behavior", F.col("behavior"))
            .unionByName(part(clicks, "ad_click", F.lit("click")))
            .unionByName(part(logins, "login", F.col("event_type")))
            .unionByName(part(marketing, "marketing", F.col("behavior"), True)))


UNION_STREAMS_SQL = """
SELECT 'behavior' AS source, seq, user_id, ts * 1000 AS ts_ms, behavior AS action
FROM behavior_log
UNION ALL SELECT 'ad_click', seq, user_id, ts * 1000, 'click' FROM ad_click_log
UNION ALL SELECT 'login', seq, user_id, ts * 1000, event_type FROM login_log
UNION ALL SELECT 'marketing', seq, user_id, ts, behavior FROM marketing_log
"""
