"""Reading the archive of a message topic as a committed reader would.

The archive holds messages and, for producers that write in transactions, a
``commit`` or ``abort`` marker that ends each transaction in its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.plans import ordered

T = ordered.DEFAULT_TARGET_ROWS


def committed_messages(archive: DataFrame, target_rows: int = T) -> DataFrame:
    """Messages outside transactions and those whose next marker is a commit.

    A transaction that is still open or aborted gives nothing.
    """
    def line(rows: DataFrame) -> DataFrame:
        return rows.select("seq", "partition", "offset", F.col("value").alias("line"))

    message = F.col("kind") == "message"
    plain = archive.where(message & F.col("producer_id").isNull())
    held = archive.where(F.col("producer_id").isNotNull()
                         & F.col("kind").isin("message", "commit", "abort"))
    # Backwards through the log, the smallest marker so far is the next one.
    marker = F.when(~message, F.struct("seq", "kind"))
    ended = ordered.running(held.withColumn("_back", -F.col("seq")), ["partition", "producer_id"],
                            "_back", {"_end": ("min", marker)}, target_rows=target_rows)
    return line(plain).unionByName(line(ended.where(message & (F.col("_end.kind") == "commit"))))


COMMITTED_MESSAGES_SQL = """
WITH k AS (SELECT * FROM topic_log WHERE kind IN ('message', 'commit', 'abort')),
n AS (SELECT *, first_value(CASE WHEN kind <> 'message' THEN kind END IGNORE NULLS) OVER (
        PARTITION BY partition, producer_id ORDER BY seq
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended FROM k)
SELECT seq, partition, "offset", value AS line FROM n
WHERE kind = 'message' AND (producer_id IS NULL OR ended = 'commit')
"""
