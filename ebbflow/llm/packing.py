"""Group documents of similar length into batches with the least padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.common import checkpointed, numbered

#: Lengths below this count one by one; longer ones in 128 steps an octave,
#: so the histogram stays small however long the texts.
EXACT = 1024


def length_step(length: Column) -> Column:
    """Histogram step of a length."""
    octave = F.floor(F.log2(F.greatest(length, F.lit(EXACT))))
    return F.when(length < EXACT, length).otherwise(
        (octave * 128 + F.floor(length / F.pow(F.lit(2.0), octave) * 128))
    ).cast("long")


def best_bounds(longest: np.ndarray, rows: np.ndarray, tokens: np.ndarray,
                buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets with the least padding.

    The histogram comes in order of length: the longest document, the number
    of documents and their tokens for each step. Dynamic programming:
    the best way to end a bucket at step j is the best way to end the one
    before it at some i < j, plus the padding of steps i+1 to j.
    """
    count = len(longest)
    n = np.concatenate([[0], np.cumsum(rows)]).astype(float)
    t = np.concatenate([[0], np.cumsum(tokens)]).astype(float)
    cost = np.concatenate([[0.0], np.full(count, np.inf)])
    choices = []
    for _ in range(min(buckets, count)):
        new, back = np.full(count + 1, np.inf), np.zeros(count + 1, int)
        for j in range(1, count + 1):
            total = cost[:j] + longest[j - 1] * (n[j] - n[:j]) - (t[j] - t[:j])
            back[j] = int(np.argmin(total))
            new[j] = total[back[j]]
        cost = new
        choices.append(back)
    bounds, j = [], count
    for back in reversed(choices):
        bounds.append(int(longest[j - 1]))
        j = back[j]
    return bounds[::-1]


def pack(docs: DataFrame, budget: int = 65_536, buckets: int = 16,
         length: Column | None = None) -> DataFrame:
    """Put every document into a batch of at most ``budget`` padded tokens.

    Returns ``doc_id, length, bucket, padded_length, batch, position``: all
    documents of a bucket are padded to the same length; ``batch`` counts from
    0 within the bucket and ``position`` within the batch. A document longer
    than the budget is a batch of its own, uncut. ``length`` counts a
    document's tokens (default: runs of word characters and single other
    signs). Null and empty texts have length 0 and are packed like any other;
    rows may repeat or lack an id; an empty table gives no rows.

    Only the histogram of lengths, some thousand rows at most, reaches the driver.
    """
    if length is None:
        length = F.regexp_count("text", F.lit(r"\w+|[^\w\s]"))
    rows = checkpointed(docs.select(
        "doc_id", F.xxhash64("text").alias("tie"),
        F.coalesce(length, F.lit(0)).cast("long").alias("length")))
    steps = rows.groupBy(length_step(F.col("length")).alias("step")).agg(
        F.max("length").alias("longest"), F.count("*").alias("rows"),
        F.sum("length").alias("tokens")).toPandas().sort_values("longest")
    bounds = best_bounds(steps["longest"].to_numpy(), steps["rows"].to_numpy(),
                         steps["tokens"].to_numpy(), buckets) or [0]
    bucket = F.coalesce(*(F.when(F.col("length") <= b, i) for i, b in enumerate(bounds)))
    bound = F.element_at(F.array(*(F.lit(b).cast("long") for b in bounds)), F.col("bucket") + 1)
    fits = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest(F.col("padded_length"), F.lit(1))))
    return numbered(rows.withColumn("bucket", bucket), "bucket", ["doc_id", "tie"],
                    "at").withColumn("padded_length", bound).select(
        "doc_id", "length", "bucket", "padded_length",
        F.floor(F.col("at") / fits).alias("batch"), (F.col("at") % fits).alias("position"))
