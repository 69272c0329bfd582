"""Draw the documents that look most like a target collection.

Features are hashed word n-grams. Each bucket's gain is the logarithm of how much
more often it occurs in the target than in the corpus; a document's weight is the
sum over its features. Adding Gumbel noise to the weights and taking the highest
sums draws without replacement, in proportion to the weights' exponentials.

Texts are read in joined batches: one regular-expression pass finds the words of
many documents, their places tell which document each belongs to, and n-grams that
would cross from one into the next are masked out.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbflow.llm.common import written

#: Digits, a-z and all characters beyond ASCII, in lower-case UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Not part of any word, so words of neighbouring texts stay apart.
BETWEEN = b"\n"
#: Joins the words of an n-gram.
BLANK = b" "
#: Texts joined at a time.
BATCH = 256


def hashed_ngrams(texts: list[bytes | None], longest: int,
                  buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every n-gram, and the number of words of each text."""
    texts = [text or b"" for text in texts]
    joined = BETWEEN.join(texts).lower()
    starts = np.cumsum([0, *(len(text) + len(BETWEEN) for text in texts[:-1])])
    spans = [found.span() for found in WORD.finditer(joined)]
    words = [joined[a:b] for a, b in spans]
    text = np.searchsorted(starts, np.fromiter((a for a, _ in spans), np.int64, len(spans)),
                           side="right") - 1
    sums, owners, hashes = [zlib.crc32(word) for word in words], [text], []
    hashes.append(np.array(sums, np.int64) % buckets)
    for n in range(2, longest + 1):  # a checksum goes on from that of the n-gram's start
        sums = [zlib.crc32(BLANK + word, before) for before, word in zip(sums, words[n - 1:])]
        inside = text[:len(sums)] == text[n - 1:]
        owners.append(text[:len(sums)][inside])
        hashes.append(np.array(sums, np.int64)[inside] % buckets)
    return np.concatenate(owners), np.concatenate(hashes), np.bincount(text, minlength=len(texts))


def _map_texts(rows: DataFrame, schema: str,
               each: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                yield each(batch.slice(at, BATCH))

    return rows.mapInArrow(run, schema)


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many n-grams of the column ``text`` fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                _, hashes, _ = hashed_ngrams(
                    batch.column(0).slice(at, BATCH).to_pylist(), longest, buckets)
                total += np.bincount(hashes, minlength=buckets)
        some = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    found = texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, n long")
    sums = found.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[sums["bucket"]] = sums["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down."""
    more = (target + 1.0) * (corpus.sum() + len(corpus))
    less = (corpus + 1.0) * (target.sum() + len(target))
    return np.floor(1000 * np.log(more / less)).astype(np.int64)


def gumbel(key: Column) -> Column:
    """Thousandths of Gumbel noise, fixed by a text, rounded down."""
    digits = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((digits + 0.5) / F.lit(float(1 << 32))))).cast("long")


def numbered_in_order(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows from 1 in order, without sorting them in one task.

    Rows are range-partitioned and sorted; each keeps its partition and its place
    there, and one row for each partition tells how many come before.
    """
    at = F.col("_at")
    placed = written(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_at", F.monotonically_increasing_id()))
    part = F.shiftright(at, 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(sizes), part == F.col("_part")).withColumn(
        name, F.col("_before") + at.bitwiseAND((1 << 33) - 1) + 1).drop("_at", "_part", "_before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
             longest: int = 1, buckets: int = 10_000, seed: str = "2024") -> DataFrame:
    """Score every document by its likeness to ``target`` and rank those drawn.

    Both tables have a column ``text``; ``docs`` also has ``doc_id``. Returns
    ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``. Of the
    documents with ``min_words`` words, ``percent`` % are drawn, rounded down, and
    ranked from 1; all others have a null rank. Ties go to the smaller id. Null texts
    count as empty and weigh 0. Repeated rows are drawn one by one, and rows without
    an id share their noise. Other columns don't matter. An empty target is one
    in which every bucket is equally likely.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        owners, hashes, words = hashed_ngrams(batch.column(1).to_pylist(), longest, buckets)
        features = np.bincount(owners, minlength=batch.num_rows)
        # Sums of whole numbers below 2^53 are exact in doubles.
        weight = np.bincount(owners, shared.value[hashes], batch.num_rows).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *map(pa.array, (words, features, weight))],
            ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    scored = written(_map_texts(
        docs.select("doc_id", F.col("text").cast("binary")),
        f"doc_id {kind}, n_words long, n_features long, weight long", weigh).withColumn(
        "score", F.col("weight") + gumbel(key)))
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = numbered_in_order(scored.where(enough), [F.desc("score"), F.asc("doc_id")], "rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))
