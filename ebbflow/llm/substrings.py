"""Remove passages that repeat across documents.

Texts are cut into chunks where a gear rolling hash over the last 16 bytes is
lowest among its neighbours. The cuts depend on nearby text alone, so an
insertion moves no cut beyond its surroundings, and a shared passage falls
into the same chunks in every document. Chunks are compared by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One random number for each byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)
WINDOW = 16
#: A cut is the lowest hash this far to either side; chunks average twice that.
REACH = 24
BLOCK = 1 << 20
ROWS = 200_000


def gear_hash(data: np.ndarray) -> np.ndarray:
    """Rolling hash at every byte: the gear numbers of the last 16 bytes, each
    shifted by its distance. Doubling the span four times covers them."""
    found, span = GEAR[data], 1
    while span < WINDOW:
        longer = found.copy()
        longer[span:] += found[:-span] << np.uint32(span)
        found, span = longer, 2 * span
    return found


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """Minimum of each run of ``span`` values."""
    width = 1
    while width < span:
        step = min(width, span - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def cuts(text: bytes) -> np.ndarray:
    """Positions between 0 and the text's end where chunks begin."""
    found, edge = [], WINDOW + REACH
    for start in range(0, len(text), BLOCK):
        low, high = max(0, start - edge), min(len(text), start + BLOCK + edge)
        data = np.frombuffer(text, np.uint8, high - low, low)
        hashes = np.pad(gear_hash(data), REACH, constant_values=np.uint32(2**32 - 1))
        middle = hashes[REACH:-REACH]
        cut = ((middle < _lowest(hashes[:-REACH - 1], REACH))
               & (middle <= _lowest(hashes[REACH + 1:], REACH)))
        at = np.flatnonzero(cut[:-1] & ((data[1:] & 0xC0) != 0x80)) + low + 1
        found.append(at[(at > start) & (at <= start + BLOCK)])
    return np.concatenate(found) if found else np.empty(0, int)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``digest, doc, crc, start, stop`` for every chunk of ``doc, crc, text``."""
    def out(parts: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c)) for c in zip(*parts)],
            ["digest", "doc", "crc", "start", "stop"])

    for batch in batches:
        parts, rows = [], 0
        for doc, crc, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not text:
                continue
            ends = np.concatenate([[0], cuts(text), [len(text)]]).astype(np.int32)
            digests = np.array([xxhash.xxh64_intdigest(text[a:b]) for a, b in
                                zip(ends[:-1].tolist(), ends[1:].tolist())], np.uint64)
            size = len(digests)
            parts.append((digests.view(np.int64), np.full(size, doc), np.full(size, crc),
                          ends[:-1], ends[1:]))
            rows += size
            if rows > ROWS:
                yield out(parts)
                parts, rows = [], 0
        if parts:
            yield out(parts)


def _inside_word(text: bytes, at: int) -> bool:
    return 0 < at < len(text) and len(text[at - 1:at + 1].strip()) == 2


def without_spans(text: bytes, spans: list[tuple[int, int]], min_words: int) -> str:
    """The text without those runs of adjoining spans that hold ``min_words``.

    A run that begins or ends inside a word leaves that word whole, and words
    on either side of a gap stay apart.
    """
    runs: list[list[int]] = []
    for start, stop in sorted(spans):
        if runs and runs[-1][1] == start:
            runs[-1][1] = stop
        else:
            runs.append([start, stop])
    kept, at = [], 0
    for start, stop in runs:
        words = text[start:stop].split()
        lead = len(words[0]) if words and _inside_word(text, start) else 0
        tail = len(words[-1]) if words and _inside_word(text, stop) else 0
        if len(words) - bool(lead) - bool(tail) >= min_words:
            kept.append(text[at:start + lead])
            at = stop - tail
            if kept[-1][-1:].strip() and text[at:at + 1].strip():
                kept.append(b" ")
    return b"".join([*kept, text[at:]]).decode("utf-8", "replace")


def remove_repeats(docs: DataFrame, min_words: int = 15) -> DataFrame:
    """Documents without the passages that a document of lower id holds too.

    Returns the columns of ``docs`` with the shortened ``text``, and
    ``removed_bytes``. A passage goes when at least ``min_words`` words of it
    lie in whole repeated chunks. Chunks average some eight words and a
    passage begins and ends inside one, so 15 stands for passages of about 40
    words and more; a few words at either end of them stay. Repeats within
    one document stay. One word over and over has no lowest place to cut, so
    such a stretch only goes where its surroundings repeat too. Rows of the same
    id count as one document; rows without id come last, as one document. Null
    and empty texts stay as they are; other columns may have any name.

    The digests have 64 bits. Even among 10^12 chunks one in ten million
    meets a false partner, and a removal takes several such chunks in a row.
    """
    rows = docs.select(F.struct("*").alias("row"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
                       F.crc32(F.col("text").cast("binary")).alias("crc"),
                       F.col("text").cast("binary").alias("text"))
    chunks = rows.select("doc", "crc", "text").where("length(text) > 0").mapInArrow(
        _chunks, "digest long, doc long, crc long, start int, stop int")
    repeated = chunks.groupBy("digest").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last")).where(
        "first < last").select(F.col("digest").alias("same"), "first")
    spans = (chunks.join(repeated, (F.col("digest") == F.col("same"))
                         & (F.col("doc") > F.col("first")))
             .groupBy(F.col("doc").alias("in_doc"), F.col("crc").alias("in_crc"))
             .agg(F.collect_set(F.struct("start", "stop")).alias("spans")))

    @F.pandas_udf("string")
    def shorten(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if s is None else without_spans(
            t, [(x["start"], x["stop"]) for x in s], min_words)
            for t, s in zip(text, spans)], dtype=object)

    old = F.col("row")["text"]
    return (rows.join(spans, (F.col("doc") == F.col("in_doc"))
                      & (F.col("crc") == F.col("in_crc")), "left")
            .withColumn("text", F.coalesce(shorten(
                F.when(F.col("spans").isNotNull(), F.col("text")), "spans"), old))
            .select(F.col("row").withField("text", F.col("text")).alias("row"),
                    (F.octet_length(old) - F.octet_length("text")).alias("gone"))
            .select("row.*", F.coalesce("gone", F.lit(0)).alias("removed_bytes")))
