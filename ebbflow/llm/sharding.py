"""Spread documents over shards of equal bytes, tokens and rows.

Vector bin packing: a group of equal texts has a size in bytes, tokens and
rows. It goes to the shard where the dot product of that size with the room
left is highest, so each group fills what its shard lacks most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.common import any_of, checkpointed, numbered

SIZES = ["bytes", "tokens", "rows"]
KEY = ["text_hash", "text_crc32", "piece"]
#: A group beyond this share of a shard is placed before all others.
LARGE = 1 / 64
#: Groups that one task places, or more where they are large.
SLICE = 20_000


def place(sizes: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Shard of each group; ``room`` (shards x sizes) is reduced in place."""
    shard = np.empty(len(sizes), np.int32)
    for i in np.argsort(-sizes.max(axis=1, initial=0), kind="stable"):
        shard[i] = best = int(np.argmax(room @ sizes[i]))
        room[best] -= sizes[i]
    return shard


def assign_shards(docs: DataFrame, shards: int = 40, row_bytes: int = 16,
                  tokens: Column | None = None) -> DataFrame:
    """Give every document a shard from 0 and a gapless slot within it.

    Returns ``doc_id, size, text_crc32, shard, slot``; ``size`` is the text's
    UTF-8 bytes plus ``row_bytes``. ``tokens`` counts a document's tokens
    (default: words). Equal texts share a shard, unless the group outgrows
    one: then it is divided by ``doc_id`` into pieces of an eighth of a shard.
    Null texts count as one group of empty documents with a null
    ``text_crc32``; rows may repeat or lack an id; an empty table gives no rows.

    Only groups above a 64th of a shard are placed on the driver: by their
    size there are at most 192 for each shard. All others are placed in
    slices side by side, each with its part of the room that is left. Groups
    that could fill half of such a part go first, in fewer slices.
    """
    text = F.col("text")
    rows = checkpointed(docs.select(
        F.col("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + row_bytes)
        .cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.coalesce(F.regexp_count(text, F.lit(r"\S+")) if tokens is None else tokens,
                   F.lit(0)).cast("long").alias("tokens")))
    sums = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"),
            F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    full = [max(total[s] or 0, 1) / shards for s in SIZES]
    share = [F.col(s) / F.lit(f) for s, f in zip(SIZES, full)]

    outgrown = rows.groupBy("text_hash", "text_crc32").agg(*sums).where(
        any_of([s > 1 for s in share])).select(
        F.col("text_hash").alias("of_hash"), F.col("text_crc32").alias("of_crc"),
        F.ceil(F.greatest(*share) * 8).alias("pieces"))
    rows = rows.join(
        F.broadcast(outgrown),  # at most three for each shard
        (F.col("text_hash") == F.col("of_hash"))
        & F.col("text_crc32").eqNullSafe(F.col("of_crc")), "left").withColumn(
        "piece", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(0)))
    groups = checkpointed(rows.groupBy(*KEY).agg(*sums).select(
        *KEY, *(s.alias(n) for s, n in zip(share, SIZES)),
        (F.greatest(*share) > LARGE).alias("large")))

    room = np.ones((shards, len(SIZES)))
    large = groups.where("large").toPandas()
    large["shard"] = place(large[SIZES].to_numpy(float), room)
    spark = docs.sparkSession
    kinds = "text_hash long, text_crc32 long, piece long, shard int"
    first = spark.createDataFrame(
        [(int(h), None if pd.isna(c) else int(c), int(p), int(s))
         for h, c, p, s in large[[*KEY, "shard"]].itertuples(index=False)], kinds)

    def in_slices(some: DataFrame, slices: int) -> DataFrame:
        part = room / slices

        def place_slice(frame: pd.DataFrame) -> pd.DataFrame:
            frame["shard"] = place(frame[SIZES].to_numpy(float), part.copy())
            return frame[[*KEY, "shard", *SIZES]]

        return some.withColumn("slice", F.pmod(F.xxhash64("text_hash"), F.lit(slices))
                               ).groupBy("slice").applyInPandas(
            place_slice, f"{kinds}, bytes double, tokens double, rows double")

    rest, top = groups.where("not large"), LARGE
    while (slices := rest.count() // SLICE + 1) * top > 0.5:
        above = any_of([F.col(s) > top * LARGE for s in SIZES])
        medium = rest.where(above)
        done = checkpointed(in_slices(medium, min(medium.count() // SLICE + 1, int(0.5 / top))))
        for shard, *used in done.groupBy("shard").agg(*(F.sum(s) for s in SIZES)).collect():
            room[shard] -= used
        first = first.union(done.select(*KEY, "shard"))
        rest, top = rest.where(~above), top * LARGE
    rest = in_slices(rest, slices).select(*KEY, "shard")
    placed = first.union(rest).select(
        *(F.col(k).alias(f"to_{k}") for k in KEY), "shard")
    found = checkpointed(rows.join(
        placed, (F.col("text_hash") == F.col("to_text_hash"))
        & (F.col("piece") == F.col("to_piece"))
        & F.col("text_crc32").eqNullSafe(F.col("to_text_crc32"))).select(
        "doc_id", "size", "text_crc32", "shard"))
    return numbered(found, "shard", ["doc_id", "text_crc32"], "slot")
