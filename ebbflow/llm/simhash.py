"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Two fingerprints that differ in at most ``radius`` bits are linked. To find
them without comparing all pairs, every fingerprint enters 2^(radius+1) - 1
tables, each under a key made of the bits that the table's mask keeps. Bit i
has a non-zero vector of radius+1 binary digits, and mask v keeps the bits
whose vector has an odd inner product with v. The vectors of at most
``radius`` differing bits cannot span the whole space, so some mask keeps none
of them, and the two fingerprints meet in that table: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.common import checkpointed, connected_components

BITS = 64
SEED = 42
#: Largest bucket that one task compares; larger ones are divided by more masks.
BUCKET = 1 << 14


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of a text, as an unsigned number.

    Only A-Z are lower-cased and only ASCII white space parts words. A text
    of fewer words than a shingle counts as one shingle; one without words
    has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(islice(words, i, None)
                                     for i in range(shingle_words))))
                if len(words) > shingle_words else iter([b" ".join(words)]))
    ones, total = np.zeros(BITS, np.int64), 0
    while block := list(map(xxhash.xxh64_intdigest, islice(shingles, 1 << 16),
                            repeat(SEED))):
        octets = np.array(block, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, np.int64)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fp``, the fingerprint's bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words)
                               for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(prints.view(np.int64))],
                ["doc_id", "text_hash", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, text_hash long, fp long")


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over the given bit numbers, one of which keeps none of any
    ``radius`` bits."""
    count = 2 ** (radius + 1) - 1
    return [sum(1 << bit for i, bit in enumerate(bits)
                if ((1 + i % count) & v).bit_count() % 2) for v in range(1, count + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints connected within the array: one fewer
    than each connected group has members, never all pairs."""
    links, rest = [], prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            here = reached.pop()
            near = np.bitwise_count(rest ^ here) <= radius
            found, rest = rest[near], rest[~near]
            links += [(int(here), int(x)) for x in found]
            reached.extend(found)
    return links


def _bucket_links(radius: int, limit: int):
    """Link the members of each bucket in rows sorted by ``tab, key``.

    The members of a bucket beyond ``limit`` come out unlinked, with a null
    ``b``, to be divided further.
    """
    def out(a, b, tab) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()), pa.array(b, pa.int64()),
             pa.array(tab, pa.int32())], ["a", "b", "tab"])

    def linked(signed: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        prints = signed.view(np.uint64)  # bits of negative numbers count wrongly
        sizes = np.diff(np.append(starts, len(prints)))
        pair = starts[sizes == 2]
        near = np.bitwise_count(prints[pair] ^ prints[pair + 1]) <= radius
        more = [x for s, n in zip(starts[sizes > 2], sizes[sizes > 2])
                for x in spanning_links(prints[s:s + n], radius)]
        a, b = (np.concatenate([side[near], np.array([x[i] for x in more], np.uint64)])
                for i, side in enumerate((prints[pair], prints[pair + 1])))
        return out(a.view(np.int64), b.view(np.int64), np.zeros(len(a), np.int32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = np.empty((3, 0), np.int64), None
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy().astype(np.int64)
                             for i in range(3)])
            if large is not None:
                more = (rows[0] == large[0]) & (rows[1] == large[1])
                yield out(rows[2][more], [None] * int(more.sum()), rows[0][more])
                rows = rows[:, ~more]
            rows = np.concatenate([held, rows], axis=1)
            if not rows.shape[1]:
                continue
            new = np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)
            starts = np.concatenate([[0], np.flatnonzero(new) + 1])
            yield linked(np.ascontiguousarray(rows[2, :starts[-1]]), starts[:-1])
            held = rows[:, starts[-1]:]
            if held.shape[1] > limit:
                large = held[:2, 0]
                yield out(held[2], [None] * held.shape[1], held[0])
                held = held[:, :0]
        if held.shape[1]:
            yield linked(np.ascontiguousarray(held[2]), np.array([0]))

    return run


def fingerprint_links(prints: DataFrame, radius: int = 3,
                      bucket: int = BUCKET) -> DataFrame:
    """Links ``a, b`` that connect different fingerprints within ``radius``.

    ``prints`` has one row per fingerprint ``fp``. A bucket beyond ``bucket``
    members is divided by a second set of masks over the bits its first mask
    left out. With 64 bits and radius 3 about 14 bits then stay free, so a
    bucket cannot hold more than some 2^14 fingerprints however many there are.
    """
    masks = covering_masks(list(range(BITS)), radius)
    run = _bucket_links(radius, bucket)

    def compare(keyed: DataFrame, task) -> DataFrame:
        return (keyed.repartition("tab", "key").sortWithinPartitions("tab", "key")
                .mapInArrow(task, "a long, b long, tab int"))

    keys = F.explode(F.array(*(
        F.struct(F.lit(i).alias("tab"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for i, m in enumerate(masks))))
    found = checkpointed(compare(
        prints.select("fp", keys.alias("k")).select("k.tab", "k.key", "fp"), run))
    links, large = found.where("b is not null"), found.where("b is null")
    if large.isEmpty():
        return links.select("a", "b")
    finer = F.array(*(F.array(*(
        F.lit(_signed(m | extra)) for extra in covering_masks(
            [i for i in range(BITS) if not m >> i & 1], radius))) for m in masks))
    again = (large.select(F.col("a").alias("fp"), F.col("tab").alias("first"),
                          F.posexplode(finer[F.col("tab")]).alias("second", "mask"))
             .select((F.col("first") * len(masks) + F.col("second")).cast("int").alias("tab"),
                     F.col("fp").bitwiseAND(F.col("mask")).alias("key"), "fp"))
    return links.select("a", "b").union(
        compare(again, _bucket_links(radius, 1 << BITS)).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3,
                    radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in a chain.

    Returns ``doc_id, fingerprint, component_id, text_hash, group`` for every
    row of ``docs``: 16 hex digits, the smallest ``doc_id`` of the group, a hash
    of the text, and a number that the rows of a group share. Equal texts share
    a fingerprint and are compared once. Texts that are null, empty or blank
    have fingerprint 0 and are linked like any other. Rows without ``doc_id``
    take part but never name a group, unless the whole group lacks ids (then
    null). Rows may repeat; other columns are ignored.
    """
    each = checkpointed(with_fingerprint(docs, shingle_words))
    prints = checkpointed(each.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(prints, radius))
    grouped = prints.join(roots, prints["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("group"))
    names = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "group").select("fp", "component_id", "group")
    return each.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id", "text_hash", "group")


def keep_one(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One document of each near-duplicate group, the one of the lowest id.

    Keeps the columns of ``docs``, whatever their names. Rows without id stay
    only where their whole group lacks ids; of repeated rows one stays.
    """
    groups = near_duplicates(docs, shingle_words, radius)
    first = groups.groupBy("group").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")).select(
        F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                       F.xxhash64("text").alias("hash"))
    return rows.join(first, F.col("id").eqNullSafe(F.col("first_id"))
                     & (F.col("hash") == F.col("first_hash"))
                     ).dropDuplicates(["id", "hash"]).select("row.*")
