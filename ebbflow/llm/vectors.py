"""Near-duplicate vectors by a pivot-permutation index.

Each vector is described by the reference points nearest to it, its pivots. Close
vectors order the pivots almost alike and so share some. Inverted lists are kept by
sets of pivots: vectors that share enough of them meet in a list, and are compared by
cosine. There are more pivots in a larger table, so lists stay short.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.common import checkpointed, connected_components, written

#: Fewest and most pivots. Between them, they grow with the root of the largest label.
PIVOTS = (32, 2048)
#: Vectors that each pivot is chosen from.
SAMPLE = 8
#: Cosine from which a vector says nothing that a chosen pivot doesn't say.
SAME_PLACE = 0.9
#: Vectors of an inverted list that one task compares with as many others.
BLOCK = 2048


def spread_pivots(unit: np.ndarray, most: int) -> np.ndarray:
    """Rows that lie far from each other, each the farthest from those before.

    Pivots side by side in a large group of near copies would come in any order
    for its members, which then share few of their nearest ones.
    """
    chosen, closest = [0], unit @ unit[0]
    while len(chosen) < most and closest.min() < SAME_PLACE:
        chosen.append(int(np.argmin(closest)))
        closest = np.maximum(closest, unit @ unit[chosen[-1]])
    return unit[chosen]


def nearest_pivots(unit: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """Numbers of the nearest pivots of each row, nearest first."""
    return np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :nearest]


def _forest(near: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what a symmetric matrix connects, without all pairs."""
    links, unseen = [], near.any(axis=1)
    while unseen.any():
        start = int(np.argmax(unseen))
        unseen[start], queue = False, [start]
        while queue:
            here = queue.pop()
            found = np.flatnonzero(near[here] & unseen)
            unseen[found] = False
            links += [(here, int(i)) for i in found]
            queue += found.tolist()
    return links


def _index(pivots: np.ndarray, nearest: int, shared: int):
    """Each usable vector with its length 1 form, a digest that its copies share, its
    pivots in order of their numbers, and the lists that it enters: all sets of
    ``shared`` pivots, written as one number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for key, label, values in zip(*(c.to_pylist() for c in batch.columns)):
                vector = np.array([np.nan] if values is None else values, float)
                length = np.linalg.norm(vector)
                if np.isfinite(length) and length > 0:
                    same = hashlib.blake2b(vector.tobytes(), digest_size=16).digest()
                    kept.append((key, label, vector / length, same))
            if not kept:
                continue
            keys, labels, units, same = zip(*kept)
            width = pivots.shape[1]  # vectors of another length are cut or filled up here only
            close = np.sort(nearest_pivots(np.array([np.pad(u[:width], (0, max(0, width - len(u))))
                                                     for u in units]), pivots, nearest), axis=1)
            sets = np.stack([close[:, chosen] @ len(pivots) ** np.arange(shared)
                             for chosen in map(list, combinations(range(close.shape[1]), shared))], axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(labels, pa.int64()),
                 pa.array([len(u) for u in units], pa.int32()), pa.array(same, pa.binary()),
                 pa.array([u.tobytes() for u in units], pa.binary()),
                 pa.array(close.tolist(), pa.list_(pa.int32())), pa.array(sets.tolist(), pa.list_(pa.int64()))],
                ["vec_id", "label", "size", "same", "unit", "pivots", "lists"])

    return run


def _met_before(pivots: np.ndarray, own: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which pairs share a pivot that comes before the last of the list's ``own``.

    They meet in that pivot's list too; only the first list of a pair counts it.
    """
    other = (pivots < own.max()) & ~np.isin(pivots, own)
    known, met = np.unique(pivots[other]), np.zeros((len(rows), len(others)), bool)
    for at in range(0, len(known), 64):  # a bit for each pivot
        place = np.searchsorted(known, pivots) - at
        here = other & (place >= 0) & (place < 64)
        bits = np.bitwise_or.reduce(np.where(
            here, np.uint64(1) << np.where(here, place, 0).astype(np.uint64), np.uint64(0)), axis=1)
        met |= (bits[rows, None] & bits[None, others]) != 0
    return met


def _compare(threshold: float, shared: int, pivots: int):
    """Links within a block of an inverted list, or between two blocks.

    Yields ``a, n``, the number of vectors linked to ``a``, copies included, and
    ``a, b``, links that connect what was found.
    """
    def run(table: pa.Table) -> pa.Table:
        keys, copies, block = (table.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
        units = np.stack([np.frombuffer(u) for u in table.column("unit").to_pylist()])
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        rows, others = np.flatnonzero(block == low), np.flatnonzero(block == high)
        near = (units[rows] @ units[others].T >= threshold) & (keys[rows, None] != keys[None, others])
        if near.any():
            own = table.column("list")[0].as_py() // pivots ** np.arange(shared) % pivots
            near &= ~_met_before(np.array(table.column("pivots").to_pylist()), own, rows, others)
        every = np.zeros((len(keys), len(keys)), bool)
        every[np.ix_(rows, others)] = near
        every |= every.T
        count, links = every @ copies, _forest(every)
        some = np.flatnonzero(count)
        return pa.table({
            "a": pa.array(np.concatenate([keys[some], keys[[i for i, _ in links]]]).astype(np.int64)
                          if len(some) else [], pa.int64()),
            "b": pa.array([None] * len(some) + [int(keys[j]) for _, j in links], pa.int64()),
            "n": pa.array(count[some].tolist() + [None] * len(links), pa.int64())})

    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, nearest: int = 6,
                           shared: int = 2) -> DataFrame:
    """Link vectors of one label whose cosine reaches ``threshold``.

    Takes ``vec_id, label, embedding``; returns a row for each of them with
    ``vec_id, n_links, component_id, kept``: the vectors linked directly, the
    smallest ``vec_id`` reachable, and whether that is its own. Two vectors are
    compared if they share ``shared`` of their ``nearest`` pivots. The pivots are 32 to
    2,048 vectors far from each other, out of 8 times as many, the lowest by a hash;
    all vectors are indexed.

    Vectors without id or label, or that are null, zero or hold a null or
    non-finite number, link with nothing, nor do vectors of unequal length.
    Repeated rows count once and come back as often; other columns are ignored.

    Equal vectors of a label are compared once for all and counted. A long inverted list
    is divided into blocks, and tasks compare two blocks each, so none holds more than
    some thousand vectors. No pairs are written: a task returns counts and the links
    that connect its groups.
    """
    wanted = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                            F.col("embedding").cast("array<double>"))
    usable = wanted.where(
        "vec_id is not null and label is not null and size(embedding) > 0"
        " and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
        " and exists(embedding, x -> x != 0)").distinct()
    largest = wanted.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    most = int(np.clip(0.4 * largest ** 0.5, *PIVOTS))  # some hundred vectors in a list
    sample = [r[0] for r in usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE * most)
              .select("embedding").collect()]
    alone = wanted.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                          F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not sample:
        return alone
    width = max(map(len, sample))
    unit = np.array([np.pad(p, (0, width - len(p))) for p in sample])
    pivots = spread_pivots(unit / np.linalg.norm(unit, axis=1, keepdims=True), most)

    shared = min(shared, nearest, len(pivots))

    index = written(usable.mapInArrow(_index(pivots, nearest, shared), (
        "vec_id long, label long, size int, same binary, unit binary, pivots array<int>, lists array<long>")))
    equal = index.groupBy("label", "same").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    once = index.join(equal.withColumnRenamed("first", "vec_id"), ["label", "same", "vec_id"])
    group = ["label", "size", "list"]
    entries = once.withColumn("list", F.explode("lists"))
    lists = entries.groupBy(*group).agg(F.count("*").alias("held")).where("held > 1").withColumn(
        "blocks", F.ceil(F.col("held") / BLOCK))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    parts = (entries.join(lists, group)
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).withColumn("other", other)
             .select("vec_id", "copies", "pivots", "unit", *group, "block",
                     F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    found = checkpointed(parts.groupBy(*group, "low", "high").applyInArrow(
        _compare(threshold, shared, len(pivots)), "a long, b long, n long"))
    counts = found.where("n is not null").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    roots = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "first")
    groups = equal.join(counts, "first", "left").join(roots, "first", "left").select(
        "label", "same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "first").alias("component_id"))
    linked = index.select("vec_id", "label", "same").join(groups, ["label", "same"]).select(
        F.col("vec_id").alias("id"), "n_links", "component_id")
    return wanted.select("vec_id").join(linked, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
