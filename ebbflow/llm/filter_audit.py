"""How filters over a corpus interact, for every order in which they can run.

Spark counts the documents of each part by which filters they fail: one row for
each part and combination. With k filters those counts fill a tensor with k axes
of length two (pass, fail). Every figure of every order is a contraction of that
tensor: along each axis it takes the passing half, the failing half, or both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.common import written

SPACE = r"[\x20\x09-\x0D]+"
PASS, FAIL, BOTH = (1, 0), (0, 1), (1, 1)


def contract(counts: np.ndarray, selections: np.ndarray) -> np.ndarray:
    """Sums of ``counts`` over the halves that each selection takes.

    ``counts`` has one leading axis for the measures and then one axis of length
    two for each filter; ``selections`` is (rows, filters, 2). Returns (rows, measures).
    """
    axes = ascii_lowercase[:selections.shape[1]]
    return np.einsum(f"Z{axes},{','.join('Y' + a for a in axes)}->YZ",
                     counts, *selections.transpose(1, 0, 2))


def _selections(orders: Sequence[Sequence[int]]) -> dict[str, np.ndarray]:
    """For every step of every order, the halves that make up each figure."""
    takes = {"kept": [], "removed": [], "failing": [], "unique_fails": []}
    for order in orders:
        for step, own in enumerate(order):
            earlier = set(order[:step])
            before = [PASS if f in earlier else BOTH for f in range(len(order))]
            takes["kept"].append([PASS if f == own else x for f, x in enumerate(before)])
            takes["removed"].append([FAIL if f == own else x for f, x in enumerate(before)])
            takes["failing"].append([FAIL if f == own else BOTH for f in range(len(order))])
            takes["unique_fails"].append([FAIL if f == own else PASS for f in range(len(order))])
    return {name: np.array(halves, np.int64) for name, halves in takes.items()}


def interactions(fails: DataFrame, filters: Sequence[str],
                 losses: Mapping[str, str] | None = None) -> DataFrame:
    """Figures of each part, order of the filters and step.

    ``fails`` has the string column ``part``, a boolean column for each name in
    ``filters`` (true: the document fails it) and one for each value of
    ``losses``, which maps an output column to the documents it counts among those
    removed. Null counts as false. Returns ``part``, ``filter_order`` (the names
    joined), ``step`` from 1, ``kept``, ``removed``, ``redundant`` (failing this
    filter but removed earlier), ``unique_fails`` (failing no other), the losses,
    and ``shapley``: what this filter removes, summed over all orders. k filters
    give k! orders, so name no more than six or so. Without rows there is no part.
    """
    filters, losses = list(filters), dict(losses or {})
    shape = (1 + len(losses), *[2] * len(filters))
    orders = list(permutations(range(len(filters))))
    names = ["".join(filters[f] for f in order) for order in orders]
    takes, own = _selections(orders), np.array(orders).ravel()
    code = reduce(lambda a, b: a * 2 + b, (
        F.coalesce(F.col(f), F.lit(False)).cast("int") for f in filters), F.lit(0))
    counts = fails.groupBy("part", code.alias("code")).agg(
        F.count("*").alias("all"), *(F.count_if(column).alias(f"loss_{i}")
                                     for i, column in enumerate(losses.values())))

    def figures(rows: pd.DataFrame) -> pd.DataFrame:
        tensor = np.zeros((shape[0], 2 ** len(filters)), np.int64)
        tensor[:, rows["code"]] = rows.drop(columns=["part", "code"]).to_numpy().T
        found = {k: contract(tensor.reshape(shape), halves) for k, halves in takes.items()}
        removed = found["removed"]
        shares = np.array([removed[own == f, 0].sum() for f in range(len(filters))])
        return pd.DataFrame({
            "part": rows["part"].iloc[0],
            "filter_order": np.repeat(names, len(filters)),
            "step": np.tile(np.arange(1, len(filters) + 1), len(orders)),
            "kept": found["kept"][:, 0], "removed": removed[:, 0],
            "redundant": found["failing"][:, 0] - removed[:, 0],
            "unique_fails": found["unique_fails"][:, 0],
            **{name: removed[:, 1 + i] for i, name in enumerate(losses)},
            "shapley": shares[own]})

    longs = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    return counts.groupBy("part").applyInPandas(figures, ", ".join(
        ["part string", "filter_order string", "step int", *(f"`{c}` long" for c in longs)]))


def text_failures(text: Column) -> dict[str, Column]:
    """Which of four filters on a single text it fails.

    A: under 50 words. B: under 65 % of the words are distinct. C: over 5 % of the
    characters are A-Z. D: holds a sign of markup or code.
    """
    words = F.array_remove(F.split(text, SPACE), "")
    return {"A": F.size(words) < 50,
            "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.char_length(text),
            "D": text.rlike("[#$%&*|]")}


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, the failures ``A`` to ``E`` and the labels ``good`` and ``toxic``.

    E marks texts that a smaller ``doc_id`` of the table has too. Null texts count
    as empty, a null ``source`` is the part of the empty name, and a row without
    ``doc_id`` is no copy of another. Repeated rows each count; repeated labels of
    one document count once, as set if any of them is. Only a digest of each text is
    shuffled. The first document of every text is joined back on its id as well,
    so thousands of equal texts spread over as many keys.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        *(failed.alias(name) for name, failed in text_failures(text).items())))
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed(
        "digest", "first_digest")
    marks = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (rows.join(marks, F.col("doc_id") == F.col("labelled_id"), "left")
            .join(first, (F.col("doc_id") == F.col("first_id"))
                  & (F.col("digest") == F.col("first_digest")), "left")
            .select("part", "A", "B", "C", "D",
                    (F.col("doc_id").isNotNull() & F.col("first_id").isNull()).alias("E"),
                    "good", "toxic"))
