"""A supervised text classifier on hashed subword embeddings.

Every word, its runs of three and four characters, and every pair of neighbouring
words hash to a row of a learned table. A document is the average of its rows;
a softmax layer turns it into the chance of label 1. Both are trained by
stochastic gradient descent.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
#: Bucket of all pairs of a word with itself, which hashing would scatter.
TWIN = 0
#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 500_000


class Model(NamedTuple):
    """``weight`` of each bucket towards label 1, and the bias: the trained
    embeddings times the difference of the two output vectors."""

    weight: np.ndarray
    bias: float


def _subwords(word: str) -> list[int]:
    """Buckets of a word and its character runs; the word itself comes first."""
    edged = f"<{word}>"
    return [crc32(part.encode()) % BUCKETS for part in (
        edged, *(edged[i:i + n] for n in (3, 4) for i in range(len(edged) - n + 1)))]


def _pairs(words: np.ndarray) -> np.ndarray:
    """Buckets of neighbouring words, given the words' own buckets."""
    first, second = words[:-1], words[1:]
    return np.where(first == second, TWIN, (first * 40_503 + second * 9_973 + 1) % BUCKETS)


def buckets(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and how often each occurs."""
    parts = [_subwords(w) for w in (text or "").split()]
    words = np.array([p[0] for p in parts], np.int64)
    every = np.array([b for p in parts for b in p], np.int64)
    return np.unique(np.concatenate([every, _pairs(words)]), return_counts=True)


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], size: int = 8,
        epochs: int = 5, rate: float = 0.5, seed: int = 3) -> Model:
    """Train embeddings and softmax on ``buckets, counts, label`` of documents."""
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / size, 1 / size, (BUCKETS, size))
    output, bias = np.zeros((size, 2)), np.zeros(2)
    steps = epochs * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = random.permutation(len(examples))
        at, counts, label = examples[order[step % len(examples)]]
        share = counts / max(1, counts.sum())
        hidden = share @ table[at]
        raw = hidden @ output + bias
        chance = np.exp(raw - raw.max())
        error = chance / chance.sum()
        error[label] -= 1
        now = rate * (1 - step / steps)
        back = output @ error
        output -= now * np.outer(hidden, error)
        bias -= 0.1 * now * error
        # Scaled by the shares' norm, or texts of many words would hardly count.
        table[at] -= now * np.outer(share / max(np.linalg.norm(share), 1e-9), back)
    return Model(table @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def train(labelled: DataFrame) -> Model:
    """Train on ``text`` and ``label`` (0 or 1) of some thousand documents.

    The tasks hash the texts; only bucket counts reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                at, counts = buckets(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at.astype(np.int32).tobytes()]),
                     pa.array([counts.astype(np.int32).tobytes()]),
                     pa.array([label], pa.int32())], ["at", "counts", "label"])

    found = labelled.select("text", F.col("label").cast("int")).where(
        "label in (0, 1)").mapInArrow(run, "at binary, counts binary, label int")
    rows = sorted((r["at"], r["counts"], r["label"]) for r in found.collect())
    return fit([(np.frombuffer(a, np.int32), np.frombuffer(c, np.int32), y)
                for a, c, y in rows]) if rows else Model(np.zeros(BUCKETS), 0.0)


class _Words(dict):
    """Number of each word met so far, with its bucket, its summed weight and
    its number of subwords by that number."""

    def __init__(self, weight: np.ndarray):
        super().__init__()
        self.weight = weight
        self.bucket, self.total, self.parts = array("q"), array("d"), array("q")

    def __missing__(self, word: str) -> int:
        found = _subwords(word)
        self.bucket.append(found[0])
        self.total.append(float(self.weight[found].sum()))
        self.parts.append(len(found))
        self[word] = len(self)
        return self[word]


def chance(text: str | None, model: Model, known: _Words) -> float:
    """Chance of label 1 for a whole text."""
    at = np.fromiter(map(known.__getitem__, (text or "").split()), np.int64)
    pairs = _pairs(np.frombuffer(known.bucket, np.int64)[at]) if len(at) else at
    parts = (int(np.frombuffer(known.parts, np.int64)[at].sum()) if len(at) else 0) + len(pairs)
    total = (np.frombuffer(known.total)[at].sum() + model.weight[pairs].sum()) if len(at) else 0.0
    return float(1 / (1 + np.exp(-np.clip(total / max(1, parts) + model.bias, -500, 500))))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the chance of label 1, for every whole text.

    Null and empty texts get what the bias alone says; rows may repeat; other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words(model.weight)
        for batch in batches:
            found = []
            for text in batch.column(1):
                if len(known) > REMEMBERED:
                    known = _Words(model.weight)
                found.append(chance(text.as_py(), model, known))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double")
