"""Language identification by unigram models over all segmentations.

Each language gives every piece of a fixed vocabulary a probability. A word can be
cut into pieces in many ways; its probability is the sum over all of them, which a
forward pass over the word's bytes computes. Pieces cover every byte, so any script
can be scored. The probabilities are learned by expectation-maximisation: Spark
counts the words of each language, tasks compute how often each piece is expected
in them, and the sums give the next model.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.common import checkpointed

#: Words of lower-case text: a-z and all characters beyond ASCII. Longer runs are
#: cut, as in scripts without spaces.
WORD = r"[^\x00-\x60\x7B-\x7F]{1,20}"
#: Longest piece used, in bytes.
PIECE = 6
#: Probabilities carry this factor for each byte, so that long words don't underflow.
SCALE = 256.0
#: Words that a task remembers with their scores.
REMEMBERED = 1 << 19


def vocabulary(ranks: bytes) -> list[bytes]:
    """The pieces of a byte-level rank file that can occur in a lower-case word.

    A word is scored with a blank before it, so pieces may start with one.
    """
    inside = re.compile(rb" ?[a-z\x80-\xff]*")
    pieces = (base64.b64decode(line.split()[0]) for line in ranks.splitlines())
    return sorted(p for p in pieces if len(p) == 1 or len(p) <= PIECE and inside.fullmatch(p))


@lru_cache(1)
def _keys(pieces: tuple[bytes, ...]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: the pieces as numbers in order, and their places in the vocabulary."""
    found = {}
    for size in range(1, PIECE + 1):
        ids = np.array([i for i, p in enumerate(pieces) if len(p) == size], np.int64)
        keys = np.array([int.from_bytes(pieces[i], "big") for i in ids], np.uint64)
        order = np.argsort(keys)
        found[size] = (keys[order], ids[order]) if len(ids) else (
            np.array([np.iinfo(np.uint64).max], np.uint64), np.zeros(1, np.int64))
    return found


@dataclass
class Lattice:
    """Every piece at every place of some words, ordered by the place where it ends."""
    lengths: np.ndarray  #: bytes of each word
    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, words: list[str], pieces: Sequence[bytes]) -> Lattice:
        raw = [b" " + word.encode("utf-8", "replace") for word in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        codes = np.frombuffer(b"".join(raw) + bytes(PIECE), np.uint8).astype(np.uint64)
        word = np.repeat(np.arange(len(raw)), lengths)
        start = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        left, window, found = lengths[word] - start, np.zeros(len(word), np.uint64), []
        for size, (keys, ids) in _keys(tuple(pieces)).items():
            window = window << np.uint64(8) | codes[size - 1:size - 1 + len(word)]
            inside = np.flatnonzero(left >= size)
            at = np.searchsorted(keys, window[inside])
            hit = keys[np.minimum(at, len(keys) - 1)] == window[inside]
            places = inside[hit]
            found.append((word[places], start[places], start[places] + size, ids[at[hit]]))
        word, start, end, piece = map(np.concatenate, zip(*found))
        order = np.lexsort((word, end))
        return cls(lengths, word[order], start[order], end[order], piece[order])

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Scaled probability of each word's first bytes: (place, word, language)."""
        reach = np.zeros((int(self.lengths.max(initial=0)) + 1, len(self.lengths), weights.shape[1]))
        reach[0] = 1
        for a, b in _runs(self.end):
            _add(reach[self.end[a]], self.word[a:b],
                 reach[self.start[a:b], self.word[a:b]] * weights[self.piece[a:b]])
        return reach

    def expected(self, weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, by language, in words seen ``counts`` times."""
        reach = self.forward(weights)
        rest = np.zeros_like(reach)
        every = np.arange(len(self.lengths))
        total = reach[self.lengths, every]
        rest[self.lengths, every] = np.divide(counts, total, out=np.zeros_like(total), where=total > 0)
        order = np.lexsort((self.word, -self.start))
        start, end, word, piece = (x[order] for x in (self.start, self.end, self.word, self.piece))
        for a, b in _runs(start):
            _add(rest[start[a]], word[a:b], rest[end[a:b], word[a:b]] * weights[piece[a:b]])
        each = reach[start, word] * weights[piece] * rest[end, word]
        return np.column_stack([np.bincount(piece, x, len(weights)) for x in each.T])


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the runs of equal values."""
    cuts = np.flatnonzero(np.diff(values, prepend=-1)) if len(values) else []
    return list(zip(cuts, [*cuts[1:], len(values)]))


def _add(total: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add the values to their rows, which are in order and may repeat."""
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    total[rows[starts]] += np.add.reduceat(values, starts)


@dataclass
class Model:
    """Probability of each piece in each language."""
    pieces: list[bytes]
    languages: list[str]
    shares: np.ndarray

    def weights(self) -> np.ndarray:
        return self.shares * SCALE ** np.array([len(p) for p in self.pieces])[:, None]

    @classmethod
    def from_counts(cls, pieces: list[bytes], languages: list[str], used: np.ndarray) -> Model:
        """Smoothed, so that no word is impossible in any language: single bytes
        share a hundredth of the whole, longer pieces as much."""
        single = np.array([len(p) == 1 for p in pieces])[:, None]
        floor = np.where(single, 0.01 / single.sum(), 0.01 / max((~single).sum(), 1))
        return cls(pieces, languages, 0.98 * used / np.maximum(used.sum(0), 1e-9) + floor)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({WORD})"))


def train(docs: DataFrame, ranks: bytes, sample: int = 1000, rounds: int = 3) -> Model:
    """Learn from the ``text`` and ``lang`` of ``docs``; rows without either teach nothing.

    ``ranks`` is the content of a byte-level rank file. About ``sample`` documents of
    each language are used, chosen at random, so memory and time don't grow with
    the corpus. There is one column of probabilities for each language, so ``lang``
    must be a label and not free text. Texts may have any length and may repeat.
    """
    labelled = docs.where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    pieces = vocabulary(ranks)
    if not languages:
        return Model(pieces, [], np.zeros((len(pieces), 0)))
    spark = docs.sparkSession
    chosen = labelled.sampleBy("lang", {k: min(1.0, sample / n) for k, n in sizes.items()}, seed=1)
    counts = checkpointed(
        chosen.select("lang", F.explode(_words(F.col("text"))).alias("word"))
        .groupBy("word").pivot("lang", languages).count().na.fill(0)
        .toDF("word", *(f"n{i}" for i in range(len(languages)))))
    model = Model.from_counts(pieces, languages, np.ones((len(pieces), len(languages))))
    for _ in range(rounds):
        used = np.zeros_like(model.shares)
        found = counts.mapInPandas(_expectation(spark.sparkContext.broadcast(model)),
                                   "piece int, language int, used double")
        for row in found.groupBy("piece", "language").agg(F.sum("used").alias("used")).toPandas(
                ).itertuples(index=False):
            used[row.piece, row.language] = row.used
        model = Model.from_counts(pieces, languages, used)
    return model


def _expectation(shared):
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        weights = model.weights()
        used = np.zeros_like(weights)
        for part in parts:
            used += Lattice.of(list(part["word"]), model.pieces).expected(
                weights, part.iloc[:, 1:].to_numpy(float))
        piece, language = used.nonzero()
        yield pd.DataFrame({"piece": piece, "language": language, "used": used[piece, language]})

    return run


class Scorer:
    """Log-probability of texts in every language, with a memory of words."""

    def __init__(self, model: Model) -> None:
        self.pieces, self.weights = tuple(model.pieces), model.weights()
        self.places: dict[str, int] = {}
        self.known = np.zeros((0, len(model.languages)))

    def _learn(self, words: list[str]) -> None:
        found = [self.known]
        for at in range(0, len(words), 1 << 14):
            lattice = Lattice.of(words[at:at + (1 << 14)], self.pieces)
            reach = lattice.forward(self.weights)[lattice.lengths, np.arange(len(lattice.lengths))]
            found.append(np.log(reach) - np.log(SCALE) * lattice.lengths[:, None])
        self.places.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.known = np.vstack(found)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """A row for each text with one number for each language; zeros without words."""
        if len(self.places) > REMEMBERED:
            self.places, self.known = {}, self.known[:0]
        words = [re.findall(WORD, (text or "").lower()) for text in texts]
        self._learn(list({w for own in words for w in own}.difference(self.places)))
        ends = np.cumsum([0, *map(len, words)])
        each = self.known[[self.places[w] for own in words for w in own]]
        totals = np.zeros((len(texts), self.known.shape[1]))
        some = np.flatnonzero(np.diff(ends))
        if len(some):
            totals[some] = np.add.reduceat(each, ends[some])
        return totals


def identify(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all, if not given) with ``lang_pred`` and ``score``, how probable that language is among all learned.

    Texts that are null or have no letter get ``und`` and 0, as does every text if
    the model has no language. Ties go to the first name in order. Texts of any
    length are read whole; rows may repeat. Columns of ``docs`` named like the
    two results are replaced.
    """
    kept = [c for c in keep or docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(*kept, F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("_read"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, scorer = np.array(["und", *shared.value.languages], object), Scorer(shared.value)
        for batch in chain.from_iterable(map(_slices, batches)):
            texts = batch.column(len(kept))
            best, scores = np.zeros(len(texts), int), np.zeros(len(texts))
            if len(languages) > 1:
                logs = scorer.score(texts.to_pylist())
                readable = texts.is_valid().to_numpy(zero_copy_only=False)
                best = np.where(readable, 1 + logs.argmax(1), 0)
                scores = readable / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(languages[best], pa.string()), pa.array(scores)],
                [*kept, "lang_pred", "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]),
                        "lang_pred string, score double"])
    return rows.mapInArrow(run, schema)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Few texts at a time, so that their words fit in memory."""
    return (batch.slice(at, 256) for at in range(0, batch.num_rows, 256))
