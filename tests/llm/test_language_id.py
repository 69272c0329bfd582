"""Language identification: exact sums over segmentations, and held-out texts."""

from __future__ import annotations

import base64
import random

import numpy as np
import pytest

from ebbflow.llm import language_id

#: Sentences' worth of common words, shuffled into texts made up for the test.
WORDS = {
    "en": "the house and a garden with those trees which they have never seen before night",
    "it": "la casa e il giardino con quegli alberi che non hanno mai visto prima della notte",
    "ru": "дом и сад с теми деревьями которые они никогда раньше не видели ночью где был",
}


def rank_file(pieces: list[bytes]) -> bytes:
    return b"\n".join(base64.b64encode(p) + b" %d" % i for i, p in enumerate(pieces))


RANKS = rank_file([*(bytes([i]) for i in range(256)), b"th", b"the", b" the", b"he", b" la",
                   b"gli", b"ed", b"seen", b" tr", "не".encode(), "ми".encode(), b"toolongapiece"])


def made_up(lang: str, seed: int, size: int = 30) -> str:
    return " ".join(random.Random(f"{lang}{seed}").choices(WORDS[lang].split(), k=size))


def segmentations(word: bytes, pieces: dict[bytes, int]) -> list[list[int]]:
    if not word:
        return [[]]
    return [[pieces[word[:n]], *rest] for n in range(1, len(word) + 1) if word[:n] in pieces
            for rest in segmentations(word[n:], pieces)]


def test_sums_over_all_segmentations():
    pieces = language_id.vocabulary(RANKS)
    assert b"the" in pieces and b"toolongapiece" not in pieces
    ids = {p: i for i, p in enumerate(pieces)}
    shares = np.random.default_rng(1).random((len(pieces), 2))
    model = language_id.Model(pieces, ["a", "b"], shares / shares.sum(0))
    words, counts = ["the", "thethe", "x", "не"], np.array([[1, 2], [3, 0], [0, 5], [1, 1.0]])
    lattice = language_id.Lattice.of(words, pieces)
    used = np.zeros_like(shares)
    for w, word in enumerate(words):
        ways = segmentations(b" " + word.encode(), ids)
        each = np.array([model.shares[way].prod(0) for way in ways])
        length = lattice.lengths[w]
        got = lattice.forward(model.weights())[length, w] / language_id.SCALE ** length
        assert np.allclose(got, each.sum(0))
        for way, chance in zip(ways, each / each.sum(0)):
            for piece in way:
                used[piece] += chance * counts[w]
    assert np.allclose(lattice.expected(model.weights(), counts), used)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(made_up(k, i), k) for k in WORDS for i in range(40)]
    docs = spark.createDataFrame([*rows, (None, "en"), ("", "it"), ("text", None)], "text string, lang string")
    return language_id.train(docs, RANKS, sample=30)


def test_finds_the_language_of_texts_it_has_not_seen(spark, model):
    docs = spark.createDataFrame([(k, made_up(k, 1000 + i, 8)) for k in WORDS for i in range(50)],
                                 "lang string, text string")
    rows = language_id.identify(docs, model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(1 / 3 <= r.score <= 1 for r in rows)


def test_odd_texts(spark, model, odd_docs, no_docs):
    texts = [None, "", "12 34 ½ #!", "é", "THE House And A Garden", made_up("it", 5, 60_000),
             "a" * 100_000, "漢字" * 50]
    rows = language_id.identify(spark.createDataFrame(
        [(i, t, "x") for i, t in enumerate(texts)], "id int, text string, score string"), model)
    assert rows.columns == ["id", "text", "lang_pred", "score"]
    got = {r.id: r for r in rows.collect()}
    assert [got[i].lang_pred for i in range(3)] == ["und"] * 3 and got[0].score == 0
    assert got[4].lang_pred == "en" and got[5].lang_pred == "it"
    assert all(got[i].lang_pred in WORDS for i in range(3, len(texts)))
    assert language_id.identify(odd_docs, model).count() == odd_docs.count()
    assert language_id.identify(no_docs, model).count() == 0


def test_without_labels_nothing_is_learned(spark, odd_docs):
    empty = language_id.train(odd_docs.selectExpr("text", "cast(null as string) lang"), RANKS)
    assert {r.lang_pred for r in language_id.identify(odd_docs, empty).collect()} == {"und"}
