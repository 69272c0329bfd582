"""Importance resampling against the same figures worked out text by text."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from ebbflow.llm import resampling
from tests.llm.conftest import prose


def ngrams(text: str | None, longest: int) -> tuple[int, list[str]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1)
                        for i in range(len(words) - n + 1)]


def expected(docs: list[tuple], target: list[str | None], longest: int, buckets: int) -> list[tuple]:
    def bucket(gram: str) -> int:
        return zlib.crc32(gram.encode()) % buckets

    have = Counter(bucket(g) for _, t in docs for g in ngrams(t, longest)[1])
    want = Counter(bucket(g) for t in target for g in ngrams(t, longest)[1])
    all_have, all_want = have.total() + buckets, want.total() + buckets

    def gain(b: int) -> int:
        return math.floor(1000 * math.log((want[b] + 1) * all_have / ((have[b] + 1) * all_want)))

    rows = []
    for i, text in docs:
        words, grams = ngrams(text, longest)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(g)) for g in grams)
        rows.append((i, words, len(grams), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    best = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: n for n, r in enumerate(best[:len(best) * 25 // 100], 1)}
    return sorted((*r, ranks.get(r[0])) for r in rows)


@pytest.mark.parametrize("longest", [1, 3])
def test_same_as_text_by_text(spark, longest):
    docs = [*((i, prose(i % 90, 10 + i % 40)) for i in range(600)), (700, None), (701, ""),
            (702, "É漢 ß-ÄÖ A1b2 \x00 x" * 9), (703, prose(1, 50_000)), (704, "the the " * 40),
            (705, "\n\n"), (706, "ends with a word"), (707, "starts with one")]
    target = [prose(i, 30) for i in range(5)] + [None, "", "the end"]
    got = resampling.resample(
        spark.createDataFrame([(i, t, 1, "x") for i, t in docs],
                              "doc_id long, text string, rank int, weight string"),
        spark.createDataFrame([(t,) for t in target], "text string"),
        percent=25, longest=longest, buckets=500)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == expected(docs, target, longest, 500)


def test_repeated_missing_and_no_rows(spark, odd_docs, no_docs):
    rows = resampling.resample(odd_docs, no_docs, percent=50).collect()
    enough = [r for r in rows if r.n_words >= 20]
    assert len(rows) == odd_docs.count()
    assert sorted(r["rank"] for r in enough if r["rank"]) == list(range(1, len(enough) // 2 + 1))
    assert resampling.resample(no_docs, odd_docs).count() == 0
