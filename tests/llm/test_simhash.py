import itertools

import numpy as np
import xxhash

from ebbflow.llm import simhash
from tests.llm.conftest import prose


def test_fingerprint_follows_its_definition():
    text = "The Cat sat\ton THE mat\nÉ"
    words = [w.encode() for w in "the cat sat on the mat É".split()]
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(5)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 5)
    assert simhash.fingerprint(text.encode()) == want
    assert simhash.fingerprint(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def test_some_mask_keeps_none_of_any_three_bits():
    masks = simhash.covering_masks(list(range(64)), 3)
    assert len(masks) == 15
    for bits in itertools.combinations(range(64), 3):
        changed = sum(1 << b for b in bits)
        assert any(not m & changed for m in masks)


def test_links_join_what_brute_force_joins(spark):
    random = np.random.default_rng(1)
    base = random.integers(0, 1 << 63, 60, np.int64)
    near = [int(b) ^ sum(1 << int(x) for x in random.choice(63, random.integers(1, 5), False))
            for b in base.repeat(6)]
    prints = sorted({*map(int, base), *near, -5, -7, 0})
    rows = spark.createDataFrame([(p,) for p in prints], "fp long")

    def groups(links):
        root = {p: p for p in prints}

        def find(p):
            while root[p] != p:
                p = root[p]
            return p

        for a, b in links:
            root[max(find(a), find(b))] = min(find(a), find(b))
        return {p: find(p) for p in prints}

    want = groups((a, b) for a, b in itertools.combinations(prints, 2)
                  if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    for bucket in (simhash.BUCKET, 2):  # 2: almost every bucket is divided
        links = [tuple(r) for r in simhash.fingerprint_links(rows, 3, bucket).collect()]
        assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for a, b in links)
        assert groups(links) == want


def test_copies_group_and_one_stays(spark):
    text = prose(1, 300)
    docs = spark.createDataFrame(
        [(5, text), (3, text), (8, text.replace(text.split()[150], "changed")), (9, prose(2, 300))],
        "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {5: 3, 3: 3, 8: 3, 9: 9}
    assert sorted(r.doc_id for r in simhash.keep_one(docs).collect()) == [3, 9]


def test_odd_rows(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {1}
    kept = simhash.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 9, 10]
    assert simhash.near_duplicates(no_docs).count() == simhash.keep_one(no_docs).count() == 0
