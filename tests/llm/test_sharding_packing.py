import itertools

import numpy as np
from pyspark.sql import functions as F

from ebbflow.llm import packing, sharding
from ebbflow.llm.common import connected_components
from tests.llm.conftest import prose


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, prose(i, 20 + i % 90)) for i in range(600)] + [(i, "hot " * 50) for i in range(600, 900)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 5).toPandas()
    assert sorted(found.doc_id) == list(range(900))
    sums = found.groupby("shard")["size"].agg(["sum", "count"])
    assert len(sums) == 5 and (sums.max() / sums.mean() < 1.03).all()
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_shards_are_even_with_many_slices_and_medium_groups(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLICE", 100)
    # A fifth of all bytes lies in groups of copies that outgrow a slice's part of a shard.
    docs = spark.range(20_000).selectExpr("id as doc_id", """case when id < 4000
        then concat('copy ', id div 70) else concat('text ', id) end as text""")
    sums = sharding.assign_shards(docs, 4).groupBy("shard").agg(F.sum("size")).toPandas().iloc[:, 1]
    assert len(sums) == 4 and sums.max() / sums.mean() < 1.01 and sums.min() / sums.mean() > 0.99


def test_equal_texts_share_a_shard(spark):
    rows = [(i, prose(i // 3, 40)) for i in range(900)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4).toPandas()
    assert (found.groupby("text_crc32").shard.nunique() == 1).all()


def test_bounds_are_the_best_there_are():
    random = np.random.default_rng(2)
    lengths = np.sort(random.choice(60, 9, replace=False)) + 1
    rows = random.integers(1, 20, 9)

    def padding(bounds):
        return sum(n * (min(b for b in bounds if b >= x) - x) for x, n in zip(lengths, rows))

    best = min(padding((*c, lengths[-1])) for c in itertools.combinations(lengths[:-1], 3))
    found = packing.best_bounds(lengths, rows, lengths * rows, 4)
    assert padding(found) == best and len(found) == 4


def test_batches_keep_the_budget(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 37 + 200 * (i % 50 == 0))) for i in range(500)],
                                 "doc_id long, text string")
    found = packing.pack(docs, budget=100, buckets=4).toPandas()
    assert sorted(found.doc_id) == list(range(500))
    assert (found.length <= found.padded_length).all()
    batches = found.groupby(["bucket", "batch"])
    assert ((batches.padded_length.sum() <= 100) | (batches.size() == 1)).all()
    assert not found.duplicated(["bucket", "batch", "position"]).any()


def test_odd_rows(odd_docs, no_docs):
    for call in (sharding.assign_shards, packing.pack):
        found = call(odd_docs).collect()
        assert sorted(r.doc_id or 0 for r in found) == sorted(r.doc_id or 0 for r in odd_docs.collect())
        assert call(no_docs).count() == 0
    sizes = {r.doc_id: (r["size"], r.text_crc32) for r in sharding.assign_shards(odd_docs).collect()}
    assert sizes[1] == (16, None) and sizes[2] == (16, 0)


def test_components_of_a_long_chain(spark):
    step = [((F.col("id") + i) * 7 % 201).alias(name) for i, name in enumerate("ab")]
    links = spark.range(200).select(*step)
    found = connected_components(links.union(spark.createDataFrame([(500, 501)], "a long, b long")))
    assert {r.node: r.root for r in found.collect()} == {**{i: 0 for i in range(1, 201)}, 501: 500}
