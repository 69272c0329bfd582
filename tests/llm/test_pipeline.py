import os

import corpus_pipeline
from ebbflow.llm.common import written
from ebbflow.session import shared_folder


def test_stages_pass_documents_on(spark, sf_small, odd_docs, no_docs):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    for docs in (documents, odd_docs, no_docs):
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        kept = docs
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = written(stage(spark, kept, sf_small))
            assert kept.columns == docs.columns
            now = {r.doc_id for r in kept.select("doc_id").collect()}
            assert now <= ids
            ids = now
        packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf_small)
        assert {r.doc_id for r in packed.collect()} == ids


def test_a_run_leaves_one_table(spark, sf_small):
    def tables():
        folder = shared_folder(spark).removeprefix("file:")
        return {name for name in os.listdir(folder) if name.startswith("table-")}

    before = tables()
    assert corpus_pipeline.run(spark, sf_small).count() > 0
    assert len(tables() - before) == 1
