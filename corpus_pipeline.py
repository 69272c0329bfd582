"""Turn raw documents into batches for training.

Each stage takes what the one before it kept. All but the last return
documents with all their columns; the last returns their places in batches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm import packing, quality_rules, secrets, simhash, substrings
from ebbflow.llm.common import in_steps, table


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` as it is after the text has changed."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.char_length("text").cast(kind))


def keep_natural_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and unnatural texts."""
    return quality_rules.keep_natural(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of lowest id among near-duplicates."""
    return simhash.keep_one(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too."""
    return _recounted(substrings.remove_repeats(docs).select(*docs.columns))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a mark."""
    return _recounted(secrets.redact(docs, secrets.train(secrets.starter_findings()),
                                     path="source" if "source" in docs.columns else None))


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in a batch of similar lengths."""
    return packing.pack(docs)


STAGES = [
    ("quality_rules", keep_natural_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", remove_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = in_steps(table(spark, data_dir, "documents"), [
        partial(stage, spark, data_dir=data_dir) for _, stage in STAGES[:-1]])
    return STAGES[-1][1](spark, docs, data_dir)
