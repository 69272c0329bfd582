"""The training-data jobs over a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm import (bpe, filter_audit, html_text, language_id, packing, quality_model,
                         quality_rules, resampling, secrets, sharding, simhash, substrings,
                         vectors)
from ebbflow.llm.common import table


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document over 40 shards of near equal bytes.

    ``law`` names what holds for the shards: their bytes are near equal.
    Adding a shard moves documents anywhere, so ``grown_shard`` stays null.
    """
    return sharding.assign_shards(table(spark, data_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint", "component_id")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier one holds."""
    return substrings.remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "text", "removed_bytes")


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch and place of every document, in buckets of least padding."""
    return packing.pack(table(spark, data_dir, "documents"))


def natural_text_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repeat counts of every document, and whether it stays."""
    return quality_rules.judge(table(spark, data_dir, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credential-like string of the documents, scored and judged."""
    forest = secrets.train(secrets.starter_findings())
    return secrets.scan(table(spark, data_dir, "documents"), forest, path="source").withColumn(
        "is_secret", F.col("score") >= 0.5)


def quality_scores(spark: SparkSession, data_dir: str, sample: int = 4000) -> DataFrame:
    """Quality score of every document, learned from the labelled ones.

    A fifth of all documents, by a checksum of their id, is held out of
    training. Of the other labels, at most ``sample`` are used.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, data_dir, "labels").where(~held_out & F.col("quality").isNotNull()
        ).select(F.col("doc_id").alias("labelled_id"), F.col("quality").alias("label")
                 ).orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(sample)
    model = quality_model.train(docs.join(
        F.broadcast(labels), F.col("doc_id") == F.col("labelled_id")).select("text", "label"))
    return quality_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = bpe.read_ranks()
    encoded = bpe.encode(table(spark, data_dir, "documents"), ranks)
    return bpe.decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256
               ).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vectors.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order of running them."""
    fails = filter_audit.failures(table(spark, data_dir, "documents"),
                                  table(spark, data_dir, "labels"))
    return filter_audit.interactions(fails, "ABCDE", {"good_lost": "good", "toxic_lost": "toxic"})


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them.

    A quarter, by a checksum of the id, is held out of training.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(docs.where(~held_out), bpe.read_ranks())
    return language_id.identify(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts."""
    return resampling.resample(table(spark, data_dir, "documents"),
                               table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
