"""Readers for text lines, delimited records and message topics.

Every reader takes an explicit schema: nothing is inferred, and delimited
records default to failing fast on a malformed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbflow.sources.ingest import LAYOUTS


def read_lines(spark: SparkSession, path: str, stream: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per line (column ``line``), as a batch or a file stream.

    A batch also has ``seq``: unique, and rising through each file. A bounded
    stream is read with ``trigger(availableNow=True)`` by the caller; an
    unbounded one keeps picking up new files under ``path``.
    """
    if not stream:
        return spark.read.text(path).select(
            F.monotonically_increasing_id().alias("seq"), F.col("value").alias("line"))
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).withColumnRenamed("value", "line")


def record_schema(source: str) -> StructType:
    """Spark schema of a record kind's delimited layout."""
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(
        ", ".join(f"{name} {kind}" for name, kind in LAYOUTS[source]))


def read_records(spark: SparkSession, path: str, source: str,
                 mode: str = "FAILFAST", stream: bool = False) -> DataFrame:
    """Comma-separated records of one kind with their declared schema.

    ``mode`` is Spark's CSV parse mode: ``FAILFAST`` stops at the first
    malformed line, ``DROPMALFORMED`` skips it, ``PERMISSIVE`` nulls it.
    """
    options = {"header": "false", "mode": mode, "quote": "\u0000",
               "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
    reader = spark.readStream if stream else spark.read
    return reader.schema(record_schema(source)).options(**options).csv(path)


def topic_options(servers: str, topic: str,
                  starting: str = "latest") -> dict[str, str]:
    """Consumer options: committed records only, from the latest offset."""
    return {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting,
            "kafka.isolation.level": "read_committed",
            "failOnDataLoss": "true"}


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting: str = "latest") -> DataFrame:
    """Text messages of a topic as ``seq, line, partition, offset`` (a stream).

    ``seq`` is unique and rises with the offset within each partition. Needs
    Spark's Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .options(**topic_options(servers, topic, starting)).load())
    return raw.select((F.col("offset") * (1 << 16) + F.col("partition")).alias("seq"),
                      F.col("value").cast("string").alias("line"), "partition", "offset")
