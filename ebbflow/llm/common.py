"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbflow.plans.graphs import checkpointed, connected_components
from ebbflow.session import shared_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame) -> DataFrame:
    """``df``, written as Parquet to a new folder of the shared one and read again.

    Smaller than a checkpoint where rows are long; the files stay until the
    cluster clears its checkpoint folder.
    """
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_steps(docs: DataFrame, steps: list[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply each step to what the one before it returned, by way of Parquet files.

    A step's files go once the next step has written its own, so only the last
    ones stay, in the shared folder.
    """
    spark = docs.sparkSession
    path = None
    for step in steps:
        earlier, path = path, f"{shared_folder(spark)}/table-{uuid.uuid4()}"
        step(docs).write.parquet(path)
        docs = spark.read.parquet(path)
        if earlier:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(earlier)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return docs


def numbered(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add a gapless number from 0 to the rows of each group.

    Groups may be of any size: each is cut into slices by a hash of the
    ordering columns, rows are numbered within their slice, and the slice
    counts give the offsets. Rows that tie in every ordering column get
    different numbers in no promised order. ``df`` is read twice, so
    checkpoint it first if it is costly.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = cut.groupBy(group, "_slice").agg(F.count("*").alias("_n")).select(
        F.col(group).alias("_group"), F.col("_slice").alias("_of"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_slice").orderBy(*order)
    return (cut.withColumn("_at", F.row_number().over(within) - 1)
            .join(offsets, F.col(group).eqNullSafe(F.col("_group"))
                  & (F.col("_slice") == F.col("_of")))
            .withColumn(name, F.col("_before") + F.col("_at"))
            .drop("_slice", "_at", "_group", "_of", "_before"))


def any_of(columns: list[Column]) -> Column:
    """True where any of the conditions holds."""
    return reduce(lambda a, b: a | b, columns)


__all__ = ["any_of", "checkpointed", "connected_components", "in_steps", "numbered", "table", "written"]
