"""Groups of nodes that are connected by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.session import shared_folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept where every executor can read it.

    What computes the rows runs in as many tasks as it would otherwise. They are then
    dealt out evenly and written in at most four files for each core: each file costs the
    workers a process of its own on some file systems, and small ones are slow to read.
    """
    return _kept(df.hint("rebalance"))


def _kept(df: DataFrame) -> DataFrame:
    shared_folder(df.sparkSession)
    return df.coalesce(4 * df.sparkSession.sparkContext.defaultParallelism).checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has long columns ``a`` and ``b``; direction and repeats don't
    matter. Returns ``node, root`` for every node that is not its own root.
    Each round rewires every node towards the smallest neighbour of its
    neighbours, then towards its own smallest neighbour, until nothing
    changes; the number of rounds grows with the logarithm of the longest
    chain. A node with very many links only takes part in pre-aggregated
    minima and in joins that Spark can split.
    """
    edges = _kept(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast(
            "decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        seen = state
        nearest = (edges.select(F.col("hi").alias("of"), F.col("lo").alias("to"))
                   .union(edges.select("lo", "lo")).groupBy("of")
                   .agg(F.min("to").alias("least")))
        wide = (edges.join(nearest, edges["lo"] == nearest["of"])
                .select("hi", F.col("least").alias("lo")).distinct())
        own = wide.groupBy(F.col("hi").alias("of")).agg(F.min("lo").alias("least"))
        pairs = wide.join(own, wide["hi"] == own["of"])
        edges = _kept(
            pairs.select("hi", F.col("least").alias("lo"))
            .union(pairs.where("lo != least").select("lo", "least"))
            .distinct())
