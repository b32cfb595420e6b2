"""Connected components of link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.workspace import materialize


def _pairs(links: DataFrame) -> DataFrame:
    return links.where("node != root").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the smallest of its component, which is its root.

    ``links`` holds pairs of longs (node, root), in any direction.  Each pass
    points every node's larger neighbours, then its smaller ones, at its
    smallest neighbour, until nothing changes; passes grow with the logarithm
    of the longest chain.  Minima are combined before they are shuffled and
    joined back, so a node with very many links is never gathered, and each
    pass is written to the shared workspace.
    """
    now = materialize(_pairs(links.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))), "links")
    state = None
    while True:
        reached = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if reached == state:
            return now
        state = reached
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        large = materialize(_pairs(both.join(lowest, "node").where("root > node")
                                       .select(F.col("root").alias("node"), F.col("low").alias("root"))), "links")
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        now = materialize(_pairs(small.unionByName(lowest.select("node", F.col("low").alias("root")))), "links")
