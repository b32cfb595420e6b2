"""Connected components of link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.workspace import materialize


def local_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the pairs (a, b) into the forest ``parent``; afterwards each entry names its smallest member."""
    while True:
        while True:
            up = parent[parent]
            if np.array_equal(up, parent):
                break
            parent = up
        a, b = parent[a], parent[b]
        open_ = a != b
        if not open_.any():
            return parent
        a, b = a[open_], b[open_]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def _fingerprint(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the smallest of its component, which is its root.

    ``links`` holds pairs of longs (node, root), in any direction.  Each
    pass links every node's larger neighbours, then its smaller ones, to its
    smallest neighbour, until nothing changes; passes grow with the
    logarithm of the longest chain.  Minima are combined before they are
    shuffled and joined back, so a node with very many links is never
    gathered, and each pass is written to the shared workspace.
    """
    def pairs(df):
        return df.where("node != root").distinct()

    links = materialize(pairs(links.select(F.greatest("node", "root").alias("node"),
                                           F.least("node", "root").alias("root"))), "links")
    seen = None
    while (now := _fingerprint(links)) != seen:
        seen = now
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        large = pairs(both.join(low, "node").where("root > node").select(F.col("root").alias("node"),
                                                                        F.col("low").alias("root")))
        large = materialize(large, "links")
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
                      .unionByName(low.select("node", F.col("low").alias("root"))))
        links = materialize(pairs(small), "links")
    return links
