"""Near-duplicate embeddings through an inverted multi-index.

Vectors are cut in two halves and each half has its own codebook; the pairs of
codewords form a grid of cells.  A vector lives in the cell of its nearest
codewords.  To find its near-duplicates it visits cells nearest first, as many
as a sample needs to reach the target recall, and all vectors met there are
compared in full.  Codebooks grow with the table, so cells stay small.
Identical vectors are merged first, and crowded cells are cut into blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from starmart.llm.graph import components, local_roots
from starmart.llm.vectors import equally_long, matrix, sample, usable
from starmart.sources.workspace import materialize

MIN_COSINE = 0.93
# Share of partners at just the least cosine that a visit must reach; closer ones are found more often.
RECALL = 0.99
SAMPLE_ROWS = 8192
# A half has about as many codewords as keep this many vectors in a cell, within these limits.
CELL_ROWS = 256
LEAST_CODEWORDS, MOST_CODEWORDS = 8, 512
BATCH_ROWS = 4096
# About how many visitors, and how many residents, of a cell meet in one task at a time.
BLOCK_ROWS = 16384
TILE_ROWS = 1024


def codebook(points: np.ndarray, words: int, rounds: int = 12) -> np.ndarray:
    """Centres of k-means clusters, started from evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, min(words, len(points))).astype(int)]
    for _ in range(rounds):
        near = ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        centres = np.array([points[near == i].mean(axis=0) if (near == i).any() else c for i, c in enumerate(centres)])
    return centres


def _distances(unit: np.ndarray, books) -> list[np.ndarray]:
    """Each vector's squared distances to the codewords of either half, less a term that all of them share."""
    middle = unit.shape[1] // 2
    return [(words ** 2).sum(axis=1) - 2 * half @ words.T
            for half, words in zip((unit[:, :middle], unit[:, middle:]), books)]


def nearest_cells(unit: np.ndarray, books, count: int) -> np.ndarray:
    """The ``count`` nearest cells of each vector, nearest first; the first is its home.

    Codewords are ordered by distance in either half.  A cell of the a-th and
    b-th has a * b - 1 cells that are no further away, so only those with
    a * b <= count can be among the nearest.
    """
    one, two = _distances(unit, books)
    order = [np.argsort(d, axis=1, kind="stable")[:, :count] for d in (one, two)]
    one, two = np.take_along_axis(one, order[0], 1), np.take_along_axis(two, order[1], 1)
    a, b = np.nonzero(np.outer(np.arange(1, one.shape[1] + 1), np.arange(1, two.shape[1] + 1)) <= count)
    first = np.argsort(one[:, a] + two[:, b], axis=1, kind="stable")[:, :count]
    return np.take_along_axis(order[0][:, a] * len(books[1]) + order[1][:, b], first, 1)


def _needed(visitors: np.ndarray, homes: np.ndarray, books) -> np.ndarray:
    """How many of its nearest cells each visitor must see to reach the given one."""
    one, two = _distances(visitors, books)
    two_ordered = np.sort(two, axis=1)
    row = np.arange(len(visitors))
    far = one[row, homes // len(books[1])] + two[row, homes % len(books[1])] + 1e-9
    return np.array([np.searchsorted(two_ordered[i], far[i] - one[i], side="right").sum() for i in row], dtype=np.int64)


def cells_to_visit(points: np.ndarray, books, min_cosine: float, recall: float) -> int:
    """How many nearest cells reach all near-duplicates within a sample and ``recall`` of the hardest ones.

    The sample's own pairs are found by brute force.  The hardest ones are made:
    each vector gets a partner at just the least cosine, turned towards
    another vector of the sample.
    """
    if len(points) < 2:
        return 1
    cells = len(books[0]) * len(books[1])
    home = nearest_cells(points, books, 1)[:, 0]
    # Of two vectors the one with the earlier home visits the other's, so pairs are kept as (vector, cell).
    met = []
    for first in range(0, len(points), TILE_ROWS):
        who, other = np.nonzero(points[first:first + TILE_ROWS] @ points.T >= min_cosine)
        who += first
        met.append(np.unique((who * cells + home[other])[home[who] < home[other]]))
    met = np.unique(np.concatenate(met))
    own = _needed(points[met // cells], met % cells, books)

    towards = np.roll(points, 1, axis=0)
    towards = towards - (towards * points).sum(axis=1, keepdims=True) * points
    length = np.linalg.norm(towards, axis=1, keepdims=True)
    partner = min_cosine * points + np.sqrt(max(1 - min_cosine ** 2, 0)) * towards / np.maximum(length, 1e-12)
    there = nearest_cells(partner, books, 1)[:, 0]
    earlier = home <= there
    made = _needed(np.where(earlier[:, None], points, partner), np.where(earlier, there, home), books)
    return int(max(own.max(initial=1), np.quantile(made, recall, method="higher")))


def _compared(ids, unit, copies, visits, at_home, min_cosine):
    """(links per vector, roots of the trees that join them) between a cell's visitors and residents."""
    visitors, residents = np.flatnonzero(visits), np.flatnonzero(~visits)
    links, parent = np.zeros(len(ids)), np.arange(len(ids))
    for first in range(0, len(visitors), TILE_ROWS):
        here = visitors[first:first + TILE_ROWS]
        for low in range(0, len(residents), TILE_ROWS):
            there = residents[low:low + TILE_ROWS]
            who, other = np.nonzero(unit[here] @ unit[there].T >= min_cosine)
            who, other = here[who], there[other]
            # Residents visit their own cell too, so there each pair is met twice.
            once = ~at_home[who] | (ids[who] > ids[other])
            who, other = who[once], other[once]
            if len(who):
                links += np.bincount(who, copies[other], len(ids)) + np.bincount(other, copies[who], len(ids))
                parent = local_roots(parent, who, other)
    return links.astype(np.int64), parent


def meetings(placed: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows of ``placed`` as visitors and residents of cells, dealt to blocks (group, cell, r, v).

    Each visitor of a cell meets each resident in exactly one block, and a
    block holds about ``block_rows`` of either at most.
    """
    visits = placed.withColumn("cell", F.explode("cells")).drop("cells")
    crowded = (visits.groupBy("group", "cell")
                     .agg(F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("cell") == F.col("home")).alias("residents"))
                     .where(F.col("visitors") > block_rows))
    # One row at most for each ``block_rows`` visits, so it is small enough to send to every task.
    crowded = F.broadcast(materialize(crowded, "crowded"))

    def blocks(count: str) -> Column:
        return F.greatest(F.ceil(F.coalesce(count, F.lit(0)) / block_rows), F.lit(1)).cast("int")

    def one(count: str, salt: int) -> Column:
        return F.pmod(F.xxhash64("key", F.lit(salt)), blocks(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), blocks(count) - 1))

    row = ["group", "cell", "key", "vector", "copies", "home"]
    guests = (visits.join(crowded, ["group", "cell"], "left")
                    .select(*row, F.lit(True).alias("visits"), every("residents").alias("r"), one("visitors", 1).alias("v")))
    hosts = (placed.withColumn("cell", F.col("home")).join(crowded, ["group", "cell"], "left")
                   .select(*row, F.lit(False).alias("visits"), one("residents", 2).alias("r"), every("visitors").alias("v")))
    return guests.unionByName(hosts)


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label",
                 min_cosine: float = MIN_COSINE, recall: float = RECALL,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(key, n_links, component_id, kept) per row of ``vectors``.

    Vectors of one group link at ``min_cosine`` or more, computed in double
    precision.  Nulls in the group or vector, zero vectors and those with
    null or non-finite components link with nothing.  ``component_id`` is
    the smallest key reachable; the row with that key is kept.  Keys are
    taken as unique; rows that repeat one count as one vector.  Vectors shorter
    than the longest are filled up with zeros.  Identical vectors are compared
    once, and each block returns a count and a link per vector, never all
    pairs.  The codebooks and the number of cells to visit are fitted on
    SAMPLE_ROWS rows; every row is indexed.
    """
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(group).alias("group"),
                          F.col(vector).alias("vector"))
    able = rows.where(usable("vector") & F.col("group").isNotNull() & F.col("key").isNotNull())
    able = equally_long(materialize(able.dropDuplicates(["key"]), "able"), "vector")
    merged = materialize(able.groupBy("group", "vector").agg(F.min("key").alias("key"),
                                                             F.count(F.lit(1)).alias("copies")), "merged")
    points = sample(merged, "vector", "key", SAMPLE_ROWS)
    points = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-300)
    middle = points.shape[1] // 2
    words = min(max(math.isqrt(merged.count() // CELL_ROWS), LEAST_CODEWORDS), MOST_CODEWORDS)
    books = [codebook(h, words) if len(h) else h for h in (points[:, :middle], points[:, middle:])]
    count = cells_to_visit(points, books, min_cosine, recall)

    def housed(batches):
        for batch in batches:
            for first in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(first, BATCH_ROWS)
                values = matrix(part.column("vector"))
                cells = nearest_cells(values / np.linalg.norm(values, axis=1, keepdims=True), books, count)
                home = cells[:, 0]
                # Of two vectors the one with the earlier home visits the other's, so each pair meets once.
                onward = cells >= home[:, None]
                ends = np.concatenate(([0], np.cumsum(onward.sum(axis=1))))
                cells = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cells[onward], pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(home, pa.int32()), cells],
                                                 names=[*part.schema.names, "home", "cells"])

    def linked(block):
        ids, values = block.column("key").to_numpy(), matrix(block.column("vector"))
        at_home = block.column("home").to_numpy() == block.column("cell").to_numpy()
        links, parent = _compared(ids, values / np.linalg.norm(values, axis=1, keepdims=True),
                                  block.column("copies").to_numpy(), block.column("visits").to_numpy(), at_home,
                                  min_cosine)
        some = links > 0
        return pa.table({"node": ids[some], "root": ids[parent][some], "links": links[some]})

    schema = StructType([*merged.schema, StructField("home", IntegerType()),
                         StructField("cells", ArrayType(IntegerType()))])
    placed = materialize(merged.mapInArrow(housed, schema), "placed")
    found = materialize(meetings(placed, block_rows).groupBy("group", "cell", "r", "v")
                        .applyInArrow(linked, "node long, root long, links long"), "found")
    roots = components(found.select("node", "root")).select(F.col("node").alias("key"), "root")
    links = found.groupBy(F.col("node").alias("key")).agg(F.sum("links").alias("links"))
    told = (merged.join(links, "key", "left").join(roots, "key", "left")
                  .select("group", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("root", "key").alias("root")))
    named = able.join(told, ["group", "vector"]).select("key", "n_links", "root")
    component = F.coalesce("root", "key")
    return (rows.select("key").join(named, "key", "left")
                .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), (F.col("key") == component).alias("kept")))
