"""Nearest neighbours by counting collisions of single projections.

Every vector is projected on random directions.  Around a query's own
projections, windows over the sorted projections of all rows are widened
step by step; a row collides each time it lies inside one.  Rows that
collide often enough are verified with the exact measure.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.vectors import equally_long, matrix, usable
from starmart.llm.words import gathered
from starmart.sources.workspace import materialize

NEIGHBOURS = 20
PROJECTIONS = 32
# A row is verified once it has collided on this share of the projections, ...
THRESHOLD = 0.6
# ... and windows widen until this share of all rows is verified.  Rows without any clusters, in
# which the twentieth neighbour is hardly nearer than the rest, need as much for a recall over 0.9.
VERIFIED = 0.6
BLOCK_ROWS, BLOCK_QUERIES = 16384, 1024


def _lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    """Rows with one more component that makes all equally long, so that the largest inner product is nearest."""
    return np.column_stack((rows, np.sqrt(np.maximum(longest ** 2 - (rows ** 2).sum(axis=1), 0))))


def candidates(rows: np.ndarray, queries: np.ndarray, least: int, seed: int = 11) -> np.ndarray:
    """For each query, which rows collide often enough: ``least`` or more, or all if there are fewer."""
    enough = max(VERIFIED * len(rows), min(least, len(rows)))
    longest = np.sqrt((rows ** 2).sum(axis=1).max())
    lines = np.random.default_rng(seed).standard_normal((rows.shape[1] + 1, PROJECTIONS))
    lines, _ = np.linalg.qr(lines) if lines.shape[0] >= PROJECTIONS else (lines, None)
    # A query's length does not change which rows are nearest to it.
    queries = queries * (longest / np.linalg.norm(queries, axis=1, keepdims=True))
    line, asked = _lifted(rows, longest) @ lines, np.column_stack((queries, np.zeros(len(queries)))) @ lines
    order = np.argsort(line, axis=0)
    place = np.empty(line.shape, dtype=np.int32)
    np.put_along_axis(place, order, np.arange(len(rows), dtype=np.int32)[:, None], axis=0)
    place = np.ascontiguousarray(place.T)
    ordered = np.take_along_axis(line, order, axis=0)
    found = np.zeros((len(queries), len(rows)), dtype=bool)
    open_, width = np.arange(len(queries)), line.std() / 2 + 1e-12
    while len(open_):
        low = np.array([np.searchsorted(ordered[:, j], asked[open_, j] - width) for j in range(line.shape[1])]).astype(np.int32)
        high = np.array([np.searchsorted(ordered[:, j], asked[open_, j] + width, side="right")
                         for j in range(line.shape[1])]).astype(np.int32)
        for i, query in enumerate(open_):
            hits = np.zeros(len(rows), dtype=np.uint8)
            for j in range(line.shape[1]):
                hits += (place[j] - low[j, i]).view(np.uint32) < np.uint32(high[j, i] - low[j, i])
            found[query] = hits >= THRESHOLD * line.shape[1]
        open_ = open_[found[open_].sum(axis=1) < enough]
        width *= 1.4
    return found


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        place = np.flatnonzero(scores >= least)
    else:
        place = np.arange(len(scores))
    return place[np.lexsort((ids[place], -scores[place]))][:k]


def nearest(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
            k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, key, score): the ``k`` rows with the largest inner product found for each query.

    Queries are the rows of ``vectors`` for which ``is_query`` holds and
    never find themselves.  Scores are inner products in double precision,
    ties go to the smaller key.  Vectors that are null or zero or hold null or
    non-finite components take no part, and shorter ones are filled up with
    zeros.  Keys are taken as unique: of rows that repeat one, any single row
    counts.  Rows and queries meet in blocks of fixed size, and each block
    returns ``k`` rows for each query.
    """
    able = (vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"), is_query.alias("asks"))
                   .where(usable("vector") & F.col("key").isNotNull()).dropDuplicates(["key"]))
    able = equally_long(materialize(able, "able"), "vector")
    total, asking = able.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    row_blocks, query_blocks = total // BLOCK_ROWS + 1, asking // BLOCK_QUERIES + 1

    def block(n: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("key", F.lit(salt)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = able.select("key", "vector", F.lit(False).alias("asks"), block(row_blocks, 1).alias("r"),
                       every(query_blocks).alias("q"))
    queries = able.where("asks").select("key", "vector", F.lit(True).alias("asks"), every(row_blocks).alias("r"),
                                        block(query_blocks, 2).alias("q"))

    def searched(batches):
        table = gathered(batches)
        if table is None:
            return
        pair = table.column("r").to_numpy().astype(np.int64) * query_blocks + table.column("q").to_numpy()
        keys, asks, values = table.column("key").to_numpy(), table.column("asks").to_numpy(), table.column("vector")
        values = values.combine_chunks()
        order = np.argsort(pair, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1):
            row, query = part[~asks[part]], part[asks[part]]
            if not len(row) or not len(query):
                continue
            a, b = matrix(values.take(pa.array(row))), matrix(values.take(pa.array(query)))
            ids, out = keys[row], []
            for place, maybe in enumerate(candidates(a, b, k + 1)):
                verified = np.flatnonzero(maybe & (ids != keys[query[place]]))
                scores = a[verified] @ b[place]
                best = _best(scores, ids[verified], k)
                out.append((np.full(len(best), keys[query[place]]), ids[verified][best], scores[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                             names=["query_id", "key", "score"])

    found = rows.unionByName(queries).repartition("r", "q").mapInArrow(searched, "query_id long, key long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", F.col("key").alias(key), "score"))
