"""Hard negatives for contrastive training, mined by exact maximum inner products.

For each anchor, the nearest vectors of its own label are its positives.
The hard negatives of a positive are the nearest vectors of other labels
that score nearly as high as it does, but not higher.

Vectors are kept in buckets of one label and similar length.  Inside a bucket
every coordinate of the unit vectors is sorted.  From the score that a vector
must reach follows how far its direction may turn from the anchor's, and from
that the range in which each coordinate must lie.  The ranges of the anchor's
largest coordinates are intersected, and only what is left is multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.vectors import padded
from starmart.sources.workspace import materialize

POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
GRID = 256
FOCUS = 3
BUCKET_ROWS, GROUP_ANCHORS = 16384, 1024


class Bucket:
    """Vectors of similar length, with the values of each coordinate in order."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        lengths = np.linalg.norm(rows, axis=1)
        self.shortest, self.longest = (lengths.min(), lengths.max()) if len(rows) else (0.0, 0.0)
        self.units = rows / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.sorted = np.take_along_axis(self.units, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Places of all rows whose inner product with ``anchor`` may be ``least`` or more."""
        size = np.linalg.norm(anchor)
        reach = size * (self.longest if least > 0 else self.shortest)
        if least > reach:
            return np.zeros(0, dtype=np.int64)
        # The widest angle at which a row can still score enough.
        turn = np.arccos(np.clip(least / reach, -1, 1)) + 1e-7 if reach > 0 else np.pi
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        angles = np.arccos(np.clip(anchor[focus] / (size or 1), -1, 1))
        low, high = np.cos(np.minimum(angles + turn, np.pi)) - 1e-12, np.cos(np.maximum(angles - turn, 0)) + 1e-12
        spans = [(np.searchsorted(self.sorted[:, f], a), np.searchsorted(self.sorted[:, f], b, side="right"))
                 for f, a, b in zip(focus, low, high)]
        narrow = min(range(len(focus)), key=lambda i: spans[i][1] - spans[i][0], default=None)
        if narrow is None or spans[narrow][1] - spans[narrow][0] == len(self.rows):
            return np.arange(len(self.rows))
        found = self.order[slice(*spans[narrow]), focus[narrow]]
        near = self.units[found[:, None], focus]
        return found[((near >= low) & (near <= high)).all(axis=1)]

    def scores(self, anchor: np.ndarray, places: np.ndarray) -> np.ndarray:
        if 4 * len(places) > len(self.rows):  # cheaper than gathering them
            return (self.rows @ anchor)[places]
        return self.rows[places] @ anchor


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    place = np.arange(len(scores))
    if len(scores) > k:
        place = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return place[np.lexsort((ids[place], -scores[place]))][:k]


def _meet(rows: DataFrame, anchors: DataFrame, groups: int, search, schema: str) -> DataFrame:
    """Run ``search`` on every bucket with each group of the anchors sent to it.

    ``anchors`` has a column ``bucket``.  A task holds one bucket and one
    group at a time, both of bounded size.
    """
    spread = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = anchors.withColumn("group", F.pmod(F.xxhash64("anchor"), F.lit(groups)).cast("int"))
    return spread.groupBy("bucket", "group").cogroup(asked.groupBy("bucket", "group")).applyInArrow(search, schema)


def _by_label(rows: pa.Table, width: int):
    """(label, ids, Bucket) for each label of a bucket's rows."""
    labels, ids = rows.column("label").to_numpy(), rows.column("key").to_numpy()
    values = padded(rows.column("vector"), width)
    for label in np.unique(labels):
        own = np.flatnonzero(labels == label)
        yield label, ids[own], Bucket(values[own])


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, grid: int = GRID) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), all exact.

    Components are set on a grid of 1 / ``grid``, so scores are whole numbers
    (exact below 2**53).  Each anchor has the ``positives`` highest-scoring
    other rows of its label, and each of these the ``negatives`` highest-scoring
    rows of other labels with ``least_percent`` to 100 % of its score.
    Ties go to the smaller key; where there are fewer rows, all count.

    Rows with a null key, label or vector, or with a null or non-finite
    component, take no part.  Vectors of different lengths compare as if the
    shorter one ended in zeros.  Rows that repeat a key are rows of their own,
    but none is ever found for an anchor of the same key; an anchor repeated
    with the same label and vector counts once.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    able = (vectors.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{label}`").cast("long").alias("label"),
                           F.col(f"`{vector}`").cast("array<double>").alias("vector"),
                           F.coalesce(is_anchor, F.lit(False)).alias("asks"))
                   .where(F.col("key").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~bad)
                   .withColumn("vector", F.transform("vector", lambda x: F.floor(x * grid).cast("double")))
                   .withColumn("length", F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))
    total, asking, width = able.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("vector"))).first()
    width = width or 0
    groups = asking // GROUP_ANCHORS + 1
    # Hashes part rows of equal length, also copies of one vector.
    order = [F.col("label"), F.desc("length"), F.xxhash64("key")]
    rows = materialize(able.repartitionByRange(total // BUCKET_ROWS + 1, *order)
                           .withColumn("bucket", F.spark_partition_id()), "buckets")
    anchors = materialize(rows.where("asks").select("key", "label", "vector").distinct()
                              .withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    rows = rows.select("bucket", "key", "label", "vector")

    def nearest_alike(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(asked):
            labels, ids = asked.column("label").to_numpy(), asked.column("key").to_numpy()
            numbers, values = asked.column("anchor").to_numpy(), padded(asked.column("vector"), width)
            for own, keys, bucket in _by_label(rows, width):
                for i in np.flatnonzero(labels == own):
                    # The longest rows set the score that the others have to reach.
                    head = np.flatnonzero(keys[:8 * positives] != ids[i])
                    scores = bucket.rows[head] @ values[i]
                    least = np.partition(scores, -positives)[-positives] if len(head) >= positives else -np.inf
                    found = bucket.candidates(values[i], least)
                    found = found[keys[found] != ids[i]]
                    scores = bucket.scores(values[i], found)
                    best = _first(scores, keys[found], positives)
                    out.append((np.full(len(best), numbers[i]), keys[found][best], scores[best].astype(np.int64)))
        columns = map(np.concatenate, zip(*out)) if out else [np.zeros(0, np.int64)] * 3
        return pa.table(list(map(pa.array, columns)), names=["anchor", "positive_id", "positive_score"])

    homes = materialize(rows.select("label", "bucket").distinct(), "homes")
    alike = _meet(rows, anchors.join(homes, "label"), groups, nearest_alike,
                  "anchor long, positive_id long, positive_score long")
    by_score = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id")
    # No row of another label can score at most as much as a negative positive and at least a share of it.
    chosen = (alike.withColumn("place", F.row_number().over(by_score))
                   .where((F.col("place") <= positives) & (F.col("positive_score") >= 0))
                   .groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score")))
                                           .alias("found")))
    chosen = materialize(anchors.join(chosen, "anchor").select(
        "anchor", "key", "label", "vector", F.col("found.place").alias("places"),
        F.col("found.positive_id").alias("positives"), F.col("found.positive_score").alias("scores")), "positives")

    def nearest_unlike(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(asked):
            labels, ids = asked.column("label").to_numpy(), asked.column("key").to_numpy()
            numbers, values = asked.column("anchor").to_numpy(), padded(asked.column("vector"), width)
            tops = [[np.array(asked.column(c)[i].as_py()) for c in ("places", "positives", "scores")]
                    for i in range(len(asked))]
            for other, keys, bucket in _by_label(rows, width):
                for i in np.flatnonzero(labels != other):
                    places, partners, tall = tops[i]
                    found = bucket.candidates(values[i], least_percent * tall.min() / 100)
                    found = found[keys[found] != ids[i]]
                    scores = bucket.scores(values[i], found).astype(np.int64)
                    for place, partner, top in zip(places, partners, tall):
                        hard = np.flatnonzero((100 * scores >= least_percent * top) & (scores <= top))
                        best = hard[_first(scores[hard], keys[found[hard]], negatives)]
                        out.append([np.full(len(best), x) for x in (numbers[i], ids[i], place, partner, top)]
                                   + [keys[found[best]], scores[best]])
        columns = map(np.concatenate, zip(*out)) if out else [np.zeros(0, np.int64)] * 7
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], names=[
            "anchor", "anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score"])

    last = rows.agg(F.max("bucket")).first()[0] or 0
    everywhere = chosen.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(last))))
    unlike = _meet(rows, everywhere, groups, nearest_unlike,
                   "anchor long, anchor_id long, place long, positive_id long, positive_score long, "
                   "negative_id long, negative_score long")
    by_score = Window.partitionBy("anchor", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (unlike.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives)
                  .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
