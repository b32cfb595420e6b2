"""Drawing the documents of a corpus that look most like a target corpus.

Runs of words are hashed into buckets and counted over the corpus and over
the target.  A bucket that is commoner in the target than in the corpus
raises the weight of the documents it occurs in.  Documents are drawn
without replacement, with chances that follow their weights: every document
adds Gumbel noise to its weight, and the highest sums are taken.  The noise
is a hash of the document's key, so reruns draw the same documents.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranking import number_by_range
from starmart.sources.workspace import materialize

BUCKETS = 10_000
MAX_WORDS = 1
SHARE_PERCENT = 10
MIN_WORDS = 20
SEED = 2024

# Words are runs of ASCII letters and digits and of everything beyond ASCII; case counts only beyond ASCII.
_FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_SEPARATORS = re.compile(rb"  +")


def scanners(max_words: int) -> list[regex.Pattern]:
    """One pattern for each number of words; a match is a run of so many, led by its space."""
    return [regex.compile(rb" [^ ]+(?: [^ ]+){%d}(?= )" % more) for more in range(max_words)]


def run_buckets(text: bytes, patterns: Sequence[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a UTF-8 text, and the bucket of every run of words."""
    line = _SEPARATORS.sub(b" ", b" %b " % text.translate(_FOLDED))
    hashes = [[crc32(line[m.start() + 1:m.end()]) for m in p.finditer(line, overlapped=True)] for p in patterns]
    return len(hashes[0]), np.array(sum(hashes[1:], hashes[0]), dtype=np.uint32) % np.uint32(buckets)


def _bucketed(texts: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """``texts`` (key, text) as (key, n_words, features): features are the packed buckets of all runs."""
    kind = np.min_scalar_type(buckets - 1)

    def scanned(batches):
        patterns = scanners(max_words)
        for batch in batches:
            found = [run_buckets(t.as_py() or b"", patterns, buckets) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([f.astype(kind).tobytes() for _, f in found], pa.binary())],
                names=["key", "n_words", "features"])

    return texts.mapInArrow(scanned, "key long, n_words long, features binary")


def _counts(bucketed: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs; at most ``buckets`` numbers come back from the cluster."""
    kind = np.min_scalar_type(buckets - 1)

    def counted(batches):
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for features in batch.column(0):
                total += np.bincount(np.frombuffer(features.as_buffer(), dtype=kind), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    table = (bucketed.select("features").mapInArrow(counted, "bucket long, n long")
                     .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(buckets, dtype=np.int64)
    out[table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how many thousandths of a nat each bucket is likelier in the target; every bucket counts once more."""
    s, t, n = corpus.astype(float), target.astype(float), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def _noise(key: str, seed: int) -> Column:
    """Gumbel noise in thousandths, from the first 32 bits of a hash of the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def importance_ranks(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
                     target_text: str = "text", max_words: int = MAX_WORDS, buckets: int = BUCKETS,
                     share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """(key, n_words, n_features, weight, score, rank) per row of ``docs``, all longs.

    Features are all runs of 1 to ``max_words`` words, repeats counted.  The
    weight is the floored mean gain of a document's features, 0 if it has
    none; the score adds the noise.  Of the documents with ``min_words``
    words or more, ``share_percent`` are drawn by score, ties to the smaller
    key, and ranked from 1; all others have no rank.

    Null texts are empty.  Rows without a key share one noise and come last
    among ties.  Rows that repeat a key are documents of their own.  An empty
    target weighs features by their rareness in the corpus.
    """
    def prepared(df: DataFrame, key: Column, text: str) -> DataFrame:
        return df.select(key.cast("long").alias("key"), F.col(f"`{text}`").cast("string").cast("binary").alias("text"))

    bucketed = materialize(_bucketed(prepared(docs, F.col(f"`{key}`"), text), max_words, buckets), "features")
    wanted = _counts(_bucketed(prepared(target, F.lit(0), target_text), max_words, buckets), buckets)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(_counts(bucketed, buckets), wanted))
    kind = np.min_scalar_type(buckets - 1)

    def weighed(batches):
        for batch in batches:
            found = [np.frombuffer(f.as_buffer(), dtype=kind) for f in batch.column("features")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("n_words"), pa.array(map(len, found), pa.int64()),
                 pa.array([int(gains.value[f].sum()) // max(len(f), 1) for f in found], pa.int64())],
                names=["key", "n_words", "n_features", "weight"])

    scored = (bucketed.mapInArrow(weighed, "key long, n_words long, n_features long, weight long")
                      .withColumn("score", F.col("weight") + _noise("key", seed))
                      .withColumn("able", F.col("n_words") >= min_words)
                      .withColumn("row", F.monotonically_increasing_id()))
    scored = materialize(scored, "scored")
    drawn = scored.where("able").count() * share_percent // 100
    order = [F.desc("able"), F.desc("score"), F.col("key").asc_nulls_last(), F.col("row").asc()]
    return (number_by_range(scored, order, "place")
            .select(F.col("key").alias(key), "n_words", "n_features", "weight", "score",
                    F.when(F.col("place") <= drawn, F.col("place")).alias("rank")))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that are drawn, with all their columns; see ``importance_ranks``.

    Rows are found again by their key, so rows that share one are drawn together.
    """
    ranks = importance_ranks(docs, target, key, text, **options)
    drawn = ranks.where("rank is not null").select(F.col(key).alias("_drawn")).distinct()
    same = F.col(f"`{key}`").cast("long").eqNullSafe(F.col("_drawn"))
    return docs.join(drawn, same, "left_semi")
