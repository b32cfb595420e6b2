"""SimHash near-duplicate detection.

Each text gets a 64-bit fingerprint of its word shingles; texts whose
fingerprints differ in few bits are near-duplicates.  Fingerprints are dealt
to shards that no close pair can escape, and each shard is searched through
a BK-tree: a node's children hang on edges labelled with their Hamming
distance to it, and a search with radius r around a node at distance d need
only follow the edges d-r to d+r.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.graph import components, local_roots
from starmart.llm.words import gathered
from starmart.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SEARCH_STEPS = 1 << 21


def _signs(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one text: a bit is set if it is set in over half the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[:n].tolist(), last.tolist())],
                      dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    major = 2 * bits.sum(axis=0, dtype=np.int64) > n
    return int(np.packbits(major, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fp) per row: the fingerprint of the whole text as a signed long; 0 for null or wordless texts.

    Only A-Z are lower-cased.  Shingles are hashed with XXH64, seed 42,
    repeats included; a text of fewer words is one shingle.
    """
    def hashed(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
            values = np.fromiter((_signs(t.as_py(), shingle_words) for t in texts), dtype=np.uint64,
                                 count=len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=[key, "fp"])

    rows = docs.select(F.col(key).cast("long").alias(key), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(hashed, f"`{key}` long, fp long")


def shard_keys(max_bits: int) -> list[tuple[int, int]]:
    """Bit masks, with their numbers, of which any two values within ``max_bits`` agree on at least one.

    The 64 bits are cut into ``max_bits + 2`` blocks; ``max_bits`` differing
    bits leave two blocks untouched, and each mask covers two blocks.
    """
    cuts = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    return [(i, a | b) for i, (a, b) in enumerate(combinations(blocks, 2))]


class BKForest:
    """BK-trees over many shards of fingerprints at once, built and searched level by level.

    ``shard`` must be sorted.  The first fingerprint of a shard is its root.
    """

    def __init__(self, shard: np.ndarray, value: np.ndarray):
        n = len(value)
        self.value = value
        root = np.concatenate(([True], shard[1:] != shard[:-1]))
        self.root = np.flatnonzero(root)[np.cumsum(root) - 1]
        edge = np.full(n, -1, dtype=np.int64)  # parent * 65 + distance to it
        at, rest = self.root.copy(), np.flatnonzero(~root)
        while len(rest):
            label = at[rest] * 65 + np.bitwise_count(value[rest] ^ value[at[rest]])
            _, first, group = np.unique(label, return_index=True, return_inverse=True)
            child = rest[first]
            edge[child] = label[first]
            at[rest] = child[group]
            rest = np.delete(rest, first)
        self.nodes = np.argsort(edge, kind="stable")
        self.edges = edge[self.nodes]

    def links(self, max_bits: int):
        """Yield arrays (a, b) of places whose fingerprints are within ``max_bits``, for slices of searches."""
        sizes = np.bincount(self.root, minlength=len(self.root))[self.root]
        slices = np.cumsum(sizes) // SEARCH_STEPS
        for who in np.split(np.arange(len(self.value)), np.flatnonzero(np.diff(slices)) + 1):
            node = self.root[who]
            found = []
            while len(who):
                away = np.bitwise_count(self.value[who] ^ self.value[node]).astype(np.int64)
                near = (away <= max_bits) & (who < node)
                found.append((who[near], node[near]))
                low = np.searchsorted(self.edges, node * 65 + np.maximum(away - max_bits, 0))
                high = np.searchsorted(self.edges, node * 65 + np.minimum(away + max_bits, 64), side="right")
                count = high - low
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                who, node = np.repeat(who, count), self.nodes[np.repeat(low, count) + step]
            yield tuple(np.concatenate(x) for x in zip(*found))


def near_links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(node, root): links that connect exactly the distinct ``fp`` values within ``max_bits`` of each other.

    Each task joins what it finds into trees and returns one link for each
    value at most, so a group of n close values never makes n*n rows.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(
        F.lit(m - (1 << 64) if m >> 63 else m)).alias("bits")) for i, m in shard_keys(max_bits)])
    shards = values.select("fp", F.explode(keys).alias("k")).select("fp", "k.mask", "k.bits")

    def linked(batches):
        table = gathered(batches)
        if table is None:
            return
        fp, mask, bits = (table.column(c).to_numpy() for c in ("fp", "mask", "bits"))
        order = np.lexsort((bits, mask))
        fp, mask, bits = fp[order], mask[order], bits[order]
        same = (mask[1:] == mask[:-1]) & (bits[1:] == bits[:-1])
        shard = np.concatenate(([0], np.cumsum(~same)))
        shared = np.concatenate(([False], same)) | np.concatenate((same, [False]))
        fp, shard = fp[shared], shard[shared]
        if not len(fp):
            return
        parent = np.arange(len(fp))
        for a, b in BKForest(shard, fp.view(np.uint64)).links(max_bits):
            parent = local_roots(parent, a, b)
        member = np.flatnonzero(parent != np.arange(len(fp)))
        yield pa.RecordBatch.from_arrays([pa.array(fp[member]), pa.array(fp[parent[member]])],
                                         names=["node", "root"])

    return shards.repartition("mask", "bits").mapInArrow(linked, "node long, root long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(key, fingerprint, component_id) per row of ``docs``.

    Texts link when their fingerprints differ in ``max_bits`` bits or fewer;
    ``component_id`` is the smallest key reachable over links.  Null and
    wordless texts have fingerprint 0 and link like any other.  A repeated
    row counts as a copy; rows with a null key take part and are named by
    their component's smallest key, null if it has none.
    """
    marked = materialize(fingerprints(docs, key, text, shingle_words), "fingerprints")
    values = materialize(marked.groupBy("fp").agg(F.min(key).alias("low")), "values")
    roots = components(near_links(values.select("fp"), max_bits))
    named = (values.join(roots, values.fp == roots.node, "left")
                   .select("fp", "low", F.coalesce("root", "fp").alias("root")))
    lows = named.groupBy("root").agg(F.min("low").alias("component_id"))
    classes = named.join(lows, "root").select("fp", "component_id")
    return (marked.join(classes, "fp")
                  .select(key, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents left when each group of near-duplicates keeps the one with the smallest key.

    Every group keeps exactly one row, whatever its keys: a null key comes
    after all others, and rows that share a key but not a group do not
    affect each other.  The rows are stored with a number each first, so that
    the row chosen is the row returned.
    """
    rows = materialize(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                                   F.monotonically_increasing_id().alias("number")), "numbered")
    groups = near_duplicates(rows.select("number", F.col(f"row.`{text}`").alias("text")), "number", **options)
    keys = rows.select("number", F.col(f"row.`{key}`").alias("key"))
    first = F.min(F.struct(F.col("key").isNull(), "key", "number"))["number"]
    kept = keys.join(groups, "number").groupBy("component_id").agg(first.alias("number")).select("number")
    return rows.join(kept, "number", "left_semi").select("row.*")
