"""Files of token ids, entropy-coded so that any part of them can be decoded alone.

Documents are written in order of their key, in blocks of whole documents.
A block is coded with a range asymmetric numeral system: many interleaved
states, each with its own ids, move through it side by side.  All blocks
share one table of token frequencies, counted over the whole corpus.  The
states are noted at regular places, so the parts of a block are decoded at
the same time, and a checksum tells whether a block came back whole.

A folder holds two Parquet tables: ``frequencies`` and ``blocks``.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.sources.workspace import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
BLOCK_TOKENS = 1 << 19
LANES = 512
CHECKPOINT_STEPS = 256

# Frequencies add up to 2**SCALE_BITS; states stay in [2**31, 2**63) and pass on 32 bits at a time.
SCALE_BITS = 20
_LOW, _WORD, _SCALE = np.uint64(1 << 31), np.uint64(32), np.uint64(SCALE_BITS)
_FULL = np.uint64(63 - SCALE_BITS)

_CACHE_WORDS = 1_000_000
_SPACES = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def read_tokenizer(path: str | None = None) -> str:
    """The definition of a tokenizer; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes whole texts with a byte-level tokenizer, each distinct word once.

    A single space between two other characters always starts a new piece of
    text, so ids of the words between such spaces are those of the text.
    Texts never yield special tokens, also if they spell one.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        split = json.loads(definition).get("pre_tokenizer") or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError("expected a byte-level tokenizer that adds no space before a text")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.kind = id_type(self.size)
        self.lengths = np.zeros(self.size, dtype=np.int64)
        self.lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]  # a character for each byte
        self.words: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=self.kind)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        ids, = self._ids([" " + " ".join(words)])
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        cuts = (np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1) * ids.itemsize
        packed, first = ids.tobytes(), 0
        for word, last in zip(words, cuts.tolist()):
            self.words[word] = packed[first:last]
            first = last

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as packed integers of type ``kind``."""
        parts = [_LONE_SPACE.split(t) if _SPACES.search(t) else t.split(" ") for t in texts]
        heads = self._ids([p[0] for p in parts])
        rest = [p[1:] for p in parts]
        if len(self.words) > _CACHE_WORDS:
            self.words.clear()
        if unknown := list(set().union(*rest).difference(self.words)):
            # A word with white space of its own at an end is encoded alone.
            plain = [w for w in unknown if w and not w[0].isspace() and not w[-1].isspace()]
            if plain:
                self._learn(plain)
            odd = [w for w in unknown if w not in self.words]
            self.words.update(zip(odd, (i.tobytes() for i in self._ids([" " + w for w in odd]))))
        return [b"".join((head.tobytes(), *map(self.words.__getitem__, words))) for head, words in zip(heads, rest)]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """This worker's encoder, kept with the words it knows from task to task."""
    return WordEncoder(definition)


def id_type(size: int) -> np.dtype:
    """The smallest little-endian type that holds ids below ``size``."""
    return np.dtype("<u2" if size <= 1 << 16 else "<u4")


def shares(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to ``counts`` that add up to 2**SCALE_BITS, at least 1 where a token occurs."""
    used = counts > 0
    if used.sum() > 1 << SCALE_BITS:
        raise ValueError(f"more than 2**{SCALE_BITS} different tokens")
    exact = counts * (((1 << SCALE_BITS) - used.sum()) / max(counts.sum(), 1))
    out = np.floor(exact).astype(np.int64) + used
    # What rounding down has left over, less than 1 for each token, goes to those that lost most.
    tokens = np.flatnonzero(used)
    lost = np.argsort(np.floor(exact[tokens]) - exact[tokens], kind="stable")
    out[tokens[lost[:(1 << SCALE_BITS) - out.sum()]]] += 1
    return out


class BlockCoder:
    """Codes blocks of ids by a shared table of frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.first = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self.token = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray, lanes: int = LANES, every: int = CHECKPOINT_STEPS):
        """(words, checkpoints, states): the coded words, the place among them at which each part starts, and
        the states there."""
        lanes = int(min(lanes, max(len(ids) // every, 1)))
        state, words, places, states, written = np.full(lanes, _LOW), [], [], [], 0
        for step in reversed(range(-(-len(ids) // lanes))):
            now = ids[step * lanes:(step + 1) * lanes]
            x, frequency = state[:len(now)], self.frequency[now]
            full = x >= frequency << _FULL
            words.append(x[full].astype("<u4"))
            written += len(words[-1])
            x[full] >>= _WORD
            high, rest = np.divmod(x, frequency)
            x[:] = (high << _SCALE) + rest + self.first[now]
            if step % every == 0:
                places.append(written)
                states.append(state.copy())
        packed = np.concatenate(words[::-1]) if words else np.zeros(0, "<u4")
        return packed, written - np.array(places[::-1], dtype=np.int64), np.array(states[::-1]).reshape(-1, lanes)

    def decode(self, n: int, words: np.ndarray, places: np.ndarray, states: np.ndarray,
               every: int = CHECKPOINT_STEPS) -> np.ndarray:
        """All ``n`` ids of a block; its parts are decoded side by side."""
        parts, lanes = states.shape
        out = np.zeros((parts, every, lanes), dtype=np.uint32)
        state, at = states.copy(), places[:, None].copy()
        # The last part may be shorter than the others; what it reads past its end is cut off.
        words = np.concatenate((words, np.zeros(1, "<u4"))).astype(np.uint64)
        steps = -(-n // lanes)
        for step in range(min(every, steps)):
            slot = state & np.uint64((1 << SCALE_BITS) - 1)
            token = self.token[slot]
            out[:, step] = token
            state = self.frequency[token] * (state >> _SCALE) + slot - self.first[token]
            low = state < _LOW
            if step == (n - 1) // lanes % every:
                low[-1, (n - 1) % lanes + 1:] = False  # lanes that hold no id in the last step
            count = np.cumsum(low, axis=1)
            next_ = words[np.minimum(at + count - 1, len(words) - 1)]
            state = np.where(low, (state << _WORD) | next_, state)
            at = at + count[:, -1:]
        return out.reshape(-1)[:n]


def _staged(docs: DataFrame, key: str, text: str, definition: str, end_id: int) -> DataFrame:
    """(key, ids) per document, ids packed and compressed and closed by ``end_id``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encoded(batches):
        encoder, squeeze = word_encoder(shared.value), zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            end, column = np.array([end_id], dtype=encoder.kind).tobytes(), batch.column("text")
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                ids = encoder.encode([t or "" for t in column.slice(first, 256).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array([squeeze(i + end) for i in ids], pa.binary())], names=["key", "ids"])

    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    return rows.mapInArrow(encoded, "key long, ids binary")


def _frequencies(staged: DataFrame, size: int) -> np.ndarray:
    """The shared table; at most one number for each token comes back from the cluster."""
    kind = id_type(size)

    def counted(batches):
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total += np.bincount(np.frombuffer(zstandard.decompress(ids.as_py()), dtype=kind), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["token", "n"])

    table = (staged.select("ids").mapInArrow(counted, "token long, n long")
                   .groupBy("token").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(size, dtype=np.int64)
    counts[table.column("token").to_numpy()] = table.column("n").to_numpy()
    return shares(counts)


BLOCK_SCHEMA = ("shard int, first long, keys array<long>, sizes array<long>, checksum long, words binary, "
                "places array<long>, states binary")


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, key: str = "doc_id",
                      text: str = "text", end_id: int = END_ID) -> None:
    """Write the token ids of all documents under ``path``, in ascending order of their key.

    ``tokenizer`` is the path of a byte-level tokenizer of the tokenizers
    library.  Null texts are empty; each document ends with ``end_id``.
    Documents without a key come last; those that repeat a key follow each
    other in any order.  Files already under ``path`` are replaced.
    """
    spark, definition = docs.sparkSession, read_tokenizer(tokenizer)
    size = word_encoder(definition).size
    kind = id_type(size)
    staged = materialize(_staged(docs, key, text, definition, end_id), "tokens")
    frequencies = _frequencies(staged, size)
    spark.createDataFrame(pa.table({"token": np.flatnonzero(frequencies),
                                    "frequency": frequencies[frequencies > 0]})).coalesce(1).write.mode(
        "overwrite").parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(frequencies)

    def documents(batches) -> Iterator[tuple[int, int | None, np.ndarray]]:
        for batch in batches:
            for shard, key_, ids in zip(*batch.columns):
                yield shard.as_py(), key_.as_py(), np.frombuffer(zstandard.decompress(ids.as_py()), dtype=kind)

    def coded(batches):
        coder, keys, parts, first, held = None, [], [], 0, 0

        def block(shard: int) -> pa.RecordBatch:
            ids = np.concatenate(parts)
            words, places, states = coder.encode(ids)
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "first": first, "keys": keys, "sizes": [len(p) for p in parts],
                "checksum": zlib.crc32(ids.astype("<u4")), "words": words.tobytes(), "places": places.tolist(),
                "states": states.astype("<u8").tobytes()}], schema=layout)

        for shard, key_, ids in documents(batches):
            coder = coder or BlockCoder(shared.value)
            keys.append(key_)
            parts.append(ids)
            held += len(ids)
            if held >= BLOCK_TOKENS:
                yield block(shard)
                keys, parts, first, held = [], [], first + held, 0
        if parts:
            yield block(shard)

    layout = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("keys", pa.list_(pa.int64())),
                        ("sizes", pa.list_(pa.int64())), ("checksum", pa.int64()), ("words", pa.binary()),
                        ("places", pa.list_(pa.int64())), ("states", pa.binary())])
    order = [F.col("key").asc_nulls_last(), F.col("row").asc()]
    ranged = (staged.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order)
                    .sortWithinPartitions(*order).select(F.spark_partition_id().alias("shard"), "key", "ids"))
    ranged.mapInArrow(coded, BLOCK_SCHEMA).write.mode("overwrite").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids) per document written under ``path``.

    ``start`` counts the ids of all documents before it, ``ids`` are
    little-endian unsigned 32-bit integers.  A block whose checksum differs
    fails the read.
    """
    table = spark.read.parquet(f"{path}/frequencies").toArrow()
    frequencies = np.zeros(int(table.column("token").to_numpy().max(initial=0)) + 1, dtype=np.int64)
    frequencies[table.column("token").to_numpy()] = table.column("frequency").to_numpy()
    shared = spark.sparkContext.broadcast(frequencies)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    # One row for each shard.
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    placed = blocks.join(F.broadcast(offsets), "shard").withColumn("start", F.col("offset") + F.col("first"))

    def decoded(batches):
        coder = None
        for batch in batches:
            coder = coder or BlockCoder(shared.value)
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                sizes, places = (row[c].values.to_numpy() for c in ("sizes", "places"))
                states = np.frombuffer(row["states"].as_buffer(), "<u8").reshape(len(places), -1)
                ids = coder.decode(int(sizes.sum()), np.frombuffer(row["words"].as_buffer(), "<u4"), places, states)
                if zlib.crc32(ids) != row["checksum"].as_py():
                    raise OSError(f"damaged block at token {row['start']} of {path}")
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [row["keys"].values, pa.array(row["start"].as_py() + ends - sizes), pa.array(sizes),
                     pa.array([p.tobytes() for p in np.split(ids, ends[:-1])], pa.binary())],
                    names=[key, "start", "n_tokens", "ids"])

    return (placed.select("start", "keys", "sizes", "checksum", "words", "places", "states")
                  .mapInArrow(decoded, f"`{key}` long, start long, n_tokens long, ids binary"))
