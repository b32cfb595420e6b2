"""Cross-entropy difference scoring of documents against a target corpus.

Two models of single words and word pairs, with the same smoothing and
vocabulary, are counted over a target corpus and over the whole background
corpus.  A document's score is the mean over its words of the target
model's loss minus the background model's; low scores look more like the
target.  Both models leave out what the document itself and its exact copies
have brought in.  So a target document is not favoured for being in the
target, and texts alike score alike on either side.

Both models grow with the corpus and stay distributed.  Texts are packed in
slices of bounded size.  Each slice sends its distinct words and pairs to be
counted, split by ranges of their codes, and gets back only their counts, in
the same order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import run_hashes, scramble, text_slices, word_spans
from starmart.sources.workspace import materialize

SMOOTHING = 4.0
SLICE_BYTES = 1 << 23
EMPTY = 0  # the code of the empty gram, which occurs once for each word


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code of each word, code of the pair it ends, words per text); a text's first word ends no pair: EMPTY."""
    words, pairs, sizes = [], [], []
    for _, data, offsets in text_slices(texts):
        starts, ends, places = word_spans(data, offsets)
        word = run_hashes(data, starts, ends)
        pair = np.zeros_like(word)
        pair[1:] = scramble(word[:-1], 4) ^ word[1:]
        size = np.diff(places)
        pair[places[:-1][size > 0]] = EMPTY
        words.append(word)
        pairs.append(pair)
        sizes.append(size)
    none = np.zeros(0, dtype=np.uint64)
    return tuple(np.concatenate(x or [none]) for x in (words, pairs, sizes))


def _shrunk(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.tobytes())


def _restored(column: pa.ChunkedArray, kind=np.int64) -> list[np.ndarray]:
    return [np.frombuffer(zstandard.decompress(x.as_py()), dtype=kind) for x in column]


def _distinct(words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The codes of all grams in ascending order, which EMPTY leads."""
    return np.unique(np.concatenate(([np.uint64(EMPTY)], words, pairs)))


def _packed(docs: DataFrame) -> DataFrame:
    """(rows, digests, wanted) per slice: whole rows of (key, text, wanted), compressed, and columns to find copies by."""
    def packed(batches):
        for batch in batches:
            for first, _, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                part, sink = batch.slice(first, len(offsets) - 1), pa.BufferOutputStream()
                marks = [pa.array([part.column(c).to_pylist()]) for c in ("digest", "wanted")]
                part = part.select(["key", "text", "wanted"])
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(part)
                yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()]), *marks],
                                                 names=["rows", "digests", "wanted"])

    return docs.withColumn("digest", F.xxhash64("text")).mapInArrow(
        packed, "rows binary, digests array<long>, wanted array<boolean>")


def _copies(slices: DataFrame) -> DataFrame:
    """(slice, copies): for each row of a slice, how many rows and how many target rows have its text."""
    members = slices.select("slice", F.posexplode(F.arrays_zip("digests", "wanted")).alias("at", "m")).select(
        "slice", "at", F.col("m.digests").alias("digest"), F.col("m.wanted").alias("wanted"))
    kinds = materialize(members.groupBy("digest").agg(F.count(F.lit(1)).alias("background"), F.count_if("wanted").alias("target")),
                        "copies")
    found = members.drop("wanted").join(kinds, "digest")
    return found.groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("at", "background", "target"))).alias("copies"))


def _unpacked(rows: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_buffer()).read_next_batch()


def _pieces(slices: DataFrame, ranges: int) -> DataFrame:
    """(slice, range, codes, background, target): the distinct grams of each slice and how often they occur
    in all its texts and in its target texts, cut by ranges of their codes.  Codes are kept as differences."""
    def cut(batches):
        for batch in batches:
            for number, packed in zip(batch.column("slice"), batch.column("rows")):
                rows = _unpacked(packed)
                words, pairs, sizes = _grams(rows.column("text"))
                code = _distinct(words, pairs)
                wanted = np.repeat(rows.column("wanted").to_numpy(zero_copy_only=False), sizes)
                counts = []
                for word, pair in ((words, pairs), (words[wanted], pairs[wanted])):
                    grams = np.searchsorted(code, np.concatenate((word, pair[pair != EMPTY])))
                    counts.append(np.bincount(grams, minlength=len(code)))
                    counts[-1][0] = len(word)
                part = ((code >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                first = np.flatnonzero(np.diff(part, prepend=-1))
                cuts = [slice(*ends) for ends in zip(first, [*first[1:], len(code)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number.as_py()] * len(first), pa.int64()), pa.array(part[first]),
                     pa.array([_shrunk(np.diff(code[c], prepend=np.uint64(0))) for c in cuts], pa.binary()),
                     *[pa.array([_shrunk(n[c]) for c in cuts], pa.binary()) for n in counts]],
                    names=["slice", "range", "codes", "background", "target"])

    return slices.select("slice", "rows").mapInArrow(
        cut, "slice long, range long, codes binary, background binary, target binary")


def _counted(pieces: pa.Table) -> pa.Table:
    """The pieces of one range with their grams' counts over the whole corpus."""
    codes = [np.cumsum(c, dtype=np.uint64) for c in _restored(pieces.column("codes"), np.uint64)]
    ends = np.cumsum([len(c) for c in codes])[:-1]
    _, gram = np.unique(np.concatenate(codes), return_inverse=True)
    counts = {}
    for model in ("background", "target"):
        total = np.bincount(gram, np.concatenate(_restored(pieces.column(model))))[gram].astype(np.int64)
        counts[model] = pa.array(map(_shrunk, np.split(total, ends)), pa.binary())
    return pa.table({"slice": pieces.column("slice"), "range": pieces.column("range"), **counts})


def _own(grams: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each gram occurs in its own text."""
    _, kind, counts = np.unique(text * (grams.max(initial=0) + 1) + grams, return_inverse=True, return_counts=True)
    return counts[kind]


def _losses(words: np.ndarray, pairs: np.ndarray, sizes: np.ndarray, counts: dict[str, np.ndarray],
            copies: dict[str, np.ndarray]) -> np.ndarray:
    """Target loss minus background loss of each word, in nats; 0 for words that no other text has."""
    codes = _distinct(words, pairs)
    word_at, pair_at, starts = np.searchsorted(codes, words), np.searchsorted(codes, pairs), pairs == EMPTY
    text = np.repeat(np.arange(len(sizes)), sizes)
    own_word, own_pair = _own(word_at, text), _own(pair_at, text)

    def others(model: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of each place's word and pair and of all words, without the text and its copies."""
        n, times = counts[model], copies[model][text]
        return (np.maximum(n[word_at] - times * own_word, 0), np.where(starts, 0, np.maximum(n[pair_at] - times * own_pair, 0)),
                np.maximum(n[0] - times * sizes[text], 0))

    background = others("background")
    common = background[0] / np.maximum(background[2], 1)
    known = common > 0

    def log_chance(word: np.ndarray, pair: np.ndarray, total: np.ndarray) -> np.ndarray:
        chance = (word + SMOOTHING * common) / (total + SMOOTHING)
        before = np.where(starts, 0, np.roll(word, 1))
        return np.log(np.where(known, (pair + SMOOTHING * chance) / (before + SMOOTHING), 1))

    return log_chance(*background) - log_chance(*others("target"))


def loss_differences(docs: DataFrame, is_target: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, score) per row of ``docs``: the mean loss difference, target minus background, in nats.

    The target corpus is the rows of ``docs`` for which ``is_target`` holds;
    the background is all of them.  A word's chance after another is smoothed
    by its chance alone, and that by its share of the background; what is
    left over is the chance that the text ends.  Words that occur in no other
    text tell nothing and count as 0.  Null and wordless texts have no tokens
    and score 0.  Rows that repeat a key, or have none, are texts of their own.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"),
                       F.coalesce(is_target, F.lit(False)).alias("wanted"))
    slices = materialize(_packed(rows).withColumn("slice", F.monotonically_increasing_id()), "slices")
    # As many ranges as slices: a range then holds about as many grams as a slice, at any size.
    counts = _pieces(slices, max(slices.count(), 1)).groupBy("range").applyInArrow(
        _counted, "slice long, range long, background binary, target binary")

    def scored(packed: pa.Table, counts: pa.Table) -> pa.Table:
        rows = _unpacked(packed.column("rows")[0])
        words, pairs, sizes = _grams(rows.column("text"))
        counts = counts.sort_by("range")
        copies = pa.array(packed.column("copies").to_pylist()[0])
        models = ("background", "target")
        losses = _losses(words, pairs, sizes, {c: np.concatenate(_restored(counts.column(c))) for c in models},
                         {c: copies.field(c).to_numpy() for c in models})
        sums, ends = np.concatenate(([0.0], np.cumsum(losses))), np.cumsum(sizes)
        return pa.table({key: rows.column("key"), "n_tokens": pa.array(sizes, pa.int64()),
                         "score": (sums[ends] - sums[ends - sizes]) / np.maximum(sizes, 1)})

    told = slices.select("slice", "rows").join(_copies(slices), "slice")
    return (told.groupBy("slice").cogroup(counts.groupBy("slice"))
                  .applyInArrow(scored, f"`{key}` long, n_tokens long, score double"))
