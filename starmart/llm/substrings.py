"""Removal of long passages that occur more than once anywhere in a corpus.

The passages are the nodes at depth ``window`` of the corpus's suffix tree,
over words, that have two or more suffixes below them.  The tree is built in
parts.  Of the short word sequences inside a window, the one with the smallest
hash is its anchor.  Equal windows have equal anchors at equal places, so the
suffixes that start with one anchor, and the words before it, hold all windows
that can be equal.  Anchors are dealt to groups that fit in memory, and each
group grows its trees word by word from the anchors on.  Anchors too common for
one group are split by a longer prefix: the whole window.

Neighbouring windows mostly share their anchor and are kept together as a
stretch of text.  A stretch is looked at only if its anchor repeats, and equal
stretches only once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import run_hashes, scramble, text_slices, word_spans
from starmart.sources.workspace import materialize

WINDOW = 35
ANCHOR_WORDS = 8
# About how many different stretches of text the trees of one group hold.
GROUP_STRETCHES = 1 << 15
FILTER_WORDS = 1 << 21  # 64-bit words of the anchor filter: 16 MB at most


def _anchored(data: np.ndarray, offsets: np.ndarray, window: int, anchor_words: int):
    """(word hashes, first word of every window, its anchor's place, anchor hashes) of a slice of texts."""
    starts, ends, texts = word_spans(data, offsets)
    words = run_hashes(data, starts, ends)
    n = len(words) - window + 1
    if n <= 0:
        none = np.zeros(0, dtype=np.int64)
        return words, none, none, words[:0]
    at = np.arange(len(words) - anchor_words + 1)
    anchors = run_hashes(words, at, at + anchor_words, salt=1)
    span = window - anchor_words + 1
    low = np.lib.stride_tricks.sliding_window_view(anchors, span).argmin(axis=1)
    text = np.searchsorted(texts, np.arange(n), side="right")
    inside = np.arange(n) + window <= texts[np.minimum(text, len(texts) - 1)]
    first = np.flatnonzero(inside)
    return words, first, first + low[first], anchors


def _filter_bits(anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filter word of each anchor and the three bits it sets there."""
    mixed = scramble(anchor, 2)
    bits = np.zeros(len(anchor), dtype=np.uint64)
    for shift in (40, 46, 52):
        bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
    return (mixed & np.uint64(FILTER_WORDS - 1)).astype(np.int64), bits


def _anchor_filter(rows: DataFrame, window: int, anchor_words: int) -> np.ndarray:
    """A Bloom filter of all anchors that occur at two places or more.

    Its size is fixed.  The fuller it gets, the more windows are compared in
    vain; none is ever missed.
    """
    def counted(batches):
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                _, _, place, anchors = _anchored(data, offsets, window, anchor_words)
                found, n = np.unique(anchors[np.unique(place)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["anchor", "n"])

    def marked(batches):
        for batch in batches:
            word, bits = _filter_bits(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(bits.view(np.int64))], names=["word", "bits"])

    repeated = (rows.select("text").mapInArrow(counted, "anchor long, n long")
                    .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"))
    words = repeated.mapInArrow(marked, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    table = words.toArrow()
    out = np.zeros(FILTER_WORDS, dtype=np.uint64)
    out[table.column("word").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return out


def _stretches(rows: DataFrame, repeated_anchors, window: int, anchor_words: int, texts: bool) -> DataFrame:
    """Windows that may repeat, one row for each stretch that shares an anchor.

    Hashes of its anchor and of all its words name a stretch.  With ``texts``
    come the number of words before the anchor and all words, else the
    text's id and the stretch's first word in it.
    """
    def found(batches):
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                words, first, place, anchors = _anchored(data, offsets, window, anchor_words)
                anchor = anchors[place]
                word, bits = _filter_bits(anchor)
                maybe = (repeated_anchors.value[word] & bits) == bits
                first, place, anchor = first[maybe], place[maybe], anchor[maybe]
                if not len(first):
                    continue
                cut = np.flatnonzero(np.concatenate(([True], (np.diff(place) != 0) | (np.diff(first) != 1))))
                start, end = first[cut], first[np.append(cut[1:], len(first)) - 1] + window
                names = [pa.array(anchor[cut].view(np.int64)),
                         pa.array(run_hashes(words, start, end, salt=3).view(np.int64))]
                starts, ends, borders = word_spans(data, offsets)
                if texts:
                    body = data.tobytes()
                    spelt = [body[i:j] for i, j in zip(starts.tolist(), ends.tolist())]
                    told = pa.array([b" ".join(spelt[i:j]) for i, j in zip(start.tolist(), end.tolist())], pa.binary())
                    yield pa.RecordBatch.from_arrays([*names, pa.array((place[cut] - start).astype(np.int32)),
                                                      told.cast(pa.string())], names=["anchor", "stretch", "before", "words"])
                else:
                    text = np.searchsorted(borders, start, side="right") - 1
                    yield pa.RecordBatch.from_arrays([*names, batch.column("id").take(pa.array(text + row)),
                                                      pa.array(start - borders[text])],
                                                     names=["anchor", "stretch", "id", "first"])

    more = "before int, words string" if texts else "id long, first long"
    return rows.select("id", "text").mapInArrow(found, f"anchor long, stretch long, {more}")


def _deep_nodes(before: np.ndarray, lists: pa.ListArray, copies: np.ndarray, window: int, anchor_words: int) -> np.ndarray:
    """For each stretch, the bits of its windows that occur more than once among all of them.

    Two trees grow from the anchors, one over the words from there on and one over
    those before, read backwards.  A window with k words before its anchor is
    a node at depth ``window`` - k of the first and one at depth k of the second.
    """
    words = lists.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    offsets = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    start, end = offsets[:-1], offsets[1:]
    anchor, kinds = start + before, words.max(initial=0) + 1

    def children(node: np.ndarray, at: np.ndarray) -> np.ndarray:
        word = np.where((at >= start) & (at < end), words[np.clip(at, 0, len(words) - 1)], 0)
        return np.unique(node * kinds + word, return_inverse=True)[1]

    root = np.zeros(len(start), dtype=np.int64)
    after = [root]
    for depth in range(window):
        after.append(children(after[-1], anchor + depth))
    bits, back = np.zeros(len(start), dtype=np.int64), root
    for k in range(window - anchor_words + 1):
        if k:
            back = children(back, anchor - k)
        here = np.flatnonzero((k <= before) & (anchor - k + window <= end))
        node = np.unique(after[window - k][here] * len(start) + back[here], return_inverse=True)[1]
        again = np.bincount(node, copies[here])[node] > 1 if len(here) else here
        bits[here] |= again.astype(np.int64) << (before[here] - k)
    return bits


def _window_bits(kinds: DataFrame, window: int, anchor_words: int, group_stretches: int) -> DataFrame:
    """(anchor, stretch, bits) of the different stretches ``kinds`` that hold repeated windows."""
    def deep(group: pa.Table) -> pa.Table:
        lists = pc.split_pattern(group.column("words").combine_chunks(), " ")
        bits = _deep_nodes(group.column("before").to_numpy().astype(np.int64), lists, group.column("n").to_numpy(),
                           window, anchor_words)
        return group.select(["anchor", "stretch"]).append_column("bits", pa.array(bits)).filter(pa.array(bits != 0))

    common = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > group_stretches)
    # One row at most for each ``group_stretches`` stretches, so it is small enough to send to every task.
    common = F.broadcast(materialize(common.select("anchor"), "common"))
    groups = kinds.count() // group_stretches + 1
    trees = (kinds.join(common, "anchor", "left_anti")
                  .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group"))
                  .applyInArrow(deep, "anchor long, stretch long, bits long"))

    words = F.split("words", " ")
    windows = (kinds.join(common, "anchor", "left_semi")
                    .select("anchor", "stretch", "n", "words", F.explode(F.sequence(F.lit(0), F.size(words) - window)).alias("at"))
                    .select("anchor", "stretch", "n", "at",
                            F.md5(F.array_join(F.slice(words, F.col("at") + 1, window), " ")).alias("path")))
    often = windows.groupBy("path").agg(F.sum("n").alias("n")).where("n > 1").select("path")
    wide = windows.join(often, "path").groupBy("anchor", "stretch").agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("bits"))
    return trees.unionByName(wide)


def repeated_windows(rows: DataFrame, window: int = WINDOW, anchor_words: int = ANCHOR_WORDS,
                     group_stretches: int = GROUP_STRETCHES) -> DataFrame:
    """(id, spans) of texts with repeated windows; a span is (first, bits) of the windows that start there.

    ``rows`` holds (id, text).  Equal stretches are counted first, so a
    passage copied very often is one row of a tree.
    """
    shared = rows.sparkSession.sparkContext.broadcast(_anchor_filter(rows, window, anchor_words))
    kinds = (_stretches(rows, shared, window, anchor_words, texts=True)
             .groupBy("anchor", "stretch", "before", "words").agg(F.count(F.lit(1)).alias("n")))
    # Stored first, so that the tasks of a stretch that is very common can be split.
    bits = materialize(_window_bits(materialize(kinds, "kinds"), window, anchor_words, group_stretches), "bits")
    return (_stretches(rows, shared, window, anchor_words, texts=False).join(bits, ["anchor", "stretch"])
            .groupBy("id").agg(F.collect_set(F.struct("first", "bits")).alias("spans")))


def _kept_words(text: bytes, spans, window: int) -> tuple[int, list[bytes]]:
    words = text.split()
    if not spans:
        return len(words), words
    change = np.zeros(len(words) + 1, dtype=np.int64)
    first = np.array([s["first"] for s in spans])
    bits = np.array([s["bits"] for s in spans])
    for i in range(window):
        start = first[(bits >> i) & 1 == 1] + i
        np.add.at(change, start, 1)
        np.add.at(change, start + window, -1)
    keep = np.cumsum(change[:-1]) == 0
    return len(words), [words[i] for i in np.flatnonzero(keep)]


def _removed(docs: DataFrame, key: str, text: str, window: int, anchor_words: int) -> DataFrame:
    if not anchor_words <= window <= anchor_words + 55:
        raise ValueError("window must hold an anchor and at most 55 words more")
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), body.alias("text"),
                       F.xxhash64(F.col(f"`{key}`"), body).alias("id"))
    # Rows that repeat key and text share an id, and so their spans.
    return rows.join(repeated_windows(rows, window, anchor_words), "id", "left")


def deduplicated_digest(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW,
                        anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """(key, n_words, n_removed, kept_sha256) per row of ``docs``; see ``remove_repeats``."""
    def digests(batches):
        for batch in batches:
            total, gone, sha = [], [], []
            for body, spans in zip(batch.column("text"), batch.column("spans")):
                n, kept = _kept_words(body.as_py().encode(), spans.as_py(), window)
                total.append(n)
                gone.append(n - len(kept))
                sha.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(total, pa.int64()),
                                              pa.array(gone, pa.int64()), pa.array(sha, pa.string())],
                                             names=[key, "n_words", "n_removed", "kept_sha256"])

    found = _removed(docs.select(key, text), key, text, window, anchor_words)
    return (found.select(F.col(f"row.{key}").cast("long").alias("key"), "text", "spans")
                 .mapInArrow(digests, f"`{key}` long, n_words long, n_removed long, kept_sha256 string"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW,
                   anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """``docs`` with every word removed that lies in a window of ``window`` words occurring more than once.

    Windows are judged on the input, and all their occurrences go.  Texts
    that lose words have the rest joined by single spaces; others, also null
    and empty ones, stay as they are.
    """
    def rewritten(batches):
        for batch in batches:
            texts = [None if spans is None else b" ".join(_kept_words(body.as_py().encode(), spans, window)[1]).decode()
                     for body, spans in zip(batch.column("text"), batch.column("spans").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "rest"])

    found = _removed(docs, key, text, window, anchor_words).select("row", "text", "spans")
    kind = found.select("row").schema.add("rest", "string")
    rest = found.mapInArrow(rewritten, kind)
    return rest.select(*[F.coalesce("rest", f"row.`{c}`").alias(c) if c == text else F.col(f"row.`{c}`").alias(c)
                         for c in docs.columns])
