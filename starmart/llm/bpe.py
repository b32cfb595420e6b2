"""Byte-level BPE encoding and decoding with public rank files.

The merges are compiled, as text is met, into a deterministic transducer.
Its state is the token emitted last, its input the longest token that the
text continues with, and each transition, worked out once and kept, emits
the longest token that may stand there.  Two tokens may stand side by side
if both survive merging together, and a sequence in which all neighbours do
is the encoding.  Now and then a choice turns out wrong within the next
token's length; it is then taken back.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The published split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between two other characters always starts a piece of its own.
_UNIT_BREAK = re.compile(r" (?<=\S )(?=\S)")
_CACHE_ENTRIES = 400_000
_CACHE_CHARS = 64


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ids of a rank file; by default the one in the folder TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Transducer:
    """Encodes one piece of text into token ids.

    Expects what rank files hold: every single byte is a token, and a
    token's rank lies above those of the two tokens it is merged from.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.prefixes = {token[:i] for token in ranks for i in range(1, len(token) + 1)}
        self.never = max(self.tokens) + 1
        self.edges: dict[tuple[int, int], list | None] = {}
        self.next: dict[tuple[int, int], int] = {}

    def merge(self, data: bytes, parts_left: int = 1) -> list[bytes]:
        """The definition of BPE: join the pair of lowest rank until none, or so many parts, are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > parts_left:
            rank, i = min((self.ranks.get(a + b, self.never), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == self.never:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, token: int, side: int) -> list | None:
        """What lies at the token's first (0) or last (-1) place while it is merged, each part with the
        rank of the merge that takes it up; None if merging its bytes gives other tokens."""
        if (token, side) not in self.edges:
            data, until, parts = self.tokens[token], self.never, []
            if self.merge(data) != [data]:
                parts = None
            while parts is not None:
                parts.append((data, until))
                if len(data) == 1:
                    break
                data, until = self.merge(data, 2)[side], self.ranks[data]
            self.edges[token, side] = parts
        return self.edges[token, side]

    def _fits(self, before: int, token: int) -> bool:
        """Whether both tokens survive side by side: no merge across their border comes before those within."""
        right = self._edge(token, 0)
        if right is None or before < 0:
            return right is not None
        for a, a_until in self._edge(before, -1) or ():
            for b, b_until in right:
                across = self.ranks.get(a + b)
                if across is not None and across < a_until and across <= b_until:
                    return False
        return True

    def _shorter(self, token: int) -> int:
        """The longest token that starts this one, or -1."""
        data = self.tokens[token]
        return next((self.ranks[data[:i]] for i in range(len(data) - 1, 0, -1) if data[:i] in self.ranks), -1)

    def step(self, before: int, ahead: int) -> int:
        """The transition from state ``before`` where ``ahead`` is the longest token in the text: the longest
        token starting it that may follow, or -1."""
        if (before, ahead) not in self.next:
            if len(self.next) > _CACHE_ENTRIES:
                self.next.clear()
            token = ahead
            while token >= 0 and not self._fits(before, token):
                token = self._shorter(token)
            self.next[before, ahead] = token
        return self.next[before, ahead]

    def encode(self, piece: bytes) -> list[int]:
        ranks, prefixes, known = self.ranks, self.prefixes, self.next
        if piece in ranks:
            return [ranks[piece]]
        out, at, dead = [], 0, set()
        while at < len(piece):
            end = at + 1
            ahead = ranks[piece[at:end]]
            while end < len(piece):
                end += 1
                part = piece[at:end]
                if part not in prefixes:
                    break
                ahead = ranks.get(part, ahead)
            before = out[-1] if out else -1
            token = known.get((before, ahead))
            if token is None:
                token = self.step(before, ahead)
            while token < 0 or at + len(self.tokens[token]) in dead:
                if token < 0:  # nothing may follow: take the last token back and try a shorter one
                    dead.add(at)
                    token = out.pop()
                    at -= len(self.tokens[token])
                token = self._shorter(token)
                if token >= 0:
                    token = self.step(out[-1] if out else -1, token)
            out.append(token)
            at += len(self.tokens[token])
        return out


class _Units(dict):
    """Ids, as 32-bit integers, of text between two unit breaks, with its leading space."""

    def __init__(self, transducer: Transducer):
        self.encode = transducer.encode
        self.pieces = regex.compile(SPLIT_PATTERN).findall

    def ids(self, text: str) -> bytes:
        ids = [i for piece in self.pieces(text) for i in self.encode(piece.encode())]
        return array("i", ids).tobytes()

    def __missing__(self, unit: str) -> bytes:
        ids = self.ids(" " + unit)
        if len(unit) <= _CACHE_CHARS:
            if len(self) > _CACHE_ENTRIES:
                self.clear()
            self[unit] = ids
        return ids


class Codec:
    """Encodes whole texts to ids and decodes ids as a stream."""

    def __init__(self, ranks: dict[bytes, int]):
        transducer = Transducer(ranks)
        self.units = _Units(transducer)
        self.tokens = [transducer.tokens.get(i, b"") for i in range(max(transducer.tokens) + 1)]
        self.lengths = np.array([len(t) for t in self.tokens])

    def encode(self, text: str) -> np.ndarray:
        first, *rest = _UNIT_BREAK.split(text)
        return np.frombuffer(self.units.ids(first) + b"".join(map(self.units.__getitem__, rest)), dtype=np.int32)

    def decode(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        """Text of successive blocks of ids; a character split between blocks comes with the later one."""
        utf8 = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for block in ids:
            yield utf8.decode(b"".join(map(self.tokens.__getitem__, block.tolist())))
        yield utf8.decode(b"", final=True)


_CODECS: dict[int, Codec] = {}


def codec(shared) -> Codec:
    """This worker's codec for broadcast ranks, kept with its caches from task to task."""
    if id(shared.value) not in _CODECS:
        _CODECS.clear()
        _CODECS[id(shared.value)] = Codec(shared.value)
    return _CODECS[id(shared.value)]


def _texts(column: pa.Array) -> Iterator[str]:
    return (t.as_py() or "" for t in column)


def encode_documents(docs: DataFrame, text: str = "text", ranks: dict[bytes, int] | None = None) -> DataFrame:
    """``docs`` with its text replaced by ``token_ids`` (array of int) and their number ``n_tokens``.

    Null and empty texts have no tokens.  Other columns of those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks or read_ranks())
    rest = [c for c in docs.columns if c not in (text, "token_ids", "n_tokens")]

    def encoded(batches):
        for batch in batches:
            ids = [codec(shared).encode(t) for t in _texts(batch.column("_text"))]
            ends = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids or [[]]), pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists, pa.array(np.diff(ends), pa.int64())],
                                             names=[*rest, "token_ids", "n_tokens"])

    rows = docs.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{text}`").cast("string").alias("_text"))
    schema = docs.select(*[F.col(f"`{c}`") for c in rest]).schema.add("token_ids", ArrayType(IntegerType())).add("n_tokens", "long")
    return rows.mapInArrow(encoded, schema)


def round_trips(docs: DataFrame, key: str = "doc_id", text: str = "text",
                ranks: dict[bytes, int] | None = None, block: int = 1 << 16) -> DataFrame:
    """(key, n_tokens, ids_sha256, decoded_sha256) per row: digests of the ids and of the text decoded from them.

    Ids are hashed as little-endian unsigned 32-bit integers; null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks or read_ranks())

    def digests(batches):
        for batch in batches:
            counts, sent, back = [], [], []
            for t in _texts(batch.column(1)):
                ids = codec(shared).encode(t)
                decoded = hashlib.sha256()
                for part in codec(shared).decode(ids[i:i + block] for i in range(0, len(ids), block)):
                    decoded.update(part.encode())
                counts.append(len(ids))
                sent.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                back.append(decoded.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(sent, pa.string()), pa.array(back, pa.string())],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(key).cast("long").alias(key), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(digests, f"`{key}` long, n_tokens long, ids_sha256 string, decoded_sha256 string")
