"""Byte-level BPE and section token counts against the tiktoken library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from starmart.llm import bpe, token_counts


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    alphabet = "aaeeinrst  \n\t'AZ019.,-_<|>  éßжд中文字🙂‍́"
    out = ["".join(rng.choices(alphabet, k=rng.randrange(1, 200))) for _ in range(300)]
    out += ["Hello world, it's 2024 -- isn't it?", "<|endoftext|>", "a" * 3000, " " * 500 + "x", "   \n\n  y  ",
            "antidisestablishmentarianism" * 20, "日本語" * 300, "\x00\x01", "'s's", "word " * 20_000, "", None]
    return out


def test_encoding_equals_the_library_and_decodes_back(spark, ranks, library, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bpe.round_trips(docs, ranks=ranks).collect():
        text = texts[r.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), dtype="<u4")
        assert r.n_tokens == len(ids), text[:80]
        assert r.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest(), text[:80]
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_characters_split_between_blocks_decode(ranks, texts):
    codec = bpe.Codec(ranks)
    for text in texts[:50]:
        assert "".join(codec.decode(np.array([i]) for i in codec.encode(text))) == text


def test_documents_keep_their_other_columns(spark, ranks, library):
    docs = spark.createDataFrame([(1, "two words", "x"), (2, None, "y"), (None, "", None)],
                                 "doc_id long, text string, n_tokens string")
    got = bpe.encode_documents(docs.withColumn("_extra", docs.n_tokens), ranks=ranks)
    assert got.columns == ["doc_id", "_extra", "token_ids", "n_tokens"]
    rows = {r.doc_id: r for r in got.collect()}
    assert rows[1].token_ids == library.encode_ordinary("two words") and rows[1]["_extra"] == "x"
    assert rows[2].token_ids == [] and rows[None].n_tokens == 0
    assert bpe.encode_documents(docs.limit(0), ranks=ranks).count() == 0


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_counts_follow_the_rule(spark, ranks, library, texts, rule):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {}
    for r in token_counts.section_tokens(docs, rule=rule, ranks=ranks).orderBy("doc_id", "section").collect():
        got.setdefault(r.doc_id, []).append((r.start_byte, r.end_byte, r.n_tokens))
    for i, text in enumerate(texts):
        data = (text or "").encode()
        want, start = [], 0
        for line in data.split(b"\n"):
            end = min(start + len(line) + 1, len(data))
            if end > start:
                want.append([start, end, 0])
            start = end
        at = 0
        for token in library.encode_ordinary(text or ""):
            size = len(library.decode_single_token_bytes(token))
            place = at if rule == "start" else at + size // 2
            next(w for w in want if w[0] <= place < w[1])[2] += 1
            at += size
        assert got.get(i, []) == [tuple(w) for w in want]


def test_unknown_rule_is_refused(spark, ranks):
    with pytest.raises(ValueError):
        token_counts.section_tokens(spark.createDataFrame([], "doc_id long, text string"), rule="other", ranks=ranks)
