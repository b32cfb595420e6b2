"""Files of token ids: exact round trips, order, checksums and odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import token_files
from starmart.llm.token_files import BlockCoder, WordEncoder, read_token_files, read_tokenizer, shares, write_token_files

SCHEMA = "doc_id long, text string, ids string, start string"


@pytest.fixture(scope="module")
def tokenizer():
    out = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    out.encode_special_tokens = True
    return out


@pytest.mark.parametrize("n", [1, 2, 511, 512, 513, 131071, 131072, 131073, 400001])
def test_blocks_come_back_and_come_near_the_entropy(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 50000).astype("<u2")
    frequencies = shares(np.bincount(ids, minlength=50257))
    assert frequencies.sum() == 1 << token_files.SCALE_BITS and (frequencies[ids] > 0).all()
    coder = BlockCoder(frequencies)
    words, places, states = coder.encode(ids)
    assert np.array_equal(coder.decode(n, words, places, states), ids)
    entropy = -np.log2(frequencies[ids] / frequencies.sum()).sum() / 8
    assert 4 * len(words) <= entropy + 64 + 4 * states.shape[1]


def test_a_part_decodes_without_those_before_it():
    ids = np.arange(300_000) % 977
    coder = BlockCoder(shares(np.bincount(ids)))
    words, places, states = coder.encode(ids)
    skipped = 256 * states.shape[1]
    assert np.array_equal(coder.decode(len(ids) - skipped, words, places[1:], states[1:]), ids[skipped:])


def test_words_encode_as_in_their_text(tokenizer):
    draw = random.Random(5)
    letters = [" ", " ", "a", "b", "\n", "\t", "'s", "é", "1", ".", "\x1c", "　", "<|endoftext|>", "\U0001F600", "Z"]
    encoder = WordEncoder(read_tokenizer())
    texts = ["", " ", "  ", "a  b", " a \n b\n\nc "] + ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(4000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, encoder.kind).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_hold_all_documents_in_key_order(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 50)
    texts = {7: "one two", 3: None, 5: "", 9: "long " * 30_000, 1: "ein Wort  \n", 4: "one two"}
    rows = [(k, t, "x", "y") for k, t in texts.items()] + [(None, "no key", "x", "y"), (7, "again", "x", "y")]
    path = str(tmp_path / "files")
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    got = read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in got] == [1, 3, 4, 5, 7, 7, 9, None]
    start, seen = 0, []
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.n_tokens, ids[-1]) == (start, len(ids), token_files.END_ID)
        start += len(ids)
        seen.append((r.doc_id, tokenizer.decode(ids[:-1])))
    assert sorted(seen, key=str) == sorted(((k, t or "") for k, t, *_ in rows), key=str)


def test_an_empty_table_gives_no_rows_and_replaces_files(spark, tmp_path):
    path = str(tmp_path / "files")
    write_token_files(spark.createDataFrame([(1, "text", "", "")], SCHEMA), path)
    write_token_files(spark.createDataFrame([], SCHEMA), path)
    assert read_token_files(spark, path).collect() == []


def test_damage_is_noticed(spark, tmp_path):
    path = str(tmp_path / "files")
    write_token_files(spark.createDataFrame([(1, "some words of text " * 50, "", "")], SCHEMA), path)
    blocks = spark.read.parquet(f"{path}/blocks").withColumn("checksum", F.col("checksum") + 1)
    blocks.write.parquet(f"{path}/other/blocks")
    spark.read.parquet(f"{path}/frequencies").write.parquet(f"{path}/other/frequencies")
    with pytest.raises(Exception, match="damaged block"):
        read_token_files(spark, f"{path}/other").collect()
