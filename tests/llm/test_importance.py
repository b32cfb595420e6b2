"""Importance resampling against a plain version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from starmart.llm.importance import importance_ranks, resample

SCHEMA = "doc_id long, text string, score string, features string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_ranks(docs, target, max_words, buckets, percent=10, least=20, seed=2024):
    def features(text):
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = [features(text) for _, text in docs]
    s, t = Counter(b for _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets)))) for b in s}
    out = []
    for (key, _), (words, f) in zip(docs, found):
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        out.append([key, words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    able = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, out), key=str)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    words = ["alpha", "Beta", "gamma7", "état", "ÉTAT", "x_y", "don't", "-", "\x1f", "naïve", "zeta"]
    docs = [(i, " ".join(draw.choices(words[i % 3:], k=draw.randint(0, 60)))) for i in range(300)]
    odd = [(1000, None), (1001, ""), (1002, "..  --"), (1003, "word " * 50_000), (None, "alpha " * 30), (5, docs[5][1]), (5, "zeta " * 40)]
    return docs + odd, ["alpha beta alpha", None, "état naïve"]


@pytest.mark.parametrize("max_words, buckets", [(1, 10_000), (3, 97), (2, 70_000)])
def test_equals_a_plain_version(spark, texts, max_words, buckets):
    docs, target = texts
    df = spark.createDataFrame([(k, t, "a", "b") for k, t in docs], SCHEMA).repartition(3)
    got = importance_ranks(df, spark.createDataFrame([(t,) for t in target], "text string"), max_words=max_words, buckets=buckets)
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranks(docs, target, max_words, buckets)


def test_resampling_returns_the_drawn_rows_whole(spark, texts):
    docs, target = texts
    df = spark.createDataFrame([(k, t, "a", "b") for k, t in docs], SCHEMA)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    drawn = {r[0] for r in plain_ranks(docs, target, 1, 10_000) if r[5] is not None}
    got = resample(df, goal).collect()
    assert got[0].asDict().keys() == {"doc_id", "text", "score", "features"}
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(((k, t) for k, t in docs if k in drawn), key=str)


def test_empty_tables(spark, texts):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(k, t, "a", "b") for k, t in texts[0]], SCHEMA)
    assert importance_ranks(none, some).collect() == []
    assert importance_ranks(some, none).count() == len(texts[0])
