"""Text operators against brute-force versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starmart.llm import lm_scoring, mixing, quality, simhash, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, source string, text string, id string, words long, row string"


def table(spark, texts, source=lambda i: "s"):
    return spark.createDataFrame([(i, source(i), t, "clash", 5, "clash") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Übung", "naïve pair", " ", "x\x00y"]
    out = [" ".join(rng.choices(words, k=rng.randrange(5, 120))) for _ in range(80)]
    passage = " ".join(rng.choices(words, k=60))
    out += [f"{out[i]}\n{passage}\t{out[i + 1]}" for i in range(6)]
    out += [out[0], out[0], out[1] + " end", None, "", " \t\n", "one", "a b", "ab " * 200, " ".join(rng.choices(words, k=40_000))]
    return out


def brute_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(keys, linked):
    root = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            low = min([root[a], *(root[b] for b in keys if linked(a, b))])
            changed |= low != root[a]
            root[a] = low
    return root


def test_fingerprints_and_groups_equal_brute_force(spark, texts):
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    root = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{p:016x}", root[i]) for i, p in prints.items()}


def test_close_fingerprints_link_whatever_bits_differ(spark):
    rng = random.Random(1)
    values = []
    for _ in range(60):
        base = rng.getrandbits(64)
        values += [base, *(base ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 4, 4, 5))]
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()
    found = {(r.node, r.root) for r in links}
    want = smallest_reachable(list(signed), lambda a, b: (signed[a] ^ signed[b]).bit_count() <= 4)
    assert smallest_reachable(list(signed), lambda a, b: (a, b) in found or (b, a) in found) == want


def test_one_document_of_each_group_stays(spark, texts):
    kept = simhash.keep_one_per_group(table(spark, texts))
    groups = {r.component_id for r in simhash.near_duplicates(table(spark, texts)).collect()}
    assert kept.columns == table(spark, texts).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_null_and_repeated_keys_lose_only_near_duplicates(spark):
    rng = random.Random(4)
    different = [" ".join(rng.choices([f"w{i}" for i in range(300)], k=60)) for _ in range(9)]
    rows = [*((None, t) for t in different[:4]), *((7, t) for t in different[3:8]), (7, different[7]),
            (None, different[8]), (None, different[8])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in simhash.keep_one_per_group(docs).collect()]
    want = [*((None, t) for t in different[:3]), *((7, t) for t in different[3:8]), (None, different[8])]
    assert sorted(got, key=lambda r: r[1]) == sorted(want, key=lambda r: r[1])


def brute_kept(texts, window=35):
    seen = {}
    words = [WORD.findall(t or "") for t in texts]
    for w in words:
        for i in range(len(w) - window + 1):
            part = tuple(w[i:i + window])
            seen[part] = seen.get(part, 0) + 1
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def test_repeated_passages_equal_brute_force(spark, texts):
    got = {r.doc_id: r for r in substrings.deduplicated_digest(table(spark, texts)).collect()}
    want = brute_kept(texts)
    assert any(gone for _, gone, _ in want)
    for i, (n, gone, rest) in enumerate(want):
        assert (got[i].n_words, got[i].n_removed) == (n, gone)
        assert got[i].kept_sha256 == hashlib.sha256(rest.encode()).hexdigest()


@pytest.mark.parametrize("group_stretches", [1, 1 << 15])
def test_windows_of_few_different_words_equal_brute_force(spark, group_stretches):
    rng = random.Random(group_stretches)
    texts = ["  ".join(rng.choices(["a", "b", "\u00e9\u00a0c"], k=rng.randrange(60))) for _ in range(60)] + ["a " * 40, "", "b"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    spans = {r.id: r.spans for r in substrings.repeated_windows(rows, 9, 3, group_stretches).collect()}
    words = [WORD.findall(t) for t in texts]
    seen = Counter(tuple(w[i:i + 9]) for w in words for i in range(len(w) - 8))
    for i, w in enumerate(words):
        got = {s["first"] + at for s in spans.get(i, []) for at in range(7) if s["bits"] >> at & 1}
        assert got == {j for j in range(len(w) - 8) if seen[tuple(w[j:j + 9])] > 1}
    assert 1 in seen.values() and max(seen.values()) > 1


def test_removing_passages_leaves_other_texts_and_columns_alone(spark, texts):
    docs = table(spark, texts)
    got = substrings.remove_repeats(docs)
    assert got.columns == docs.columns
    rows = {r.doc_id: r for r in got.collect()}
    for i, (_, gone, rest) in enumerate(brute_kept(texts)):
        assert rows[i].text == (rest if gone else texts[i])
        assert (rows[i].id, rows[i].row) == ("clash", "clash")


def test_repeated_rows_count_as_copies(spark):
    text = " ".join(f"v{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "few words"), (None, None)], "doc_id long, text string")
    got = sorted((r.n_words, r.n_removed) for r in substrings.deduplicated_digest(docs).collect())
    assert got == [(0, 0), (2, 0), (50, 50), (50, 50)]
    assert {r.component_id for r in simhash.near_duplicates(docs).where("doc_id = 1").collect()} == {1}


def brute_targets(sizes):
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, target, open_ = 1.5 * sum(sizes.values()), {}, set(sizes)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def test_mix_meets_each_source_target(spark, texts):
    docs = table(spark, texts, lambda i: [None, "a", "b", "b", "b", "c", "d", "d"][i % 8])
    got = mixing.mix_report(docs).collect()
    names = dict(docs.select("doc_id", "source").collect())
    sizes = {}
    for i, t in enumerate(texts):
        sizes[names[i]] = sizes.get(names[i], 0) + len(WORD.findall(t or ""))
    want, taken = brute_targets(sizes), dict.fromkeys(sizes, 0)
    for r in got:
        source = names[r.doc_id]
        assert r.size == len(WORD.findall(texts[r.doc_id] or "")) and r.source_size == sizes[source]
        assert r.target == pytest.approx(want[source]) and 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    assert len(got) == len(texts)
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert got == mixing.mix_report(docs).collect()


def test_mixed_stream_repeats_whole_rows(spark, texts):
    docs = table(spark, texts, lambda i: "ab"[i % 2])
    counts = dict(mixing.mix_documents(docs).groupBy("doc_id").count().collect())
    report = {r.doc_id: r for r in mixing.mix_report(docs).collect()}
    assert mixing.mix_documents(docs).columns == docs.columns
    for i, r in report.items():
        assert abs(counts.get(i, 0) * r.size - r.taken) <= max(1, r.size / 2 + 1)


def test_loss_differences_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "SLICE_BYTES", 16)
    docs = ["the cat sat", "dog", "", None, " \n", "zz", "a " * 5000, "é the\tcat", "the cat sat", "the cat"]
    target = [0, 2, 3, 9]

    def grams(texts):
        found = [WORD.findall(t or "") for t in texts]
        return Counter(w for ws in found for w in ws), Counter(p for ws in found for p in zip(ws, ws[1:]))

    def log_chance(model, common, before, word):
        words, pairs = model
        chance = (words[word] + lm_scoring.SMOOTHING * common[word] / common.total()) / (words.total() + lm_scoring.SMOOTHING)
        return np.log((pairs[before, word] + lm_scoring.SMOOTHING * chance) / (words[before] + lm_scoring.SMOOTHING))

    rows = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(docs)],
                                 "doc_id long, text string, slice string, wanted int")
    got = lm_scoring.loss_differences(rows, F.when(F.col("doc_id").isin(target), True)).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(docs)))
    for r in got:
        words = WORD.findall(docs[r.doc_id] or "")
        background = grams(t for t in docs if t != docs[r.doc_id])
        wanted = grams(docs[i] for i in target if docs[i] != docs[r.doc_id])
        losses = [log_chance(background, background[0], a, b) - log_chance(wanted, background[0], a, b) if background[0][b] else 0
                  for a, b in zip([None, *words], words)]
        assert r.n_tokens == len(words) and r.score == pytest.approx(np.mean(losses or [0]), abs=1e-9)


def test_target_documents_score_like_others_of_their_kind(spark):
    draw = random.Random(4)
    kinds = [[f"{kind}{i}" for i in range(300)] + ["and", "of"] * 20 for kind in "xy"]
    texts = [" ".join(draw.choices(kinds[i % 2], k=60)) for i in range(800)]
    texts[10] = texts[20] = texts[12]  # copies inside and outside the target
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm_scoring.loss_differences(rows, F.col("doc_id") % 8 < F.col("doc_id") % 2 * -9 + 3).collect()}
    inside, outside, unlike = (np.median([v for i, v in got.items() if i % 2 == odd and (odd or (i % 8 < 3) == target)])
                               for odd, target in ((0, True), (0, False), (1, None)))
    assert abs(inside - outside) < 0.1 and unlike > max(inside, outside) + 1
    assert got[10] == pytest.approx(got[12]) == pytest.approx(got[20])


def test_rules_separate_held_out_texts(spark):
    rng = random.Random(9)
    common = [f"word{i}" for i in range(400)]
    rows = []
    for i in range(600):
        good = i % 2
        words = rng.choices(common, k=80) if good else rng.choices(common[:4], k=60) + ["$$$"] * 10
        rows.append((i, " ".join(words), good))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9001, None), (9002, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(9001, None), (77777, 1)], "doc_id long, quality int")
    got = quality.score_documents(docs, labels, learn_from=F.col("key") % 5 != 0).collect()
    held = [r for r in got if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 5 == 0]
    assert len(got) == len(rows) + 3 and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == (r.score >= quality.CUTOFF) for r in got)
    assert np.mean([r.predicted == r.doc_id % 2 for r in held]) > 0.95
    kept = quality.keep_good(docs.withColumn("words", F.lit("clash")), labels)
    assert kept.columns == ["doc_id", "text", "words"] and 280 < kept.count() < 330


def test_statistics_of_whole_texts(spark):
    row = quality.with_statistics(spark.createDataFrame([("Ab ab ab 12\n(x)",), (None,)], "body string"), "body")
    first, empty = row.collect()
    assert first.words == 5 and first.distinct_words == 4 / 5 and first.repeated_next == 1 / 5
    assert first.symbols == 2 / 15 and first.upper == 1 / 15 and first.digits == 2 / 15 and first.breaks == 1 / 15
    assert empty.words == 0 and empty.word_length == 0


def test_empty_tables(spark):
    docs = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for out in (simhash.near_duplicates(docs), simhash.keep_one_per_group(docs), substrings.deduplicated_digest(docs),
                substrings.remove_repeats(docs), mixing.mix_report(docs), mixing.mix_documents(docs),
                quality.score_documents(docs, labels), quality.keep_good(docs, labels),
                lm_scoring.loss_differences(docs, F.lit(True))):
        assert out.count() == 0
