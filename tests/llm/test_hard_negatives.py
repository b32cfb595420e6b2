"""Hard-negative mining against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import hard_negatives as module
from starmart.llm.hard_negatives import Bucket, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, bucket string"


def plain(rows, every, width):
    able = [(k, np.floor(256 * np.array([*map(float, v), *[0.0] * (width - len(v))])), label) for k, v, label, _ in rows
            if None not in (k, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for a, v, label in able:
        if a % every:
            continue
        scored = sorted(((int(v @ w), k, other) for k, w, other in able if k != a), key=lambda r: (-r[0], r[1]))
        for top, positive, _ in [r for r in scored if r[2] == label][:5]:
            hard = [r for r in scored if r[2] != label and 80 * top <= 100 * r[0] <= 100 * top][:5]
            out |= {(a, positive, rank, k, top, score) for rank, (score, k, _) in enumerate(hard, 1)}
    return out


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    points = rng.standard_normal((9, 8))[rng.integers(0, 9, 700)] + 0.4 * rng.standard_normal((700, 8))
    points *= rng.choice([0.2, 1, 3], 700)[:, None]
    points[100:180] = points[99]  # many copies of one vector, under several labels
    rows = [(i, p.tolist(), int(rng.integers(0, 4)) if i % 3 else 0, "x") for i, p in enumerate(points.astype(np.float32))]
    odd = [(2000, None, 1, ""), (2010, [0.0] * 8, 1, ""), (2020, [float("nan")] * 8, 1, ""), (2030, [1.0, None], 1, ""),
           (2040, [float("inf")] * 8, 1, ""), (None, [1.0] * 8, 1, ""), (2050, [1.0] * 8, None, ""), (2060, [2.0, 1.0], 2, ""),
           (2070, [], 2, ""), (2080, [1.0] * 8, 99, "")]
    return rows + odd


@pytest.mark.parametrize("bucket_rows, group_anchors", [(16384, 1024), (60, 7)])
def test_equals_all_products(spark, vectors, monkeypatch, bucket_rows, group_anchors):
    monkeypatch.setattr(module, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(module, "GROUP_ANCHORS", group_anchors)
    got = hard_negatives(spark.createDataFrame(vectors, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == plain(vectors, 10, 8)


def test_ranges_lose_nothing_and_leave_most_out():
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((40, 6))[rng.integers(0, 40, 4000)] + 0.1 * rng.standard_normal((4000, 6))
    bucket, kept = Bucket(rows), 0
    for anchor in rows[:50]:
        exact = rows @ anchor
        least = np.sort(exact)[-10]
        found = bucket.candidates(anchor, least)
        assert set(np.flatnonzero(exact >= least)) <= set(found)
        kept += len(found)
    assert kept < 0.5 * 50 * len(rows)


def test_an_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
