"""Vector search and near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.ann import nearest
from starmart.llm.near_vectors import cells_to_visit, codebook, meetings, near_vectors, nearest_cells

SCHEMA = "vec_id long, embedding array<float>, label string, note string"
ODD = [(9001, None, "a", ""), (9002, [0.0] * 16, "a", ""), (9003, [float("nan")] * 16, "a", ""),
       (9004, [1.0, None] + [0.0] * 14, "a", ""), (9005, [float("inf")] + [1.0] * 15, "a", ""), (None, [1.0] * 16, "a", "")]


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    points = centres[rng.integers(0, 40, 1200)] + 0.25 * rng.standard_normal((1200, 16))
    points[5] = points[6]
    return points.astype(np.float32)


def table(spark, points, labels=None):
    rows = [(i, p.tolist(), labels[i] if labels else "a", "x") for i, p in enumerate(points)]
    return spark.createDataFrame(rows + ODD, SCHEMA)


def test_nearest_finds_nine_in_ten_and_scores_exactly(spark, clustered):
    got = nearest(table(spark, clustered), F.col("vec_id") % 20 == 0).collect()
    exact = clustered.astype(float) @ clustered.astype(float).T
    hits = 0
    for q in range(0, len(clustered), 20):
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        assert all(abs(r.score - exact[q, r.vec_id]) < 1e-9 and r.vec_id != q for r in mine)
        best = sorted((i for i in range(len(clustered)) if i != q), key=lambda i: (-exact[q, i], i))[:20]
        hits += len(set(best) & {r.vec_id for r in mine})
    assert hits >= 0.9 * len(got)


def test_nearest_with_few_rows_returns_all_candidates(spark):
    rows = [(i, [1.0, float(i)], "a", "") for i in range(4)]
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, 1), (0, 2), (0, 3)]
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def check_near_vectors(points, labels, got):
    got = {r.vec_id: r for r in got}
    unit = points.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.93
    names = np.array([x or f"none{i}" for i, x in enumerate(labels)])
    close &= names[:, None] == names[None]
    np.fill_diagonal(close, False)
    root = np.arange(len(unit))
    for _ in range(len(unit)):
        low = np.minimum(root, np.where(close, root[None], len(unit)).min(axis=1))
        if (low == root).all():
            break
        root = low
    for i in range(len(unit)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (close[i].sum(), root[i], root[i] == i)
    assert close.any()
    for key in (r[0] for r in ODD if r[0]):
        assert (got[key].n_links, got[key].component_id, got[key].kept) == (0, key, True)


def test_near_vectors_equal_brute_force(spark, clustered):
    labels = [None if i % 50 == 0 else "ab"[i % 2] for i in range(len(clustered))]
    check_near_vectors(clustered, labels, near_vectors(table(spark, clustered, labels)).collect())


def test_near_vectors_that_differ_in_few_directions_are_all_counted(spark):
    rng = np.random.default_rng(5)
    points = (rng.standard_normal((1500, 2)) @ rng.standard_normal((2, 64))).astype(np.float32)
    check_near_vectors(points, ["a"] * len(points), near_vectors(table(spark, points)).collect())


def test_copies_and_crowded_cells_meet_in_small_blocks(spark, clustered, monkeypatch):
    points = clustered.copy()
    points[100:500] = points[100]
    points[500:900] = points[500] + 0.01 * points[500:900]
    sizes = []

    def watched(placed, block_rows):
        met = meetings(placed, block_rows)
        sizes.extend(r["count"] for r in met.groupBy("group", "cell", "r", "v", "visits").count().collect())
        return met

    monkeypatch.setattr("starmart.llm.near_vectors.meetings", watched)
    got = near_vectors(table(spark, points), block_rows=60).collect()
    check_near_vectors(points, ["a"] * len(points), got)
    assert max(sizes) <= 120


def test_nearest_cells_are_those_of_a_full_sort():
    rng = np.random.default_rng(1)
    points, books = rng.standard_normal((50, 6)), [rng.standard_normal((7, 3)), rng.standard_normal((5, 3))]
    grid = np.array([np.concatenate((a, b)) for a in books[0] for b in books[1]])
    exact = np.linalg.norm(points[:, None] - grid[None], axis=2).argsort(axis=1)
    for count in (1, 4, 12, 35, 99):
        assert (nearest_cells(points, books, count) == exact[:, :count]).all()


def test_few_cells_reach_nearly_all_partners_at_the_least_cosine():
    rng = np.random.default_rng(2)
    unit = rng.standard_normal((6000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    books = [codebook(unit[:, :32], 32), codebook(unit[:, 32:], 32)]
    count = cells_to_visit(unit, books, 0.93, 0.95)
    assert count < 0.05 * 32 * 32
    away = rng.standard_normal(unit.shape)
    away -= (away * unit).sum(axis=1, keepdims=True) * unit
    partner = 0.93 * unit + np.sqrt(1 - 0.93 ** 2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    home = nearest_cells(partner, books, 1)
    assert (nearest_cells(unit, books, count) == home).any(axis=1).mean() > 0.93


def test_shorter_vectors_count_as_filled_up_with_zeros(spark):
    rows = [(0, [1.0, 2.0], "a", ""), (20, [1.0, 2.0, 0.0], "a", ""), (3, [0.0, 0.0, 1.0], "a", ""), (4, [], "a", "")]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: (r.n_links, r.component_id) for k, r in got.items()} == {0: (1, 0), 20: (1, 0), 3: (0, 3), 4: (0, 4)}
    found = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r.vec_id, r.score) for r in found] == [(20, 5.0), (3, 0.0)]


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_vectors(spark.createDataFrame(ODD, SCHEMA)).count() == len(ODD)
