"""Every ready-made job agrees with its reference SQL run on DuckDB over the same raw tables."""

from __future__ import annotations

import os

import pytest

from starmart.plans import queries as q
from starmart.plans.reference import available, reference_sql
from tests.duckdb_compare import assert_same_rows, duck

JOBS = [name for name in available() if hasattr(q, name)]


def test_every_reference_has_a_job():
    assert len(JOBS) == len(available())


def _check(spark, folder, name):
    got = [tuple(r) for r in getattr(q, name)(spark, folder).collect()]
    want = duck(folder).execute(reference_sql(name)).fetchall()
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", JOBS)
def test_tiny_tables(spark, tiny_dir, name):
    _check(spark, tiny_dir, name)


@pytest.mark.parametrize("name", JOBS)
def test_edge_tables(spark, edge_dir, name):
    _check(spark, edge_dir, name)


@pytest.mark.parametrize("name", JOBS)
def test_odd_tables(spark, data_root, name):
    folder = f"{data_root}/odd"
    if not os.path.exists(f"{folder}/bronze_orders.parquet"):
        pytest.skip("no odd tables beside the scale folders")
    _check(spark, folder, name)
