"""Properties that must hold whatever the data, partitioning or grouping."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import report
from starmart.operators.keys import dense_keys
from starmart.plans.build import shared_build


def _global_numbers(df, key):
    return dict(df.select(key, F.row_number().over(Window.orderBy(key))).collect())


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_dense_keys_match_global_numbering(spark, partitions):
    keys = [f"C{i}" for i in range(1, 1200)] + ["A", "B9", "Zed", "C000", "c1", "C1x", "É1"]
    df = spark.createDataFrame([(k,) for k in keys], "id string").repartition(partitions)
    got = dict(dense_keys(df, "id", "key").select("id", "key").collect())
    assert got == _global_numbers(df, "id")
    assert sorted(got.values()) == list(range(1, len(keys) + 1))


def test_dense_keys_with_one_shared_prefix(spark):
    keys = [f"SHARED-PREFIX-{i:05d}" for i in range(0, 3000, 7)]
    df = spark.createDataFrame([(k,) for k in keys], "id string").repartition(5)
    got = dict(dense_keys(df, "id", "key").select("id", "key").collect())
    assert got == _global_numbers(df, "id")


@pytest.mark.parametrize("partitions", [1, 4])
def test_dense_keys_of_mixed_layouts(spark, partitions):
    # Keys of mixed layouts: a third share one long prefix, the rest are short.
    keys = [f"HOT-{i:06d}" for i in range(0, 600)] + [f"K{i}" for i in range(1200)] + ["", "z", "HOT"]
    df = spark.createDataFrame([(k,) for k in keys], "id string").repartition(partitions)
    got = dict(dense_keys(df, "id", "key").select("id", "key").collect())
    assert got == _global_numbers(df, "id")
    assert sorted(got.values()) == list(range(1, len(keys) + 1))


def test_dense_keys_start_offset(spark):
    df = spark.createDataFrame([(f"A{i:03d}",) for i in range(40)], "id string")
    got = dense_keys(df, "id", "key", start=0).orderBy("id").collect()
    assert [r["key"] for r in got] == list(range(40))
    assert dict(dense_keys(df, "id", "key", start=0).dtypes)["key"] == "bigint"


@pytest.fixture(scope="module")
def facts(spark, tiny_dir):
    return shared_build(spark, tiny_dir).analytics_facts()


@pytest.mark.parametrize("dimension", ["Brand", "Category", "City", "Gender", "PaymentMethod", "Status"])
def test_breakdown_plus_null_group_is_the_total(facts, dimension):
    total = report.kpi_summary(facts).first().revenue
    parts = sum((r.value for r in report.ranked_breakdown(facts, dimension).collect()), Decimal(0))
    nulls = facts.where(F.col(dimension).isNull()).agg(F.sum("Revenue")).first()[0] or Decimal(0)
    assert parts + nulls == total


def test_breakdown_ranks_are_dense_and_ordered(facts):
    rows = report.ranked_breakdown(facts, "City", "Revenue").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.value, r.label) for r in rows]
    assert keys == sorted(keys)


def test_top_k_is_the_head_of_the_full_ranking(facts):
    full = report.ranked_breakdown(facts, "City", "Profit").collect()
    top = report.ranked_breakdown(facts, "City", "Profit", limit=10).collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in full[:10]]


def test_cube_matches_each_breakdown(facts):
    cube = report.report_cube(facts).collect()
    for grouping, column in (("brand", "Brand"), ("city", "City"), ("payment", "PaymentMethod")):
        from_cube = {r.label: (r.revenue, r.orders) for r in cube
                     if r.grouping == grouping and r.label is not None}
        separate = {r.label: (r.value, r.orders)
                    for r in report.ranked_breakdown(facts, column, "Revenue").collect()}
        assert from_cube == separate


def test_filters_narrow_the_selection(facts):
    pay = facts.where(F.col("PaymentMethod").isNotNull()).select("PaymentMethod").first()[0]
    k = report.kpi_summary(facts, {"PaymentMethod": pay}).first()
    cov = report.selection_coverage(facts, {"PaymentMethod": pay}).first()
    assert k.orders == cov.selected <= cov.total
    assert report.kpi_summary(facts, {"PaymentMethod": [pay]}).first().orders == k.orders


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_results_do_not_depend_on_shuffle_partitions(spark, facts):
    before = _sorted(report.report_cube(facts).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = _sorted(report.report_cube(facts).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_share_of_total_adds_up_with_the_null_share(facts):
    shares = report.share_of_total(facts, "Category").collect()
    total = report.kpi_summary(facts).first().revenue
    nulls = facts.where(F.col("Category").isNull()).agg(F.sum("Revenue")).first()[0] or Decimal(0)
    assert sum(r.share for r in shares) + float(nulls) * 100 / float(total) == pytest.approx(100.0)


def test_results_do_not_depend_on_ansi_mode(spark, tiny_dir, facts):
    from starmart.plans.build import RetailBuild

    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false" if old == "true" else "true")
    try:
        other = RetailBuild(spark, tiny_dir)
        flipped = _sorted(other.analytics_facts().collect())
        rejects = _sorted(other.order_rejects().collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert flipped == _sorted(facts.collect())
    assert rejects == _sorted(shared_build(spark, tiny_dir).order_rejects().collect())


@pytest.mark.parametrize("dimension", ["Category", "Month", "Year", "Gender"])
def test_kpis_by_filter_value_equal_one_filter_at_a_time(facts, dimension):
    from starmart.schemas import MONTH_NAMES

    got = {r.value: r for r in report.kpis_by_filter_value(facts, dimension, {"PaymentMethod": "Credit Card"})
           .collect()}
    values = [r[0] for r in facts.where(F.col(dimension).isNotNull()).select(dimension).distinct().collect()]
    assert len(got) <= len(values)
    for v in values:
        label = MONTH_NAMES[v - 1] if dimension == "Month" else str(v)
        want = report.kpi_summary(facts, {"PaymentMethod": "Credit Card", dimension: v}).first()
        if want.orders == 0:
            assert label not in got
            continue
        row = got[label]
        assert tuple(row)[2:] == tuple(want)


def test_cube_of_an_empty_selection_is_its_total_row(facts):
    rows = report.report_cube(facts, {"City": "No such town"}).collect()
    assert [tuple(r) for r in rows] == [("total", None, None, None, None, 0)]


def test_a_filter_with_several_values_is_refused(facts):
    with pytest.raises(ValueError, match="one value"):
        report.kpi_summary(facts, {"Category": ["Toys", "Garden"]})
