"""Demand forecasts, products bought together and erased customers, against values worked out by hand or by plain code.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.operators import alike, demand, erasure
from starmart.plans import queries as q
from starmart.plans.build import shared_build

LINES = "CustomerKey long, ProductKey long, DateKey int, Quantity int"


def products(spark, n):
    return spark.range(1, n + 1).select(F.col("id").alias("ProductKey"), F.format_string("P%04d", "id").alias("ProductID_BK"))


def test_steady_growth_and_season_are_carried_on(spark):
    lines = []
    for year, factor in ((2021, 1), (2022, 2), (2023, 4)):
        for month in range(1, 13):
            busy = 3 if month == 12 else 1
            lines += [(1, 1, year * 10000 + month * 100 + 5, 10 * factor * busy), (1, 2, year * 10000 + month * 100 + 5, 10 * factor * busy)]
    fact = spark.createDataFrame(lines + [(1, 1, None, 500)], LINES)
    got = {(r.ProductID, r.month.month): (r.forecast, r.actual) for r in demand.forecast_demand(fact, products(spark, 3), dt.date(2023, 11, 1)).collect()}
    grown = sum((20 * 3 + 20, *[40] * 10)) / sum((10 * 3 + 10, *[20] * 10))  # both from November to October
    assert {k: v[1] for k, v in got.items()} == {("P0001", 11): 40, ("P0001", 12): 120, ("P0001", 1): None,
                                                 ("P0002", 11): 40, ("P0002", 12): 120, ("P0002", 1): None}
    for (_, month), (forecast, _) in got.items():
        assert forecast == pytest.approx({11: 20, 12: 60, 1: 40}[month] * grown)


def test_later_lines_never_change_a_forecast(spark, tiny_dir):
    b = shared_build(spark, tiny_dir)
    as_of = dt.date(2023, 3, 1)
    known = b.fact_sales().where("DateKey < 20230301")
    full = {(r.ProductID, r.month): r.forecast for r in demand.forecast_demand(b.fact_sales(), b.dim_product(), as_of).collect()}
    early = demand.forecast_demand(known, b.dim_product(), as_of).collect()
    assert full == {(r.ProductID, r.month): pytest.approx(r.forecast) for r in early} and all(r.actual is None for r in early)


def test_forecasts_beat_last_year_by_a_tenth(spark, small_dir):
    rows = q.forecast_demand(spark, small_dir).collect()
    b = shared_build(spark, small_dir)
    sold = {(r.ProductID_BK, r.ym): r.units for r in b.fact_sales().join(b.dim_product(), "ProductKey").groupBy(
        "ProductID_BK", F.floor(F.col("DateKey") / 100).alias("ym")).agg(F.sum("Quantity").alias("units")).collect()}
    naive = sum(abs(r.actual - sold.get((r.ProductID, (r.month.year - 1) * 100 + r.month.month), 0)) for r in rows)
    assert len(rows) >= 300 and sum(abs(r.actual - r.forecast) for r in rows) <= 0.9 * naive
    assert all(r.actual == sold.get((r.ProductID, r.month.year * 100 + r.month.month), 0) and r.forecast >= 0 for r in rows)


def test_no_sales_no_forecast(spark):
    none = spark.createDataFrame([], LINES)
    assert demand.forecast_demand(none, products(spark, 2)).count() == 0
    assert demand.bought_together(none, products(spark, 2)).count() == 0


@pytest.mark.parametrize("traders", [0, 1, 3])
def test_products_bought_together_equal_a_full_comparison(spark, traders):
    draw = random.Random(traders)
    buys = {(c, draw.randint(1, 40)) for c in range(100) for _ in range(draw.randint(1, 8))}
    buys |= {(1000 + t, p) for t in range(traders) for p in range(1, 41) if draw.random() < 0.9}
    fact = spark.createDataFrame([(c, p, None, 1) for c, p in sorted(buys)] * 2, LINES)
    buyers = defaultdict(set)
    for c, p in buys:
        buyers[p].add(c)
    want = set()
    for a in buyers:
        found = [(-len(buyers[a] & buyers[b]) / len(buyers[a] | buyers[b]), b) for b in buyers
                 if a != b and len(buyers[a] & buyers[b]) >= 2]
        want |= {(f"P{a:04}", i, f"P{b:04}", len(buyers[a] & buyers[b]), -s) for i, (s, b) in enumerate(sorted(found)[:10], 1)}
    assert {tuple(r) for r in demand.bought_together(fact, products(spark, 40)).collect()} == want


@pytest.mark.parametrize("step", [1, 50, 10**6])
def test_common_buyers_are_counted_in_steps_of_any_size(step):
    draw = random.Random(step)
    buyers = {p: {draw.randint(1, 30) for _ in range(draw.randint(1, 12))} for p in range(1, 31)}
    rows = [{"side": s, "ProductKey": p, "customers": sorted(c), "buyers": len(c) + p % 2, "busy": p % 2}
            for s in (0, 1) for p, c in buyers.items()]
    want = set()
    for a in buyers:
        both = {b: len(buyers[a] & buyers[b]) + a % 2 * (b % 2) for b in buyers if b != a and buyers[a] & buyers[b]}
        found = sorted((-n / (len(buyers[a]) + len(buyers[b]) + a % 2 + b % 2 - n), b, n) for b, n in both.items() if n >= 2)
        want |= {(a, b, n, -s) for s, b, n in found[:3]}
    got = alike.most_alike(pa.Table.from_pylist(rows), 3, step).to_pylist()
    assert {tuple(r.values()) for r in got} == want and len(got) == len(want)


def test_pairs_of_products_never_become_rows(spark):
    lines = spark.createDataFrame([(c, p, None, 1) for c in range(1, 5) for p in range(1, 41)], LINES)
    plan = demand.bought_together(lines, products(spark, 40))._jdf.queryExecution().optimizedPlan().toString()
    assert "CustomerKey" not in "".join(line for line in plan.split("\n") if "Join" in line)
    assert "FlatMapGroupsInArrow" in plan


def test_only_customers_gone_for_a_year_are_lapsed(spark):
    schema = "CustomerID string, Email string, City string, _ingested_at timestamp"

    def at(day):
        return dt.datetime.fromisoformat(f"{day}T12:00:00+00:00")

    customers = spark.createDataFrame([
        ("C1", "a@x.org", "Leeds", at("2021-01-01")), ("C1", "b@x.org", "York", at("2021-02-01")),
        ("C2", "c@x.org", "Hull", at("2021-01-01")), ("C3", "d@x.org", "Hull", at("2022-06-01")),
        ("C4", "e@x.org", "Bath", at("2022-01-01")), (None, "f@x.org", "Bath", at("2021-01-01"))], schema)
    orders = spark.createDataFrame([("C2", at("2022-05-01")), ("C1", at("2021-03-01")), ("C9", at("2020-01-01")),
                                    (None, at("2023-01-01"))], "CustomerID string, _ingested_at timestamp")
    lapsed = erasure.lapsed_customers(customers, orders).where("CustomerID is not null")
    assert [r.CustomerID for r in lapsed.collect()] == ["C1"]  # C4 landed exactly a year before
    rows = erasure.without_details(customers, lapsed).collect()
    assert sorted((r.City, r.Email) for r in rows if r.CustomerID == "C1") == [("Leeds", None), ("York", None)]
    assert all(r.Email for r in rows if r.CustomerID != "C1") and len(rows) == 6


def test_erased_details_are_in_no_new_layer_and_sales_stay(spark, tiny_dir):
    b = shared_build(spark, tiny_dir)
    lapsed = erasure.lapsed_customers(b.bronze("customers"), b.bronze("orders"), days=100)
    erased = b.with_customers(erasure.without_details(b.bronze("customers"), lapsed))
    gone = lapsed.select("CustomerID")
    assert gone.count() > 0
    for layer in (erased.bronze("customers"), erased.silver_customers(), erased.customer_history(),
                  erased.dim_customer().withColumnRenamed("CustomerID_BK", "CustomerID")):
        left = layer.join(gone, "CustomerID").where(" or ".join(f"{c} is not null" for c in erasure.PERSONAL_COLUMNS))
        assert left.isEmpty()
    before, after = (x.analytics_facts().drop("CustomerName") for x in (b, erased))
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    again = erasure.lapsed_customers(erased.bronze("customers"), b.bronze("orders"), days=100)
    assert again.exceptAll(lapsed).isEmpty() and lapsed.exceptAll(again).isEmpty()
