"""Applying landed days run by run ends where a full build of all rows does.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from starmart.operators import clean, star
from starmart.plans.incremental import IncrementalSales, landed_between
from starmart.plans.refresh import GOLD_TABLES, Lake, refresh_gold, refresh_silver
from starmart.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS
from tests.test_history import at, order, raw

LABELS = ["Year", "Month", "Category", "Brand", "PaymentMethod", "Gender", "Status", "City", "CustomerName", "Revenue",
          "Profit", "Quantity"]


def product(key, cost, price, category="Toys"):
    return {"ProductID": key, "Category": category, "CostPrice": cost, "SellingPrice": price}


PRODUCTS = [
    (at("2023-01-01"), product("P1", "4", "10")),
    (at("2023-01-03"), product("P1", "5", "10")),  # re-priced
    (at("2023-01-01"), product("P2", "1", "2")),
    (at("2023-01-02"), product("P2", "1", "N/A")),  # its lines go ...
    (at("2023-01-04"), product("P2", "1", "3")),  # ... and come back
    (at("2023-01-01"), product("P3", "7", "9")),
    (at("2023-01-04"), product("P3", "7", "9", "Games")),  # another label, the same price
    (at("2023-01-04"), product("P4", "1", "1")),  # after its first line
]
CUSTOMERS = [
    (at("2023-01-01"), {"CustomerID": "C5", "FirstName": "Ann", "City": "Leeds"}),
    (at("2023-01-03"), {"CustomerID": "C5", "FirstName": "Ann", "City": "York"}),  # moved
    (at("2023-01-03"), {"CustomerID": "C1", "FirstName": "Bo", "Gender": "F"}),  # after their first line
]
ORDERS = [
    (at("2023-01-01"), order("O1", "C5", "P1", "1", "2023-01-01")),
    (at("2023-01-01"), order("O2", "C5", "P2", "2", "2023-01-01")),
    (at("2023-01-01"), order("O3", "C1", "P1", "3", "Yesterday")),
    (at("2023-01-02"), order("O4", "C5", "P3", "1", "2022-12-30")),
    (at("2023-01-02"), order("O1", "C5", "P1", "1", "2023-01-01")),  # delivered again
    (at("2023-01-03"), order("O3", "C1", "P1", "3", "bad")),  # equal once the date is read
    (at("2023-01-03"), order("O5", "C1", "P4", "1", "2023-01-02")),
    (at("2023-01-04"), order("O6", "C7", "P1", "1", "2023-01-02")),
    (at("2023-01-05"), order(None, "C5", "P1", "1", "2023-01-02")),
    (at("2023-01-06"), order(None, "C5", "P1", "1", "2023-01-02")),
]


@pytest.fixture(scope="module")
def feeds(spark):
    return {"orders": raw(spark, ORDER_COLUMNS, ORDERS).cache(), "products": raw(spark, PRODUCT_COLUMNS, PRODUCTS).cache(),
            "customers": raw(spark, CUSTOMER_COLUMNS, CUSTOMERS).cache()}


def rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


@pytest.fixture(scope="module")
def rebuilt(feeds):
    orders = clean.silver_orders(feeds["orders"])
    goods, people = star.dim_product(clean.silver_products(feeds["products"])), star.dim_customer(clean.silver_customers(feeds["customers"]))
    dates = star.dim_date(orders)
    lines = star.priced_lines(orders, goods, people, dates).where("Revenue is not null and Cost is not null")
    return (rows(lines, [*ORDER_COLUMNS, "Revenue", "Cost", "Profit"]),
            rows(star.analytics_facts(star.fact_sales(orders, goods, people, dates), goods, people, dates), LABELS))


@pytest.mark.parametrize("days", [[6], [2, 3, 6], [1, 2, 3, 4, 5, 6]])
def test_any_grouping_of_days_equals_a_full_build(spark, feeds, rebuilt, tmp_path, days):
    sales, keys = IncrementalSales(spark, str(tmp_path)), {}
    for day in days:
        assert sales.apply(**feeds, until=dt.date(2023, 1, day))
        now = {r.CustomerID: r.CustomerKey for r in sales.store.read("silver_customers").collect()}
        assert keys.items() <= now.items()
        keys = now
    assert not sales.apply(**feeds)
    assert (rows(sales.fact_sales(), [*ORDER_COLUMNS, "Revenue", "Cost", "Profit"]), rows(sales.analytics_facts(), LABELS)) == rebuilt


def test_products_never_move_order_lines_between_tasks(spark, feeds, tmp_path, monkeypatch):
    sales, plans = IncrementalSales(spark, str(tmp_path)), []
    add = sales._add
    monkeypatch.setattr(sales, "_add", lambda name, run, df, *folders: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or add(name, run, df, *folders))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for day in (3, 6):
            sales.apply(**feeds, until=dt.date(2023, 1, day))
        plans.append(sales.fact_sales()._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Silver, fact and analytics rows of two runs, then the fact as read: only labels of customers need a shuffle.
    assert [plan.count("SortMergeJoin") for plan in plans] == [0, 0, 1, 0, 0, 1, 0]


def test_rows_of_other_landing_days_are_skipped_by_the_scan(spark, tmp_path):
    times = [None, *(f"2023-01-0{d}T{t}+00:00" for d in (1, 2, 3) for t in ("00:00:00", "23:59:59.999999"))]
    stamps = spark.createDataFrame([(t,) for t in times], "text string").selectExpr("text", "cast(text as timestamp) as _ingested_at")
    stamps.write.parquet(f"{tmp_path}/raw")
    raw_rows, first, second = spark.read.parquet(f"{tmp_path}/raw"), dt.date(2023, 1, 1), dt.date(2023, 1, 2)
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            landed = landed_between(raw_rows, first, second)
            plan = landed._jdf.queryExecution().executedPlan().toString()
            got = [{r.text for r in df.collect()} for df in (landed, landed_between(raw_rows, second, dt.date.max), landed_between(raw_rows, None, first))]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == [set(times[3:5]), set(times[5:]), set(times[1:3])]
        pushed = plan[plan.index("PushedFilters"):]
        assert "GreaterThanOrEqual(_ingested_at" in pushed and "LessThan(" in pushed


def test_earlier_fact_rows_are_searched_once_for_new_labels(spark, feeds, tmp_path, monkeypatch):
    sales, plans = IncrementalSales(spark, str(tmp_path)), {}
    add = sales._add
    monkeypatch.setattr(sales, "_add", lambda name, run, df, *folders: plans.update({
        name: df._jdf.queryExecution().optimizedPlan().toString()}) or add(name, run, df, *folders))
    for day in (2, 6):
        sales.apply(**feeds, until=dt.date(2023, 1, day))
    # Runs are numbered from 0, so the second one reads its own rows of run 1 and none of those before.
    assert re.search(r"run#\d+ = 1\)", plans["analytics_facts"]) and not re.search(r"run#\d+ < 1\)", plans["analytics_facts"])


def test_a_stop_before_publishing_changes_nothing_and_a_rerun_ends_alike(spark, feeds, rebuilt, tmp_path, monkeypatch):
    sales = IncrementalSales(spark, str(tmp_path))
    sales.apply(**feeds, until=dt.date(2023, 1, 2))
    before = rows(sales.fact_sales(), ORDER_COLUMNS)
    with monkeypatch.context() as stopped:
        stopped.setattr(sales.store, "publish", lambda version: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            sales.apply(**feeds, until=dt.date(2023, 1, 4))
    assert rows(sales.fact_sales(), ORDER_COLUMNS) == before and sales.applied_through() == dt.date(2023, 1, 2)
    sales.apply(**feeds)
    assert rows(sales.fact_sales(), [*ORDER_COLUMNS, "Revenue", "Cost", "Profit"]) == rebuilt[0]


def test_gold_tables_are_published_together(spark, edge_dir, tmp_path, monkeypatch):
    lake = Lake(spark, str(tmp_path))
    refresh_silver(spark, edge_dir, lake.root)
    refresh_gold(spark, lake.root)
    before = {name: lake.read(name).inputFiles() for name in GOLD_TABLES}
    with monkeypatch.context() as stopped:
        stopped.setattr(star, "fact_sales", lambda *args: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            refresh_gold(spark, lake.root)
    assert {name: lake.read(name).inputFiles() for name in GOLD_TABLES} == before
    refresh_gold(spark, lake.root)
    assert all(lake.read(name).inputFiles() != before[name] for name in GOLD_TABLES)
