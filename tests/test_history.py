"""Histories, sales as ordered, restatements and customer measures, with values worked out by hand or by plain code.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starmart.operators import behaviour, clean, history, merge, quality, restate, star
from starmart.plans import queries as q
from starmart.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS, PRODUCT_V2_ALIASES


def at(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T{hour:02}:00:00+00:00")


def raw(spark, columns, rows, shuffle=True):
    """``rows`` of (landing time, {column: value}), every other column NULL."""
    schema = ", ".join(f"{c} string" for c in columns) + ", _source_file string, _ingested_at timestamp"
    data = [tuple(values.get(c) for c in columns) + (values.get("file", "f"), t) for t, values in rows]
    df = spark.createDataFrame(data, schema)
    return df.orderBy(F.xxhash64(*columns, "_ingested_at")).repartition(3) if shuffle else df


CUSTOMERS = [
    (at("2022-01-05"), {"CustomerID": "C1", "City": "Leeds", "Email": "A@x.org"}),
    (at("2022-01-05"), {"CustomerID": "C1", "City": "Leeds", "Email": "A@x.org"}),
    (at("2022-02-01"), {"CustomerID": "C1", "City": "Leeds", "Email": " a@X.org "}),  # differs in case and spaces only
    (at("2022-03-01"), {"CustomerID": "C1", "City": "York", "Email": "a@x.org"}),
    (at("2022-03-01", 15), {"CustomerID": "C1", "City": "Hull", "Email": "a@x.org"}),
    (at("2022-05-01"), {"CustomerID": "C1", "City": "Leeds", "Email": "a@x.org"}),  # back to earlier values
    (at("2022-04-01"), {"CustomerID": "C2", "City": None}),
    (at("2022-04-01"), {"CustomerID": ""}),
]
PRODUCTS = [
    (at("2022-01-01"), {"ProductID": "P1", "Category": "Toys", "CostPrice": "4", "SellingPrice": "10"}),
    (at("2022-03-10"), {"ProductID": "P1", "Category": "Toys", "CostPrice": "4", "SellingPrice": "One Hundred"}),
    (at("2022-04-10"), {"ProductID": "P1", "Category": "Games", "CostPrice": "5", "SellingPrice": "12"}),
    (at("2022-03-15"), {"ProductID": "P2", "Category": "Books", "CostPrice": "9", "SellingPrice": "8"}),
]
LATER_FEED = [(at("2022-04-10"), {"product_id": "P1", "category": "Hobby", "cost_price": "5", "sell_price": "11"})]


def order(n, customer, product, quantity, day):
    return dict(zip(ORDER_COLUMNS, (n, customer, product, quantity, day, "Shipped", "Card")))


ORDERS = [
    (at("2022-01-31"), order("O1", "C1", "P1", "2", "2022-01-02")),
    (at("2022-02-20"), order("O1", "C1", "P1", "2", "2022-01-02")),  # delivered again
    (at("2022-03-02"), order("O2", "C1", "P1", "1", "2022-03-01")),
    (at("2022-03-20"), order("O3", "C1", "P1", "3", "2022-03-12")),
    (at("2022-04-12"), order("O4", "C1", "P1", "1", "2022-04-10")),
    (at("2022-03-20"), order("O5", "C2", "P2", "1", "2022-03-19")),  # its customer lands in April
    (at("2022-05-02"), order("O6", "C1", "P1", "1", "Yesterday")),
    (at("2022-05-02"), order("O7", "C9", "P1", "1", "2022-01-02")),
    (at("2022-05-02"), order("O8", "C1", "P1", "0", "2022-01-02")),
]


@pytest.fixture(scope="module")
def feeds(spark):
    return {"customers": raw(spark, CUSTOMER_COLUMNS, CUSTOMERS), "products": raw(spark, PRODUCT_COLUMNS, PRODUCTS),
            "later": raw(spark, tuple(PRODUCT_V2_ALIASES), LATER_FEED), "orders": raw(spark, ORDER_COLUMNS, ORDERS)}


def test_versions_follow_real_changes_only(feeds):
    rows = history.customer_history(feeds["customers"]).orderBy("CustomerID", "version").collect()
    got = [(r.CustomerID, r.version, r.City, r.valid_from.astimezone(dt.UTC), r.valid_to and r.valid_to.astimezone(dt.UTC)) for r in rows]
    assert got == [
        ("C1", 1, "Leeds", at("2022-01-05"), at("2022-03-01")),
        ("C1", 2, "York", at("2022-03-01"), at("2022-03-01", 15)),
        ("C1", 3, "Hull", at("2022-03-01", 15), at("2022-05-01")),
        ("C1", 4, "Leeds", at("2022-05-01"), None),
        ("C2", 1, None, at("2022-04-01"), None),
    ]


def test_current_versions_are_the_silver_customers(spark, tiny_dir):
    now = q.customer_history(spark, tiny_dir).where("valid_to is null").select(*CUSTOMER_COLUMNS)
    silver = q.silver_customers(spark, tiny_dir)
    assert now.exceptAll(silver).isEmpty() and silver.exceptAll(now).isEmpty()


def test_the_later_feed_wins_at_equal_times(feeds):
    rows = history.product_history(feeds["products"], feeds["later"]).where("ProductID = 'P1'").orderBy("version").collect()
    assert [(r.Category, r.SellingPrice) for r in rows] == [("Toys", D("10.00")), ("Toys", None), ("Hobby", D("11.00"))]


def test_lines_take_the_version_of_their_day(feeds):
    fact = history.fact_sales_as_ordered(clean.silver_orders(feeds["orders"]), history.customer_history(feeds["customers"]),
                                         history.product_history(feeds["products"], feeds["later"]))
    got = {r.OrderID: (r.customer_version, r.product_version, r.City, r.Revenue, r.Profit) for r in fact.collect()}
    assert fact.count() == len(got) and got == {
        "O1": (1, 1, "Leeds", D("20.00"), D("12.00")),  # before the customer was known: the first version
        "O2": (3, 1, "Hull", D("10.00"), D("6.00")),  # of two versions that day, the last
        # O3 falls to the version without a readable price.
        "O4": (3, 3, "Hull", D("11.00"), D("6.00")),
        "O5": (1, 1, None, D("8.00"), D("-1.00")),
        "O6": (4, 3, "Leeds", D("11.00"), D("6.00")),  # undated: the current versions
    }


def test_a_newer_record_leaves_older_dated_lines_alone(spark, feeds):
    orders, customers = clean.silver_orders(feeds["orders"]), history.customer_history(feeds["customers"])
    newer = raw(spark, PRODUCT_COLUMNS, [(at("2022-04-11"), {"ProductID": "P1", "CostPrice": "1", "SellingPrice": "99"})])

    def revenue(*products):
        fact = history.fact_sales_as_ordered(orders, customers, history.product_history(*products))
        return {r.OrderID: r.Revenue for r in fact.collect()}

    before, after = revenue(feeds["products"]), revenue(feeds["products"], newer)
    assert {k for k in after if after[k] != before.get(k)} == {"O6"}


def _rebuilt(feeds, first, last):
    """Every month end's totals from a full build of what had landed by then."""
    out, before = [], {}
    for number in range(first.year * 12 + first.month, last.year * 12 + last.month + 1):
        end = dt.datetime(number // 12, number % 12 + 1, 1, tzinfo=dt.UTC)
        landed = {k: v.where(F.col("_ingested_at") < F.lit(end)) for k, v in feeds.items()}
        orders = clean.silver_orders(landed["orders"])
        lines = star.line_measures(orders.join(clean.silver_products(landed["products"]), "ProductID")
                                   .join(clean.silver_customers(landed["customers"]).select("CustomerID"), "CustomerID"))
        sums = (lines.where("Revenue is not null and Cost is not null").groupBy(F.trunc("OrderDate", "month").alias("m"))
                     .agg(F.count("*"), F.sum("Quantity"), F.sum("Revenue"), F.sum("Profit")).collect())
        snapshot = dt.date((number - 1) // 12, (number - 1) % 12 + 1, 1)
        out += [(snapshot, *r, r[3] - before.get(r.m, 0)) for r in sums]
        before = {r.m: r[3] for r in sums}
    return sorted(out, key=str)


def test_restatements_equal_a_rebuild_at_every_month_end(feeds):
    three = {k: feeds[k] for k in ("orders", "products", "customers")}
    got = restate.monthly_restatements(**three).collect()
    assert sorted(map(tuple, got), key=str) == _rebuilt(three, dt.date(2022, 1, 1), dt.date(2022, 5, 1))


def test_restatements_end_at_the_sales_fact(spark, tiny_dir):
    last = q.monthly_restatements(spark, tiny_dir).orderBy(F.desc("snapshot_month")).first().snapshot_month
    got = q.monthly_restatements(spark, tiny_dir).where(F.col("snapshot_month") == last).agg(F.sum("lines"), F.sum("revenue")).first()
    assert tuple(got) == tuple(q.fact_sales(spark, tiny_dir).agg(F.count("*"), F.sum("Revenue")).first())


@pytest.mark.parametrize("n, kinds", [(1, 1), (4, 3), (5, 5), (23, 4), (100, 100)])
def test_grades_count_the_strictly_worse(spark, n, kinds):
    values = [(i * 7) % kinds - 2 for i in range(n)]
    bounds = behaviour.grade_bounds(spark.createDataFrame([(v,) for v in values], "v long"), {"v": F.col("v")})["v"]
    for v in values:
        assert 1 + sum(v > b for b in bounds) == 1 + 5 * sum(w < v for w in values) // n


def test_retention_adds_up(spark, tiny_dir):
    rows = q.cohort_retention(spark, tiny_dir).collect()
    fact = q.fact_sales(spark, tiny_dir).where("DateKey is not null")
    assert sum(r.revenue for r in rows) == fact.agg(F.sum("Revenue")).first()[0]
    assert all(r.customers == r.cohort_size for r in rows if r.months_since == 0)
    assert sum(r.customers for r in rows if r.months_since == 0) == fact.select("CustomerKey").distinct().count()


def test_every_landed_row_has_one_fate(spark, tiny_dir):
    rows = [r.asDict() for r in q.audit_landing_files(spark, tiny_dir).collect()]
    fates = ("missing_key", "bad_quantity", "duplicates", "unknown_product", "unknown_customer", "unpriced", "in_fact")
    assert all(sum(r[f] for f in fates) == r["landed"] for r in rows)
    total = Counter()
    for r in rows:
        total.update({f: r[f] for f in fates})
    assert total["in_fact"] == q.fact_sales(spark, tiny_dir).count()
    lost = Counter(r.reason for df in (q.order_rejects, q.fact_rejects) for r in df(spark, tiny_dir).collect())
    assert lost == Counter({f.replace("duplicates", quality.DUPLICATE): n for f, n in total.items() if f != "in_fact" and n})


def test_the_earliest_copy_is_the_one_kept(spark, feeds):
    copies = raw(spark, ORDER_COLUMNS, [(at("2022-02-02"), order("O1", "C1", "P1", "2", "2022-01-02") | {"file": "late"}),
                                        (at("2022-02-01"), order("O1", "C1", "P1", "2", "2022-01-02") | {"file": "early"})])
    got = quality.audit_landing_files(copies, star.dim_product(clean.silver_products(feeds["products"])),
                                      star.dim_customer(clean.silver_customers(feeds["customers"])))
    assert {(r.source_file, r.duplicates, r.in_fact) for r in got.collect()} == {("late", 1, 0), ("early", 0, 1)}


def test_latest_order_rows_are_found_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(merge, "ROWS_PER_TASK", 100)
    # Made-up rows: 300 orders, each sent three times with a growing quantity.
    rows = spark.range(900).selectExpr(
        "concat('O', id % 300) as OrderID", "'C1' as CustomerID", "'P1' as ProductID", "cast(id div 300 + 1 as string) as Quantity",
        "'2024-01-01' as OrderDate", "'Shipped' as Status", "'Cash' as PaymentMethod", "timestamp_seconds(id) as _ingested_at")
    got = merge.current_order_lines(rows)
    assert [r.Quantity for r in got.collect()] == [3] * 300
    assert "REPARTITION_BY_NUM" in got._jdf.queryExecution().executedPlan().toString()
