"""Every check passes on clean tables and is shown to fail on a table that breaks it."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starmart.operators import gate, quality
from starmart.plans.build import shared_build

FACT_DDL = "CustomerKey bigint, ProductKey bigint, Revenue decimal(18,2)"


def _products(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "ProductKey bigint")


def test_gate_passes_on_the_built_star(spark, tiny_dir):
    b = shared_build(spark, tiny_dir)
    rows = gate.enforce(gate.gold_checks(b.fact_sales(), b.dim_product()))
    assert all(ok for _, _, ok in rows)


@pytest.mark.parametrize("fact_rows, product_keys, failing", [
    ([(1, None, Decimal("5.00"))], [1, 2], "check_not_null"),
    ([(1, 1, None)], [1], "check_not_null"),
    ([(1, 1, Decimal("0.00"))], [1], "check_positive"),
    ([(1, 1, Decimal("-3.00"))], [1], "check_positive"),
    ([(1, 1, Decimal("5.00"))], [1, 1, 2], "check_unique"),
    ([(1, 1, Decimal("5.00"))], [None, None], "check_unique"),
])
def test_gate_stops_publication(spark, fact_rows, product_keys, failing):
    fact = spark.createDataFrame(fact_rows, FACT_DDL)
    checks = gate.gold_checks(fact, _products(spark, product_keys))
    with pytest.raises(gate.QualityGateError, match=failing):
        gate.enforce(checks)


def test_check_references_counts_orphans(spark):
    orders = spark.createDataFrame([("C1", "P1"), ("C9", "P1"), ("C1", "P9"), ("C9", "P9")],
                                   "CustomerID string, ProductID string")
    customers = spark.createDataFrame([("C1",)], "CustomerID string")
    products = spark.createDataFrame([("P1",)], "ProductID string")
    got = {r.check: (r.child_rows, r.orphans, r.passed)
           for r in quality.check_references(orders, customers, products).collect()}
    assert got == {"orders_customer": (4, 2, False), "orders_product": (4, 2, False)}


def test_duplicate_keys_counts_copies_and_versions(spark):
    rows = [("K1", "a"), ("K1", "a"), ("K1", "b"), ("K2", "a"), (None, "a"), (None, "a")]
    df = spark.createDataFrame(rows, "id string, v string")
    got = [tuple(r) for r in quality.duplicate_keys(df, "t", "id", ["id", "v"]).collect()]
    assert got == [("t", "K1", 3, 2)]


def test_validate_schema_flags_missing_columns_and_bad_values(spark):
    raw = spark.createDataFrame(
        [("1", "2024-01-31"), (" 7 ", "2024-02-30"), ("3.0", "31/01/2024"), ("x", None), (None, "2024-1-5")],
        "Quantity string, OrderDate string")
    got = {r.column: (r.missing, r.bad_values) for r in quality.validate_schema(
        raw, "orders", ["Quantity", "OrderDate", "Status"],
        {"Quantity": "int", "OrderDate": "date"}).collect()}
    assert got == {"Quantity": (False, 2), "OrderDate": (False, 3), "Status": (True, 0)}


def test_explode_counts_spreads_large_groups(spark):
    groups = spark.createDataFrame([("hot", 2500), ("cold", 1), ("none", 0)], "k string, n bigint")
    out = quality.explode_counts(groups, groups.n, chunk=100, with_index="i")
    counts = dict(out.groupBy("k").count().collect())
    assert counts == {"hot": 2500, "cold": 1}
    assert sorted(r.i for r in out.where("k = 'hot'").collect()) == list(range(1, 2501))


def test_failed_gate_leaves_the_published_table_unchanged(spark, edge_dir, tmp_path):
    import datetime as dt

    from starmart.plans import refresh

    lake = str(tmp_path / "lake")
    first = dict(tuple(r) for r in refresh.refresh_all(spark, edge_dir, lake).collect())
    published = refresh.Lake(spark, lake).table("analytics_facts")
    version, rows = published.latest_version(), published.latest().count()
    assert rows == first["analytics_facts"]

    # Made-up feed: a product sold for nothing, so one fact line has revenue 0.
    bad = str(tmp_path / "bad")
    stamp = dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc)
    for table in ("bronze_customers", "bronze_products", "bronze_products_v2", "bronze_orders"):
        df = spark.read.parquet(f"{edge_dir}/{table}.parquet")
        extra = {
            "bronze_products": [("P5", "Toys", "Free", "1.00", "0.00", None, None, "p.csv", stamp)],
            "bronze_orders": [("O10", "C1", "P5", "1", "2024-03-05", "Delivered", "Credit Card", "o.csv", stamp)],
        }.get(table, [])
        if extra:
            df = df.unionByName(spark.createDataFrame(extra, df.schema))
        df.write.parquet(f"{bad}/{table}.parquet")
    with pytest.raises(gate.QualityGateError, match="check_positive=1"):
        refresh.refresh_all(spark, bad, lake)
    assert published.latest_version() == version
    assert published.latest().count() == rows
