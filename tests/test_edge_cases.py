"""The cleaning and report rules on hand-made rows whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators import quality, report, star
from starmart.plans import queries as q
from starmart.plans.build import shared_build


@pytest.fixture(scope="module")
def build(spark, edge_dir):
    return shared_build(spark, edge_dir)


@pytest.fixture(scope="module")
def facts(build):
    return build.analytics_facts()


def test_layer_sizes(build):
    assert build.silver_customers().count() == 4
    assert build.silver_products().count() == 4
    assert build.silver_orders().count() == 7
    assert build.dim_date().count() == 34
    assert build.fact_sales().count() == 4


def test_latest_landing_wins_and_copies_merge(build):
    rows = {r.CustomerID: r for r in build.silver_customers().collect()}
    assert rows["C3"].FirstName == "José"
    assert rows["C10"].FirstName == "N/A"
    assert None not in rows


def test_dense_keys_follow_string_order(build):
    keys = dict(build.dim_customer().select("CustomerID_BK", "CustomerKey").collect())
    assert keys == {"C1": 1, "C10": 2, "C2": 3, "C3": 4}


def test_price_cleaning_drops_sign_and_unreadable_text(build):
    prices = {r.ProductID: (r.CostPrice, r.SellingPrice) for r in build.silver_products().collect()}
    assert prices["P1"] == (Decimal("4.00"), Decimal("10.00"))
    assert prices["P2"] == (Decimal("5.00"), Decimal("20.00"))
    assert prices["P4"][0] is None


def test_non_iso_dates_stay_undated(build):
    o3 = build.silver_orders().where("OrderID = 'O3'").collect()
    assert len(o3) == 1 and o3[0].OrderDate is None


def test_kpis(facts):
    k = report.kpi_summary(facts).first()
    assert (k.revenue, k.profit, k.quantity, k.orders) == (Decimal("85.00"), Decimal("51.00"), 7, 4)
    assert (k.customers, k.products, k.cities) == (4, 3, 3)
    assert k.aov == pytest.approx(21.25)
    assert k.margin == pytest.approx(60.0)


def test_unresolved_counts(facts):
    u = report.unresolved_counts(facts).first()
    assert (u.no_brand, u.no_payment, u.no_gender, u.no_date) == (1, 1, 1, 1)


def test_brand_tie_broken_by_label(facts):
    rows = report.ranked_breakdown(facts, "Brand", "Revenue", limit=10).collect()
    assert [(r["rank"], r.label, r.value, r.orders) for r in rows] == [
        (1, "Acme", Decimal("40.00"), 2), (2, "Bolt", Decimal("40.00"), 1)]


def test_share_of_total(facts):
    shares = {r.label: r.share for r in report.share_of_total(facts, "Brand").collect()}
    assert shares["Acme"] == pytest.approx(4000 / 85)
    assert shares["Bolt"] == pytest.approx(4000 / 85)


def test_monthly_trend_has_no_zero_months(facts):
    rows = report.monthly_trend(facts, "Revenue").collect()
    assert [(r.month_start, r.value) for r in rows] == [
        (dt.date(2024, 1, 1), Decimal("20.00")), (dt.date(2024, 3, 1), Decimal("25.00"))]


def test_customers_by_key_and_by_name(facts):
    by_key = [(r.label, r.value) for r in report.top_customers(facts).collect()]
    assert by_key == [("Customer 2", Decimal("40.00")), ("Ann Lee", Decimal("20.00")),
                      ("Ann Lee", Decimal("20.00")), ("Jos", Decimal("5.00"))]
    by_name = [(r.label, r.value) for r in report.ranked_breakdown(facts, "CustomerName").collect()]
    assert by_name == [("Ann Lee", Decimal("40.00")), ("Jos", Decimal("5.00"))]


def test_city_filter_is_exact_and_search_ignores_case(facts):
    assert report.select_lines(facts, {"City": "Leeds"}).count() == 1
    assert report.city_search(facts, "LEEDS").count() == 2
    assert report.city_search(facts, "Paris").count() == 0
    empty = report.kpi_summary(facts, {"City": "Paris"}).first()
    assert (empty.revenue, empty.orders, empty.customers, empty.aov) == (Decimal("0.00"), 0, 0, 0.0)


def test_report_cube_agrees_with_separate_breakdowns(facts):
    cube = report.report_cube(facts).collect()
    total = [r.revenue for r in cube if r.grouping == "total"]
    assert total == [Decimal("85.00")]
    brands = {r.label: r.revenue for r in cube if r.grouping == "brand"}
    separate = {r.label: r.value for r in report.ranked_breakdown(facts, "Brand").collect()}
    assert {k: v for k, v in brands.items() if k is not None} == separate
    assert sum(brands.values()) == total[0]


def test_rejects_explain_every_dropped_line(spark, edge_dir):
    reasons = {r.OrderID: r.reason for r in q.order_rejects(spark, edge_dir).collect()}
    assert set(reasons) == {"O1", "O3", "O6", "O7"}
    fact_reasons = {r.OrderID: r.reason for r in q.fact_rejects(spark, edge_dir).collect()}
    assert set(fact_reasons) == {"O5", "O8", "O9"}


def test_exports_cover_the_selection(spark, edge_dir, facts):
    exported = q.export_selection(spark, edge_dir)
    assert exported.count() == report.select_lines(facts, {"PaymentMethod": "Credit Card"}).count()


def test_encoded_facts_round_trip(spark, edge_dir, facts):
    coded = q.encoded_facts(spark, edge_dir)
    assert coded.count() == facts.count()
    money = [f.name for f in coded.schema.fields if f.dataType.typeName() not in ("integer", "long", "short", "byte")]
    assert money == []
    total = coded.agg(F.sum([c for c in coded.columns if "revenue" in c.lower()][0])).first()[0]
    assert total == 8500


def test_encoded_profit_floors_losses_unless_asked_not_to(facts):
    from starmart.operators import encode

    floored = encode.encoded_facts(facts).agg(F.sum("profit_pence")).first()[0]
    kept = encode.encoded_facts(facts, floor_losses=False).agg(F.sum("profit_pence")).first()[0]
    assert (floored, kept) == (5400, 5100)


def test_replaced_raw_tables_are_read_again(spark, edge_dir, tmp_path):
    folder = tmp_path / "raw"
    shutil.copytree(edge_dir, folder)
    before = q.silver_products(spark, str(folder)).count()
    assert shared_build(spark, str(folder)) is shared_build(spark, str(folder))
    products = spark.read.parquet(f"{edge_dir}/bronze_products.parquet")
    one = products.where("ProductID is not null").limit(1).collect()
    spark.createDataFrame(one, products.schema).write.mode("overwrite").parquet(f"{folder}/bronze_products.parquet")
    assert before > 1 and q.silver_products(spark, str(folder)).count() == 1


def test_amounts_too_large_to_hold_are_rejected(spark):
    orders = spark.createDataFrame(
        [("O1", "C", "P", 2_000_000_000, None, "Paid", "Cash"), ("O2", "C", "P", 1, None, "Paid", "Cash")],
        "OrderID string, CustomerID string, ProductID string, Quantity int, OrderDate date, Status string, PaymentMethod string")
    products = spark.sql("select 'P' ProductID_BK, 1L ProductKey, 9999999999.00BD SellingPrice, 1.00BD CostPrice")
    customers = spark.sql("select 'C' CustomerID_BK, 1L CustomerKey")
    dates = spark.sql("select date'2024-01-01' Date, 20240101 DateKey")
    kept = star.fact_sales(orders, products, customers, dates).collect()
    rejected = quality.fact_rejects(orders, products, customers).collect()
    assert [r.OrderID_BK for r in kept] == ["O2"]
    assert [(r.OrderID, r.reason) for r in rejected] == [("O1", "unpriced")]


def test_profile_gives_the_build_time(spark, edge_dir):
    first, again = (q.dataset_profile(spark, edge_dir).first() for _ in range(2))
    assert first == again and first.rows == 4
