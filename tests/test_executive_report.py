"""The one-pass executive report equals the separate KPI, breakdown, top-ten, status and trend operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators import report
from starmart.plans.build import shared_build

KPI_NAMES = ("revenue", "profit", "orders", "customers", "products", "aov", "margin", "cities")


def _expected(facts, metric, filters):
    rows = []
    k = report.kpi_summary(facts, filters).first()
    rows += [("kpi", None, n, float(k[n]), None) for n in KPI_NAMES]
    for section, dim, limit in (("brand", "Brand", 10), ("category", "Category", None),
                                ("city", "City", 10), ("gender", "Gender", None),
                                ("payment", "PaymentMethod", None), ("customer_name", "CustomerName", 10)):
        for r in report.ranked_breakdown(facts, dim, metric, limit, filters).collect():
            rows.append((section, r["rank"], r.label, float(r.value), r.orders))
    for r in report.top_customers(facts, metric, 10, filters).collect():
        rows.append(("customer", r["rank"], r.label, float(r.value), r.orders))
    for r in report.by_status(facts, filters).collect():
        rows.append(("status", r["rank"], r.label, r.pct, r.orders))
    trend = report.monthly_trend(facts, metric, filters).collect()
    for i, r in enumerate(trend, start=1):
        rows.append(("month", i, r.month_start.strftime("%Y-%m"), float(r.value), r.orders))
    return rows


def _canon(rows):
    return sorted(((s, r, l, None if v is None else round(v, 6), o) for s, r, l, v, o in rows),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("metric, filters", [
    ("Revenue", None), ("Profit", {"PaymentMethod": "Credit Card"}), ("Quantity", {"Year": 2024}),
])
def test_matches_separate_operators_on_tiny_tables(spark, tiny_dir, metric, filters):
    facts = shared_build(spark, tiny_dir).analytics_facts()
    got = [tuple(r) for r in report.executive_report(facts, metric, filters).collect()]
    assert _canon(got) == _canon(_expected(facts, metric, filters))


def test_matches_separate_operators_on_edge_rows(spark, edge_dir):
    facts = shared_build(spark, edge_dir).analytics_facts()
    got = [tuple(r) for r in report.executive_report(facts, "Revenue").collect()]
    assert _canon(got) == _canon(_expected(facts, "Revenue", None))


def test_empty_selection_gives_zero_kpis_and_no_series(spark, edge_dir):
    facts = shared_build(spark, edge_dir).analytics_facts()
    out = report.executive_report(facts, "Revenue", {"City": "Paris"})
    assert out.where(F.col("section") != "kpi").count() == 0
    assert {r.label: r.value for r in out.collect()}["revenue"] == 0.0
