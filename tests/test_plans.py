"""Physical plans stay in the JVM, reach the scan with filters and read only needed columns."""

from __future__ import annotations

import pytest

from starmart.operators import report
from starmart.plans.build import shared_build

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def facts(spark, tiny_dir):
    return shared_build(spark, tiny_dir).analytics_facts()


REPORTS = {
    "kpis": lambda f: report.kpi_summary(f, {"Category": "Toys", "Year": 2024}),
    "brands": lambda f: report.ranked_breakdown(f, "Brand", "Profit", 10, {"Category": "Toys"}),
    "customers": lambda f: report.top_customers(f, "Revenue", 10, {"Category": "Toys"}),
    "trend": lambda f: report.monthly_trend(f, "Quantity", {"Category": "Toys"}),
    "cube": lambda f: report.report_cube(f, {"Category": "Toys"}),
    "status": lambda f: report.by_status(f, {"Category": "Toys"}),
    "share": lambda f: report.share_of_total(f, "City", "Revenue", None, {"Category": "Toys"}),
    "series": lambda f: report._series_sums(report.select_lines(f, {"Category": "Toys"}), "Revenue",
                                            ["brand", "customer", "month"]),
    "executive": lambda f: report.executive_report(f, "Revenue", {"Category": "Toys"}),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_reports_run_without_python(facts, name):
    plan = _plan(REPORTS[name](facts))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_filters_reach_the_scan(facts, name):
    plan = _plan(REPORTS[name](facts))
    pushed = [line[line.index("PushedFilters"):].split("]")[0] for line in plan.split("\n")
              if "PushedFilters" in line and "Category#" in line]
    assert pushed and all("EqualTo(Category,Toys)" in p for p in pushed)


def test_top_k_reads_only_needed_columns(facts):
    plan = _plan(report.ranked_breakdown(facts, "Brand", "Revenue", 10))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "Brand" in schema and "Revenue" in schema
    assert "City" not in schema and "CustomerName" not in schema
    assert "TakeOrderedAndProject" in plan


def test_layer_builds_run_without_python(spark, tiny_dir):
    b = shared_build(spark, tiny_dir)
    from starmart.operators import clean, star
    plans = [_plan(clean.silver_orders(b.bronze("orders"))),
             _plan(clean.silver_customers(b.bronze("customers"))),
             _plan(star.fact_sales(b.silver_orders(), b.dim_product(), b.dim_customer(), b.dim_date())),
             _plan(star.analytics_facts(b.fact_sales(), b.dim_product(), b.dim_customer(), b.dim_date()))]
    for plan in plans:
        assert not [n for n in PYTHON_NODES if n in plan]
