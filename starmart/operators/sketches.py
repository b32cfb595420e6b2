"""A small summary table that answers the headline KPIs for any filter selection.

Order lines are added up for every combination of the report's filters that
occurs.  Distinct customers and products cannot be added up, so each row
keeps a HyperLogLog sketch of both.  Sketches merge without loss: a customer
found in many rows, or on many days, still counts once.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.report import kpi_ratios, select_lines
from starmart.operators.spread import common_keys, join_spread
from starmart.schemas import FILTER_COLUMNS, MONEY_SUM

# 2**14 registers: estimates are within 2.5% of the exact count 99 times in 100.
PRECISION = 14
SKETCHES = {"customer_sketch": "customers", "product_sketch": "products"}
TOTALS = ("revenue", "profit", "quantity", "orders")


def _totals(revenue: str, profit: str, quantity: str, orders: Column) -> list[Column]:
    return [*[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(n) for c, n in ((revenue, "revenue"), (profit, "profit"))],
            F.coalesce(F.sum(quantity), F.lit(0)).cast("bigint").alias("quantity"), orders.cast("bigint").alias("orders")]


def _merged() -> list[Column]:
    return [*_totals("revenue", "profit", "quantity", F.coalesce(F.sum("orders"), F.lit(0))),
            *[F.hll_union_agg(s).alias(s) for s in SKETCHES]]


def with_business_keys(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Analytics lines with the ``CustomerID`` and ``ProductID`` of their surrogate keys."""
    common, by = common_keys(facts, ["CustomerKey", "ProductKey"]), F.struct(*facts.columns)
    lines = join_spread(facts, customers.select("CustomerKey", F.col("CustomerID_BK").alias("CustomerID")),
                        "CustomerKey", common["CustomerKey"], by=by)
    return join_spread(lines, products.select("ProductKey", F.col("ProductID_BK").alias("ProductID")),
                       "ProductKey", common["ProductKey"], by=by)


def sketch_selections(facts: DataFrame) -> DataFrame:
    """One row per combination of the filter columns, NULL being a value of its own, with totals and sketches.

    ``facts`` are analytics lines with the business keys ``CustomerID`` and
    ``ProductID``, which stay the same from build to build.
    """
    return facts.groupBy(*FILTER_COLUMNS).agg(
        *_totals("Revenue", "Profit", "Quantity", F.count(F.lit(1))),
        F.hll_sketch_agg("CustomerID", PRECISION).alias("customer_sketch"),
        F.hll_sketch_agg("ProductID", PRECISION).alias("product_sketch"))


def merge_selections(*summaries: DataFrame) -> DataFrame:
    """The summary of all lines that the given summaries cover; no line may be in two of them."""
    rows = summaries[0]
    for other in summaries[1:]:
        rows = rows.unionByName(other)
    return rows.groupBy(*FILTER_COLUMNS).agg(*_merged())


def with_estimates(summary: DataFrame) -> DataFrame:
    """The summary with its sketches read out as numbers of customers and products."""
    return summary.select(*FILTER_COLUMNS, *TOTALS,
                          *[F.hll_sketch_estimate(s).cast("double").alias(n) for s, n in SKETCHES.items()])


def sketched_kpis(summary: DataFrame, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """The headline KPIs of a selection, from the summary alone; customers and products are estimates."""
    merged = select_lines(summary, filters).agg(*_merged(), F.count_distinct("City").alias("cities"))
    counts = [F.coalesce(F.hll_sketch_estimate(s), F.lit(0)).cast("bigint").alias(n) for s, n in SKETCHES.items()]
    return kpi_ratios(merged.select(*TOTALS, *counts, "cities"))
