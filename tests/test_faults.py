"""Fault injection is repeatable, hits about the asked share and damages only what it should."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starmart.functions import iso_date
from starmart.operators import faults
from starmart.operators.merge import recovered_date


@pytest.fixture(scope="module")
def orders(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/bronze_orders.parquet")


@pytest.fixture(scope="module")
def customers(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/bronze_customers.parquet")


def _within(hits, n, rate, sigmas=5.0):
    return abs(hits - n * rate) <= sigmas * math.sqrt(n * rate * (1 - rate)) + 1


def test_same_seed_same_result_whatever_the_partitioning(orders):
    a = sorted(tuple(r) for r in faults.negate_quantities(orders, rate=0.2, seed=7).collect())
    b = sorted(tuple(r) for r in faults.negate_quantities(orders.repartition(5), rate=0.2, seed=7).collect())
    c = sorted(tuple(r) for r in faults.negate_quantities(orders, rate=0.2, seed=8).collect())
    assert a == b
    assert a != c


def test_negate_quantities_rate_and_sign(orders):
    out = faults.negate_quantities(orders, rate=0.1, seed=3)
    n = out.count()
    flipped = out.where(F.col("quantity") != F.col("quantity_before"))
    assert flipped.where(F.col("quantity") != -F.col("quantity_before")).count() == 0
    assert _within(flipped.count(), n, 0.1)


def test_corrupt_dates_leave_only_recoverable_or_junk_text(orders):
    out = faults.corrupt_dates(orders, rate=0.3, seed=5)
    hit = out.where(iso_date("order_date_text").isNull())
    n = out.count()
    assert _within(hit.count(), n, 0.3)
    kept = out.where(iso_date("order_date_text").isNotNull())
    assert kept.where(iso_date("order_date_text") != F.col("date_before")).count() == 0
    layouts = hit.where(~F.col("order_date_text").isin(*faults.DATE_WORDS)
                        & ~F.col("order_date_text").rlike(r"^[0-9]{9}$|^[0-9]{1,8}$"))
    wrong = layouts.where(recovered_date(F.col("order_date_text")) != F.col("date_before"))
    assert wrong.count() == 0


def test_inject_missing_uses_only_placeholder_tokens(customers):
    out = faults.inject_missing(customers, rate=0.25, seed=1)
    changed = out.where(~F.col("value").eqNullSafe(F.col("value_before")))
    assert changed.where(~F.col("value").isin(*faults.MISSING_TOKENS)).count() == 0
    assert _within(out.where(F.col("value").isin(*faults.MISSING_TOKENS)
                             & ~F.col("value_before").isin(*faults.MISSING_TOKENS)).count(),
                   out.count(), 0.25, sigmas=8)


def test_inject_duplicates_adds_exact_copies_at_most_once(spark):
    # Made-up rows with repeats, so equal rows are drawn by occurrence.
    rows = [(f"O{i % 500}", str(i % 3)) for i in range(4000)]
    df = spark.createDataFrame(rows, "OrderID string, Quantity string")
    out = faults.inject_duplicates(df, rate=0.2, seed=9)
    extra = out.count() - df.count()
    assert _within(extra, df.count(), 0.2)
    before = dict(((r.OrderID, r.Quantity), r["count"]) for r in df.groupBy(*df.columns).count().collect())
    after = dict(((r.OrderID, r.Quantity), r["count"]) for r in out.groupBy(*df.columns).count().collect())
    assert set(after) == set(before)
    assert all(before[k] <= after[k] <= 2 * before[k] for k in before)
    again = faults.inject_duplicates(df.repartition(7), rate=0.2, seed=9)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in out.collect())


def test_rows_are_dealt_out_before_identical_ones_are_counted(spark):
    out = faults.inject_duplicates(spark.range(100).select((F.col("id") % 40).alias("a")), rate=0.5)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


def test_markup_and_emoji_wrap_only_hit_rows(spark, small_dir):
    products = spark.read.parquet(f"{small_dir}/bronze_products.parquet")
    marked = faults.inject_markup(products, rate=0.5, seed=2)
    changed = marked.where(~F.col("brand").eqNullSafe(F.col("brand_before")))
    bad = changed.where(F.col("brand") != F.concat(F.lit("<b>"), F.coalesce("brand_before", F.lit("")),
                                                      F.lit("</b>")))
    assert bad.count() == 0 and changed.count() > 0
    emoji = faults.inject_emoji(products, rate=0.5, seed=2)
    tagged = emoji.where(F.col("brand").endswith(faults.BRAND_EMOJI))
    assert tagged.count() > 0
