"""What sells next: quantities expected in the coming months, and products bought by the same customers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.alike import alike_by_buyers
from starmart.sources.workspace import materialize

FORECAST_MONTHS = 3
# A product's quantity per line counts as much as the average of all products once it has this many lines.
POOLED_LINES = 100
RECOMMENDED = 10


def month_number(day: dt.date) -> int:
    return day.year * 12 + day.month - 1


def month_start(number: int) -> dt.date:
    return dt.date(number // 12, number % 12 + 1, 1)


def expected_total(units: Mapping[int, int], start: int, month: int) -> float:
    """Units of all products expected in ``month``, from those of the months before ``start``.

    That is the same month's total a year earlier, times the growth from one
    year to the next.  With less than two years of sales no growth is
    assumed, and without that earlier month an average month is expected.
    """
    past = {m: u for m, u in units.items() if m < start}
    if not past:
        return 0.0
    first = min(past)
    if first > month - 12:
        return sum(past.values()) / (start - first)
    last_year = sum(u for m, u in past.items() if m >= start - 12)
    year_before = sum(u for m, u in past.items() if start - 24 <= m < start - 12)
    growth = last_year / year_before if year_before and first <= start - 24 else 1.0
    return past.get(month - 12, 0) * growth


def forecast_demand(fact: DataFrame, products: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Units of each product expected in each of the three months from ``as_of`` on, beside those sold.

    ``as_of`` is the first day of a month, by default two months before the
    month of the latest dated line.  Only lines dated before it are learned
    from, and only products with such a line have rows.  ``actual`` is NULL
    for months after the latest line's.

    One product sells too little in a month to show a season of its own, so
    the season and growth come from all products together.  A product's share
    follows from its number of lines and their quantity, which is pooled with
    the average so that a few bulk orders do not decide it.
    """
    month = (F.floor(F.col("DateKey") / 10000) * 12 + F.floor(F.col("DateKey") / 100) % 100 - 1).cast("int")
    sold = fact.where(F.col("DateKey").isNotNull()).groupBy("ProductKey", month.alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("units"))
    sold = materialize(sold, "sold")
    # One row for each calendar month.
    units = {r["month"]: r["units"] for r in sold.groupBy("month").agg(F.sum("units").alias("units")).collect()}
    last = max(units, default=month_number(dt.date(1970, 3, 1)))
    start = last - 2 if as_of is None else month_number(as_of)
    months = range(start, start + FORECAST_MONTHS)

    past = F.col("month") < start
    known = sold.groupBy("ProductKey").agg(
        F.sum(F.when(past, F.col("lines"))).alias("lines"), F.sum(F.when(past, F.col("units"))).alias("units"),
        *[F.coalesce(F.sum(F.when(F.col("month") == m, F.col("units"))), F.lit(0)).alias(f"sold_{m}") for m in months]
    ).where(F.col("lines") > 0)
    totals = known.agg(F.sum("lines"), F.sum("units")).first()
    average = totals[1] / totals[0] if totals[0] else 0.0
    weight = F.col("lines") * (F.col("units") + F.lit(POOLED_LINES * average)) / (F.col("lines") + POOLED_LINES)
    known = known.withColumn("weight", weight)
    whole = known.agg(F.sum("weight")).first()[0] or 1.0
    rows = F.explode(F.array(*[F.struct(
        F.lit(month_start(m)).alias("month"),
        (F.col("weight") * F.lit(expected_total(units, start, m) / whole)).alias("forecast"),
        (F.col(f"sold_{m}") if m <= last else F.lit(None)).cast("bigint").alias("actual")) for m in months])).alias("r")
    names = products.select("ProductKey", F.col("ProductID_BK").alias("ProductID"))
    return known.select("ProductKey", rows).join(names, "ProductKey").select("ProductID", "r.*")


def bought_together(fact: DataFrame, products: DataFrame, limit: int = RECOMMENDED) -> DataFrame:
    """For each product, the ``limit`` others whose buyers are most alike, among those with two common buyers or more.

    ``likeness`` is the number of customers who bought both, over those who
    bought either; ties go to the smaller product ID.

    One customer, such as a trade account, may have bought nearly everything
    and would make every product a candidate for every other.  As a pair
    needs two common buyers, it has one besides the busiest customer; so
    pairs are looked for without that customer, who is then added to those
    where both products are theirs.
    """
    buys = materialize(fact.select("CustomerKey", "ProductKey").distinct(), "buys")
    busiest = buys.groupBy("CustomerKey").count().orderBy(F.desc("count"), "CustomerKey").first()
    theirs = F.col("CustomerKey") == F.lit(busiest["CustomerKey"] if busiest else None).cast("bigint")
    # Surrogate keys are numbered from 1, so they fit an int, which halves the lists.
    lists = materialize(buys.groupBy("ProductKey").agg(
        F.count(F.lit(1)).alias("buyers"), F.max(theirs.cast("int")).cast("bigint").alias("busy"),
        F.collect_list(F.when(~theirs, F.col("CustomerKey").cast("int"))).alias("customers")).where(F.size("customers") > 0), "buyers")
    # Product keys are numbered in the order of their IDs.
    best = alike_by_buyers(lists, buys.count(), limit)
    names = products.select("ProductKey", F.col("ProductID_BK").alias("ProductID"))
    other_names = products.select(F.col("ProductKey").alias("other"), F.col("ProductID_BK").alias("other_ProductID"))
    return best.join(names, "ProductKey").join(other_names, "other").select(
        "ProductID", "position", "other_ProductID", "both", "likeness")
