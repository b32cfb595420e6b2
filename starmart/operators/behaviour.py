"""How customers buy: scores to choose whom to address, and how many come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ranking import rank_within
from starmart.schemas import MONEY_SUM
from starmart.sources.workspace import materialize

GRADES = 5


def order_day(date_key: str = "DateKey") -> Column:
    """The date that a yyyyMMdd key stands for."""
    k = F.col(date_key)
    return F.make_date(F.floor(k / 10000).cast("int"), F.floor(k / 100).cast("int") % 100, k % 100)


def grade_bounds(df: DataFrame, measures: dict[str, Column], grades: int = GRADES) -> dict[str, list]:
    """For each measure, the values that a row must exceed to be graded 2, 3, ... ``grades``.

    A row's grade is 1 + floor(``grades`` x b / n), with b the rows of n
    that are strictly worse.  So it is above g exactly if its value exceeds
    the one at place ceil(g x n / ``grades``) in ascending order.  One
    distributed sort places the values of all measures, and only these few
    come back.  Measures are numbers; NULL must not occur.
    """
    n = df.count()
    places = [-(-g * n // grades) for g in range(1, grades)]
    entries = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), c.cast(MONEY_SUM).alias("value"))
                                  for m, c in measures.items()])).alias("e")
    ranked = rank_within(df.select(entries).select("e.*"), "measure", list(measures), [F.col("value").asc()], "place")
    found = {(r["measure"], r["place"]): r["value"] for r in ranked.where(F.col("place").isin(places)).collect()}
    return {m: [found[m, p] for p in places] if n else [] for m in measures}


def customer_segments(fact: DataFrame, customers: DataFrame, grades: int = GRADES) -> DataFrame:
    """Each buying customer's last order, orders and revenue, each graded from 1 to ``grades``, best last.

    Equal values have equal grades.  Undated lines count as orders; a
    customer without any dated line is the least recent.
    """
    bought = fact.groupBy("CustomerKey").agg(
        F.max(order_day()).alias("last_order"), F.count(F.lit(1)).alias("orders"),
        F.sum("Revenue").cast(MONEY_SUM).alias("revenue"))
    bought = materialize(bought, "bought")
    day = F.coalesce(F.unix_date("last_order"), F.lit(-(1 << 31)))
    measures = {"recency": day, "frequency": F.col("orders"), "monetary": F.col("revenue")}
    bounds = grade_bounds(bought, measures, grades)

    def grade(name: str) -> Column:
        passed = F.lit(1)
        for bound in bounds[name]:
            passed = passed + (measures[name].cast(MONEY_SUM) > F.lit(bound)).cast("int")
        return passed.cast("int").alias(name)

    names = customers.select("CustomerKey", F.col("CustomerID_BK").alias("customer_id"))
    return bought.join(names, "CustomerKey").select("customer_id", "last_order", "orders", "revenue", *map(grade, measures))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Per month of first purchase and month since, how many of its customers bought, and for how much.

    Undated lines are left out.  Lines are first added up per customer and
    month, so a customer with very many lines is a few rows when their first
    month is looked up.
    """
    month = F.trunc(order_day(), "month").alias("month")
    active = (fact.where(F.col("DateKey").isNotNull()).groupBy("CustomerKey", month)
                  .agg(F.sum("Revenue").cast(MONEY_SUM).alias("revenue")))
    placed = active.withColumn("cohort", F.min("month").over(Window.partitionBy("CustomerKey")))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = placed.groupBy("cohort", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    # All of a cohort's customers buy in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        "cohort", "months_since", "cohort_size", "customers",
        (F.lit(100.0) * F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue")
