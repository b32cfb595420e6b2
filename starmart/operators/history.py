"""Versions of records over time, and the version in force on a given day.

A feed sends a customer or product again and again, mostly unchanged.  Its
history keeps one row for each stretch of equal records, with the time from
which and up to which it held.  Sales can then be priced and placed by the
records in force when they were made, whatever has been sent since.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import utc_date
from starmart.operators.clean import clean_customer_rows, clean_product_rows, require_keys
from starmart.operators.merge import conform_products
from starmart.operators.spread import common_keys, join_spread
from starmart.operators.star import line_measures
from starmart.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS


def _changes(records: DataFrame, by: Sequence[str | Column], columns: Sequence[str], at: str) -> DataFrame:
    """The records that differ in ``columns`` from the one before them in their group, and each group's first."""
    values = F.struct(*[F.col(c) for c in columns])
    in_time = Window.partitionBy(*by).orderBy(at)
    # The record before is never null as a struct, so a null marks the first.
    return (records.withColumn("_before", F.lag(values).over(in_time))
                   .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values)).drop("_before"))


def versions(records: DataFrame, key: str, columns: Sequence[str], at: str = "_ingested_at",
             preferred: str | None = None) -> DataFrame:
    """(key, version, valid_from, valid_to, *columns): one row per stretch of equal records of a key.

    Records are taken in order of ``at``, and NULL equals NULL.  Versions
    count from 1; the last one's ``valid_to`` is NULL.  Where several
    records of a key share a time, the one with the largest ``preferred``
    counts, then the largest values.

    Copies are merged before they are shuffled.  Unchanged records of a key
    are then dropped day by day, so that a key sent very often reaches the
    task that numbers its versions with little more than its changes.
    """
    rank = F.col(preferred) if preferred else F.lit(0)
    best = F.max(F.struct(rank.alias("_rank"), *[F.col(c) for c in columns])).alias("_best")
    once = records.groupBy(key, at).agg(best).select(key, at, *[F.col(f"_best.{c}").alias(c) for c in columns])
    daily = _changes(once.withColumn("_day", utc_date(at)), [key, "_day"], columns, at).drop("_day")
    changed = _changes(daily, [key], columns, at)
    in_time = Window.partitionBy(key).orderBy(at)
    return changed.select(F.col(key), F.row_number().over(in_time).alias("version"), F.col(at).alias("valid_from"),
                          F.lead(at).over(in_time).alias("valid_to"), *[F.col(c) for c in columns])


def customer_history(bronze: DataFrame) -> DataFrame:
    """Every version of each customer's cleaned record; the current ones are the silver customers."""
    rows = clean_customer_rows(require_keys(bronze, ["CustomerID"]))
    return versions(rows, "CustomerID", CUSTOMER_COLUMNS[1:])


def product_history(*feeds: DataFrame) -> DataFrame:
    """Every version of each product's cleaned record over all feeds; at equal times a later feed's record counts."""
    rows = None
    for number, feed in enumerate(feeds):
        part = conform_products(feed).withColumn("_feed", F.lit(number))
        rows = part if rows is None else rows.unionByName(part)
    rows = clean_product_rows(require_keys(rows, ["ProductID"]))
    return versions(rows, "ProductID", PRODUCT_COLUMNS[1:], preferred="_feed")


def in_force(lines: DataFrame, history: DataFrame, key: str, day: str, columns: Sequence[str],
             version: str, common: dict | None = None) -> DataFrame:
    """``lines`` with ``columns`` of the version of ``key`` in force on ``day``, its number named ``version``.

    That is the last version that began on or before the day, by UTC date; the
    first one where none had begun, and the current one where the day is
    NULL.  Lines whose key has no history drop out.

    Every version holds from its day up to the next version's, so a line
    matches exactly one and a busy key multiplies nothing.  The ``common``
    keys are dealt to several tasks (see ``spread``).
    """
    begins = F.when(F.col("version") > 1, utc_date("valid_from"))
    spans = history.select(F.col(key), begins.alias("_from"), utc_date("valid_to").alias("_to"),
                           F.col("version").alias(version), *[F.col(c) for c in columns])
    spans = spans.where(F.col("_from").isNull() | F.col("_to").isNull() | (F.col("_from") < F.col("_to")))
    holds = F.when(F.col(day).isNull(), F.col("_to").isNull()).otherwise(
        (F.col("_from").isNull() | (F.col("_from") <= F.col(day))) & (F.col("_to").isNull() | (F.col(day) < F.col("_to"))))
    return join_spread(lines, spans, key, common or {}).where(holds).drop("_from", "_to")


def fact_sales_as_ordered(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Silver lines priced and placed by the product and customer versions in force on their order date."""
    common = common_keys(orders, ["ProductID", "CustomerID"])
    lines = in_force(orders, products, "ProductID", "OrderDate", ["Category", "SellingPrice", "CostPrice"],
                     "product_version", common["ProductID"])
    lines = in_force(lines, customers, "CustomerID", "OrderDate", ["City"], "customer_version", common["CustomerID"])
    priced = line_measures(lines).where(F.col("Revenue").isNotNull() & F.col("Cost").isNotNull())
    return priced.select(*ORDER_COLUMNS, "customer_version", "product_version", "City", "Category",
                         "Revenue", "Cost", "Profit")
