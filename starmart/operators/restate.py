"""Past month-end reports as they were, and how later landings changed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import utc_month
from starmart.operators.clean import clean_order_rows, clean_product_rows, require_keys
from starmart.operators.star import line_measures
from starmart.schemas import MONEY_SUM, ORDER_COLUMNS, PRODUCT_COLUMNS

MEASURES = ("lines", "quantity", "revenue", "profit")


def _landed(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("_month", utc_month("_ingested_at"))


def monthly_prices(products: DataFrame) -> DataFrame:
    """(ProductID, SellingPrice, CostPrice, price_from, price_to): the prices known at each month's end.

    ``price_to`` is the month from which the next ones hold, NULL for the last.
    """
    rows = _landed(require_keys(products, ["ProductID"]))
    last = F.max(F.struct("_ingested_at", *PRODUCT_COLUMNS[1:])).alias("_last")
    monthly = rows.groupBy("ProductID", "_month").agg(last).select("ProductID", "_month", "_last.*")
    upcoming = Window.partitionBy("ProductID").orderBy("_month")
    return clean_product_rows(monthly).select("ProductID", "SellingPrice", "CostPrice", F.col("_month").alias("price_from"),
                                              F.lead("_month").over(upcoming).alias("price_to"))


def monthly_restatements(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Each sales month's fact totals as of every month end, and the change of revenue since the month before.

    A snapshot holds what the sales fact would hold if built from the rows of
    all three raw tables that had landed by the end of its month.

    Nothing is built once per snapshot.  A line is in the fact from the
    month in which it, its customer and its product have all landed, at the
    price known then, and each later price replaces the one before.  Every
    such step adds and subtracts a line's amounts once; sums over the steps
    up to a month give its snapshot.  Lines that step alike are counted
    together before they meet the prices.
    """
    first, last = map(F.lit, orders.agg(F.min(utc_month("_ingested_at")), F.max(utc_month("_ingested_at"))).first())
    cleaned = clean_order_rows(orders, "_ingested_at")
    lines = cleaned.groupBy(*ORDER_COLUMNS).agg(utc_month(F.min("_ingested_at")).alias("line_from"))
    known = (_landed(require_keys(customers, ["CustomerID"])).groupBy("CustomerID")
             .agg(F.min("_month").alias("customer_from")))
    alike = (lines.join(known, "CustomerID")
                  .groupBy("ProductID", "Quantity", F.trunc("OrderDate", "month").alias("sales_month"),
                           F.greatest("line_from", "customer_from").alias("since"))
                  .agg(F.count(F.lit(1)).alias("n")))
    priced = line_measures(alike.join(monthly_prices(products), "ProductID"))
    priced = priced.where(F.col("Revenue").isNotNull() & F.col("Cost").isNotNull())
    begins = F.greatest("since", "price_from", first.cast("date"))
    amounts = {"lines": F.col("n"), "quantity": F.col("n") * F.col("Quantity"),
               "revenue": F.col("n") * F.col("Revenue"), "profit": F.col("n") * F.col("Profit")}

    def step(month, sign: int):
        return F.struct(month.alias("month"), *[(a * sign).cast(MONEY_SUM).alias(m) for m, a in amounts.items()])

    in_time = begins <= last
    steps = (priced.where(in_time & (F.col("price_to").isNull() | (F.col("price_to") > begins)))
                   .select("sales_month", F.explode(F.array(step(begins, 1), step(F.col("price_to"), -1))).alias("s"))
                   .select("sales_month", "s.*").where(F.col("month").isNotNull())
                   .groupBy("sales_month", "month").agg(*[F.sum(m).cast(MONEY_SUM).alias(m) for m in MEASURES]))
    # From here on there is at most one row for each pair of months.
    months = steps.groupBy("sales_month").agg(F.min("month").alias("start")).where(F.col("start") <= last)
    every = months.select("sales_month", F.explode(
        F.sequence(F.col("start"), last.cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = every.alias("e").join(steps.alias("s"), F.col("e.sales_month").eqNullSafe(F.col("s.sales_month"))
                                   & (F.col("e.month") == F.col("s.month")), "left")
    so_far = Window.partitionBy("sales_month").orderBy("snapshot_month")
    totals = filled.select(F.col("e.month").alias("snapshot_month"), F.col("e.sales_month").alias("sales_month"),
                           *[F.coalesce(F.col(f"s.{m}"), F.lit(0)).alias(m) for m in MEASURES])
    totals = totals.withColumns({m: F.sum(m).over(so_far) for m in MEASURES})
    change = F.col("revenue") - F.coalesce(F.lag("revenue").over(so_far), F.lit(0))
    return (totals.withColumn("revenue_change", change).where("lines > 0")
                  .select("snapshot_month", "sales_month", F.col("lines").cast("bigint"), F.col("quantity").cast("bigint"),
                          *[F.col(m).cast(MONEY_SUM).alias(m) for m in ("revenue", "profit", "revenue_change")]))
