"""Silver to gold: the star schema and the flat analytics table.

The fact is one join chain over the silver order lines.  Dimension joins are
plain equi-joins: Spark's adaptive execution turns a join into a broadcast
only after measuring the built side.  Keys with very many lines, such as the
trade account, are dealt to several tasks (see ``spread``).
The calendar, whose size is bounded by the number of days in the order span,
is broadcast by hint, and so are the products unless there are millions.  Labels are scrubbed on dimension rows before
they meet the fact, so regular expressions run once per customer or product,
not once per order line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import full_name, gender_label, tidy, title_words
from starmart.operators.keys import dense_keys
from starmart.operators.spread import common_keys, join_lookup, join_spread
from starmart.schemas import ANALYTICS_COLUMNS, MONEY


def dim_customer(silver: DataFrame) -> DataFrame:
    """Silver customers keyed 1..N in binary order of the business key."""
    df = silver.withColumnRenamed("CustomerID", "CustomerID_BK")
    cols = [c for c in df.columns]
    return dense_keys(df, "CustomerID_BK", "CustomerKey").select(*cols, "CustomerKey")


def dim_product(silver: DataFrame) -> DataFrame:
    """Silver products keyed 1..N in binary order of the business key."""
    df = silver.withColumnRenamed("ProductID", "ProductID_BK")
    cols = [c for c in df.columns]
    return dense_keys(df, "ProductID_BK", "ProductKey").select(*cols, "ProductKey")


def date_bounds(orders: DataFrame, column: str = "OrderDate") -> DataFrame:
    """One row with the first and last non-NULL date; both NULL when there is none."""
    return orders.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))


def date_spine(bounds: DataFrame) -> DataFrame:
    """One row per day from ``lo`` to ``hi``, both included; no rows when a bound is NULL."""
    return (bounds.where(F.col("lo").isNotNull() & F.col("hi").isNotNull())
                  .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("Date")))


def calendar_attributes(dates: DataFrame, column: str = "Date") -> DataFrame:
    """DateKey yyyyMMdd, day, month, year, ISO week and day of week (1 = Sunday)."""
    d = F.col(column)
    return dates.select(
        d.alias("Date"),
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("DateKey"),
        F.dayofmonth(d).cast("int").alias("Day"),
        F.month(d).cast("int").alias("Month"),
        F.year(d).cast("int").alias("Year"),
        F.weekofyear(d).cast("int").alias("WeekOfYear"),
        F.dayofweek(d).cast("int").alias("DayOfWeek"),
    )


def dim_date(silver_orders: DataFrame) -> DataFrame:
    """Every calendar day between the first and last silver order date."""
    return calendar_attributes(date_spine(date_bounds(silver_orders)))


def line_measures(lines: DataFrame, money=MONEY) -> DataFrame:
    """Revenue, Cost and Profit of each line, exact to the penny; NULL where an amount is too large to hold."""
    revenue = (F.col("Quantity") * F.col("SellingPrice")).try_cast(money)
    cost = (F.col("Quantity") * F.col("CostPrice")).try_cast(money)
    return lines.withColumns({"Revenue": revenue, "Cost": cost}).withColumn(
        "Profit", (F.col("Revenue") - F.col("Cost")).try_cast(money))


def priced_lines(orders: DataFrame, products: DataFrame, customers: DataFrame,
                 dates: DataFrame) -> DataFrame:
    """Silver lines joined to their keys and measured, before unpriced lines are dropped."""
    prod = products.select(F.col("ProductID_BK").alias("ProductID"), "ProductKey",
                           "SellingPrice", "CostPrice")
    cust = customers.select(F.col("CustomerID_BK").alias("CustomerID"), "CustomerKey")
    cal = F.broadcast(dates.select(F.col("Date").alias("OrderDate"), "DateKey"))
    # Customers first, so that what products add is not shuffled with the lines.
    lines = join_spread(orders, cust, "CustomerID", common_keys(orders, ["CustomerID"])["CustomerID"])
    lines = join_lookup(lines, prod, "ProductID", orders)
    return line_measures(lines.join(cal, "OrderDate", "left"))


def fact_sales(orders: DataFrame, products: DataFrame, customers: DataFrame,
               dates: DataFrame) -> DataFrame:
    """Priced order lines with customer, product and date keys; unknown keys drop out."""
    lines = priced_lines(orders, products, customers, dates)
    return (lines.where(F.col("Revenue").isNotNull() & F.col("Cost").isNotNull())
                 .select(F.col("OrderID").alias("OrderID_BK"), "CustomerKey", "ProductKey",
                         "DateKey", "Quantity", "Revenue", "Cost", "Profit", "Status",
                         "PaymentMethod"))


def customer_labels(customers: DataFrame) -> DataFrame:
    """Scrubbed Gender, City and CustomerName per CustomerKey."""
    return customers.select(
        "CustomerKey",
        gender_label("Gender").alias("Gender"),
        tidy("City").alias("City"),
        full_name("FirstName", "LastName").alias("CustomerName"),
    )


def product_labels(products: DataFrame) -> DataFrame:
    """Scrubbed Category and Brand per ProductKey."""
    return products.select("ProductKey", tidy("Category").alias("Category"),
                           tidy("Brand").alias("Brand"))


def analytics_facts(fact: DataFrame, products: DataFrame, customers: DataFrame,
                    dates: DataFrame) -> DataFrame:
    """One flat, labelled row per fact line; dimensions are looked up by key with left joins."""
    cal = F.broadcast(dates.select("DateKey", "Year", "Month"))
    by = F.struct("DateKey", "Quantity", "Revenue", "Status", "PaymentMethod")
    common = common_keys(fact, ["CustomerKey"])["CustomerKey"]
    df = join_spread(fact, customer_labels(customers), "CustomerKey", common, "left", by)
    df = join_lookup(df, product_labels(products), "ProductKey", fact, "left", by)
    df = df.join(cal, "DateKey", "left")
    df = df.withColumns({
        "PaymentMethod": tidy("PaymentMethod"),
        "Status": title_words(tidy("Status")),
    })
    return df.select(*ANALYTICS_COLUMNS)
