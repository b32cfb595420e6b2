"""Forgetting people: raw customer rows without the details of customers who have stopped buying."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What identifies or reaches a person.  Gender, city and country stay, as sales are reported by them.
PERSONAL_COLUMNS = ("FirstName", "LastName", "DOB", "Phone", "Email", "Postcode")


def lapsed_customers(customers: DataFrame, orders: DataFrame, days: int = 365) -> DataFrame:
    """The CustomerID of each raw customer of whom nothing has landed within ``days`` of the latest order row.

    Every raw order row counts as a sign of life, also one that cleaning
    drops.  Times are folded per customer before they are shuffled.
    """
    latest = orders.agg(F.max("_ingested_at")).first()[0]
    seen = customers.select("CustomerID", "_ingested_at", F.lit(True).alias("known")).unionByName(
        orders.select("CustomerID", "_ingested_at", F.lit(False).alias("known")))
    last = seen.groupBy("CustomerID").agg(F.max("_ingested_at").alias("last"), F.max("known").alias("known"))
    limit = F.lit(latest).cast("timestamp") - F.make_dt_interval(F.lit(days))
    return last.where(F.col("known") & (F.col("last") < limit)).select("CustomerID")


def without_details(customers: DataFrame, lapsed: DataFrame) -> DataFrame:
    """Every raw customer row, copies and older records included, with the lapsed ones' personal columns NULL."""
    marked = customers.join(lapsed.withColumn("_lapsed", F.lit(True)), "CustomerID", "left")
    return marked.select(*[F.when(F.col("_lapsed").isNull(), F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c)
                           for c in customers.columns])
