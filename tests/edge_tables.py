"""Hand-made raw tables that pin the cleaning and reporting rules.

Every row below is made up for the tests.  ``None`` is SQL NULL; the text
``"NULL"`` is the four-letter placeholder a feed sends.  Rows repeated with
the same landing time are exact copies; the customer ``C3`` lands twice with
different values, and the later landing wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from starmart.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS, PRODUCT_V2_ALIASES

T0 = dt.datetime(2024, 4, 1, 12, 0, tzinfo=dt.timezone.utc)


def _at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# CustomerID, FirstName, LastName, Gender, City, landing minute
CUSTOMERS = [
    ("C1", "Ann", "Lee", "F", "Leeds", 0),
    ("C1", "Ann", "Lee", "F", "Leeds", 0),
    ("C2", "Ann", "Lee", "x", "York", 1),
    ("C10", "N/A", "-", "NULL", "leeds", 2),
    ("C3", "Zed", None, "male", "Hull", 3),
    ("C3", "José", None, "male", "Unknown", 4),
    (None, "No", "Key", "M", "Bath", 5),
]

# ProductID, Category, Brand, CostPrice, SellingPrice, landing minute
PRODUCTS = [
    ("P1", "Toys", "<b>Acme</b>", "£4.00", "10.00 GBP", 0),
    ("P1", "Toys", "<b>Acme</b>", "£4.00", "10.00 GBP", 0),
    ("P2", "Books", "Bolt\U0001F4F1\U0001F4BB", "5.00", "-20.00", 1),
    ("P3", "Toys", "NULL", "8.00", "5.00", 2),
    ("P4", "Books", "Acme", "One Hundred", "9.00", 3),
]

# OrderID, CustomerID, ProductID, Quantity, OrderDate, Status, PaymentMethod, landing minute
ORDERS = [
    ("O1", "C1", "P1", "2", "2024-01-30", "Delivered", "Credit Card", 0),
    ("O1", "C1", "P1", "2", "2024-01-30", "Delivered", "Credit Card", 0),
    ("O2", "C2", "P1", "2", "2024-03-01", "CANCELLED", "NULL", 1),
    ("O3", "C10", "P2", "2", "05/03/2024", "Shipped", "Bank Transfer", 2),
    ("O3", "C10", "P2", "2", "Yesterday", "Shipped", "Bank Transfer", 3),
    ("O4", "C3", "P3", "1", "2024-03-02", "Returned", "Credit Card", 4),
    ("O5", "N/A", "P1", "1", "2024-03-03", "Pending", "Credit Card", 5),
    ("O6", None, "P1", "1", "2024-01-30", "Pending", "Credit Card", 6),
    ("O7", "C1", "P1", "-1", "2024-01-30", "Pending", "Credit Card", 7),
    ("O8", "C1", "P4", "1", "2024-01-30", "Pending", "Credit Card", 8),
    ("O9", "C1", "P9", "1", "2024-01-30", "Pending", "Credit Card", 9),
]


def _schema(columns) -> T.StructType:
    fields = [T.StructField(c, T.StringType()) for c in columns]
    fields += [T.StructField("_source_file", T.StringType()),
               T.StructField("_ingested_at", T.TimestampType())]
    return T.StructType(fields)


def _rows(records, columns, given, name):
    out = []
    for rec in records:
        values = dict(zip(given, rec[:-1]))
        out.append(tuple(values.get(c) for c in columns) + (f"{name}.csv", _at(rec[-1])))
    return out


def write_edge_tables(spark: SparkSession, folder: str) -> None:
    """Write the four raw tables as single Parquet files under ``folder``."""
    customers = _rows(CUSTOMERS, CUSTOMER_COLUMNS,
                      ("CustomerID", "FirstName", "LastName", "Gender", "City"), "customers")
    products = _rows(PRODUCTS, PRODUCT_COLUMNS,
                     ("ProductID", "Category", "Brand", "CostPrice", "SellingPrice"), "products")
    orders = _rows(ORDERS, ORDER_COLUMNS, ORDER_COLUMNS, "orders")
    v2_columns = tuple(PRODUCT_V2_ALIASES)
    tables = {
        "bronze_customers": (customers, _schema(CUSTOMER_COLUMNS)),
        "bronze_products": (products, _schema(PRODUCT_COLUMNS)),
        "bronze_products_v2": ([], _schema(v2_columns)),
        "bronze_orders": (orders, _schema(ORDER_COLUMNS)),
    }
    for name, (rows, schema) in tables.items():
        (spark.createDataFrame(rows, schema).coalesce(1)
              .write.mode("overwrite").parquet(f"{folder}/{name}.parquet"))
