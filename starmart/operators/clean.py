"""Bronze to silver: typed, de-duplicated customers, products and order lines.

Each rule is its own small transformation so that a user can compose them
with ``DataFrame.transform``; the ``silver_*`` functions apply the retail
rules in their documented order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import clean_price, iso_date, lenient_int, map_values
from starmart.operators.spread import deal_rows
from starmart.schemas import (
    COUNTRY_ALIASES,
    CUSTOMER_COLUMNS,
    ORDER_COLUMNS,
    PRODUCT_COLUMNS,
)


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key columns are NULL or empty text; placeholders such as 'N/A' stay."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull() & (F.col(k) != F.lit(""))
    return df.filter(cond)


def latest_per_key(df: DataFrame, key: str, columns: Sequence[str],
                   order_by: str = "_ingested_at") -> DataFrame:
    """Keep, per exact key text, the row landed last.

    Written as a ``max`` over a struct led by the landing time, so Spark
    combines rows map-side before the shuffle: a key holding a large share
    of the rows still sends one partial row per task, never a whole group.
    Rows tied on the landing time are broken by the remaining columns, so the
    result never depends on the order rows arrive in.
    """
    rest = [c for c in columns if c != key]
    best = F.max(F.struct(F.col(order_by).alias("_t"), *[F.col(c) for c in rest])).alias("_best")
    return (df.groupBy(key).agg(best)
              .select(F.col(key), *[F.col(f"_best.{c}").alias(c) for c in rest])
              .select(*columns))


def normalize_emails(df: DataFrame, column: str = "Email") -> DataFrame:
    return df.withColumn(column, F.lower(F.trim(F.col(column))))


def canonical_countries(df: DataFrame, column: str = "Country",
                        aliases: Mapping[str, str] = COUNTRY_ALIASES) -> DataFrame:
    return df.withColumn(column, map_values(F.trim(F.col(column)), aliases))


def standardize_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({c: iso_date(c) for c in columns})


def clean_prices(df: DataFrame, columns: Sequence[str] = ("CostPrice", "SellingPrice")) -> DataFrame:
    return df.withColumns({c: clean_price(c) for c in columns})


def default_brands(df: DataFrame, column: str = "Brand", default: str = "Unknown") -> DataFrame:
    """NULL, empty or the text 'NULL' becomes ``default``; other brands are trimmed."""
    c = F.col(column)
    missing = c.isNull() | (c == F.lit("")) | (c == F.lit("NULL"))
    return df.withColumn(column, F.when(missing, F.lit(default)).otherwise(F.trim(c)))


def positive_quantities(df: DataFrame, column: str = "Quantity") -> DataFrame:
    """Read the quantity leniently and keep lines with more than zero units."""
    return df.withColumn(column, lenient_int(column)).filter(F.col(column) > 0)


def clean_customer_rows(df: DataFrame) -> DataFrame:
    """The silver customer rules that act on one row: email, country and dates."""
    return standardize_dates(canonical_countries(normalize_emails(df)), ["DOB", "RegistrationDate"])


def clean_product_rows(df: DataFrame) -> DataFrame:
    """The silver product rules that act on one row: prices read and brand defaulted."""
    return default_brands(clean_prices(df))


def clean_order_rows(df: DataFrame, *more: str) -> DataFrame:
    """The silver order rules that act on one row: keys present, quantity above 0, ISO date.

    Returns the order columns and those named in ``more``.
    """
    df = positive_quantities(require_keys(df, ["CustomerID", "ProductID"]))
    return standardize_dates(df, ["OrderDate"]).select(*ORDER_COLUMNS, *more)


def silver_customers(bronze: DataFrame) -> DataFrame:
    """One typed row per CustomerID: the latest landed record, email and country normalised."""
    df = require_keys(bronze, ["CustomerID"])
    df = latest_per_key(df, "CustomerID", list(CUSTOMER_COLUMNS))
    return clean_customer_rows(df)


def silver_products(bronze: DataFrame) -> DataFrame:
    """One typed row per ProductID: the latest landed record, prices read, brand defaulted.

    Price cleaning deletes every character but digits and dots, so the sign
    of a negative price is lost; Weight is passed through as text.
    """
    df = require_keys(bronze, ["ProductID"])
    df = latest_per_key(df, "ProductID", list(PRODUCT_COLUMNS))
    return clean_product_rows(df)


def silver_orders(bronze: DataFrame) -> DataFrame:
    """Order lines with both keys, a positive quantity and an ISO date (or NULL), exact copies merged.

    Copies are merged after typing, so re-deliveries from other landing files
    and rows that differ only in an unreadable date collapse to one line.
    Lines are dealt out by all their values first, so a task holds a bounded
    number of them and a hot customer or product never lands in one whole.
    """
    lines, _ = deal_rows(clean_order_rows(bronze), ORDER_COLUMNS, "OrderID")
    return lines.distinct()
