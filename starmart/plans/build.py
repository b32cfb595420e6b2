"""Layer builds: raw tables to silver, gold and the analytics table.

A build writes each layer to the shared workspace and reads it back, so the
next layer starts from a short lineage, dimensions are computed once even
though the fact and the analytics table both use them, and a lost executor
costs at most the stage it was running.
"""

from __future__ import annotations

import threading
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import clean, history, merge, quality, star
from starmart.schemas import CUSTOMER_COLUMNS, LANDING_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS
from starmart.sources import Workspace, read_landed_csv, read_raw, write_table
from starmart.sources.tables import file_states

RAW_TABLES = {
    "customers": ("bronze_customers", CUSTOMER_COLUMNS),
    "products": ("bronze_products", PRODUCT_COLUMNS),
    "orders": ("bronze_orders", ORDER_COLUMNS),
}
PRODUCTS_V2_TABLE = "bronze_products_v2"


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


RAW_FORMATS = ("parquet", "csv")


def read_bronze(spark: SparkSession, source_dir: str, entity: str, raw_format: str = "parquet") -> DataFrame:
    """One raw entity, every business column as text, bound by column name.

    ``parquet`` reads ``<source_dir>/<table>.parquet``; ``csv`` reads the
    folder ``<source_dir>/<table>`` of landed CSV files with a header, where
    empty fields come back as NULL.
    """
    table, columns = RAW_TABLES[entity]
    if raw_format == "parquet":
        return read_raw(spark, raw_path(source_dir, table), columns)
    if raw_format == "csv":
        return read_landed_csv(spark, f"{source_dir.rstrip('/')}/{table}", [*columns, *LANDING_COLUMNS])
    raise ValueError(f"unknown raw format {raw_format!r}; expected one of {RAW_FORMATS}")


class RetailBuild:
    """The silver, gold and analytics tables built from one folder of raw tables.

    Each layer is built on first use and then read from the workspace.
    """

    def __init__(self, spark: SparkSession, source_dir: str, workspace: Workspace | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.workspace = workspace or Workspace(spark)
        self._tables: dict[str, DataFrame] = {}
        self._customers: DataFrame | None = None
        self.built_at: dict[str, datetime] = {}
        self._lock = threading.RLock()

    def bronze(self, entity: str) -> DataFrame:
        if entity == "customers" and self._customers is not None:
            return self._customers
        return read_bronze(self.spark, self.source_dir, entity)

    def with_customers(self, customers: DataFrame) -> RetailBuild:
        """A build in a folder of its own from other raw customer rows, which are stored there first.

        The rows must have the same CustomerIDs.  Tables without any customer
        details are shared with this build.
        """
        other = RetailBuild(self.spark, self.source_dir)
        other._customers = write_table(customers, other.workspace.table_path("bronze/customers"))
        other._tables = {"silver/orders": self.silver_orders(), "silver/products": self.silver_products(),
                         "gold/dim_product": self.dim_product(), "gold/dim_date": self.dim_date(),
                         "gold/fact_sales": self.fact_sales()}
        return other

    def raw_table(self, table: str) -> DataFrame:
        """A raw table exactly as stored, with whatever columns it has."""
        return self.spark.read.parquet(raw_path(self.source_dir, table))

    def _stored(self, name: str, build) -> DataFrame:
        with self._lock:
            if name not in self._tables:
                self._tables[name] = write_table(build(), self.workspace.table_path(name))
                self.built_at[name] = datetime.now(UTC)
            return self._tables[name]

    def silver_customers(self) -> DataFrame:
        return self._stored("silver/customers", lambda: clean.silver_customers(self.bronze("customers")))

    def silver_products(self) -> DataFrame:
        return self._stored("silver/products", lambda: clean.silver_products(self.bronze("products")))

    def silver_orders(self) -> DataFrame:
        return self._stored("silver/orders", lambda: clean.silver_orders(self.bronze("orders")))

    def dim_customer(self) -> DataFrame:
        return self._stored("gold/dim_customer", lambda: star.dim_customer(self.silver_customers()))

    def dim_product(self) -> DataFrame:
        return self._stored("gold/dim_product", lambda: star.dim_product(self.silver_products()))

    def dim_date(self) -> DataFrame:
        return self._stored("gold/dim_date", lambda: star.dim_date(self.silver_orders()))

    def fact_sales(self) -> DataFrame:
        return self._stored("gold/fact_sales", lambda: star.fact_sales(
            self.silver_orders(), self.dim_product(), self.dim_customer(), self.dim_date()))

    def analytics_facts(self) -> DataFrame:
        return self._stored("analytics/facts", lambda: star.analytics_facts(
            self.fact_sales(), self.dim_product(), self.dim_customer(), self.dim_date()))

    def customer_history(self) -> DataFrame:
        return self._stored("history/customers", lambda: history.customer_history(self.bronze("customers")))

    def product_history(self) -> DataFrame:
        """Versions over both product feeds."""
        return self._stored("history/products", lambda: history.product_history(
            self.raw_table(RAW_TABLES["products"][0]), self.raw_table(PRODUCTS_V2_TABLE)))

    def fact_sales_as_ordered(self) -> DataFrame:
        return self._stored("history/fact_sales", lambda: history.fact_sales_as_ordered(
            self.silver_orders(), self.customer_history(), self.product_history()))

    def order_rejects(self) -> DataFrame:
        """The quarantine table: raw order lines silver drops, with the reason."""
        return self._stored("quarantine/orders", lambda: quality.order_rejects(self.bronze("orders")))

    def current_order_lines(self) -> DataFrame:
        return self._stored("silver/current_orders",
                            lambda: merge.current_order_lines(self.bronze("orders")))


_BUILDS: dict[tuple[str, str], tuple[tuple, RetailBuild]] = {}
_BUILDS_LOCK = threading.Lock()


def _raw_state(spark: SparkSession, source_dir: str) -> tuple:
    """Path, length and modification time of every file of the raw tables."""
    tables = [table for table, _ in RAW_TABLES.values()] + [PRODUCTS_V2_TABLE]
    return tuple(state for table in tables for state in file_states(spark, raw_path(source_dir, table)))


def shared_build(spark: SparkSession, source_dir: str) -> RetailBuild:
    """The build of ``source_dir`` for this session, so queries in one process share its tables.

    A new build starts when a file of the raw tables was added, removed or replaced.
    """
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    state = _raw_state(spark, source_dir)
    with _BUILDS_LOCK:
        if key not in _BUILDS or _BUILDS[key][0] != state:
            _BUILDS[key] = state, RetailBuild(spark, source_dir)
        return _BUILDS[key][1]
