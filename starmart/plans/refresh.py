"""Refresh entry points: rebuild silver, gold and the analytics table into a lake folder.

Silver tables and the analytics table live at ``<lake>/<layer>/<table>`` as
numbered versions (see ``VersionedTable``).  The gold tables refer to each
other by surrogate keys, so they live at ``<lake>/gold`` as versions of the
whole group (see ``VersionedGroup``) and are published together.  A refresh
writes new versions and reads the previous layer from its latest complete
one, so:

- a build that fails leaves the previous version readable and unchanged;
- a rerun, also after a stop partway, rebuilds the same tables from the
  same inputs, and surrogate keys depend only on the data;
- the analytics table gets a new version only after the gold quality gate
  has passed.

Each entry point returns one row per table written with its row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import clean, gate, star
from starmart.plans.build import read_bronze
from starmart.sources import VersionedGroup, VersionedTable

SILVER_TABLES = ("silver_customers", "silver_products", "silver_orders")
GOLD_TABLES = ("dim_customer", "dim_product", "dim_date", "fact_sales")

REFRESH_REPORT_SCHEMA = "table string, rows bigint"


class Lake:
    """The versioned silver, gold and analytics tables under one folder."""

    LAYERS = {**{t: "silver" for t in SILVER_TABLES}, "analytics_facts": "analytics"}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.gold = VersionedGroup(spark, f"{self.root}/gold")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{self.LAYERS[name]}/{name}")

    def read(self, name: str) -> DataFrame:
        if name in GOLD_TABLES:
            return self.gold.read(name)
        df = self.table(name).latest()
        if df is None:
            raise FileNotFoundError(f"{name} has no complete version under {self.root}")
        return df

    def write(self, name: str, df: DataFrame) -> tuple[str, int]:
        written = self.table(name).commit(df)
        return name, written.count()


def _report(spark: SparkSession, rows: Sequence[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(list(rows), REFRESH_REPORT_SCHEMA)


def _build_all(lake: Lake, builders: Sequence[tuple[str, Callable[[], DataFrame]]]) -> list[tuple[str, int]]:
    return [lake.write(name, build()) for name, build in builders]


def refresh_silver(spark: SparkSession, source_dir: str, lake_root: str,
                   raw_format: str = "parquet") -> DataFrame:
    """Rebuild the three silver tables from the raw tables; raw columns are bound by name as text.

    ``raw_format`` is ``parquet`` for ``<table>.parquet`` files or ``csv``
    for folders of landed CSV files (see ``read_bronze``).
    """
    lake = Lake(spark, lake_root)

    def raw(entity: str) -> DataFrame:
        return read_bronze(spark, source_dir, entity, raw_format)

    rows = _build_all(lake, [
        ("silver_customers", lambda: clean.silver_customers(raw("customers"))),
        ("silver_products", lambda: clean.silver_products(raw("products"))),
        ("silver_orders", lambda: clean.silver_orders(raw("orders"))),
    ])
    return _report(spark, rows)


def _write_gold(lake: Lake) -> list[tuple[str, int]]:
    version = lake.gold.next_version()
    products = lake.gold.write(version, "dim_product", star.dim_product(lake.read("silver_products")))
    customers = lake.gold.write(version, "dim_customer", star.dim_customer(lake.read("silver_customers")))
    dates = lake.gold.write(version, "dim_date", star.dim_date(lake.read("silver_orders")))
    fact = lake.gold.write(version, "fact_sales", star.fact_sales(lake.read("silver_orders"), products, customers, dates))
    rows = [(name, df.count()) for name, df in zip(GOLD_TABLES, (customers, products, dates, fact))]
    lake.gold.publish(version)
    return rows


def refresh_gold(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rebuild the three dimensions and the sales fact from the latest silver tables."""
    return _report(spark, _write_gold(Lake(spark, lake_root)))


def quality_gate(spark: SparkSession, lake_root: str) -> DataFrame:
    """The gold checks over the latest fact and product dimension."""
    lake = Lake(spark, lake_root)
    return gate.gold_checks(lake.read("fact_sales"), lake.read("dim_product"))


def publish_analytics(spark: SparkSession, lake_root: str) -> tuple[str, int]:
    """Write the analytics table, only after the gold quality gate has passed."""
    lake = Lake(spark, lake_root)
    gate.enforce(quality_gate(spark, lake_root))
    return lake.write("analytics_facts", star.analytics_facts(
        lake.read("fact_sales"), lake.read("dim_product"), lake.read("dim_customer"),
        lake.read("dim_date")))


def refresh_all(spark: SparkSession, source_dir: str, lake_root: str,
                raw_format: str = "parquet") -> DataFrame:
    """Silver, then gold, then the gate, then the analytics table; a failed gate raises."""
    silver = [(r["table"], r["rows"]) for r in
              refresh_silver(spark, source_dir, lake_root, raw_format).collect()]
    gold = _write_gold(Lake(spark, lake_root))
    analytics = publish_analytics(spark, lake_root)
    return _report(spark, silver + gold + [analytics])
