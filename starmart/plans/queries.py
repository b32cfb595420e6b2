"""Ready-made jobs over a folder of raw retail tables.

Each function takes a ``SparkSession`` and the folder holding the raw
tables (``bronze_customers``, ``bronze_products``, ``bronze_products_v2``
and ``bronze_orders`` as Parquet) and returns a DataFrame.  Layers are built
once per session and folder and stored in the shared workspace; report
queries read the stored analytics table, so their filters reach its scan.
Report queries use the default metric (Revenue) and no filters; the
operators in ``starmart.operators.report`` take both as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import utc_date
from starmart.operators import (behaviour, clean, cluster, demand, encode, erasure, faults, gate, linkage, merge,
                                quality, report, restate, sketches)
from starmart.plans import publish, refresh
from starmart.plans.build import PRODUCTS_V2_TABLE, RetailBuild, shared_build
from starmart.plans.incremental import IncrementalSales
from starmart.schemas import ORDER_COLUMNS, PRODUCT_COLUMNS
from starmart.sources import VersionedTable, Workspace, write_table
from starmart.sources.workspace import materialize


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_build(spark, source_dir).silver_customers()


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_build(spark, source_dir).silver_products()


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_build(spark, source_dir).silver_orders()


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_build(spark, source_dir).dim_customer()


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_build(spark, source_dir).dim_product()


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_build(spark, source_dir).dim_date()


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_build(spark, source_dir).fact_sales()


def analytics_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_build(spark, source_dir).analytics_facts()


def _facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_build(spark, source_dir).analytics_facts()


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.kpi_summary(_facts(spark, source_dir))


def top_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.ranked_breakdown(_facts(spark, source_dir), "Brand", "Revenue", limit=10)


def top_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.ranked_breakdown(_facts(spark, source_dir), "City", "Revenue", limit=10)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.top_customers(_facts(spark, source_dir), "Revenue", limit=10)


def top_customer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.ranked_breakdown(_facts(spark, source_dir), "CustomerName", "Revenue", limit=10)


def by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.ranked_breakdown(_facts(spark, source_dir), "Category", "Revenue")


def by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.ranked_breakdown(_facts(spark, source_dir), "Gender", "Revenue")


def by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.ranked_breakdown(_facts(spark, source_dir), "PaymentMethod", "Revenue")


def by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.by_status(_facts(spark, source_dir))


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.monthly_trend(_facts(spark, source_dir), "Revenue")


def ranked_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every city ranked by line count, with no limit."""
    return report.ranked_breakdown(_facts(spark, source_dir), "City", "lines")


def share_of_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of total revenue."""
    return report.share_of_total(_facts(spark, source_dir), "Category", "Revenue")


def selection_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines sold by card payment, out of all lines."""
    return report.selection_coverage(_facts(spark, source_dir), {"PaymentMethod": "Credit Card"})


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.filter_options(_facts(spark, source_dir))


def unresolved_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.unresolved_counts(_facts(spark, source_dir))


def dataset_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of the analytics table and the time it was built."""
    b = shared_build(spark, source_dir)
    facts = b.analytics_facts()
    return report.dataset_profile(facts, F.lit(b.built_at["analytics/facts"]))


def report_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.report_cube(_facts(spark, source_dir))


def city_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the city with the most lines, typed in upper case with stray spaces."""
    facts = _facts(spark, source_dir)
    busiest = (facts.where(F.col("City").isNotNull()).groupBy("City").count()
                    .orderBy(F.desc("count"), "City").limit(1).collect())
    typed = f"  {busiest[0]['City'].upper()} " if busiest else ""
    return report.city_search(facts, typed)


def kpis_by_filter_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """The headline KPIs for each product category."""
    return report.kpis_by_filter_value(_facts(spark, source_dir), "Category")


def approx_kpi_distincts(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.approx_kpi_distincts(_facts(spark, source_dir))


def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.approx_monthly_customers(_facts(spark, source_dir))


# Data quality -----------------------------------------------------------------

def order_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines that silver drops, with the reason, as stored in the quarantine table."""
    return shared_build(spark, source_dir).order_rejects()


def fact_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    b = shared_build(spark, source_dir)
    return quality.fact_rejects(b.silver_orders(), b.dim_product(), b.dim_customer())


def audit_landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    b = shared_build(spark, source_dir)
    return quality.audit_landing_files(b.bronze("orders"), b.dim_product(), b.dim_customer())


def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    b = shared_build(spark, source_dir)
    return quality.check_references(b.silver_orders(), b.silver_customers(), b.silver_products())


def find_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    b = shared_build(spark, source_dir)
    return quality.find_duplicates(b.bronze("customers"), b.bronze("products"), b.bronze("orders"))


def validate_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw table, the later product feed included, against its declared schema."""
    b = shared_build(spark, source_dir)
    checks = [("bronze_customers", "customers"), ("bronze_products", "products"),
              (PRODUCTS_V2_TABLE, "products"), ("bronze_orders", "orders")]
    out = None
    for table, entity in checks:
        columns, types = quality.DECLARED_SCHEMAS[entity]
        part = quality.validate_schema(b.raw_table(table), table, columns, types)
        out = part if out is None else out.unionByName(part)
    return out


def gold_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three gold checks over the built fact and product dimension; raises when one fails.

    The analytics table is published only once all have passed.
    """
    b = shared_build(spark, source_dir)
    passed = gate.enforce(gate.gold_checks(b.fact_sales(), b.dim_product()))
    write_table(b.analytics_facts(), b.workspace.table_path("published/analytics_facts"))
    return spark.createDataFrame(passed, "check string, violations bigint, passed boolean")


# Merging and recovery ---------------------------------------------------------

def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    b = shared_build(spark, source_dir)
    return merge.conform_products(b.raw_table("bronze_products"), b.raw_table(PRODUCTS_V2_TABLE))


def upsert_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both product feeds upserted, batch by batch, into a versioned silver products table."""
    b = shared_build(spark, source_dir)
    store = VersionedTable(spark, b.workspace.table_path("silver/products_merged"))
    state = store.latest()
    for table in ("bronze_products", PRODUCTS_V2_TABLE):
        batch = merge.conform_products(b.raw_table(table))
        state = store.commit(merge.merge_latest(state, batch, "ProductID", PRODUCT_COLUMNS))
    return write_table(clean.clean_product_rows(state).select(*PRODUCT_COLUMNS),
                       b.workspace.table_path("silver/products_current"))


def current_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_build(spark, source_dir).current_order_lines()


def recover_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    b = shared_build(spark, source_dir)
    return merge.recover_dates(b.raw_table("bronze_orders").select("OrderID", "OrderDate", "_ingested_at"))


# History ----------------------------------------------------------------------

def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_build(spark, source_dir).customer_history()


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_build(spark, source_dir).product_history()


def fact_sales_as_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales at the prices and places of their order date, stored beside both histories."""
    return shared_build(spark, source_dir).fact_sales_as_ordered()


def monthly_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    b = shared_build(spark, source_dir)
    return restate.monthly_restatements(b.bronze("orders"), b.bronze("products"), b.bronze("customers"))


# Customer behaviour -----------------------------------------------------------

def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    b = shared_build(spark, source_dir)
    return behaviour.customer_segments(b.fact_sales(), b.dim_customer())


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return behaviour.cohort_retention(shared_build(spark, source_dir).fact_sales())


def match_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return linkage.match_customers(shared_build(spark, source_dir).silver_customers())


def erase_lapsed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver customers after the personal data of those who stopped buying was left out of every layer.

    The raw customers and all layers that hold their details are written to a
    new folder without them.  Sales figures stay as they are.  Earlier
    folders are not touched: whoever owns them removes them once readers use
    the new one.
    """
    b = shared_build(spark, source_dir)
    lapsed = materialize(erasure.lapsed_customers(b.bronze("customers"), b.bronze("orders")), "lapsed")
    erased = b.with_customers(erasure.without_details(b.bronze("customers"), lapsed))
    erased.dim_customer()
    erased.customer_history()
    erased.analytics_facts()
    marks = lapsed.withColumn("erased", F.lit(True))
    return erased.silver_customers().join(marks, "CustomerID", "left").na.fill(False, ["erased"])


# Product demand ---------------------------------------------------------------

def forecast_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    b = shared_build(spark, source_dir)
    return demand.forecast_demand(b.fact_sales(), b.dim_product())


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    b = shared_build(spark, source_dir)
    return demand.bought_together(b.fact_sales(), b.dim_product())


# Refresh entry points ---------------------------------------------------------

def silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.refresh_silver(spark, source_dir, Workspace(spark).path)


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Workspace(spark).path
    refresh.refresh_silver(spark, source_dir, lake)
    return refresh.refresh_gold(spark, lake)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.refresh_all(spark, source_dir, Workspace(spark).path)


LANDING_RUNS = 3


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact after the raw tables were applied day by day as they landed, in a few runs."""
    b = shared_build(spark, source_dir)
    raw = {entity: b.bronze(entity) for entity in ("orders", "products", "customers")}
    landed = [df.select(utc_date("_ingested_at").alias("day")) for df in raw.values()]
    days = sorted(r.day for r in landed[0].union(landed[1]).union(landed[2]).where("day is not null").distinct().collect())
    sales = IncrementalSales(spark, Workspace(spark).path)
    for run in range(1, LANDING_RUNS + 1):
        if days:
            sales.apply(**raw, until=days[len(days) * run // LANDING_RUNS - 1])
    return sales.fact_sales().select(*ORDER_COLUMNS, "Revenue", "Cost", "Profit")


# Publishing and exports -------------------------------------------------------

def sink_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    b = shared_build(spark, source_dir)
    return publish.partition_counts(b.analytics_facts(), b.workspace.table_path("serving/analytics_by_month"))


def sink_clustered(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analytics table stored so that filters on brand, city or customer skip files, and how many they read."""
    b = shared_build(spark, source_dir)
    return cluster.sink_clustered(b.analytics_facts(), b.workspace.table_path("serving/analytics_clustered"))


def selection_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored summary table for any filter selection, with its sketches read out."""
    b = shared_build(spark, source_dir)
    facts = sketches.with_business_keys(b.analytics_facts(), b.dim_customer(), b.dim_product())
    stored = write_table(sketches.sketch_selections(facts), b.workspace.table_path("serving/selections"))
    return sketches.with_estimates(stored)


def land_bronze_files(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ("bronze_customers", "bronze_products", PRODUCTS_V2_TABLE, "bronze_orders")
    return publish.land_files(spark, source_dir, Workspace(spark).table_path("landing"), tables)


def export_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lines paid by credit card, exported as CSV."""
    b = shared_build(spark, source_dir)
    facts = b.analytics_facts()
    return publish.export_selection(facts, Workspace(spark).table_path("exports/selection"),
                                    {"PaymentMethod": "Credit Card"})


def export_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    b = shared_build(spark, source_dir)
    return publish.export_summary(b.analytics_facts(), Workspace(spark).table_path("exports/summary"))


def _encoded(b: RetailBuild, folder: str, floor_losses: bool) -> DataFrame:
    facts = b.analytics_facts()
    codes = encode.code_tables(facts)
    write_table(encode.code_lookup(facts, codes), b.workspace.table_path(f"{folder}/lookup"))
    return write_table(encode.encoded_facts(facts, codes, floor_losses), b.workspace.table_path(f"{folder}/facts"))


def encoded_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The coded fact, written with its lookup table beside it."""
    return _encoded(shared_build(spark, source_dir), "encoded", floor_losses=True)


def encoded_facts_keep_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The coded fact with losses as negative pence, written with its lookup table beside it."""
    return _encoded(shared_build(spark, source_dir), "encoded_losses", floor_losses=False)


def executive_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.executive_report(_facts(spark, source_dir), "Revenue")


# Fault injection (default rates, seed 42) ------------------------------------

FAULT_SEED = 42


def inject_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    return faults.inject_missing(shared_build(spark, source_dir).raw_table("bronze_customers"),
                                 seed=FAULT_SEED)


def corrupt_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return faults.corrupt_dates(shared_build(spark, source_dir).raw_table("bronze_orders"), seed=FAULT_SEED)


def corrupt_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return faults.corrupt_emails(shared_build(spark, source_dir).raw_table("bronze_customers"),
                                 seed=FAULT_SEED)


def corrupt_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return faults.corrupt_prices(shared_build(spark, source_dir).raw_table("bronze_products"),
                                 seed=FAULT_SEED)


def inject_markup(spark: SparkSession, source_dir: str) -> DataFrame:
    return faults.inject_markup(shared_build(spark, source_dir).raw_table("bronze_products"),
                                seed=FAULT_SEED)


def inject_emoji(spark: SparkSession, source_dir: str) -> DataFrame:
    return faults.inject_emoji(shared_build(spark, source_dir).raw_table("bronze_products"),
                               seed=FAULT_SEED)


def negate_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    return faults.negate_quantities(shared_build(spark, source_dir).raw_table("bronze_orders"),
                                    seed=FAULT_SEED)


def inject_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return faults.inject_duplicates(shared_build(spark, source_dir).raw_table("bronze_orders"),
                                    seed=FAULT_SEED)
