"""Streaming silver orders, silver customers and daily sales totals."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators import clean, star
from starmart.schemas import CUSTOMER_COLUMNS, MONEY_SUM, ORDER_COLUMNS, SILVER_CUSTOMER_SCHEMA

BATCH_COLUMN = "batch"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started in this block keep their state in RocksDB instead of in executor memory.

    A store that the session names itself is kept, and a restarted query
    goes on with the one its checkpoint was begun with.
    """
    before = spark.conf.get(STATE_STORE, IN_MEMORY)
    if before == IN_MEMORY:
        spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def raw_stream_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns]
                        + [T.StructField("_source_file", T.StringType()),
                           T.StructField("_ingested_at", T.TimestampType())])


def read_landing(spark: SparkSession, landing_dir: str, columns, files_per_batch: int) -> DataFrame:
    """The landing folder as a stream of raw rows, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(raw_stream_schema(columns))
                 .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def silver_orders_table(spark: SparkSession, silver_root: str) -> DataFrame:
    """The streamed silver order lines: every batch folder together."""
    return spark.read.parquet(silver_root).drop(BATCH_COLUMN).select(*ORDER_COLUMNS)


def run_silver_orders(spark: SparkSession, landing_dir: str, silver_root: str, checkpoint: str,
                      files_per_batch: int = 1, priced: tuple[DataFrame, DataFrame] | None = None,
                      totals_root: str | None = None) -> DataFrame:
    """Clean landed order lines into ``silver_root`` until the landing folder is drained.

    Equal cleaned lines are merged by the stateful ``dropDuplicates`` on the
    seven order columns: the state store, hash-partitioned across tasks and
    saved with the checkpoint, remembers every line already appended, so a
    batch is checked against earlier ones by key lookups instead of by
    reading back what was written.  The state holds one entry per distinct
    line and is kept on disk (see ``state_on_disk``).

    With ``priced`` = (dim_product, dim_customer) and ``totals_root``, each
    batch also writes its new lines' per-day totals there (see ``sales_by_day``).
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        written_path = _batch_path(silver_root, batch_id)
        batch.write.mode("overwrite").parquet(written_path)
        if priced is not None and totals_root is not None:
            written = spark.read.parquet(written_path)
            day_totals(written, *priced).write.mode("overwrite").parquet(_batch_path(totals_root, batch_id))

    lines = clean.clean_order_rows(read_landing(spark, landing_dir, ORDER_COLUMNS, files_per_batch))
    with state_on_disk(spark):
        query = (lines.dropDuplicates(list(ORDER_COLUMNS))
                 .writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    return silver_orders_table(spark, silver_root)


def day_totals(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order date, the count and sums of the priced lines among ``lines``."""
    prod = products.select(F.col("ProductID_BK").alias("ProductID"), "SellingPrice", "CostPrice")
    cust = customers.select(F.col("CustomerID_BK").alias("CustomerID"))
    measured = star.line_measures(lines.join(prod, "ProductID").join(cust, "CustomerID", "left_semi"))
    dated = measured.where(F.col("Revenue").isNotNull() & F.col("Cost").isNotNull()
                           & F.col("OrderDate").isNotNull())
    return dated.groupBy(F.col("OrderDate").alias("order_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("Quantity").cast("bigint").alias("quantity"),
        F.sum("Revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("Profit").cast(MONEY_SUM).alias("profit"))


def sales_by_day(spark: SparkSession, totals_root: str) -> DataFrame:
    """Current daily totals: the per-batch totals added up per day."""
    parts = spark.read.parquet(totals_root)
    return parts.groupBy("order_date").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("profit").cast(MONEY_SUM).alias("profit"))


def run_sales_by_day(spark: SparkSession, landing_dir: str, products: DataFrame, customers: DataFrame,
                     work_root: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Stream order lines, keeping silver lines and per-day totals; late lines add to their own day."""
    root = work_root.rstrip("/")
    run_silver_orders(spark, landing_dir, f"{root}/silver_orders", checkpoint, files_per_batch,
                      priced=(products, customers), totals_root=f"{root}/day_totals")
    return sales_by_day(spark, f"{root}/day_totals")


def silver_customers_state(spark: SparkSession, changes_root: str) -> DataFrame:
    """The silver customers table: the latest landed record per key over the whole change log."""
    if not _exists(spark, changes_root):
        return spark.createDataFrame([], SILVER_CUSTOMER_SCHEMA)
    changes = spark.read.parquet(changes_root).drop(BATCH_COLUMN)
    latest = clean.latest_per_key(changes, "CustomerID", ["CustomerID", "_ingested_at", *CUSTOMER_COLUMNS[1:]])
    return clean.clean_customer_rows(latest.drop("_ingested_at")).select(*CUSTOMER_COLUMNS)


def run_silver_customers(spark: SparkSession, landing_dir: str, changes_root: str, checkpoint: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Upsert landed customer records by CustomerID, the latest landed record winning.

    A streaming aggregate keeps, per CustomerID, the maximum of (landing
    time, other columns) in the state store, so ties on the landing time
    are broken the same way as in batch cleaning.  In update mode each
    micro-batch emits only the customers it changed, and they are appended
    to ``changes_root`` as one folder per batch; nothing already written is
    rewritten.  Readers fold the change log with the same map-side combined
    latest-per-key aggregate.
    """
    rest = ["_ingested_at", *CUSTOMER_COLUMNS[1:]]

    def apply(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select("CustomerID", *[F.col(f"_best.{c}").alias(c) for c in rest])
        flat.write.mode("overwrite").parquet(_batch_path(changes_root, batch_id))

    raw = clean.require_keys(read_landing(spark, landing_dir, CUSTOMER_COLUMNS, files_per_batch),
                             ["CustomerID"])
    best = raw.groupBy("CustomerID").agg(F.max(F.struct(*[F.col(c) for c in rest])).alias("_best"))
    with state_on_disk(spark):
        query = (best.writeStream.outputMode("update").foreachBatch(apply)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return silver_customers_state(spark, changes_root)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
