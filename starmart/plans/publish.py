"""Publishing: landing raw files, partitioned serving copies and CSV exports."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import report
from starmart.schemas import ANALYTICS_COLUMNS
from starmart.sources import tables

LANDING_FORMATS = ("csv", "parquet", "jsonl")

ANALYTICS_DDL = (
    "Year int, Month int, Category string, Brand string, PaymentMethod string, Gender string, "
    "Status string, City string, CustomerName string, CustomerKey bigint, ProductKey bigint, "
    "Revenue decimal(18,2), Profit decimal(18,2), Quantity int"
)
SUMMARY_DDL = (
    "visual string, rank int, label string, revenue_gbp decimal(28,2), profit_gbp decimal(28,2), "
    "quantity bigint, orders bigint"
)


def land_table(df: DataFrame, folder: str, fmt: str) -> DataFrame:
    """Write ``df`` unchanged in ``fmt`` under ``folder`` and return a reader over what was written."""
    spark = df.sparkSession
    if fmt == "csv":
        tables.land_csv(df, folder)
        return tables.read_landed_csv(spark, folder, df.columns, timestamps=("_ingested_at",))
    if fmt == "parquet":
        tables.land_parquet(df, folder)
        return spark.read.parquet(folder)
    if fmt == "jsonl":
        tables.land_jsonl(df, folder)
        return (spark.read.schema(tables.text_schema(df))
                     .option("timestampFormat", tables.TIMESTAMP_FORMAT).json(folder))
    raise ValueError(f"unknown landing format {fmt!r}; expected one of {LANDING_FORMATS}")


def land_files(spark: SparkSession, source_dir: str, target_dir: str,
               table_names: tuple[str, ...]) -> DataFrame:
    """Land each raw table in every format; (entity, format, rows) counts the rows read back."""
    rows = []
    for name in table_names:
        src = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
        for fmt in LANDING_FORMATS:
            back = land_table(src, f"{target_dir.rstrip('/')}/{name}/{fmt}", fmt)
            rows.append((name, fmt, back.count()))
    return spark.createDataFrame(rows, "entity string, format string, rows bigint")


def partition_counts(facts: DataFrame, path: str) -> DataFrame:
    """Store ``facts`` partitioned by Year then Month and count the lines of each folder read back."""
    back = tables.write_partitioned(facts.select(*ANALYTICS_COLUMNS), path, ["Year", "Month"])
    return (back.groupBy(F.col("Year").cast("int").alias("Year"), F.col("Month").cast("int").alias("Month"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def export_selection(facts: DataFrame, path: str,
                     filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Write the selected analytics lines as CSV with a header and return them as read back.

    An empty selection writes nothing and returns no rows.
    """
    spark = facts.sparkSession
    selected = report.select_lines(facts, filters).select(*ANALYTICS_COLUMNS)
    if selected.isEmpty():
        return spark.createDataFrame([], ANALYTICS_DDL)
    tables.write_csv(selected, path)
    return tables.read_csv(spark, path, ANALYTICS_DDL)


def export_summary(facts: DataFrame, path: str,
                   filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Write the report's eight visuals as one CSV table and return it as read back."""
    spark = facts.sparkSession
    summary = report.report_summary(facts, filters)
    tables.write_csv(summary, path)
    return tables.read_csv(spark, path, SUMMARY_DDL)
