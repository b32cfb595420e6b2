"""Data-quality views of the raw and silver tables.

Each check is an aggregate or a join that Spark distributes: rejected rows,
orphaned references, repeated keys and values that do not fit a declared
type are counted or listed without bringing rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import iso_date, lenient_int
from starmart.operators.star import line_measures
from starmart.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS

# Reasons a raw order line does not reach silver, in the order they are tested.
MISSING_KEY = "missing_key"
BAD_QUANTITY = "bad_quantity"
DUPLICATE = "duplicate"

# Reasons a silver order line does not reach the sales fact, in the order they are tested.
UNKNOWN_PRODUCT = "unknown_product"
UNKNOWN_CUSTOMER = "unknown_customer"
UNPRICED = "unpriced"


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def parsed_orders(bronze: DataFrame, *more: str) -> DataFrame:
    """The seven order columns with Quantity and OrderDate read as in silver cleaning, and the columns ``more``."""
    return bronze.select(*[
        lenient_int(c).alias(c) if c == "Quantity" else iso_date(c).alias(c) if c == "OrderDate"
        else F.col(c) for c in ORDER_COLUMNS], *more)


def reject_reason():
    """Why a parsed order row is rejected as it stands, else NULL."""
    return (F.when(_blank("CustomerID") | _blank("ProductID"), F.lit(MISSING_KEY))
             .when(F.col("Quantity").isNull() | (F.col("Quantity") <= 0), F.lit(BAD_QUANTITY)))


def order_rejects(bronze: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Every raw order line silver cleaning drops, with the first reason that applies.

    Lines with a missing key or a quantity that is not above zero are
    rejected as they stand.  Of ``n`` equal valid lines silver keeps one, so
    ``n - 1`` copies are rejected as duplicates; they are counted with a
    map-side combined aggregate and re-emitted in chunks of at most
    ``chunk`` rows per generator row, so a very large group of equal lines
    is spread over tasks instead of being expanded by one.
    """
    parsed = parsed_orders(bronze)
    tagged = parsed.withColumn("reason", reject_reason())
    invalid = tagged.where(F.col("reason").isNotNull())
    groups = (tagged.where(F.col("reason").isNull()).groupBy(*ORDER_COLUMNS)
                    .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    copies = explode_counts(groups, F.col("_n") - 1, chunk).drop("_n")
    return invalid.unionByName(copies.withColumn("reason", F.lit(DUPLICATE)))


def explode_counts(groups: DataFrame, count, chunk: int = 100_000,
                   with_index: str | None = None, spread: bool = True) -> DataFrame:
    """One output row per unit of ``count`` for each group row; counts of 0 or less give none.

    Counts are first split into chunk ranges, the ranges are spread over
    tasks by a round-robin repartition, and only then expanded.  Without
    ``spread`` they stay where they are, for groups known to be small.  With
    ``with_index`` each output row also carries its number, 1 to count.
    """
    n = groups.withColumn("_k", count.cast("bigint")).where(F.col("_k") > 0)
    starts = n.withColumn("_start", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                           F.col("_k") - 1, F.lit(chunk).cast("bigint"))))
    if spread:
        starts = starts.repartition(starts.sparkSession.sparkContext.defaultParallelism)
    end = F.least(F.col("_start") + F.lit(chunk), F.col("_k")) - 1
    expanded = starts.withColumn("_i", F.explode(F.sequence(F.col("_start"), end)))
    if with_index:
        expanded = expanded.withColumn(with_index, F.col("_i") + 1)
    return expanded.drop("_k", "_start", "_i")


def line_fates(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """``lines`` with the first reason that keeps each out of the sales fact, NULL for those that are in it."""
    prod = products.select(F.col("ProductID_BK").alias("ProductID"), F.lit(True).alias("_p"),
                           "SellingPrice", "CostPrice")
    cust = customers.select(F.col("CustomerID_BK").alias("CustomerID"), F.lit(True).alias("_c"))
    joined = line_measures(lines.join(prod, "ProductID", "left").join(cust, "CustomerID", "left"))
    reason = (F.when(F.col("_p").isNull(), F.lit(UNKNOWN_PRODUCT))
               .when(F.col("_c").isNull(), F.lit(UNKNOWN_CUSTOMER))
               .when(F.col("Revenue").isNull() | F.col("Cost").isNull(), F.lit(UNPRICED)))
    return joined.select(*lines.columns, reason.alias("reason"))


def fact_rejects(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver lines left out of the sales fact, with the first reason that applies."""
    return line_fates(orders, products, customers).where(F.col("reason").isNotNull()).select(*ORDER_COLUMNS, "reason")


def audit_landing_files(bronze: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """What became of every landed order row, counted per landing file.

    Each row has one fate: rejected for a missing key or a bad quantity, a
    copy of a line landed earlier, lost for the reason in ``line_fates``, or
    in the sales fact.  Of equal lines the earliest landed is kept.  Lines
    are folded to the file that keeps them before they meet the dimensions,
    and a file's copies are its valid rows less the lines it keeps.
    """
    rows = parsed_orders(bronze, "_source_file", "_ingested_at").withColumn("reason", reject_reason())
    landed = rows.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("landed"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in (MISSING_KEY, BAD_QUANTITY)])
    first = F.min(F.struct("_ingested_at", "_source_file")).alias("_first")
    kept = (rows.where(F.col("reason").isNull()).groupBy(*ORDER_COLUMNS).agg(first)
                .select("CustomerID", "ProductID", "Quantity", F.col("_first._source_file").alias("_file")))
    fates = line_fates(kept, products, customers).groupBy("_file").agg(
        F.count(F.lit(1)).alias("kept"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in (UNKNOWN_PRODUCT, UNKNOWN_CUSTOMER, UNPRICED)],
        F.count_if(F.col("reason").isNull()).alias("in_fact"))
    counts = landed.join(fates, F.col("_source_file").eqNullSafe(F.col("_file")), "left").na.fill(0)
    copies = F.col("landed") - F.col(MISSING_KEY) - F.col(BAD_QUANTITY) - F.col("kept")
    return counts.select(F.col("_source_file").alias("source_file"), "landed", MISSING_KEY, BAD_QUANTITY,
                         copies.alias("duplicates"), UNKNOWN_PRODUCT, UNKNOWN_CUSTOMER, UNPRICED, "in_fact")


def check_references(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose customer or product has no silver parent, counted in one pass."""
    cust = customers.select("CustomerID", F.lit(True).alias("_c"))
    prod = products.select("ProductID", F.lit(True).alias("_p"))
    joined = orders.select("CustomerID", "ProductID").join(cust, "CustomerID", "left").join(
        prod, "ProductID", "left")
    counts = joined.agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.col("_c").isNull()).alias("oc"),
                        F.count_if(F.col("_p").isNull()).alias("op"))
    rows = F.explode(F.array(
        F.struct(F.lit("orders_customer").alias("check"), F.col("n").alias("child_rows"),
                 F.col("oc").alias("orphans")),
        F.struct(F.lit("orders_product").alias("check"), F.col("n").alias("child_rows"),
                 F.col("op").alias("orphans"))))
    out = counts.select(rows.alias("r")).select("r.*")
    return out.select("check", F.col("child_rows").cast("bigint"), F.col("orphans").cast("bigint"),
                      (F.col("orphans") == 0).alias("passed"))


def duplicate_keys(df: DataFrame, table: str, key: str, business: Sequence[str]) -> DataFrame:
    """Keys occurring in two or more rows, with row and distinct-version counts.

    Two aggregates, both combined map-side: rows per (key, business values),
    then per key.  A key owning many rows sends one partial row per task.
    Two 64-bit hashes stand in for the values, so that no text is shuffled;
    they only have to tell apart the versions of one key.
    """
    # A hash skips NULLs, so which columns are NULL is hashed as well.
    values = [v for c in business for v in (F.col(c), F.col(c).isNull())]
    versions = (df.where(F.col(key).isNotNull())
                  .groupBy(key, F.xxhash64(*values).alias("_v"), F.xxhash64(F.lit(1), *values).alias("_w"))
                  .agg(F.count(F.lit(1)).alias("_rows")))
    per_key = versions.groupBy(key).agg(F.sum("_rows").cast("bigint").alias("copies"),
                                        F.count(F.lit(1)).cast("bigint").alias("versions"))
    return per_key.where(F.col("copies") > 1).select(F.lit(table).alias("table"),
                                                     F.col(key).alias("key"), "copies", "versions")


def find_duplicates(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    return (duplicate_keys(customers, "bronze_customers", "CustomerID", CUSTOMER_COLUMNS)
            .unionByName(duplicate_keys(products, "bronze_products", "ProductID", PRODUCT_COLUMNS))
            .unionByName(duplicate_keys(orders, "bronze_orders", "OrderID", ORDER_COLUMNS)))


INT_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_18_2_PATTERN = r"\A[+-]?[0-9]{1,16}(\.[0-9]{1,2})?\z"


def fits_type(c: str, declared: str):
    """True when the non-NULL text fits ``declared`` ('date', 'int', 'decimal(18,2)' or 'string')."""
    col = F.col(c)
    if declared == "date":
        return iso_date(col).isNotNull()
    if declared == "int":
        t = F.trim(col)
        return t.rlike(INT_PATTERN) & t.try_cast("int").isNotNull()
    if declared == "decimal(18,2)":
        return F.trim(col).rlike(DECIMAL_18_2_PATTERN)
    return F.lit(True)


# The declared type of every raw column that is not text.
CUSTOMER_TYPES = {"DOB": "date", "RegistrationDate": "date"}
PRODUCT_TYPES = {"CostPrice": "decimal(18,2)", "SellingPrice": "decimal(18,2)"}
ORDER_TYPES = {"Quantity": "int", "OrderDate": "date"}

DECLARED_SCHEMAS = {
    "customers": (CUSTOMER_COLUMNS, CUSTOMER_TYPES),
    "products": (PRODUCT_COLUMNS, PRODUCT_TYPES),
    "orders": (ORDER_COLUMNS, ORDER_TYPES),
}


def validate_schema(raw: DataFrame, table: str, columns: Sequence[str],
                    types: Mapping[str, str]) -> DataFrame:
    """(table, column, missing, bad_values) for each declared column, in one scan of ``raw``."""
    present = set(raw.columns)
    aggs, rows = [], []
    for i, c in enumerate(columns):
        missing = c not in present
        declared = types.get(c, "string")
        if missing or declared == "string":
            bad = F.lit(0).cast("bigint")
        else:
            aggs.append(F.count_if(F.col(c).isNotNull() & ~fits_type(c, declared)).alias(f"_b{i}"))
            bad = F.col(f"_b{i}").cast("bigint")
        rows.append(F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"),
                             F.lit(missing).alias("missing"), bad.alias("bad_values")))
    counted = raw.agg(*aggs) if aggs else raw.sparkSession.range(1)
    return counted.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
