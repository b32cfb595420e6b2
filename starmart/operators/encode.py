"""An all-integer copy of the analytics table with a dictionary lookup.

Each label column and each surrogate key gets dense codes ``0..n-1`` in
ascending order of its distinct values (NULL is ``-1``); money becomes
whole pence.  All nine columns are coded in one pass: their values are
stacked, made distinct by one map-side combined aggregate, numbered by one
distributed ranking per column and written once.  The code tables are
joined back by equi-join, so AQE broadcasts them only when their measured
size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranking import rank_within
from starmart.sources.workspace import materialize

# (output code column, analytics column, lookup dimension name)
CODED_COLUMNS = (
    ("year_code", "Year", "year"),
    ("category_code", "Category", "category"),
    ("brand_code", "Brand", "brand"),
    ("payment_code", "PaymentMethod", "payment"),
    ("gender_code", "Gender", "gender"),
    ("status_code", "Status", "status"),
    ("city_code", "City", "city"),
    ("customer_code", "CustomerKey", "customer"),
    ("product_code", "ProductKey", "product"),
)

ENCODED_COLUMNS = (
    "year_code", "month", "category_code", "brand_code", "payment_code", "gender_code",
    "status_code", "city_code", "customer_code", "product_code", "revenue_pence",
    "profit_pence", "quantity",
)


def code_tables(facts: DataFrame, columns: Sequence[str] = tuple(col for _, col, _ in CODED_COLUMNS)) -> dict[str, DataFrame]:
    """For each of ``columns``, (value, code) over its distinct non-NULL values.

    Text sorts by code point; numbers by value, through a zero-padded sort
    key (years and surrogate keys are never negative).
    """
    types = dict(facts.dtypes)
    entries = []
    for col in columns:
        value = F.col(col).cast("string")
        sort = value if types[col] == "string" else F.lpad(F.col(col).cast("bigint").cast("string"), 20, "0")
        entries.append(F.struct(F.lit(col).alias("_col"), value.alias("_value"), sort.alias("_sort")))
    stacked = (facts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
                    .where(F.col("_value").isNotNull()).distinct())
    numbered = rank_within(stacked, "_col", columns, [F.col("_sort").asc()], out="_rank")
    codes = materialize(numbered.select("_col", "_value", (F.col("_rank") - 1).cast("bigint").alias("code")),
                        "codes")
    # Each column's codes are stored alone, so that a join with few of them is planned by their own size.
    return {col: materialize(codes.where(F.col("_col") == col)
                                  .select(F.col("_value").cast(types[col]).alias(col), "code"), f"codes-{col}")
            for col in columns}


def pence(c: str, floor_losses: bool = True):
    """Amount x 100 rounded half to even, NULL as 0; negative amounts become 0 unless ``floor_losses`` is off."""
    amount = F.coalesce(F.bround(F.col(c) * F.lit(100), 0), F.lit(0))
    return (F.greatest(amount, F.lit(0)) if floor_losses else amount).cast("bigint")


def encoded_facts(facts: DataFrame, codes: dict[str, DataFrame] | None = None,
                  floor_losses: bool = True) -> DataFrame:
    """The coded fact: one row per analytics line, every column an integer.

    Money is in whole pence; by default a line sold at a loss shows 0
    profit, as a compact report expects, and ``floor_losses=False`` keeps
    the loss.
    """
    codes = codes or code_tables(facts)
    df = facts
    for out, col, _ in CODED_COLUMNS:
        table = codes[col].select(F.col(col).alias(f"_v_{out}"), F.col("code").alias(out))
        df = df.join(table, df[col] == table[f"_v_{out}"], "left").drop(f"_v_{out}")
    return df.select(
        F.coalesce(F.col("year_code"), F.lit(-1)).cast("bigint").alias("year_code"),
        F.coalesce(F.col("Month"), F.lit(0)).cast("int").alias("month"),
        *[F.coalesce(F.col(o), F.lit(-1)).cast("bigint").alias(o) for o in ENCODED_COLUMNS[2:10]],
        pence("Revenue", floor_losses).alias("revenue_pence"),
        pence("Profit", floor_losses).alias("profit_pence"),
        F.coalesce(F.col("Quantity"), F.lit(0)).cast("int").alias("quantity"),
    )


def code_lookup(facts: DataFrame, codes: dict[str, DataFrame] | None = None) -> DataFrame:
    """(dimension, code, label) for every coded value; customers are labelled by name."""
    codes = codes or code_tables(facts)
    parts = []
    for _, col, dim in CODED_COLUMNS:
        t = codes[col]
        if col == "CustomerKey":
            per_name = (facts.where(F.col("CustomerKey").isNotNull())
                             .groupBy("CustomerKey", "CustomerName").agg(F.count(F.lit(1)).alias("_c")))
            names = per_name.groupBy("CustomerKey").agg(F.max("CustomerName").alias("_name"))
            t = t.join(names, "CustomerKey", "left")
            label = F.coalesce(F.col("_name"), F.concat(F.lit("Customer "), F.col(col).cast("string")))
        else:
            label = F.col(col).cast("string")
        parts.append(t.select(F.lit(dim).alias("dimension"), F.col("code").cast("bigint").alias("code"),
                              label.alias("label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
