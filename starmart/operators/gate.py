"""The gold-layer quality gate that must pass before the analytics table is published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """Raised when a gold check finds violations; the analytics table is then not written."""


def gold_checks(fact: DataFrame, products: DataFrame) -> DataFrame:
    """(check, violations, passed) for the three gold checks, one aggregate per table.

    ``check_unique`` compares the row count with the distinct count of
    ProductKey, NULL counting as one value (counted apart, since Spark's
    distinct count skips NULL); it is a scalar subquery over the dimension.
    """
    f = fact.agg(
        F.count_if(F.col("CustomerKey").isNull() | F.col("ProductKey").isNull()
                   | F.col("Revenue").isNull()).alias("not_null"),
        F.count_if(F.col("Revenue") <= 0).alias("positive"))
    unique = products.agg(F.coalesce(
        F.count(F.lit(1)) - F.count_distinct("ProductKey")
        - F.max(F.col("ProductKey").isNull().cast("int")), F.lit(0))).scalar()
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), c.cast("bigint").alias("violations"))
        for name, c in (("check_not_null", F.col("not_null")), ("check_positive", F.col("positive")),
                        ("check_unique", unique))]))
    out = f.select(rows.alias("r")).select("r.*")
    return out.withColumn("passed", F.col("violations") == 0)


def enforce(checks: DataFrame) -> list[tuple[str, int, bool]]:
    """Run the checks; raise ``QualityGateError`` naming the failed ones."""
    rows = [(r["check"], int(r["violations"]), bool(r["passed"])) for r in checks.collect()]
    failed = [f"{c}={v}" for c, v, ok in rows if not ok]
    if failed:
        raise QualityGateError("gold quality gate failed: " + ", ".join(failed))
    return rows
