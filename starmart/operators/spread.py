"""Joins and groupings in which one very common key, such as a trade account, is not left to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one key from which on they are dealt to several tasks, and about how many each gets.
ROWS_PER_TASK = 500_000


def common_keys(df: DataFrame, columns: Sequence[str], rows: int = ROWS_PER_TASK) -> dict[str, dict]:
    """For each of ``columns``, its values with more than ``rows`` rows and the number of parts to deal them into.

    They are found in one pass without a shuffle.  The counts are estimates,
    which only decide how rows are dealt.
    """
    tops = df.agg(*[F.expr(f"approx_top_k({c}, 100, 10000)").alias(c) for c in columns]).first()
    return {c: {t["item"]: -(-t["count"] // rows) for t in tops[c] or [] if t["item"] is not None and t["count"] > rows}
            for c in columns}


def _parts(key: Column, common: dict) -> Column:
    parts = F.lit(1)
    for value, n in common.items():
        parts = F.when(key == F.lit(value), F.lit(n)).otherwise(parts)
    return parts


def join_spread(lines: DataFrame, side: DataFrame, key: str, common: dict, how: str = "inner",
                by: str | Column = "OrderID") -> DataFrame:
    """``lines`` joined to ``side`` on ``key``, each of the ``common`` keys dealt into its number of parts by ``by``.

    The rows of ``side`` with such a key are repeated once for each part, so
    the result is that of the plain join.
    """
    if not common:
        return lines.join(side, key, how)
    lines = lines.withColumn("_part", F.pmod(F.xxhash64(by), _parts(F.col(key), common)).cast("int"))
    side = side.withColumn("_part", F.explode(F.sequence(F.lit(0), _parts(F.col(key), common) - 1)))
    return lines.join(side, [key, "_part"], how).drop("_part")


# Rows up to which a table is sent whole to every task; about 100 bytes of memory each.
WHOLE_ROWS = 2_000_000


def whole_if_small(side: DataFrame, rows: int = WHOLE_ROWS) -> DataFrame:
    """A stored table to join to, marked to be sent whole to every task unless it has over ``rows`` rows."""
    return F.broadcast(side) if side.count() <= rows else side


def join_lookup(lines: DataFrame, side: DataFrame, key: str, stored: DataFrame, how: str = "inner",
                by: str | Column = "OrderID", rows: int = WHOLE_ROWS) -> DataFrame:
    """``lines`` joined to a stored ``side`` that is far smaller, such as the products of a shop.

    With up to ``rows`` rows it is sent to every task, and the lines stay
    where they are.  A larger one is joined as in ``join_spread``, and common
    keys are then looked for in ``stored``, the table the lines come from.
    """
    if side.count() <= rows:
        return lines.join(F.broadcast(side), key, how)
    return join_spread(lines, side, key, common_keys(stored, [key])[key], how, by)


def deal_rows(df: DataFrame, columns: Sequence[str], key: str | Column, rows: int = ROWS_PER_TASK) -> tuple[DataFrame, bool]:
    """``df`` dealt to tasks of about ``rows`` rows by the values of ``columns``, to be grouped by these next.

    A task that groups what it reads from a large file holds nearly all of it
    in memory.  Here it holds its share, and the grouping shuffles nothing
    again.  ``key`` is the same in equal rows.  Where one of its values has
    over ``rows`` rows, these go to several tasks, and Spark combines what
    each has found; the second value returned tells so.
    """
    key = F.col(key) if isinstance(key, str) else key
    found = df.select(key.alias("_key")).agg(F.count(F.lit(1)).alias("n"), F.expr("approx_top_k(_key, 100, 10000)").alias("top")).first()
    common = [t["item"] for t in found["top"] or [] if t["item"] is not None and t["count"] > rows]
    tasks = found["n"] // rows + 1
    if not common:
        return df.repartition(tasks, *[F.col(f"`{c}`") for c in columns]), False
    part = F.when(key.isin(common), F.spark_partition_id())
    return df.withColumn("_part", part).repartition(tasks, *[F.col(f"`{c}`") for c in columns], "_part").drop("_part"), True
