"""Ranks over a total order without gathering all rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.workspace import materialize


def top_rows(df: DataFrame, order: Sequence[Column], limit: int, out: str = "rank") -> DataFrame:
    """The first ``limit`` rows by ``order``, numbered from 1.

    ``orderBy().limit()`` plans a distributed take-ordered: each task keeps
    its own best ``limit`` rows, so only ``limit`` rows per task move.
    """
    head = df.orderBy(*order).limit(limit)
    return head.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def number_by_range(df: DataFrame, order: Sequence[Column], out: str, start: int = 1,
                    partitions: int | None = None) -> DataFrame:
    """Number every row ``start..start+N-1`` by ``order`` (a total order), as a long.

    Rows are range-partitioned on the order, sorted inside each range and
    written once to the shared workspace with their range and their place
    in it.  A row's number is its place plus the sizes of the ranges before
    its own, so only the table of range sizes, one row per range, is ordered
    globally and broadcast.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # monotonically_increasing_id() is the partition number above bit 33 and the row's place below it.
    place = F.lit((1 << 33) - 1)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = materialize(ranged.withColumn("_id", F.monotonically_increasing_id()), "ranked")
    ranged = ranged.withColumns({"_range": F.shiftright("_id", 33), "_place": F.col("_id").bitwiseAND(place)})
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_range")
                  .withColumn(out, (F.col("_offset") + F.col("_place") + F.lit(start)).cast("bigint"))
                  .drop("_id", "_range", "_place", "_offset"))


def rank_within(df: DataFrame, group: str, groups: Sequence[str], order: Sequence[Column],
                out: str = "rank") -> DataFrame:
    """Number rows 1..n inside each value of ``group`` by ``order``, as a long, for a known list of groups.

    One distributed numbering over (group, order), then each group's first
    number is subtracted; the table of firsts has one row per entry of
    ``groups``, so broadcasting it is bounded.
    """
    position = F.array_position(F.array(*[F.lit(g) for g in groups]), F.col(group))
    numbered = number_by_range(df.withColumn("_grp", position), [F.col("_grp").asc(), *order], "_global")
    firsts = numbered.groupBy("_grp").agg(F.min("_global").alias("_first"))
    return (numbered.join(F.broadcast(firsts), "_grp")
                    .withColumn(out, F.col("_global") - F.col("_first") + F.lit(1))
                    .drop("_grp", "_global", "_first"))


def ranked(df: DataFrame, order: Sequence[Column], limit: int | None = None,
           out: str = "rank") -> DataFrame:
    """``top_rows`` when a limit is given, else every row numbered 1..N; rows come in rank order, ranks are ints."""
    if limit is not None:
        return top_rows(df, order, limit, out)
    return number_by_range(df, order, out).withColumn(out, F.col(out).cast("int")).orderBy(out)
