"""A file layout in which filters on several columns each skip most files.

Sorting by one column helps only filters on that column.  Here every row has a
place on a curve that runs through all columns at once: the bits of its
values' ranks are taken in turn.  Rows near each other on the curve have
similar values in each column, and files hold stretches of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.encode import code_tables
from starmart.operators.spread import common_keys, join_spread
from starmart.sources.workspace import materialize

CLUSTERED_COLUMNS = ("Brand", "City", "CustomerKey")
MIN_FILES = 64
ROWS_PER_FILE = 5_000_000
CURVE_BITS = 12


def curve_place(steps: Sequence[Column], bits: int = CURVE_BITS) -> Column:
    """One number from the bits of several, highest first and in turn."""
    place = F.lit(0).cast("long")
    for bit in range(bits):
        for i, step in enumerate(steps):
            one = F.shiftright(step, bit).bitwiseAND(F.lit(1).cast("long"))
            place = place + F.shiftleft(one, bit * len(steps) + len(steps) - 1 - i)
    return place


def write_clustered(facts: DataFrame, path: str, codes: dict[str, DataFrame], min_files: int = MIN_FILES,
                    rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Store ``facts`` along the curve through the columns of ``codes``, replacing all files under ``path``.

    ``codes`` gives the rank of each value of a column, from 0, as
    ``encode.code_tables`` does; NULL ranks lowest.  Files are cut at equal
    numbers of rows, so a common value fills several.
    """
    rows, steps, common = facts, [], common_keys(facts, list(codes))
    for i, (column, table) in enumerate(codes.items()):
        values = max(table.count(), 1)
        step = F.floor(F.col("code") * (1 << CURVE_BITS) / values).cast("long").alias(f"_s{i}")
        rows = join_spread(rows, table.select(column, step), column, common[column], "left", F.struct(*facts.columns))
        steps.append(F.coalesce(F.col(f"_s{i}"), F.lit(0)).cast("long"))
    placed = rows.select(*[F.col(c) for c in facts.columns], curve_place(steps).alias("_place"),
                         F.xxhash64(*facts.columns).alias("_row"))
    # An eighth more, since ranges drawn from a sample may leave some empty.
    files = max(min_files + min_files // 8, facts.count() // rows_per_file + 1)
    (placed.repartitionByRange(files, "_place", "_row").drop("_place", "_row")
           .write.mode("overwrite").parquet(path))
    return facts.sparkSession.read.parquet(path)


def files_read(stored: DataFrame, codes: dict[str, DataFrame]) -> DataFrame:
    """(column, values, lines, files, files_read): how many files a filter on one value reads, on average.

    A filter has to read every file whose smallest and largest value enclose
    its own.  Turned round, each file is read by the filters on all values
    from its smallest to its largest, and their number is a difference of
    ranks; so only each file's two ends are looked up.
    """
    bounds = [f(c).alias(f"_{n}_{c}") for c in codes for n, f in (("low", F.min), ("high", F.max), ("lines", F.count))]
    files = materialize(stored.withColumn("_file", F.col("_metadata.file_path")).groupBy("_file").agg(*bounds), "files")
    out = None
    for column, table in codes.items():
        ends = files.select(F.col(f"_low_{column}").alias("low"), F.col(f"_high_{column}").alias("high"), F.col(f"_lines_{column}").alias("n"))
        for end in ("low", "high"):
            ends = ends.join(table.select(F.col(column).alias(end), F.col("code").alias(f"{end}_code")), end, "left")
        values = table.count()
        part = ends.agg(F.lit(column).alias("column"), F.lit(values).cast("bigint").alias("values"),
                        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("lines"), F.count(F.lit(1)).alias("files"),
                        (F.coalesce(F.sum(F.col("high_code") - F.col("low_code") + 1), F.lit(0)) / F.lit(float(max(values, 1))))
                        .cast("double").alias("files_read"))
        out = part if out is None else out.unionByName(part)
    return out


def sink_clustered(facts: DataFrame, path: str, columns: Sequence[str] = CLUSTERED_COLUMNS, min_files: int = MIN_FILES) -> DataFrame:
    """Store ``facts`` clustered by ``columns`` and report what share of the files a filter on each reads."""
    codes = code_tables(facts, columns)
    return files_read(write_clustered(facts, path, codes, min_files), codes)
