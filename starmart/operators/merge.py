"""Conforming drifted feeds, upserts by key and recovery of non-ISO dates.

An upsert keeps, per business key, the raw row landed last, together with
its landing time, so merging batches is a ``max`` over (landing time, row):
associative, commutative and idempotent.  Any order or batching of the same
feeds, or applying one twice, gives the same table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.clean import clean_order_rows, latest_per_key, require_keys
from starmart.schemas import LANDING_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS, PRODUCT_V2_ALIASES


def conform_columns(df: DataFrame, aliases: Mapping[str, str], columns: Sequence[str],
                    keep: Sequence[str] = LANDING_COLUMNS) -> DataFrame:
    """Rename drifted columns to canonical names; canonical columns a batch lacks are NULL text.

    Names match exactly.  Columns neither canonical, aliased nor in ``keep`` are dropped.
    """
    present = set(df.columns)
    source = {canon: raw for raw, canon in aliases.items() if raw in present}
    cols = []
    for c in columns:
        if c in present:
            cols.append(F.col(f"`{c}`").cast("string").alias(c))
        elif c in source:
            cols.append(F.col(f"`{source[c]}`").cast("string").alias(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    cols += [F.col(c) for c in keep if c in present]
    return df.select(*cols)


def conform_products(*batches: DataFrame) -> DataFrame:
    """Every row of every product batch under the canonical product columns."""
    out = None
    for b in batches:
        c = conform_columns(b, PRODUCT_V2_ALIASES, PRODUCT_COLUMNS)
        out = c if out is None else out.unionByName(c, allowMissingColumns=True)
    return out


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str,
                 columns: Sequence[str], order_by: str = "_ingested_at") -> DataFrame:
    """Upsert ``batch`` into ``current``: per key, the row landed last wins.

    Both inputs carry ``columns`` and ``order_by``; so does the result, which
    is the next state.  Rows with a NULL or empty key are ignored.
    """
    cols = list(columns) + [order_by]
    rows = require_keys(batch, [key]).select(*cols)
    if current is not None:
        rows = current.select(*cols).unionByName(rows)
    return latest_per_key(rows, key, cols, order_by=order_by)


# Rows that one task sorts to find the latest of each order.
ROWS_PER_TASK = 500_000


def current_order_lines(bronze: DataFrame) -> DataFrame:
    """Per OrderID the latest landed row, then cleaned; an invalid current row drops the order.

    Rows are dealt out by order and landing time first, as a task would
    otherwise sort all it reads from a file.  An order sent very often is
    still combined by many tasks.
    """
    dealt = bronze.repartition(bronze.count() // ROWS_PER_TASK + 1, "OrderID", "_ingested_at")
    latest = latest_per_key(dealt, "OrderID", list(ORDER_COLUMNS) + ["_ingested_at"])
    return clean_order_rows(latest)


# Date layouts tried in order: a whole-text pattern and the matching parse format.
DATE_LAYOUTS = (
    (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "dd/MM/yyyy"),
    (r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z", "MM-dd-yyyy"),
    (r"\A[0-9]{8}\z", "yyyyMMdd"),
)


def recovered_date(c, first_year: int = 1900, last_year: int = 2099):
    """The first layout the space-trimmed text fully matches as a real date in the year range."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    out = F.lit(None).cast("date")
    for pattern, fmt in reversed(DATE_LAYOUTS):
        d = F.try_to_date(t, fmt)
        ok = t.rlike(pattern) & d.isNotNull() & F.year(d).between(first_year, last_year)
        out = F.when(ok, d).otherwise(out)
    return out


def recover_dates(bronze: DataFrame) -> DataFrame:
    return bronze.select("OrderID", "_ingested_at", F.col("OrderDate").alias("OrderDate_raw"),
                         recovered_date("OrderDate").alias("OrderDate"))
