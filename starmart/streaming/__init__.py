"""Structured Streaming jobs over landing folders of raw retail files.

Each job reads a landing folder as a file stream and applies every
micro-batch with ``foreachBatch``.  A batch's output goes to a folder named
by its batch id and is written with overwrite, so when Spark replays the
last batch after a restart (its input files are fixed in the checkpoint's
offset log, its state in the state store's versions) it rewrites the same
folder: nothing is lost or repeated.  Duplicate lines and the latest record
per customer are kept in Spark's state store, so a micro-batch never reads
back the history it appended.
"""

from starmart.streaming.jobs import (
    run_sales_by_day,
    run_silver_customers,
    run_silver_orders,
    sales_by_day,
    silver_customers_state,
    silver_orders_table,
)

__all__ = [
    "run_sales_by_day",
    "run_silver_customers",
    "run_silver_orders",
    "sales_by_day",
    "silver_customers_state",
    "silver_orders_table",
]
