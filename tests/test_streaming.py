"""Streaming jobs over a landing folder: no lost or repeated rows across restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starmart import streaming
from starmart.operators import clean
from starmart.plans.build import shared_build
from starmart.streaming.jobs import raw_stream_schema
from starmart.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _land(spark, folder, name, rows, columns):
    """Add one file of ``rows`` to the landing folder, as a feed drops a new file."""
    data = [tuple(r[:-1]) + (f"{name}.csv", T0 + dt.timedelta(minutes=r[-1])) for r in rows]
    spark.createDataFrame(data, raw_stream_schema(columns)).coalesce(1) \
        .write.mode("append").parquet(folder)


# Made-up order lines: (OrderID, CustomerID, ProductID, Quantity, OrderDate, Status, PaymentMethod, minute)
FIRST = [
    ("O1", "C1", "P1", "2", "2024-01-30", "Delivered", "Credit Card", 0),
    ("O1", "C1", "P1", "2", "2024-01-30", "Delivered", "Credit Card", 0),
    ("O2", "C2", "P1", "-1", "2024-01-30", "Pending", "Credit Card", 1),
]
SECOND = [
    ("O1", "C1", "P1", "2", "2024-01-30", "Delivered", "Credit Card", 5),
    ("O3", "C2", "P2", "1", "2024-03-01", "Shipped", None, 6),
]
LATE = [
    ("O4", "C1", "P1", "3", "2024-01-30", "Delivered", "Credit Card", 9),
    ("O5", None, "P1", "3", "2024-01-30", "Delivered", "Credit Card", 9),
]


def _batch_silver(spark, folder):
    raw = spark.read.schema(raw_stream_schema(ORDER_COLUMNS)).parquet(folder)
    return sorted(tuple(r) for r in clean.silver_orders(raw).collect())


def test_silver_orders_survives_restarts(spark, tmp_path):
    landing, silver, ckpt = (str(tmp_path / n) for n in ("landing", "silver", "ckpt"))
    _land(spark, landing, "a", FIRST, ORDER_COLUMNS)
    streaming.run_silver_orders(spark, landing, silver, ckpt)
    _land(spark, landing, "b", SECOND, ORDER_COLUMNS)
    _land(spark, landing, "c", LATE, ORDER_COLUMNS)
    out = streaming.run_silver_orders(spark, landing, silver, ckpt)
    rerun = streaming.run_silver_orders(spark, landing, silver, ckpt)
    got = sorted(tuple(r) for r in out.collect())
    assert got == _batch_silver(spark, landing)
    assert sorted(tuple(r) for r in rerun.collect()) == got
    assert len(got) == 3


def test_latest_landed_customer_wins(spark, tmp_path):
    landing, state, ckpt = (str(tmp_path / n) for n in ("landing", "state", "ckpt"))

    def cust(cid, first, email, minute):
        values = {"CustomerID": cid, "FirstName": first, "Email": email, "Country": "UK",
                  "RegistrationDate": "2024-01-01"}
        return tuple(values.get(c) for c in CUSTOMER_COLUMNS) + (minute,)

    _land(spark, landing, "a", [cust("C1", "Ann", " ANN@X.COM ", 0), cust("C2", "Bo", "bo@x.com", 0)],
          CUSTOMER_COLUMNS)
    streaming.run_silver_customers(spark, landing, state, ckpt)
    _land(spark, landing, "b", [cust("C1", "Anne", "anne@x.com", 5), cust("C2", "Old", "o@x.com", -5)],
          CUSTOMER_COLUMNS)
    out = {r.CustomerID: r for r in streaming.run_silver_customers(spark, landing, state, ckpt).collect()}
    assert (out["C1"].FirstName, out["C1"].Email, out["C1"].Country) == ("Anne", "anne@x.com", "United Kingdom")
    assert out["C2"].FirstName == "Bo"


def test_late_lines_update_their_day(spark, tmp_path, edge_dir):
    build = shared_build(spark, edge_dir)
    landing, work, ckpt = (str(tmp_path / n) for n in ("landing", "work", "ckpt"))
    _land(spark, landing, "a", FIRST + SECOND, ORDER_COLUMNS)
    first = {r.order_date: r for r in streaming.run_sales_by_day(
        spark, landing, build.dim_product(), build.dim_customer(), work, ckpt).collect()}
    assert first[dt.date(2024, 1, 30)].revenue == Decimal("20.00")
    _land(spark, landing, "b", LATE, ORDER_COLUMNS)
    after = {r.order_date: r for r in streaming.run_sales_by_day(
        spark, landing, build.dim_product(), build.dim_customer(), work, ckpt).collect()}
    day = after[dt.date(2024, 1, 30)]
    assert (day.lines, day.quantity, day.revenue, day.profit) == (2, 5, Decimal("50.00"), Decimal("30.00"))
    assert after[dt.date(2024, 3, 1)].revenue == Decimal("20.00")
