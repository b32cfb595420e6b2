"""Sales tables kept up to date from newly landed rows alone.

A run takes the rows landed since the last one and publishes all tables at
once.  Customers and products are written whole each time, with the surrogate
keys they have had from the start.  Order lines, fact and analytics rows are
only ever added, in a folder of their own for each run.

A product's new price or a customer's new city also concerns earlier lines.
Their rows are added again, and the product or customer notes the run from
which rows are valid; older ones no longer count.  So nothing written is
rewritten, and a reader drops outdated rows with one join per dimension.
Lines whose customer or product has not landed yet wait in a table of their
own until it does.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import utc_date
from starmart.operators import clean, star
from starmart.operators.keys import dense_keys
from starmart.operators.merge import merge_latest
from starmart.operators.spread import ROWS_PER_TASK, deal_rows, whole_if_small
from starmart.plans.publish import ANALYTICS_DDL
from starmart.schemas import ANALYTICS_COLUMNS, CUSTOMER_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS
from starmart.sources import VersionedGroup
from starmart.sources.workspace import materialize

MONTH = "order_month"
# Order lines are written several times; keys as text take far less space this way.
COMPRESSION = "zstd"
_LINE = "OrderID string, CustomerID string, ProductID string, Quantity int, OrderDate date, Status string, PaymentMethod string"
# Tables that only grow, one folder for each run.
GROWING = {
    "silver_orders": f"{_LINE}, run int, {MONTH} string",
    "fact_sales": f"{_LINE}, CustomerKey bigint, ProductKey bigint, Revenue decimal(18,2), Cost decimal(18,2), "
                  "Profit decimal(18,2), run int",
    "analytics_facts": f"{ANALYTICS_DDL}, run int",
}


def _same(columns) -> Column:
    """Rows ``n`` and ``o`` are equal in ``columns``, NULL equal to NULL."""
    out = F.lit(True)
    for c in columns:
        out = out & F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
    return out


def landed_between(df: DataFrame, after: date | None, until: date | None) -> DataFrame:
    """Raw rows landed on a UTC day later than ``after`` and not later than ``until``; None sets no bound.

    The landing time itself is compared, so the scan skips stored parts that
    hold other days only.
    """
    def next_day(day: date) -> Column:
        return F.timestamp_seconds(F.lit(((day - date(1970, 1, 1)).days + 1) * 86400))

    if after is not None:
        df = df.where(F.col("_ingested_at") >= next_day(after))
    return df if until is None else df.where(F.col("_ingested_at") < next_day(until))


def _upserted(old: DataFrame | None, batch: DataFrame, key: str, columns, surrogate: str, run: int,
              marks: Mapping[str, Column]) -> DataFrame:
    """The dimension with ``batch`` merged in, the latest landed record per key winning.

    Known keys keep their surrogate, new ones are numbered on from the
    highest.  Each of ``marks`` names a column that holds the run in which
    its value last changed.
    """
    latest = merge_latest(old, batch, key, columns)
    if old is None:
        fresh, kept, start = latest, None, 1
    else:
        start = (old.agg(F.max(surrogate)).first()[0] or 0) + 1
        fresh = latest.join(old.select(key), key, "left_anti")
        before = old.select(F.col(key), surrogate, *marks, *[v.alias(f"_{m}") for m, v in marks.items()])
        now = latest.select("*", *[v.alias(f"_now_{m}") for m, v in marks.items()])
        kept = now.join(before, key).withColumns({
            m: F.when(F.col(f"_now_{m}").eqNullSafe(F.col(f"_{m}")), F.col(m)).otherwise(F.lit(run)) for m in marks})
    numbered = dense_keys(fresh, key, surrogate, start=start).withColumns({m: F.lit(run) for m in marks})
    wanted = [*columns, "_ingested_at", surrogate, *marks]
    return numbered.select(*wanted) if kept is None else numbered.select(*wanted).unionByName(kept.select(*wanted))


def _known_before(now: DataFrame, before: DataFrame, key: str, changed: Column, *more: Column) -> DataFrame:
    """The ``key`` of each ``changed`` row that was there before, to be sent whole to every task if they are few."""
    found = now.where(changed).join(before.select(key), key, "left_semi").select(key, *more)
    return whole_if_small(materialize(found, "changed"))


class IncrementalSales:
    """Silver, gold and analytics tables under one folder, brought up to date by ``apply``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = VersionedGroup(spark, f"{self.root}/state")

    def applied_through(self) -> date | None:
        """The last landing day (UTC) whose rows are in."""
        return None if self.store.latest_version() is None else self.store.read("applied").first()["day"]

    def _added(self, name: str, last: int) -> DataFrame:
        """All rows added to a growing table up to version ``last``, with the run that added them."""
        return self.spark.read.schema(GROWING[name]).parquet(f"{self.root}/{name}").where(F.col("run") <= last)

    def _add(self, name: str, run: int, rows: DataFrame, *folders: str) -> DataFrame:
        rows.write.mode("overwrite").option("compression", COMPRESSION).partitionBy(*folders).parquet(f"{self.root}/{name}/run={run}")
        return self._added(name, run).where(F.col("run") == run)

    def _new_lines(self, batch: DataFrame, last: int | None) -> DataFrame:
        """Cleaned lines of the batch that are not in silver yet, those of a month in few tasks.

        Only the order months that the batch touches are read back.  They are
        compared by hashes first, and only lines whose hash is known by all
        their values.
        """
        month = F.coalesce(F.date_format("OrderDate", "yyyy-MM"), F.lit("none"))
        rows = clean.clean_order_rows(batch).withColumn(MONTH, month)
        months = {r[MONTH]: r["count"] for r in rows.groupBy(MONTH).count().collect()}
        digest = F.xxhash64(*ORDER_COLUMNS)
        buckets = 4 * max(months.values(), default=0) // ROWS_PER_TASK + 1
        dealt, resent = deal_rows(rows.withColumn("_bucket", F.pmod(digest, F.lit(buckets))), [MONTH, "_bucket"], "OrderID")
        lines = dealt.distinct().drop("_bucket")
        if resent:
            lines = lines.hint("rebalance", MONTH)
        if last is None:
            return lines
        lines = materialize(lines, "lines", COMPRESSION)
        silver = self._added("silver_orders", last).where(F.col(MONTH).isin(list(months))).withColumn("_line", digest)
        met = materialize(lines.select(digest.alias("_line")).join(silver.select("_line"), "_line", "left_semi"), "met")
        known = materialize(silver.join(whole_if_small(met), "_line", "left_semi").select(*ORDER_COLUMNS), "known")
        return lines.alias("n").join(whole_if_small(known).alias("o"), _same(ORDER_COLUMNS), "left_anti")

    def apply(self, orders: DataFrame, products: DataFrame, customers: DataFrame, until: date | None = None) -> bool:
        """Apply all rows landed since the last run, up to and with the day ``until``; False if there are none.

        The tables are the raw ones; only days not applied yet are used.
        Stopped at any point, the last published version stays as it is, and
        the next run starts over from it.
        """
        last, through = self.store.latest_version(), self.applied_through()
        run, day = self.store.next_version(), utc_date("_ingested_at")

        orders, products, customers = (landed_between(df, through, until) for df in (orders, products, customers))
        newest = [df.agg(F.max(day)).first()[0] for df in (orders, products, customers)]
        if not any(newest):
            return False

        def state(name: str) -> DataFrame | None:
            return None if last is None else self.store.read(name, last)

        known_products = state("silver_products")
        prices = F.struct("SellingPrice", "CostPrice")
        goods = self.store.write(run, "silver_products", _upserted(
            known_products, clean.clean_product_rows(products), "ProductID", PRODUCT_COLUMNS, "ProductKey", run,
            {"priced_in": prices, "labelled_in": F.struct("Category", "Brand")}))
        known_customers = state("silver_customers")
        people = self.store.write(run, "silver_customers", _upserted(
            known_customers, clean.clean_customer_rows(customers), "CustomerID", CUSTOMER_COLUMNS,
            "CustomerKey", run, {"labelled_in": F.struct("Gender", "City", "FirstName", "LastName")}))

        open_lines = self._add("silver_orders", run, self._new_lines(orders, last), MONTH).select(*ORDER_COLUMNS)
        if last is not None:
            repriced = _known_before(goods, known_products, "ProductID", F.col("priced_in") == run)
            # Waiting lines of a re-priced product are among all its lines.
            again = self._added("silver_orders", last).join(repriced, "ProductID", "left_semi")
            open_lines = (open_lines.unionByName(state("waiting").join(repriced, "ProductID", "left_anti").select(*ORDER_COLUMNS))
                                    .unionByName(again.select(*ORDER_COLUMNS)))
        prices = whole_if_small(goods.select("ProductID", "ProductKey", "SellingPrice", "CostPrice"))
        placed = materialize(open_lines.join(people.select("CustomerID", "CustomerKey"), "CustomerID", "left")
                                       .join(prices, "ProductID", "left"), "placed", COMPRESSION)
        unknown = F.col("ProductKey").isNull() | F.col("CustomerKey").isNull()
        self.store.write(run, "waiting", placed.where(unknown).select(*ORDER_COLUMNS))
        priced = star.line_measures(placed.where(~unknown)).where("Revenue is not null and Cost is not null")
        self._add("fact_sales", run, priced.select(*ORDER_COLUMNS, "CustomerKey", "ProductKey", "Revenue", "Cost", "Profit"))
        self._add("analytics_facts", run, self._labelled(run, goods, people, known_products, known_customers))
        self.store.write(run, "applied", self.spark.createDataFrame([(max(filter(None, newest)),)], "day date"))
        self.store.publish(run)
        return True

    def _labelled(self, run: int, products: DataFrame, customers: DataFrame, known_products: DataFrame | None,
                  known_customers: DataFrame | None) -> DataFrame:
        """Analytics rows for the fact rows of this run, and for older ones whose labels changed in it."""
        rows = self._added("fact_sales", run)
        older, rows = rows.where(F.col("run") < run), rows.where(F.col("run") == run)
        if known_products is not None:
            older = self._valid(older, products, customers, ["priced_in"], [])
            for now, before, key in ((products, known_products, "ProductKey"), (customers, known_customers, "CustomerKey")):
                changed = _known_before(now, before, key, F.col("labelled_in") == run, F.lit(True).alias(f"_{key}"))
                older = older.join(changed, key, "left")
            # Stored, as the steps below read the rows several times and would search all earlier ones each time.
            older = materialize(older.where("_ProductKey or _CustomerKey").drop("_ProductKey", "_CustomerKey"), "relabelled", COMPRESSION)
            rows = rows.unionByName(older)
        dated = rows.withColumn("DateKey", F.date_format("OrderDate", "yyyyMMdd").cast("int"))
        dates = star.calendar_attributes(rows.where("OrderDate is not null").select(F.col("OrderDate").alias("Date")).distinct())
        return star.analytics_facts(dated, products, customers, dates)

    @staticmethod
    def _valid(rows: DataFrame, products: DataFrame, customers: DataFrame, by_product, by_customer) -> DataFrame:
        """Rows added no earlier than the runs that the named marks of their product and customer give."""
        for df, key, marks in ((products, "ProductKey", by_product), (customers, "CustomerKey", by_customer)):
            if marks:
                since = F.greatest(*marks) if len(marks) > 1 else F.col(marks[0])
                rows = rows.join(whole_if_small(df.select(key, since.alias("_since"))), key).where(F.col("run") >= F.col("_since")).drop("_since")
        return rows

    def fact_sales(self) -> DataFrame:
        """The sales fact with business and surrogate keys, as a full build of all applied rows would give it."""
        last = self.store.latest_version()
        rows = self._valid(self._added("fact_sales", last), self.store.read("silver_products", last),
                           self.store.read("silver_customers", last), ["priced_in"], [])
        return rows.select(*ORDER_COLUMNS, "CustomerKey", "ProductKey", "Revenue", "Cost", "Profit")

    def analytics_facts(self) -> DataFrame:
        """The flat, labelled table with today's labels; its surrogate keys are those of ``fact_sales``."""
        last = self.store.latest_version()
        return self._valid(self._added("analytics_facts", last), self.store.read("silver_products", last),
                           self.store.read("silver_customers", last), ["priced_in", "labelled_in"],
                           ["labelled_in"]).select(*ANALYTICS_COLUMNS)
