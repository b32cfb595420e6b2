"""The filtered report over the analytics table.

A selection is up to eight exact equality filters.  Every result is an
aggregate computed by Spark; no order line reaches the driver.  A line with
a NULL label stays in the totals, leaves only that label's breakdown, and
never matches an active filter on that column.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ranking import rank_within, ranked, top_rows
from starmart.schemas import FILTER_COLUMNS, METRICS, MONEY_SUM, MONTH_NAMES
from starmart.sources.workspace import materialize

DIMENSIONS = ("Category", "Brand", "PaymentMethod", "Gender", "Status", "City", "CustomerName")


def _is_blank(value: Any) -> bool:
    return value is None or (isinstance(value, str) and value == "") or (
        isinstance(value, (list, tuple, set)) and len(value) == 0)


def month_number(name: str) -> int:
    """1..12 for an English month name (any case)."""
    lowered = [m.lower() for m in MONTH_NAMES]
    try:
        return lowered.index(str(name).strip().lower()) + 1
    except ValueError as exc:
        raise ValueError(f"unknown month name: {name!r}") from exc


def selection_predicate(filters: Mapping[str, Any] | None) -> Column:
    """The AND of the active filters; blank values mean "all"."""
    cond = F.lit(True)
    for name, value in (filters or {}).items():
        if name not in FILTER_COLUMNS:
            raise ValueError(f"unknown filter {name!r}; expected one of {FILTER_COLUMNS}")
        if _is_blank(value):
            continue
        if isinstance(value, (list, tuple, set)):
            if len(value) > 1:
                raise ValueError(f"filter {name!r} takes one value, got {len(value)}")
            value = next(iter(value))
        if name == "Month" and not isinstance(value, int):
            value = month_number(value)
        if name == "Year":
            value = int(value)
        cond = cond & (F.col(name) == F.lit(value))
    return cond


def select_lines(facts: DataFrame, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """The analytics lines passing every active filter; a filter on stored columns reaches the scan."""
    return facts.filter(selection_predicate(filters))


def metric_column(metric: str) -> Column:
    """The value a breakdown sums: Revenue, Profit, Quantity, or ``lines`` for a line count."""
    if metric == "lines":
        return F.lit(1)
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS} or 'lines'")
    return F.col(metric)


def _money_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def _kpi_aggregates() -> list[Column]:
    return [
        _money_sum(F.col("Revenue")).alias("revenue"),
        _money_sum(F.col("Profit")).alias("profit"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_distinct("CustomerKey").cast("bigint").alias("customers"),
        F.count_distinct("ProductKey").cast("bigint").alias("products"),
        F.count_distinct("City").cast("bigint").alias("cities"),
    ]


def kpi_ratios(totals: DataFrame) -> DataFrame:
    """Average order value per line and margin as a percentage of revenue; 0 when undefined."""
    return totals.withColumns({
        "aov": F.coalesce(F.try_divide(F.col("revenue").cast("double"), F.col("orders").cast("double")),
                          F.lit(0.0)),
        "margin": F.coalesce(F.try_divide(F.col("profit").cast("double") * F.lit(100.0),
                                          F.col("revenue").cast("double")), F.lit(0.0)),
    })


def kpi_summary(facts: DataFrame, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """One row of headline KPIs; an empty selection gives zeros."""
    return kpi_ratios(select_lines(facts, filters).agg(*_kpi_aggregates()))


def kpis_by_filter_value(facts: DataFrame, dimension: str = "Category",
                         filters: Mapping[str, Any] | None = None) -> DataFrame:
    """The headline KPIs for every value of one report filter, in one grouped job.

    Each row equals ``kpi_summary`` with ``{dimension: value}`` added to
    ``filters``; lines whose ``dimension`` is NULL match no value, as with a
    filter.  Values are text: years as digits, months as English names.
    The distinct counts are planned as one expand-and-aggregate, combined
    map-side, so a value holding most lines is never gathered in one task.
    """
    if dimension not in FILTER_COLUMNS:
        raise ValueError(f"unknown filter {dimension!r}; expected one of {FILTER_COLUMNS}")
    if dimension == "Month":
        value = F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.col("Month").cast("int"))
    else:
        value = F.col(dimension).cast("string")
    lines = select_lines(facts, filters).where(F.col(dimension).isNotNull())
    grouped = lines.groupBy(value.alias("value")).agg(*_kpi_aggregates())
    return kpi_ratios(grouped.select(F.lit(dimension).alias("filter"), "*"))


def approx_kpi_distincts(facts: DataFrame, filters: Mapping[str, Any] | None = None,
                         rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct customers, products and cities, mergeable across tasks."""
    lines = select_lines(facts, filters)
    return lines.agg(*[F.approx_count_distinct(c, rsd).cast("double").alias(out)
                       for c, out in (("CustomerKey", "customers"), ("ProductKey", "products"),
                                      ("City", "cities"))])


def ranked_breakdown(facts: DataFrame, dimension: str, metric: str = "Revenue",
                     limit: int | None = None, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """(rank, label, value, orders) per non-NULL value of ``dimension``, largest value first.

    Ties go by label in code-point order.  With ``limit`` only the top rows
    are kept, which Spark plans as a distributed take-ordered.
    """
    if dimension not in DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}; expected one of {DIMENSIONS}")
    lines = select_lines(facts, filters).where(F.col(dimension).isNotNull())
    grouped = lines.groupBy(F.col(dimension).alias("label")).agg(
        F.sum(metric_column(metric)).cast(MONEY_SUM).alias("value"),
        F.count(F.lit(1)).cast("bigint").alias("orders"))
    out = ranked(grouped, [F.col("value").desc(), F.col("label").asc()], limit)
    return out.select("rank", "label", "value", "orders")


def top_customers(facts: DataFrame, metric: str = "Revenue", limit: int = 10,
                  filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Top customers by surrogate key, so namesakes stay apart, labelled by name.

    Lines are summed per (key, name), a hash aggregate, and those
    per-customer rows are folded by key to take the greatest name.
    """
    lines = select_lines(facts, filters)
    per_name = lines.groupBy(F.col("CustomerKey").alias("customer_key"), F.col("CustomerName").alias("_n")).agg(
        F.sum(metric_column(metric)).alias("_v"), F.count(F.lit(1)).alias("_c"))
    grouped = per_name.groupBy("customer_key").agg(
        F.sum("_v").cast(MONEY_SUM).alias("value"),
        F.sum("_c").cast("bigint").alias("orders"),
        F.max("_n").alias("_name"))
    head = top_rows(grouped, [F.col("value").desc(), F.col("customer_key").asc()], limit)
    label = F.coalesce(F.col("_name"), F.concat(F.lit("Customer "), F.col("customer_key").cast("string")))
    return head.select("rank", "customer_key", label.alias("label"), "value", "orders")


def by_status(facts: DataFrame, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Line count per Status with its percentage of all selected lines (NULL statuses included)."""
    lines = select_lines(facts, filters)
    total = lines.agg(F.count(F.lit(1))).scalar()
    grouped = (lines.where(F.col("Status").isNotNull())
                    .groupBy(F.col("Status").alias("label"))
                    .agg(F.count(F.lit(1)).cast("bigint").alias("orders")))
    out = ranked(grouped, [F.col("orders").desc(), F.col("label").asc()])
    pct = F.try_divide(F.col("orders").cast("double") * F.lit(100.0), total.cast("double"))
    return out.select("rank", "label", "orders", pct.alias("pct"))


def monthly_trend(facts: DataFrame, metric: str = "Revenue",
                  filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Metric and line count per calendar month with dated lines, oldest first; no zero-filling."""
    lines = select_lines(facts, filters).where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
    grouped = lines.groupBy("Year", "Month").agg(
        F.sum(metric_column(metric)).cast(MONEY_SUM).alias("value"),
        F.count(F.lit(1)).cast("bigint").alias("orders"))
    return (grouped.select(F.make_date("Year", "Month", F.lit(1)).alias("month_start"), "value", "orders")
                   .orderBy("month_start"))


def share_of_total(facts: DataFrame, dimension: str, metric: str = "Revenue",
                   limit: int | None = None, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Each label's percentage of the selection's metric total; NULL when the total is 0.

    The total is a scalar subquery over the same selection, including lines
    whose label is NULL.
    """
    lines = select_lines(facts, filters)
    total = lines.agg(F.sum(metric_column(metric)).cast(MONEY_SUM)).scalar()
    parts = ranked_breakdown(facts, dimension, metric, limit, filters)
    share = F.when(total != 0, F.col("value").cast("double") * F.lit(100.0) / total.cast("double"))
    return parts.select("rank", "label", "value", share.alias("share"))


def selection_coverage(facts: DataFrame, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Selected lines, all lines and the percentage kept (0 for an empty table)."""
    pred = selection_predicate(filters)
    out = facts.agg(F.count_if(pred).cast("bigint").alias("selected"),
                    F.count(F.lit(1)).cast("bigint").alias("total"))
    pct = F.coalesce(F.try_divide(F.col("selected").cast("double") * F.lit(100.0),
                                  F.col("total").cast("double")), F.lit(0.0))
    return out.withColumn("pct", pct)


FILTER_OPTION_COLUMNS = (
    ("year", "Year"), ("month", "Month"), ("category", "Category"), ("brand", "Brand"),
    ("payment", "PaymentMethod"), ("gender", "Gender"), ("status", "Status"), ("city", "City"),
)


def filter_options(facts: DataFrame) -> DataFrame:
    """(filter, value, position) for every filter, over the whole table, in display order.

    Years sort by number; text sorts by code point; months are always the
    twelve names in calendar order.  Positions come from one distributed
    ranking, so a filter with very many values (cities) is not numbered in
    one task.
    """
    spark = facts.sparkSession
    text_cols = [(name, col) for name, col in FILTER_OPTION_COLUMNS if col not in ("Year", "Month")]
    stacked = facts.select(
        F.explode(F.array(
            F.struct(F.lit("year").alias("filter"), F.col("Year").cast("string").alias("value"),
                     F.col("Year").cast("bigint").alias("_num")),
            *[F.struct(F.lit(name).alias("filter"), F.col(col).alias("value"),
                       F.lit(None).cast("bigint").alias("_num")) for name, col in text_cols],
        )).alias("o")).select("o.*").where(F.col("value").isNotNull()).distinct()
    months = spark.createDataFrame([("month", m, i + 1) for i, m in enumerate(MONTH_NAMES)],
                                   "filter string, value string, _num bigint")
    names = [n for n, _ in FILTER_OPTION_COLUMNS]
    options = rank_within(stacked.unionByName(months), "filter", names,
                          [F.col("_num").asc_nulls_last(), F.col("value").asc()], out="position")
    display = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("filter"))
    return options.orderBy(display, "position").select("filter", "value", F.col("position").cast("int").alias("position"))


def unresolved_counts(facts: DataFrame) -> DataFrame:
    """Lines lacking a brand, payment method, gender or order date after cleaning."""
    return facts.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(out) for c, out in (
        ("Brand", "no_brand"), ("PaymentMethod", "no_payment"), ("Gender", "no_gender"),
        ("Year", "no_date"))])


def dataset_profile(facts: DataFrame, refreshed_at: Column | None = None) -> DataFrame:
    """Line count, distinct products sold and the refresh time of the analytics table."""
    stamp = refreshed_at if refreshed_at is not None else F.current_timestamp()
    return facts.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                     F.count_distinct("ProductKey").cast("bigint").alias("products")).withColumn(
        "refreshed_at", stamp.cast("timestamp"))


def city_search(facts: DataFrame, text: str | None) -> DataFrame:
    """Lines whose City equals the typed text in any case; blank text selects all lines."""
    typed = (text or "").strip()
    if typed == "":
        return facts
    return facts.filter(F.lower(F.col("City")) == F.lit(typed.lower()))


def approx_monthly_customers(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers and exact line count per dated month."""
    dated = facts.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
    return (dated.groupBy("Year", "Month")
                 .agg(F.approx_count_distinct("CustomerKey", rsd).cast("double").alias("customers"),
                      F.count(F.lit(1)).cast("bigint").alias("lines"))
                 .select(F.make_date("Year", "Month", F.lit(1)).alias("month_start"), "customers", "lines")
                 .orderBy("month_start"))


CUBE_GROUPINGS = ("brand", "category", "city", "gender", "payment", "status", "customer", "month")


def _cube_labels(lines: DataFrame) -> DataFrame:
    month = F.when(F.col("Year").isNotNull() & F.col("Month").isNotNull(),
                   F.format_string("%04d-%02d", F.col("Year"), F.col("Month")))
    return lines.select(
        F.col("Brand").alias("brand"), F.col("Category").alias("category"), F.col("City").alias("city"),
        F.col("Gender").alias("gender"), F.col("PaymentMethod").alias("payment"),
        F.col("Status").alias("status"), F.col("CustomerKey").cast("string").alias("customer"),
        month.alias("month"), "Revenue", "Profit", "Quantity")


def report_cube(facts: DataFrame, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Revenue, profit, quantity and lines for the total and eight groupings, in one scan.

    Grouping sets expand each row once per grouping before the map-side
    aggregate, so the selection is read once; ``grouping()`` tells a NULL
    label apart from a rolled-up column.  One added row that counts as no
    line keeps the total of an empty selection, with NULL sums.
    """
    labelled = _cube_labels(select_lines(facts, filters)).withColumn("_lines", F.lit(1))
    no_line = facts.sparkSession.range(1).select(
        *[F.lit(None).cast(t).alias(c) for c, t in labelled.dtypes if c != "_lines"], F.lit(0).alias("_lines"))
    labelled = labelled.unionByName(no_line)
    sets = [[]] + [[g] for g in CUBE_GROUPINGS]
    cube = labelled.groupingSets(sets, *CUBE_GROUPINGS).agg(
        F.sum("Revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("Profit").cast(MONEY_SUM).alias("profit"),
        F.sum("Quantity").cast("bigint").alias("quantity"),
        F.sum("_lines").cast("bigint").alias("orders"),
        *[F.grouping(g).alias(f"_g_{g}") for g in CUBE_GROUPINGS])
    name = F.lit("total")
    label = F.lit(None).cast("string")
    for g in reversed(CUBE_GROUPINGS):
        name = F.when(F.col(f"_g_{g}") == 0, F.lit(g)).otherwise(name)
        label = F.when(F.col(f"_g_{g}") == 0, F.col(g)).otherwise(label)
    named = cube.select(name.alias("grouping"), label.alias("label"), "revenue", "profit", "quantity", "orders")
    return named.where((F.col("orders") > 0) | (F.col("grouping") == "total"))


# The report's visuals by label column: name and the top-k kept (None keeps all).
SUMMARY_VISUALS = (
    ("brand", 10), ("category", None), ("city", 10), ("gender", None), ("payment", None), ("status", None),
)
SUMMARY_COLUMNS = ("visual", "rank", "label", "revenue_gbp", "profit_gbp", "quantity", "orders")


def report_summary(facts: DataFrame, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """The eight visuals of the report as one table of revenue, profit, quantity and lines per label.

    The ranked visuals order by revenue, ties by label (by key for
    customers); months run oldest first and are labelled like 'March 2024'.
    All eight come from one grouping-sets aggregate over the selection.
    """
    series = [*SUMMARY_VISUALS, ("customer", 10), ("month", None)]
    sums = _stored_series(select_lines(facts, filters), "Revenue", [s for s, _ in series])
    labelled = sums.where((F.col("section") != "total") & F.col("_key").isNotNull())
    label = F.when(F.col("section") == "month",
                   F.date_format(F.to_date(F.concat(F.col("_key"), F.lit("-01"))), "MMMM yyyy")
                   ).otherwise(F.col("label"))
    columns = [F.col("section").alias("visual"), "rank", label.alias("label"),
               F.col("revenue").alias("revenue_gbp"), F.col("profit").alias("profit_gbp"),
               "quantity", "orders"]
    parts = _rank_series(labelled, series, [F.col("revenue").desc(), F.col("_key").asc()], columns)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*SUMMARY_COLUMNS)


# The report's nine series: section, limit (None keeps every label).
REPORT_SERIES = (
    ("brand", 10), ("category", None), ("city", 10), ("gender", None), ("payment", None),
    ("status", None), ("customer", 10), ("customer_name", 10), ("month", None),
)


def _section_sources() -> dict[str, Column]:
    return {
        "brand": F.col("Brand"), "category": F.col("Category"), "city": F.col("City"),
        "gender": F.col("Gender"), "payment": F.col("PaymentMethod"), "status": F.col("Status"),
        "customer": F.col("CustomerKey"), "customer_name": F.col("CustomerName"),
        "month": F.when(F.col("Year").isNotNull() & F.col("Month").isNotNull(),
                        F.make_date("Year", "Month", F.lit(1))),
    }


def _series_sums(lines: DataFrame, metric: str, sections) -> DataFrame:
    """(section, label, _key, value, revenue, profit, quantity, orders) per label of each section.

    One grouping-sets aggregate, with the empty set giving the 'total' row:
    each selected line is expanded once per section before the map-side
    partial aggregate, so the selection is scanned once.  Customers are
    grouped by (key, name), which keeps every aggregate buffer fixed-width
    and so hash-based; the per-customer rows are then folded by key to take
    the greatest name.  ``_key`` is the tie-break: the label, the
    zero-padded key for customers, or 'yyyy-MM' for months; ``value`` is the
    sum of ``metric``.
    """
    sources = _section_sources()
    labelled = lines.select(*[sources[k].alias(k) for k in sections],
                            metric_column(metric).alias("_m"), "Revenue", "Profit", "Quantity",
                            F.col("CustomerName").alias("_name"))
    sets = [[]] + [[k, "_name"] if k == "customer" else [k] for k in sections]
    sums = labelled.groupingSets(sets, *sections, "_name").agg(
        F.sum("_m").cast(MONEY_SUM).alias("value"),
        F.sum("Revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("Profit").cast(MONEY_SUM).alias("profit"),
        F.sum("Quantity").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        *[F.grouping(k).alias(f"_g_{k}") for k in sections])
    section, label, key = F.lit("total"), F.lit(None).cast("string"), F.lit(None).cast("string")
    for k in reversed(list(sections)):
        active = F.col(f"_g_{k}") == 0
        section = F.when(active, F.lit(k)).otherwise(section)
        if k == "customer":
            text, sort = F.col("_name"), F.lpad(F.col(k).cast("string"), 20, "0")
        elif k == "month":
            text = sort = F.date_format(F.col(k), "yyyy-MM")
        else:
            text = sort = F.col(k)
        label = F.when(active, text).otherwise(label)
        key = F.when(active, sort).otherwise(key)
    measures = ["value", "revenue", "profit", "quantity", "orders"]
    flat = sums.select(section.alias("section"), label.alias("label"), key.alias("_key"), *measures)
    if "customer" not in sections:
        return flat
    is_customer = F.col("section") == F.lit("customer")
    folded = flat.where(is_customer).groupBy("section", "_key").agg(
        F.max("label").alias("label"),
        *[F.sum(m).cast(MONEY_SUM if m in ("value", "revenue", "profit") else "bigint").alias(m)
          for m in measures])
    named = F.coalesce(F.col("label"), F.concat(F.lit("Customer "),
                                                F.col("_key").cast("bigint").cast("string")))
    folded = folded.select("section", named.alias("label"), "_key", *measures)
    return flat.where(~is_customer).unionByName(folded)


def _stored_series(lines: DataFrame, metric: str, sections) -> DataFrame:
    """``_series_sums`` written once to the shared workspace, so each series reads the small result."""
    return materialize(_series_sums(lines, metric, sections), "series")


def _rank_series(labelled: DataFrame, series, order, columns, complete_order=None) -> list[DataFrame]:
    """Top-k series by take-ordered, complete series by one shared ranking, months by date."""
    parts = []
    for section, limit in series:
        if limit is not None:
            parts.append(top_rows(labelled.where(F.col("section") == section), order, limit)
                         .select(*columns))
    complete = [s for s, limit in series if limit is None and s != "month"]
    if complete:
        numbered = rank_within(labelled.where(F.col("section").isin(*complete)), "section", complete,
                               complete_order or order)
        parts.append(numbered.withColumn("rank", F.col("rank").cast("int")).select(*columns))
    if any(s == "month" for s, _ in series):
        months = labelled.where(F.col("section") == "month")
        parts.append(months.withColumn("rank", F.row_number().over(Window.orderBy("_key")).cast("int"))
                           .select(*columns))
    return parts


def executive_report(facts: DataFrame, metric: str = "Revenue",
                     filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Headline KPIs and the nine series of the report for one selection, in long form.

    Columns: section, rank, label, value (double), orders.  KPI rows have
    section 'kpi' and the KPI name as label.  Series rows carry the chosen
    metric: brand, city, customer and customer_name are top ten; category,
    gender, payment and status are complete; month runs oldest first.
    Status rows rank by line count and carry their percentage of selected
    lines as value.  Ties go by label, customers by key.

    The KPIs are one aggregate and the series one grouping-sets aggregate,
    written once to the shared workspace, so the selection is read twice in
    all; each series is then ranked from the small aggregated table.
    """
    lines = select_lines(facts, filters)
    kpis = kpi_summary(facts, filters)
    names = ("revenue", "profit", "orders", "customers", "products", "aov", "margin", "cities")
    kpi_rows = kpis.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("label"), F.col(n).cast("double").alias("value")) for n in names]))
        .alias("k")).select(F.lit("kpi").alias("section"), F.lit(None).cast("int").alias("rank"),
                            "k.label", "k.value", F.lit(None).cast("bigint").alias("orders"))
    sums = _stored_series(lines, metric, [name for name, _ in REPORT_SERIES])
    total_lines = sums.where(F.col("section") == "total").select("orders").scalar()
    labelled = sums.where((F.col("section") != "total") & F.col("_key").isNotNull())
    is_status = F.col("section") == F.lit("status")
    labelled = labelled.withColumn("_v", F.when(is_status, F.col("orders").cast("decimal(38,2)"))
                                            .otherwise(F.col("value").cast("decimal(38,2)")))
    out_value = F.when(is_status, F.try_divide(F.col("orders").cast("double") * F.lit(100.0),
                                               total_lines.cast("double"))
                       ).otherwise(F.col("value").cast("double"))
    columns = ["section", "rank", "label", out_value.alias("value"), "orders"]
    parts = [kpi_rows] + _rank_series(labelled, REPORT_SERIES, [F.col("value").desc(), F.col("_key").asc()],
                                      columns, [F.col("_v").desc(), F.col("_key").asc()])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
