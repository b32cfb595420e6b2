"""Joins with very common keys: the plain join's rows, dealt to several tasks. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators import clean, cluster, encode, sketches, spread, star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_common_key_is_dealt_to_several_tasks_and_loses_nothing(spark, how):
    names = F.when(F.col("id") < 600, "trade").when(F.col("id") < 990, F.concat(F.lit("c"), F.col("id") % 50))
    lines = spark.range(1000).select(F.col("id").cast("string").alias("OrderID"), names.alias("k"))
    side = spark.createDataFrame([("trade", 1), ("trade", 2), ("c1", 3), ("c2", 4), (None, 5)], "k string, v int")
    common = spread.common_keys(lines, ["k"], rows=100)["k"]
    assert common == {"trade": 6}
    got = spread.join_spread(lines, side, "k", common, how)
    want = lines.join(side, "k", how)
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merged = spread.join_spread(lines, side.hint("merge"), "k", common, how).where("k = 'trade' and v = 1")
        assert merged.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lines_stay_in_place_when_a_small_table_is_joined(spark, how):
    lines = spark.range(1000).select(F.col("id").alias("OrderID"), F.when(F.col("id") % 9 > 0, F.col("id") % 50).alias("k"))
    side = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k long, v string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small, large = (spread.join_lookup(lines, side, "k", lines, how, rows=n) for n in (4, 3))
        assert "hashpartitioning" not in _plan(small) and "hashpartitioning" in _plan(large)
        want = sorted(map(str, lines.join(side, "k", how).collect()))
        assert sorted(map(str, small.collect())) == sorted(map(str, large.collect())) == want
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_order_lines_are_shuffled_by_customer_alone_for_the_fact_and_its_labels(spark):
    orders = spark.sql("select 'O1' OrderID, concat('C', id) CustomerID, concat('P', id) ProductID, 2 Quantity, "
                       "date'2024-01-05' OrderDate, 'Sent' Status, 'Cash' PaymentMethod from range(1)")
    products = spark.sql("select concat('P', id) ProductID_BK, id ProductKey, 'Toys' Category, 'Abc' Brand, 3.00BD SellingPrice, 1.00BD CostPrice from range(1)")
    customers = spark.sql("select concat('C', id) CustomerID_BK, id CustomerKey, 'F' Gender, 'Leeds' City, 'Ann' FirstName, 'Lee' LastName from range(1)")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = star.fact_sales(orders, products, customers, star.dim_date(orders))
        assert _plan(fact).count("SortMergeJoin") == 1
        labelled = star.analytics_facts(fact.localCheckpoint(), products, customers, star.dim_date(orders))
        assert _plan(labelled).count("SortMergeJoin") == 1
        assert [(r.Brand, r.City, r.Revenue) for r in labelled.collect()] == [("Abc", "Leeds", 6)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_no_rows_have_no_common_keys(spark):
    assert spread.common_keys(spark.createDataFrame([], "k string, n long"), ["k", "n"]) == {"k": {}, "n": {}}


def test_rows_are_dealt_by_value_to_be_grouped_without_another_shuffle(spark):
    rows = spark.range(1000).select((F.col("id") % 500).alias("a"), (F.col("id") % 2).alias("b"))
    dealt, large = spread.deal_rows(rows, ["a", "b"], "a", rows=100)
    assert not large and dealt.rdd.getNumPartitions() == 11
    counts = dealt.groupBy("a", "b").count()
    assert _plan(counts).count("Exchange") == 1
    assert sorted(map(tuple, counts.collect())) == [(i, i % 2, 2) for i in range(500)]


def test_very_many_equal_rows_are_dealt_to_several_tasks(spark):
    rows = spark.range(0, 1000, 1, 4).select(F.when(F.col("id") % 10 < 8, -1).otherwise(F.col("id")).alias("a"))
    dealt, large = spread.deal_rows(rows, ["a"], "a", rows=100)
    assert large and dealt.columns == ["a"]
    assert dealt.where("a = -1").select(F.spark_partition_id()).distinct().count() > 1
    assert dealt.groupBy("a").count().where("a = -1").first()["count"] == 800
    assert dealt.distinct().count() == 201


def test_order_lines_are_dealt_out_before_copies_are_merged(spark):
    stamp = F.timestamp_seconds("id")
    rows = spark.range(100).select(F.concat(F.lit("O"), F.col("id") % 50).alias("OrderID"), F.lit("C1").alias("CustomerID"),
                                   F.lit("P1").alias("ProductID"), F.lit("2").alias("Quantity"), F.lit("2024-01-05").alias("OrderDate"),
                                   F.lit("Shipped").alias("Status"), F.lit("Cash").alias("PaymentMethod"), stamp.alias("_ingested_at"))
    lines = clean.silver_orders(rows)
    assert "Aggregate" not in _plan(lines).split("Exchange", 1)[1]
    assert lines.count() == 50


def test_clustering_deals_common_values_too(spark, tmp_path, monkeypatch):
    dealt = []
    monkeypatch.setattr(cluster, "common_keys", lambda df, columns: dealt.append(found := spread.common_keys(df, columns, rows=100)) or found)
    facts = spark.range(1000).select(F.when(F.col("id") < 700, 1).otherwise(F.col("id")).alias("CustomerKey"), F.col("id").alias("Revenue"))
    stored = cluster.write_clustered(facts, str(tmp_path / "t"), encode.code_tables(facts, ["CustomerKey"]), min_files=4)
    assert dealt == [{"CustomerKey": {1: 7}}]
    assert sorted(stored.collect()) == sorted(facts.collect())


def test_business_keys_are_joined_with_common_ones_dealt_too(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(sketches, "common_keys", lambda df, columns: dealt.append(found := spread.common_keys(df, columns, rows=100)) or found)
    facts = spark.range(1000).select(F.when(F.col("id") < 700, 1).otherwise(F.col("id")).alias("CustomerKey"),
                                     (F.col("id") % 20).alias("ProductKey"), F.col("id").alias("Revenue"))
    customers = spark.range(990).select(F.col("id").alias("CustomerKey"), F.concat(F.lit("C"), "id").alias("CustomerID_BK"))
    products = spark.range(20).select(F.col("id").alias("ProductKey"), F.concat(F.lit("P"), "id").alias("ProductID_BK"))
    got = sketches.with_business_keys(facts, customers, products).select("Revenue", "CustomerID", "ProductID").collect()
    assert dealt == [{"CustomerKey": {1: 7}, "ProductKey": {}}]
    assert sorted(map(tuple, got)) == [(i, f"C{1 if i < 700 else i}", f"P{i % 20}") for i in range(990)]
