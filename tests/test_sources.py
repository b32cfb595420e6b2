"""Landing, reading back and versioned tables keep text and rows exactly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.plans import publish
from starmart.sources import VersionedTable, land_csv, read_landed_csv
from starmart.sources.tables import read_raw, write_partitioned

# Made-up customer-like rows with text that trips naive CSV handling.
AWKWARD = [
    ("007", "  padded  ", 'say "hi"', "a,b", dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    ("0001", "line\nbreak", "", None, dt.datetime(2024, 1, 2, 3, 4, 6)),
    ("", "José 📱", "\\back", "tab\there", dt.datetime(2024, 1, 2, 3, 4, 7)),
]
DDL = "Postcode string, City string, Email string, Phone string, _ingested_at timestamp"


def test_csv_round_trip_keeps_text(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, DDL)
    folder = str(tmp_path / "landed")
    land_csv(df, folder)
    back = read_landed_csv(spark, folder, df.columns)
    assert back.schema == df.schema
    want = {tuple(None if v == "" else v for v in row) for row in AWKWARD}
    got = [tuple(r) for r in back.collect()]
    assert len(got) == len(want) and set(got) == want


def test_read_raw_selects_by_name_as_text(spark, tmp_path):
    path = str(tmp_path / "raw.parquet")
    spark.createDataFrame([(7, "x", "extra")], "Quantity int, OrderID string, Noise string") \
        .write.parquet(path)
    df = read_raw(spark, path, ["OrderID", "Quantity"])
    assert df.columns == ["OrderID", "Quantity"]
    assert [tuple(r) for r in df.collect()] == [("x", "7")]


def test_versioned_table_ignores_incomplete_versions(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "t"))
    assert store.latest() is None
    store.commit(spark.range(3))
    store.commit(spark.range(5))
    assert store.versions() == [0, 1]
    broken = tmp_path / "t" / "v=000000000002"
    broken.mkdir()
    (broken / "part-0.parquet").write_bytes(b"not a table")
    assert store.latest_version() == 1
    assert store.latest().count() == 5
    store.commit(spark.range(2))
    assert store.latest().count() == 2


def test_partitioned_sink_prunes_folders(spark, tmp_path):
    rows = [(2023, 12, 1), (2024, 1, 2), (2024, 1, 3), (2024, 2, 4)]
    df = spark.createDataFrame(rows, "Year int, Month int, v int")
    back = write_partitioned(df, str(tmp_path / "p"), ["Year", "Month"])
    picked = back.where("Year = 2024 AND Month = 1")
    assert sorted(r.v for r in picked.collect()) == [2, 3]
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Year" in plan


def test_refresh_reads_landed_csv_like_parquet(spark, edge_dir, tmp_path):
    from starmart.plans import refresh
    from starmart.plans.build import RAW_TABLES

    landing = str(tmp_path / "landing")
    for table, _ in RAW_TABLES.values():
        land_csv(spark.read.parquet(f"{edge_dir}/{table}.parquet"), f"{landing}/{table}")
    from_csv = dict(tuple(r) for r in refresh.refresh_all(spark, landing, str(tmp_path / "a"), "csv").collect())
    from_parquet = dict(tuple(r) for r in refresh.refresh_all(spark, edge_dir, str(tmp_path / "b")).collect())
    assert from_csv == from_parquet
    assert from_csv["fact_sales"] == 4


def test_unknown_raw_format_is_refused(spark, edge_dir):
    import pytest

    from starmart.plans.build import read_bronze

    with pytest.raises(ValueError, match="raw format"):
        read_bronze(spark, edge_dir, "orders", "xml")


def test_busy_folders_get_more_files(spark, tmp_path):
    import os

    rows = [(2024, 1, i) for i in range(500)] + [(2024, 2, i) for i in range(20)] + [(None, None, 1)]
    df = spark.createDataFrame(rows, "Year int, Month int, v int")
    # Large folders are never merged into one task; stop adaptive execution merging these small ones.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        back = write_partitioned(df, str(tmp_path / "p"), ["Year", "Month"], rows_per_file=100)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert back.count() == len(rows)

    def files(folder):
        return [f for f in os.listdir(folder) if f.endswith(".parquet")]

    assert 3 <= len(files(tmp_path / "p" / "Year=2024" / "Month=1")) <= 5
    assert len(files(tmp_path / "p" / "Year=2024" / "Month=2")) == 1
    assert back.where("Year IS NULL").count() == 1


def test_each_task_writes_one_bucket_of_one_folder(spark, tmp_path):
    # Made-up rows: 30 folders of 100 rows, some of them without a value.
    df = spark.range(3000).selectExpr("nullif(id % 30, 7) as part", "id")
    back = write_partitioned(df, str(tmp_path / "t"), ["part"], rows_per_file=50)
    tasks = back.select(F.regexp_extract(F.input_file_name(), r"part-(\d+)-", 1).alias("task"), "part").distinct()
    assert back.count() == 3000 and tasks.groupBy("task").count().where("count > 1").isEmpty()


def test_landed_text_is_compressed_and_reads_back_unchanged(spark, tmp_path):
    rows = spark.range(5000).select(F.concat(F.lit("O"), "id").alias("OrderID"), F.lit('says "hi", \u00e9').alias("Note"),
                                    F.timestamp_seconds("id").alias("_ingested_at"))
    for fmt in ("csv", "jsonl"):
        back = publish.land_table(rows, str(tmp_path / fmt), fmt)
        assert sorted(back.collect()) == sorted(rows.collect())
        size = sum(f.stat().st_size for f in (tmp_path / fmt).glob("part-*"))
        assert size < 20 * 5000
