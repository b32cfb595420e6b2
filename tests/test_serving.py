"""Record linkage, clustered storage and selection sketches against plain versions.

All names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starmart.operators import cluster, encode, linkage, report, sketches
from starmart.plans import queries as q
from starmart.schemas import ANALYTICS_COLUMNS

PEOPLE = "CustomerID string, FirstName string, LastName string, DOB date"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def persons(rows) -> dict:
    """The person of each customer, by comparing all of them."""
    person = {r[0]: r[0] for r in rows}
    usable = [r for r in rows if None not in r]
    for a in usable:
        for b in usable:
            if a[3] == b[3] and distance(f"{a[1]} {a[2]}".lower(), f"{b[1]} {b[2]}".lower()) <= 2:
                low, high = sorted((person[a[0]], person[b[0]]))
                person = {k: low if v == high else v for k, v in person.items()}
    return person


def test_every_chain_of_similar_names_is_one_person(spark):
    draw, rows = random.Random(8), []
    for i in range(500):
        first, last = ("".join(draw.choices("abc", k=draw.randint(1, 6))) for _ in range(2))
        rows.append((f"C{i}", first.title(), last.upper(), dt.date(1990, 1, 1 + i % 9)))
    rows += [("C900", None, "abc", dt.date(1990, 1, 1)), ("C901", "abc", "abc", None), ("C902", "abc", "abc", None)]
    got = {r.CustomerID: (r.person_id, r.records) for r in linkage.match_customers(spark.createDataFrame(rows, PEOPLE)).collect()}
    want = persons(rows)
    assert got == {k: (v, list(want.values()).count(v)) for k, v in want.items()}


def test_misspelt_people_are_found_and_others_left_alone(spark):
    day = dt.date(1980, 5, 5)
    rows = [("C20", "Marigold", "Fenwick", day), ("C3", " <b>Marigolt</b>", "Fenwik", day), ("C100", "MARIGOLT", "Fenwi", day),
            ("C4", "Marigold", "Fenwick", dt.date(1980, 5, 6)), ("C5", "Margot", "Fenwick", day), ("C6", "N/A", "Fenwick", day)]
    got = {tuple(r) for r in linkage.match_customers(spark.createDataFrame(rows, PEOPLE)).collect()}
    assert got == {("C20", "C100", 3), ("C3", "C100", 3), ("C100", "C100", 3), ("C4", "C4", 1), ("C5", "C5", 1), ("C6", "C6", 1)}


@pytest.fixture(scope="module")
def facts(spark, tiny_dir):
    return q.analytics_facts(spark, tiny_dir)


def test_filters_skip_files_of_the_clustered_table(spark, facts, tmp_path):
    path = str(tmp_path / "facts")
    facts.limit(5).write.parquet(path)  # replaced
    got = {r.column: r for r in cluster.sink_clustered(facts, path).collect()}
    stored = spark.read.parquet(path)
    assert stored.columns == list(ANALYTICS_COLUMNS)
    assert stored.exceptAll(facts).isEmpty() and facts.exceptAll(stored).isEmpty()
    files = stored.withColumn("f", F.input_file_name()).select("f", *cluster.CLUSTERED_COLUMNS).toPandas()
    for column, r in got.items():
        spans = files.dropna(subset=[column]).groupby("f")[column].agg(["min", "max"])
        values = files[column].dropna().unique()
        read = sum(((spans["min"] <= v) & (v <= spans["max"])).sum() for v in values) / len(values)
        assert (r["values"], r.lines, r.files) == (len(values), files[column].count(), files.f.nunique())
        assert r.files_read == pytest.approx(read) and r.files >= 64 and r.files_read <= 0.6 * r.files


def test_an_empty_table_clusters(spark, facts, tmp_path):
    got = cluster.sink_clustered(facts.where("false"), str(tmp_path / "none")).collect()
    assert {(r["values"], r.lines, r.files_read) for r in got} == {(0, 0, 0.0)}



@pytest.mark.parametrize("filters", [{}, {"Year": 2022}, {"Category": "Electronics", "Status": "Delivered"}, {"City": "nowhere"}])
def test_sketches_answer_selections_like_the_lines_do(facts, filters):
    keyed = facts.withColumns({"CustomerID": F.col("CustomerKey").cast("string"), "ProductID": F.col("ProductKey").cast("string")})
    day = F.coalesce("Month", F.lit(0)) % 2 == 0
    halves = [sketches.sketch_selections(keyed.where(c)) for c in (day, ~day)]
    exact = report.kpi_summary(facts, filters).first().asDict()
    for summary in (sketches.sketch_selections(keyed), sketches.merge_selections(*halves)):
        got = sketches.sketched_kpis(summary, filters).first().asDict()
        assert got.keys() == exact.keys()
        for name, value in exact.items():
            assert got[name] == (pytest.approx(value, rel=0.05) if name in ("customers", "products") else value), name


def test_code_tables_take_columns(facts):
    assert list(encode.code_tables(facts, ["City"])) == ["City"]
