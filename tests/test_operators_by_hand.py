"""Joins, rankings and conversions on small made-up rows whose results are worked out by hand."""

import tempfile

from pyspark.sql import functions as F

from tablecraft.operators.dedup import distinct_rows
from tablecraft.operators.joins import enrich_join, product_pairs
from tablecraft.operators.ranking import seasonal_leaders, top_item_per_period
from tablecraft.operators.text import rating_bars, split_records
from tablecraft.sources.files import csv_to_json_chunks


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_enrich_join_drops_unmatched_and_null_keys(spark):
    staff = spark.createDataFrame([(1, 10, "a"), (2, 99, "b"), (3, None, "c"), (4, 10, None)], "id long, dept long, name string")
    depts = spark.createDataFrame([(10, "HR", "clash", "x"), (None, "none", "n", "y"), (30, "IT", "i", "z")], "dept long, dept_name string, name string, other string")
    out = enrich_join(staff, depts, ["dept"], ["dept_name", "name"])
    assert out.columns == ["dept", "id", "name", "dept_name"]
    assert _rows(out) == [(10, 1, "a", "HR"), (10, 4, None, "HR")]


def test_product_pairs_count_customers_once(spark):
    baskets = {1: [5, 7, 7, 9], 2: [7, 5], 3: [5, 7, 9, 99], 4: [9, 5], 5: [7], None: [5, 7]}
    facts = spark.createDataFrame([(u, i) for u, items in baskets.items() if u for i in items], "u long, i long")
    dim = spark.createDataFrame([(5, "A"), (7, None), (9, "C")], "i long, c string")
    assert _rows(product_pairs(facts, dim, "u", "i", "c", 3)) == [(5, 7, "A", None, 3), (5, 9, "A", "C", 3)]
    assert _rows(product_pairs(facts, dim, "u", "i", "c", 4)) == []


def test_top_item_per_period_keeps_ties(spark):
    sales = spark.createDataFrame(
        [(2023, 1, 2), (2023, 1, 3), (2023, 2, 5), (2023, 3, 4), (2023, 99, 50), (2024, 3, 1), (2024, 2, None), (None, 1, 1)], "y int, i long, q int"
    )
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (3, None)], "i long, name string")
    assert _rows(top_item_per_period(sales, dim, F.col("y"), "i", "q", "name")) == [(2023, 1, "one", 5), (2023, 2, "two", 5), (2024, 3, None, 1), (None, 1, "one", 1)]


def test_seasonal_leaders_tie_whatever_the_order(spark):
    """Ten times 0.1 is not 1.0 in floating point, but the two categories earn the same."""
    sales = [(1, "2024-01-05", 1, 0.1)] * 10 + [(2, "2023-12-05", 10, 0.1), (3, "2024-02-01", 9, 9.0), (4, "2024-07-01", 1, None)]
    df = spark.createDataFrame(sales, "i long, d string, q int, p double").withColumn("d", F.to_date("d"))
    dim = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D")], "i long, c string")
    assert _rows(seasonal_leaders(df, dim, "i", "c", "d", "q", "p")) == [("Summer", "D", 1, 0.0), ("Winter", "A", 10, 1.0), ("Winter", "B", 10, 1.0)]


def test_rating_bars(spark):
    items = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "k long, name string")
    ratings = spark.createDataFrame([(1, 3.0), (1, 5.0), (2, 0.0), (3, None), (9, 4.0)], "k long, r double")
    assert _rows(rating_bars(items, ratings, "k", "r").select("k", "stars")) == [(1, "***"), (1, "*****"), (2, ""), (3, None)]


def test_distinct_rows_take_null_as_a_value(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (None, None), (None, None), (2, "a")], "n long, t string")
    assert _rows(distinct_rows(df)) == [(1, "a"), (1, None), (2, "a"), (None, None)]
    assert _rows(distinct_rows(df, ["t"])) == [("a",), (None,)]


def test_split_records_numbers_go_on_across_strings(spark):
    df = spark.createDataFrame([("x", 0, "a|1|b|2"), ("x", 2, "c|3|d"), ("y", 0, "")], "city string, first long, packed string")
    got = split_records(df, "packed", ["name", "n"], first="first").select("city", "seq", "name", "n")
    assert _rows(got) == [("x", 0, "a", "1"), ("x", 1, "b", "2"), ("x", 2, "c", "3"), ("x", 3, "d", None), ("y", 0, "", None)]


def test_csv_to_json_chunks(spark):
    root = tempfile.mkdtemp(prefix="chunks-")
    rows = [(i, f'n "{i}", é' if i % 2 else None) for i in range(7)]
    spark.createDataFrame(rows, "id long, name string").repartition(3).write.option("header", True).option("escape", '"').csv(f"{root}/src")
    out = csv_to_json_chunks(spark, f"{root}/src", f"{root}/out", [F.col("id").cast("long").desc()], ["id", "name"], 3)
    got = {r.chunk: [(int(x.id), x.name) for x in r.records] for r in out.collect()}
    assert got == {0: rows[6:3:-1], 1: rows[3:0:-1], 2: rows[:1]}
