"""Remaining operator cases: half-year gains, enriched n-th highest, trailing blank rows, parser modes
and JSON document shapes."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.operators import aggregates as ag
from tablecraft.operators import ranking as rk
from tablecraft.operators import text as tx
from tablecraft.sources import files as fs
from tablecraft.sources.tables import inline_table, sql_over_views


def rows(df, *cols):
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=repr)


def test_half_year_improvement_rounds_the_gain_after_subtracting(spark):
    d = dt.date
    data = [(1, d(2024, 1, 1), 10.0, 1.0), (1, d(2024, 8, 1), 10.004, 1.0),   # gain 0.004 rounds to 0.00: dropped
            (2, d(2024, 2, 1), 10.0, 1.0), (2, d(2025, 9, 1), 10.005, 1.0),   # gain 0.005 rounds to 0.01: kept
            (3, d(2024, 3, 1), 10.0, 1.0)]                                     # no second half
    df = spark.createDataFrame(data, "k int, d date, km double, l double")
    out = ag.half_year_improvement(df, "k", F.month("d"), F.col("km") / F.col("l"))
    assert rows(out) == [(2, 10.0, 10.01, 0.01)]


def test_nth_highest_enriched(spark):
    emp = spark.createDataFrame([(1, 10, 5), (1, 11, 4), (2, 12, 7), (9, 13, 1), (9, 14, 0)], "dept int, e int, s int")
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "dept int, name string")
    assert rows(rk.nth_highest_enriched(emp, dim, "dept", "s", ["name"]), "dept", "e", "name") == [(1, 11, "a")]


def test_columns_to_rows_trailing_blank(spark):
    df = spark.createDataFrame([(1, "a", "b")], "id int, x string, y string")
    assert rows(tx.columns_to_rows(df, ["id"], ["x", "y"], trailing_blank=True)) == [(1, 0, "a"), (1, 1, "b"), (1, 2, "")]


def _csv(lines):
    base = tempfile.mkdtemp(prefix="modes-")
    with open(os.path.join(base, "f.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return base


def test_parser_modes(spark):
    # made-up export with one short and one long line
    path = _csv(["a,b", "1,2", "3", "4,5,6"])
    schema = fs.text_schema(["a", "b"])
    assert rows(fs.csv_drop_malformed(spark, path, schema)) == [("1", "2")]
    assert fs.csv_drop_malformed(spark, path, schema).count() == 1
    # Spark refuses a query on the raw file that reads only the corrupt-record column, so cache first
    permissive = fs.csv_parse_modes(spark, path, schema, "PERMISSIVE").cache()
    assert rows(permissive.where(F.col(fs.CORRUPT).isNotNull()), fs.CORRUPT) == [("3",), ("4,5,6",)]
    with pytest.raises(Exception):
        fs.csv_parse_modes(spark, path, schema, "FAILFAST").collect()
    assert rows(fs.csv_scan(spark, path)) == [("1", "2"), ("3", None), ("4", "5")]


def test_quoted_scan_and_json_documents(spark):
    path = _csv(["id,msg", '1,"a, ""quoted""\nsecond"', "2,plain"])
    got = rows(fs.csv_quoted_scan(spark, path))
    assert got == [(1, 'a, "quoted"\nsecond'), (2, "plain")]
    base = tempfile.mkdtemp(prefix="json-")
    with open(os.path.join(base, "one.json"), "w") as fh:
        fh.write('{"id": 1,\n "tags": ["x"]}')
    with open(os.path.join(base, "many.json"), "w") as fh:
        fh.write('[{"id": 2, "tags": []},\n {"id": 3, "tags": ["y", "z"]}]')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("tags", T.ArrayType(T.StringType()))])
    assert rows(fs.json_document_scan(spark, base, schema)) == [(1, ["x"]), (2, []), (3, ["y", "z"])]


def test_inline_table_and_sql_over_views(spark):
    lookup = inline_table(spark, [("a", 1), ("b", 2)], ["code", "n"])
    facts = spark.createDataFrame([("a",), ("a",), ("c",)], "code string")
    out = sql_over_views(
        spark,
        "WITH c AS (SELECT code, count(*) AS k FROM {facts} GROUP BY code) "
        "SELECT l.code, c.k FROM c JOIN {lk} l USING (code) WHERE c.k > (SELECT min(n) FROM {lk})",
        facts=facts, lk=lookup,
    )
    assert rows(out) == [("a", 2)]


def test_csv_partitioned_sink_round_trip(spark):
    df = spark.createDataFrame([(1, 10), (2, None), (3, 10)], "id int, dept int")
    out = os.path.join(tempfile.mkdtemp(prefix="sink-"), "o")
    fs.csv_partitioned_sink(df, out, ["dept"])
    back = spark.read.option("header", True).csv(out)
    assert rows(back.select(F.col("id").cast("int"), F.col("dept").cast("int"))) == [(1, 10), (2, None), (3, 10)]
    assert sorted(d for d in os.listdir(out) if d.startswith("dept=")) == ["dept=10", "dept=__HIVE_DEFAULT_PARTITION__"]


def test_csv_scan_keeps_quotes_commas_and_line_breaks(spark, tmp_path):
    names = ['Ann "AJ" Lee, Jr.', "two\nlines", "plain"]
    df = spark.createDataFrame([(str(i), n, "end") for i, n in enumerate(names)], "id string, name string, last string")
    path = str(tmp_path / "people")
    df.write.option("header", True).option("quoteAll", True).option("escape", '"').csv(path)
    assert rows(fs.csv_scan(spark, path)) == sorted((str(i), n, "end") for i, n in enumerate(names))


def test_top_totals_tie_whatever_the_order_of_addition(spark):
    from tablecraft.operators.ranking import top_total_per_group

    amounts = [0.1, 0.2, 0.3, 1e6, 0.7]
    data = [(1, m, a) for m, order in ((1, amounts), (2, amounts[::-1])) for a in order] + [(1, 3, 5.0), (None, 4, 1.0)]
    df = spark.createDataFrame(data, "store int, member int, amount double").repartition(7)
    got = {(r.store, r.member, round(r.total, 6)) for r in top_total_per_group(df, ["store"], "member", "amount").collect()}
    assert got == {(1, 1, 1000001.3), (1, 2, 1000001.3), (None, 4, 1.0)}


def test_distinct_estimates_hold_for_small_and_large_groups(spark):
    from tablecraft.operators.sketches import approx_distinct_per_group

    df = spark.range(60_000).selectExpr("id", "CASE WHEN id < 4 THEN 'few' WHEN id < 2000 THEN 'some' ELSE 'many' END AS day")
    got = {r.day: r.n for r in approx_distinct_per_group(df, ["day"], "id", out="n").collect()}
    assert got["few"] == 4 and abs(got["some"] / 1996 - 1) < 0.05 and abs(got["many"] / 58_000 - 1) < 0.05
