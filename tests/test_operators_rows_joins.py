"""Row, join and co-occurrence operators on small hand-made inputs (the boundary cases of each rule)."""

import itertools
import random
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tablecraft.operators import joins as jn
from tablecraft.operators import rows as rw
from tablecraft.operators.cooccurrence import _PairTotals, pair_counts


def rows(df, *cols):
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=repr)


def test_threshold_label_limit_and_null(spark):
    df = spark.createDataFrame([(1, 10001), (2, 10000), (3, None)], "id int, salary bigint")
    out = rw.threshold_label(df, "salary", "Manager", "Employee", 10000, "d")
    assert rows(out, "id", "d") == [(1, "Manager"), (2, "Employee"), (3, "Employee")]


def test_band_label_edges(spark):
    df = spark.createDataFrame([(1, 10001), (2, 10000), (3, 5000), (4, 4999), (5, None)], "id int, salary bigint")
    out = rw.band_label(df, "salary", [("salary > 10000", "A"), ("salary BETWEEN 5000 AND 10000", "B")], "C", "g")
    assert rows(out, "id", "g") == [(1, "A"), (2, "B"), (3, "B"), (4, "C"), (5, "C")]


def test_row_total_null_modes(spark):
    df = spark.createDataFrame([(1, "a", 1, 2, None)], "id int, name string, m1 int, m2 int, m3 int")
    assert rw.row_total(df).collect()[0]["total"] is None
    assert rw.row_total(df, skip_nulls=True).collect()[0]["total"] == 3


def test_valid_email_filter(spark):
    df = spark.createDataFrame([("a@b.c",), ("a at b",), ("a@@b",), ("x@y@z",), (None,)], "email string")
    assert rows(rw.valid_email_filter(df, "email")) == [("a@b.c",)]


def test_null_split_and_impute_mean(spark):
    df = spark.createDataFrame([(1, 17), (2, None), (3, 20), (4, 18)], "id int, age int")
    complete, missing = rw.null_split(df, ["age"])
    assert rows(missing, "id") == [(2,)]
    assert complete.count() == 3
    # mean 18.333 rounds to 18 -> the NULL row becomes 18 and is kept as an adult
    filled = rw.impute_mean(df, "age").where("age >= 18")
    assert rows(filled) == [(2, 18), (3, 20), (4, 18)]
    half = spark.createDataFrame([(1, 17), (2, 18), (3, None)], "id int, age int")
    assert rows(rw.impute_mean(half, "age"), "id", "age")[2] == (3, 18)  # 17.5 rounds half up
    none = spark.createDataFrame([(1, None)], "id int, age int")
    assert rows(rw.impute_mean(none, "age")) == [(1, None)]


def test_null_consistent_index_matches_brute_force(spark):
    random.seed(3)
    data = [(i // 3, random.choice([None, "e"]), random.choice([None, "p"])) for i in range(500)]
    df = spark.createDataFrame(data, "k int, email string, phone string").repartition(7)
    out = rw.null_consistent_index(df.withColumn("i", F.monotonically_increasing_id()), ["email", "phone"], ["k", "email", "phone"])
    ordered = sorted(data, key=lambda r: (r[0], r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    want = [(p, r[0]) for p, r in enumerate(ordered) if (r[1] is None) == (r[2] is None)]
    assert rows(out, "position", "k") == sorted(want, key=repr)


def test_shared_value_rows(spark):
    df = spark.createDataFrame([(1, 100), (2, 100), (3, 100), (4, 50), (5, None), (6, None)], "id int, v int")
    assert rows(jn.shared_value_rows(df, "v"), "id") == [(1,), (2,), (3,)]


def test_unordered_pairs(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("c",), (None,)], "t string")
    assert rows(jn.unordered_pairs(df, "t")) == [("a Vs b",), ("a Vs c",), ("b Vs c",)]
    one = spark.createDataFrame([("a",)], "t string")
    assert jn.unordered_pairs(one, "t").count() == 0


def test_round_trips(spark):
    df = spark.createDataFrame(
        [("A", "B", 5.0), ("B", "A", 6.0), ("A", "B", 4.0), ("A", "C", 1.0), ("C", "C", 2.0)], "s string, d string, w double"
    )
    assert rows(jn.round_trips(df, "s", "d", "w")) == [("A", "B", 4.0, 6.0, 10.0)]


def test_grandparents(spark):
    df = spark.createDataFrame([(1, 2), (2, 3), (3, None), (4, 9)], "c int, p int")
    assert rows(jn.grandparents(df, "c", "p")) == [(1, 2, 3)]


def test_table_diff_labels_and_nulls(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "d")], "id int, name string")
    tgt = spark.createDataFrame([(2, "b"), (3, "c"), (4, "x"), (5, "e")], "id int, name string")
    out = jn.table_diff(src, tgt, ["id"], ["name"])
    assert rows(out) == [(1, "new in source"), (3, "mismatch"), (4, "mismatch"), (5, "new in target")]


def test_exclude_other_max(spark):
    left = spark.createDataFrame([(1,), (3,), (3,)], "x int")
    right = spark.createDataFrame([(1,), (3,), (5,), (None,), (1,)], "y int")
    assert rows(jn.exclude_other_max(left, right, "x", "y")) == [(1,), (1,), (5,)]
    empty = spark.createDataFrame([], "x int")
    assert jn.exclude_other_max(empty, right, "x", "y").count() == 0


def test_range_match_leaders_matches_brute_force(spark):
    random.seed(5)
    pts = [(i, random.randint(0, 60)) for i in range(200)]
    rng = [(random.randint(0, 50),) for _ in range(30)]
    rng = [(lo, lo + random.randint(0, 15)) for (lo,) in rng]
    p = spark.createDataFrame(pts, "id int, v int")
    r = spark.createDataFrame(rng, "lo int, hi int")
    counts = {i: sum(lo <= v <= hi for lo, hi in rng) for i, v in pts}
    best = max(counts.values())
    want = sorted(((i, v, best) for i, v in pts if counts[i] == best), key=repr)
    assert rows(jn.range_match_leaders(p, r, "id", "v", "lo", "hi", bucket_width=4)) == want


def test_relational_division(spark):
    facts = spark.createDataFrame([(1, 10), (1, 20), (1, 20), (2, 10), (2, 30), (3, 10), (3, 20), (3, 40)], "c int, p int")
    req = spark.createDataFrame([(10,), (20,)], "p int")
    assert rows(jn.relational_division(facts, req, "c", "p")) == [(1,), (3,)]
    assert jn.relational_division(facts, spark.createDataFrame([], "p int"), "c", "p").count() == 0


def test_friend_recommendations(spark):
    friends = spark.createDataFrame([(1, 2), (1, 3), (2, 1)], "u int, f int")
    likes = spark.createDataFrame([(2, "x"), (3, "x"), (3, "y"), (1, "y")], "u int, item string")
    # user 1 misses x (friends 2 and 3 like it, reported once); user 2 misses y, liked by friend 1
    assert rows(jn.friend_recommendations(friends, likes, "u", "f", "item")) == [(1, "x"), (2, "y")]


def test_drop_violating_groups_keeps_null_keys(spark):
    df = spark.createDataFrame([("a", 1500), ("a", 900), ("b", 1200), (None, 5)], "k string, v int")
    out = jn.drop_violating_groups(df, "k", F.col("v") < 1000)
    assert rows(out) == [("b", 1200), (None, 5)]


def test_pair_counts_matches_brute_force_with_a_hot_basket(spark):
    random.seed(11)
    data = [(b, random.randint(1, 40)) for b in range(300) for _ in range(random.randint(0, 6))]
    data += [(999, i) for i in range(1, 41)]  # one basket holding every item
    data += [(5, None), (None, 3)]
    df = spark.createDataFrame(data, "b int, item int").repartition(5)
    baskets = {}
    for b, i in data:
        if b is not None and i is not None:
            baskets.setdefault(b, set()).add(i)
    counts = {}
    for items in baskets.values():
        for a, c in itertools.combinations(sorted(items), 2):
            counts[(a, c)] = counts.get((a, c), 0) + 1
    want = sorted(((a, c, n) for (a, c), n in counts.items() if n >= 3), key=repr)
    assert rows(pair_counts(df, "b", "item", 3)) == want
    # small Arrow batches and blocks, so baskets are cut by batch and block borders
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        assert rows(pair_counts(df, "b", "item", 3, block_rows=7)) == want
        assert rows(pair_counts(df, "b", "item", 3, block_rows=7, block_pairs=20)) == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_time_to_followup(spark):
    import datetime as dt

    d = dt.date
    ev = spark.createDataFrame(
        [(1, d(2024, 1, 2), "e"), (1, d(2024, 1, 2), "p"), (1, d(2024, 1, 5), "p"), (1, d(2024, 1, 1), "p"),
         (2, d(2024, 1, 1), "p"), (3, d(2024, 1, 1), "e")],
        "k int, d date, t string",
    )
    out = jn.time_to_followup(ev, "k", "d", F.col("t") == "e", F.col("t") == "p")
    assert rows(out, "k", "days") == [(1, 3)]


def test_at_capacity_and_extremes(spark):
    items = spark.createDataFrame([(1, 2), (2, 1), (3, 5)], "k int, cap int")
    loans = spark.createDataFrame([(1, True), (1, True), (2, False), (3, True)], "k int, open boolean")
    assert rows(jn.at_capacity(items, loans, "k", "cap", F.col("open"))) == [(1, 2, 2)]
    stock = spark.createDataFrame(
        [(1, "a", 1.0, 10), (1, "b", 5.0, 0), (1, "c", 3.0, 4), (1, "d", 5.0, 3),
         (2, "a", 1.0, 1), (2, "b", 2.0, 9)],
        "g int, item string, price double, qty bigint",
    )
    out = jn.extremes_imbalance(stock, "g", "item", "price", "qty", 3)
    assert rows(out, "g", "dearest", "cheapest", "ratio") == [(1, "b", "a", None), (1, "d", "a", 3.33)]


def test_table_diff_with_other_names_in_the_target(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (4, None)], "id int, name string")
    tgt = spark.createDataFrame([(1, "a"), (2, "x"), (3, "c"), (4, None)], "id1 int, name1 string")
    out = jn.table_diff(src, tgt, ["id"], ["name"], target_names={"id": "id1", "name": "name1"})
    assert rows(out) == [(2, "mismatch"), (3, "new in target")]


def test_category_pairs_count_users_once(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, None)], "item int, cat string")
    facts = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 2), (2, 1), (3, 1), (3, 4), (None, 1), (None, 2)], "user int, item int")
    assert rows(jn.category_pairs(facts, dim, "user", "item", "cat", 2)) == [("a", "b", 2)]
    assert rows(jn.category_pairs(facts, dim, "user", "item", "cat", 3)) == []


def test_pair_totals_hold_little_more_than_the_different_pairs():
    """Made-up baskets that hold a million pairs at a time, of 2,000 items."""
    totals, rng = _PairTotals(), np.random.default_rng(1)
    items = totals.numbered(pd.Series(np.arange(2000)))
    tracemalloc.start()
    for _ in range(10):
        a, b = rng.choice(items, (2, 1_000_000))
        totals.add(a, b)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert totals.n.sum() == 10_000_000 and len(totals.codes) <= 4_000_000
    assert peak < 250e6
