"""Aggregate, window, ranking and dedup operators on small hand-made inputs."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tablecraft.operators import aggregates as ag
from tablecraft.operators import dedup as dd
from tablecraft.operators import ranking as rk
from tablecraft.operators import windows as wn
from tablecraft.functions.dates import parse_strict_date


def rows(df, *cols):
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=repr)


D = dt.date
T = dt.datetime


def test_group_count_and_collect_distinct(spark):
    df = spark.createDataFrame([(1, "x"), (1, None), (None, "y"), (1, "x"), (2, "b"), (2, "a")], "k int, v string")
    assert rows(ag.group_count(df, ["k"], "v")) == [(1, 2), (2, 2), (None, 1)]
    assert rows(ag.collect_distinct(df, ["k"], "v")) == [(1, ["x"]), (2, ["a", "b"]), (None, ["y"])]


def test_distinct_items_summary(spark):
    df = spark.createDataFrame([("d1", 3), ("d1", 1), ("d1", 3), ("d2", 2)], "d string, p int")
    assert rows(ag.distinct_items_summary(df, "d", "p")) == [("d1", 2, [1, 3]), ("d2", 1, [2])]


def test_ordered_path_keeps_revisits_in_order(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 1), (1, "a", 3), (2, "z", 1)], "u int, page string, t int").repartition(3)
    assert rows(ag.ordered_path(df, "u", "page", ["t"])) == [(1, ["a", "b", "a"]), (2, ["z"])]


def test_signed_balance_ignores_other_types(spark):
    df = spark.createDataFrame(
        [(1, decimal.Decimal("10.00"), "credit"), (1, decimal.Decimal("3.50"), "debit"),
         (1, decimal.Decimal("99.00"), "fee"), (2, decimal.Decimal("1.00"), None)],
        "a int, amount decimal(18,2), t string",
    )
    assert rows(ag.signed_balance(df, "a", "amount", F.col("t"))) == [(1, decimal.Decimal("6.50")), (2, decimal.Decimal("0.00"))]


def test_monthly_summary_zero_when_no_approvals(spark):
    df = spark.createDataFrame(
        [(T(2024, 1, 5), "US", decimal.Decimal("5.00"), "declined"), (T(2024, 1, 9), "US", decimal.Decimal("2.00"), "approved"),
         (T(2024, 2, 1), "US", decimal.Decimal("1.00"), "pending")],
        "ts timestamp_ntz, c string, amount decimal(18,2), s string",
    )
    out = rows(ag.monthly_summary(df, "ts", ["c"], "amount", F.col("s") == "approved"))
    assert out == [("2024-01", "US", 2, 1, decimal.Decimal("7.00"), decimal.Decimal("2.00")),
                   ("2024-02", "US", 1, 0, decimal.Decimal("1.00"), decimal.Decimal("0.00"))]


def test_null_profile_long_and_wide(spark):
    df = spark.createDataFrame([(1, None, ""), (None, None, "x")], "a int, b string, c string")
    assert [tuple(r) for r in ag.null_profile(df).collect()] == [("a", 1), ("b", 2), ("c", 0)]
    assert tuple(ag.null_profile(df, long=False).collect()[0]) == (1, 2, 0)


def test_revenue_by_item_keeps_unsold(spark):
    sales = spark.createDataFrame([(1, 2, 3.0), (1, 1, None), (9, 1, 1.0)], "p int, q int, price double")
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "p int, name string")
    assert rows(ag.revenue_by_item(sales, dim, "p", "q", "price", "name")) == [(1, "one", 6.0), (2, "two", 0.0)]
    assert rows(ag.revenue_by_item(sales, dim, "p", "q", "price", "name", keep_unsold=False)) == [(1, "one", 6.0)]


def test_conversion_averages_round_half_up(spark):
    df = spark.createDataFrame(
        [(1, "t", 1.0), (1, "t", 1.25), (1, "p", None), (1, "p", 2.0), (2, "t", 1.0)], "u int, k string, v double"
    )
    out = ag.conversion_averages(df, "u", "v", F.col("k") == "t", F.col("k") == "p")
    assert rows(out) == [(1, 1.13, 2.0)]


def test_loyal_entities_rate_is_strict(spark):
    base = [(1, D(2024, 1, 1), "p"), (1, D(2024, 1, 15), "p"), (1, D(2024, 2, 1), "p"), (1, D(2024, 2, 2), "p"),
            (1, D(2024, 2, 3), "r")]  # 1 / 5 = 0.2 is not under 0.2
    more = [(2, D(2024, 1, 1), "p"), (2, D(2024, 1, 10), "p"), (2, D(2024, 3, 1), "p")]
    df = spark.createDataFrame(base + more, "c int, d date, k string")
    out = ag.loyal_entities(df, "c", F.col("d"), F.col("k") == "p", F.col("k") == "r")
    assert rows(out) == [(2, 3, 0, 60)]


def test_idle_sessions_whole_minutes(spark):
    ev = [("s1", 1, T(2024, 1, 1, 10, 0, 40), "scroll")] + [("s1", 1, T(2024, 1, 1, 10, 31, 30), "scroll")] * 5
    ev += [("s2", 2, T(2024, 1, 1, 10, 0, 40), "scroll")] + [("s2", 2, T(2024, 1, 1, 10, 31, 39), "scroll")] * 5
    ev += [("s2", 3, T(2024, 1, 1, 10, 5), "view")]
    df = spark.createDataFrame(ev, "s string, u int, ts timestamp_ntz, k string")
    out = ag.idle_sessions(df, "s", "ts", F.col("k"), owner="u")
    # s1 lasts 30 min 50 s -> 30 whole minutes, not more than 30; s2 lasts 30 min 59 s -> 30 as well
    assert out.count() == 0
    df2 = df.union(spark.createDataFrame([("s2", 2, T(2024, 1, 1, 10, 31, 40), "scroll")], df.schema))
    assert rows(ag.idle_sessions(df2, "s", "ts", F.col("k"), owner="u")) == [("s2", 2, 31, 7)]


def test_pivot_last_n(spark):
    df = spark.createDataFrame([(1, 5, 1), (1, 3, 2), (1, 4, 3), (1, 2, 4), (2, 1, 1)], "k int, v int, t int")
    assert rows(ag.pivot_last_n(df, "k", "v", ["t"], 3, "r")) == [(1, 2, 4, 3), (2, 1, None, None)]


def test_state_transitions(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (1, "b", 3), (2, "b", 1)], "k int, s string, t int")
    assert rows(wn.state_transitions(df, "k", "s", ["t"], "a", "b"), "k", "t") == [(1, 2)]


def test_next_delta_drops_only_last_row(spark):
    df = spark.createDataFrame([(1, 1, 0.0), (1, 2, -3.0), (1, 3, 5.0), (2, 1, None), (2, 2, 1.0)], "k int, t int, v double")
    want = [(1, 1, -3.0), (1, 2, 8.0), (2, 1, None)]
    assert rows(wn.next_delta(df, "k", "v", ["t"]), "k", "t", "delta") == want
    assert rows(wn.next_delta(df, "k", "v", ["t"], spread_keys=True), "k", "t", "delta") == want


def test_spread_keys_match_windows_on_a_hot_key(spark):
    import random

    random.seed(4)
    data = [(0 if random.random() < 0.6 else random.randint(1, 30), i, random.choice(["a", "b", "c"]), random.random())
            for i in range(3000)]
    df = spark.createDataFrame(data, "k int, t int, s string, v double").repartition(4)
    a = wn.next_delta(df, "k", "v", ["t"])
    b = wn.next_delta(df, "k", "v", ["t"], spread_keys=True)
    assert rows(a, "k", "t", "delta") == rows(b, "k", "t", "delta")
    c = wn.state_transitions(df, "k", "s", ["t"], "a", "b")
    d = wn.state_transitions(df, "k", "s", ["t"], "a", "b", spread_keys=True)
    assert rows(c, "k", "t") == rows(d, "k", "t") and c.count() > 100


def test_previous_delta_zero_is_a_value(spark):
    df = spark.createDataFrame([(1, 2020, 0), (1, 2021, 500), (1, 2023, 400)], "k int, y int, s bigint")
    assert rows(wn.previous_delta(df, "k", "s", ["y"]), "y", "change") == [(2020, 0), (2021, 500), (2023, -100)]


def test_running_total_frames(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 1), 1.0), (1, D(2024, 1, 1), 2.0), (1, D(2024, 1, 2), 4.0)], "k int, d date, v double")
    assert sorted(r[0] for r in wn.running_total(df, "k", "v", "d").select("running_total").collect()) == [3.0, 3.0, 7.0]
    assert sorted(r[0] for r in wn.running_total(df, "k", "v", "d", "rows").select("running_total").collect())[-1] == 7.0


def test_running_and_group_total_floor(spark):
    df = spark.createDataFrame([("a", "01", 1000), ("a", "02", 2000), ("b", "01", 999), ("b", "02", 5000)], "k string, m string, v int")
    assert rows(wn.running_and_group_total(df, "k", "v", "m", 1000)) == [("a", "01", 1000, 1000, 3000), ("a", "02", 2000, 3000, 3000)]


def test_streaks_cross_month_and_adjacent_summary(spark):
    days = [D(2024, 1, 31), D(2024, 2, 1), D(2024, 2, 1), D(2024, 2, 5), D(2024, 2, 6), D(2024, 2, 7), D(2024, 3, 1)]
    df = spark.createDataFrame([(1, d) for d in days], "u int, d date")
    assert rows(wn.consecutive_streaks(df, "u", "d")) == [(1, D(2024, 1, 31), D(2024, 2, 1), 2), (1, D(2024, 2, 5), D(2024, 2, 7), 3)]
    assert rows(wn.adjacent_day_summary(df, "u", "d")) == [(1, 3, D(2024, 1, 31), D(2024, 2, 7))]


def test_repeated_increases_and_first_last(spark):
    df = spark.createDataFrame([(1, 1, 10), (1, 2, 20), (1, 3, 15), (1, 5, 30), (1, 6, 40), (2, 1, 5), (2, 2, 6)], "k int, y int, v int")
    assert rows(wn.repeated_increases(df, "k", "v", ["y"])) == [(1, 3)]
    assert rows(wn.first_last_improvement(df, ["k"], "v", ["y"])) == [(1, 10, 40), (2, 5, 6)]


def test_rising_last_n(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 2, 1), (1, 3, 2), (1, 4, 4), (2, 1, 1), (2, 2, 2), (3, 1, 1), (3, 2, 3), (3, 3, 3)],
                               "k int, t int, v int")
    assert rows(wn.rising_last_n(df, "k", "v", ["t"])) == [(1, 3)]


def test_top_k_tie_break(spark):
    df = spark.createDataFrame([(3, 5.0), (1, 5.0), (2, 5.0), (4, 1.0)], "c int, v double")
    assert [tuple(r) for r in rk.top_k_by_total(df, "c", "v", 2).orderBy("rank").collect()] == [(1, 1, 5.0), (2, 2, 5.0)]


def test_top_rows_and_nth_highest(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "b", 5), (1, "c", 3), (2, "d", 7), (2, "e", None), (None, "f", 4), (None, "g", 1)],
                               "g int, m string, v int")
    assert rows(rk.top_rows_per_group(df, ["g"], "v"), "m") == [("a",), ("b",), ("d",), ("f",)]
    assert rows(rk.nth_highest(df, ["g"], "v", 2), "m") == [("c",), ("g",)]


def test_most_occurrences(spark):
    df = spark.createDataFrame([(1, [5, 5, 1]), (2, [5, 5]), (3, [1])], "k int, a array<int>")
    assert rows(rk.most_occurrences(df, "k", "a", 5)) == [(1, 2), (2, 2)]
    assert rk.most_occurrences(df, "k", "a", 9).count() == 0


def test_seasonal_leaders_tie_rules(spark):
    sales = spark.createDataFrame(
        [(1, D(2024, 12, 1), 5, 1.0), (2, D(2025, 1, 1), 5, 2.0), (3, D(2024, 4, 1), 1, 1.0), (4, D(2024, 4, 2), 1, 1.0)],
        "p int, d date, q int, price double",
    )
    dim = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z"), (4, "w")], "p int, cat string")
    out = rows(rk.seasonal_leaders(sales, dim, "p", "cat", "d", "q", "price"))
    assert out == [("Spring", "w", 1, 1.0), ("Spring", "z", 1, 1.0), ("Winter", "y", 5, 10.0)]


def test_union_and_priority_merge(spark):
    a = spark.createDataFrame([(1, "a@x", "t1")], "id int, email string, ts string")
    b = spark.createDataFrame([(1, "b@x", "t0", None), (2, "bad", "t0", 5)], "id int, email string, ts string, salary int")
    u = dd.union_with_defaults([a, b], {"salary": 1000})
    assert rows(u, "id", "salary") == [(1, 1000), (1, None), (2, 5)]
    m = dd.priority_merge([b, a], ["id"], {"salary": 1000}, F.col("email").contains("@"), ["ts"])
    assert rows(m, "id", "email", "salary") == [(1, "b@x", None)]


def test_dedup_variants(spark):
    df = spark.createDataFrame([(1, "x", 1), (2, "x", 1), (3, None, 1), (4, None, 1)], "id int, a string, b int")
    assert rows(dd.dedup_by_identity(df, "id")) == [("x", 1, 1), (None, 1, 3)]
    t = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 3, "c"), (2, 1, "d")], "k int, t int, v string")
    assert len(dd.dedup_keep_latest(t, ["k"], ["t"]).where("k = 1").collect()) == 1
    assert rows(dd.dedup_keep_first(t, ["k"], ["t"]), "v") == [("c",), ("d",)]
    assert rows(dd.drop_first_duplicate(t, ["k"], ["t", "v"]), "v") == [("a",), ("b",), ("d",)]


def test_earliest_by_text_date_strict_month_case(spark):
    df = spark.createDataFrame([(1, 2023, "31-DEC-2023"), (1, 2024, "31-Dec-2024"), (2, 2020, "31/12/2020"), (2, 2021, None)],
                               "k int, y int, d string")
    out = dd.earliest_by_text_date(df, ["k"], "d", ["y"], parse_strict_date("d", "dd-MMM-yyyy"))
    assert rows(out) == [(1, 2024, D(2024, 12, 31)), (2, 2020, None)]
