"""Order- and group-sensitive operators give the same answer on 1 and on 7 input partitions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tablecraft.operators import aggregates as ag
from tablecraft.operators import dedup as dd
from tablecraft.operators import ordered
from tablecraft.operators import ranking as rk
from tablecraft.operators import windows as wn
from tablecraft.operators.cooccurrence import pair_counts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def events(spark):
    random.seed(9)
    base = dt.datetime(2024, 1, 1)
    data = []
    for i in range(2000):
        k = 0 if random.random() < 0.4 else random.randint(1, 25)  # key 0 is a hot key
        data.append((i, k, base + dt.timedelta(minutes=random.randint(0, 60 * 24 * 20)), random.choice(["a", "b", "c", None]),
                     random.choice([None, 1.0, 2.5, -3.0])))
    return spark.createDataFrame(data, "id int, k int, ts timestamp_ntz, s string, v double")


OPERATORS = {
    "ordered_path": lambda df: ag.ordered_path(df, "k", "s", ["ts", "id"]),
    "dedup_keep_latest": lambda df: dd.dedup_keep_latest(df, ["k"], ["ts", "id"]),
    "drop_first_duplicate": lambda df: dd.drop_first_duplicate(df, ["k"], ["ts", "id"]),
    "streaks": lambda df: wn.consecutive_streaks(df.withColumn("d", F.to_date("ts")), "k", "d"),
    "first_last": lambda df: wn.first_last_improvement(df.where("v IS NOT NULL"), ["k"], "v", ["ts", "id"]),
    "top_k": lambda df: rk.top_k_by_total(df.where("v IS NOT NULL"), "k", "v", 5),
    "nth_highest": lambda df: rk.nth_highest(df, ["k"], "v", 2),
    "pairs": lambda df: pair_counts(df.withColumn("day", F.to_date("ts")), "day", "k", 2),
    "positions": lambda df: ordered.row_positions(df, ["k", "ts", "id"], "p", num_partitions=5),
    "sessions": lambda df: ordered.gap_sessions(df, "k", "ts", 3600),
    "next": lambda df: ordered.neighbour_values(df, "k", ["ts", "id"], ["v", "s"], "next"),
    "previous": lambda df: ordered.neighbour_values(df, "k", ["ts", "id"], ["v"], "previous"),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_same_result_on_one_and_seven_partitions(events, name):
    op = OPERATORS[name]
    one = rows(op(events.repartition(1)))
    seven = rows(op(events.repartition(7, "id").sortWithinPartitions(F.rand(3))))
    assert one == seven and len(one) > 0
