"""Window operators: transitions, deltas, running totals, streaks and trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.operators.joins import drop_violating_groups
from tablecraft.operators.ordered import neighbour_values


def _cols(order: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def state_transitions(df: DataFrame, key: str, state: Column | str, order: list, before: str, after: str,
                      spread_keys: bool = False) -> DataFrame:
    """Rows in state `after` whose immediate predecessor (same key, in `order`) is in state `before`.

    With `spread_keys` the predecessor is looked up hour by hour, for keys too large for one task.
    """
    s = F.col(state) if isinstance(state, str) else state
    if spread_keys:
        with_state = df.withColumn("_state", s)
        prev = neighbour_values(with_state, key, order, ["_state"], "previous", "_p")
        return prev.where((F.col("_state") == after) & (F.col("_p_state") == before)).drop("_state", "_p_state", "_pexists")
    w = Window.partitionBy(key).orderBy(*_cols(order))
    return (
        df.withColumn("_state", s)
        .withColumn("_prev", F.lag("_state").over(w))
        .where((F.col("_state") == after) & (F.col("_prev") == before))
        .drop("_state", "_prev")
    )


def next_delta(df: DataFrame, key: str, value: str, order: list, out: str = "delta", spread_keys: bool = False) -> DataFrame:
    """Next value minus this value in `order` per key; each key's last row is dropped.

    With `spread_keys` the next row is looked up hour by hour, for keys too large for one task.
    """
    if spread_keys:
        nxt = neighbour_values(df, key, order, [value], "next", "_n")
        return nxt.where("_nexists").withColumn(out, F.col(f"_n{value}") - F.col(value)).drop(f"_n{value}", "_nexists")
    w = Window.partitionBy(key).orderBy(*_cols(order))
    return (
        df.withColumn("_has_next", F.lead(F.lit(1)).over(w).isNotNull())
        .withColumn(out, F.lead(value).over(w) - F.col(value))
        .where("_has_next")
        .drop("_has_next")
    )


def previous_delta(df: DataFrame, key: str, value: str, order: list, out: str = "change") -> DataFrame:
    """This value minus the previous one per key; 0 on a key's first row (a previous 0 is a real value)."""
    w = Window.partitionBy(key).orderBy(*_cols(order))
    prev = F.lag(value).over(w)
    return df.withColumn(out, F.when(prev.isNull(), F.lit(0)).otherwise(F.col(value) - prev))


def running_total(df: DataFrame, key: str, value: str, by: str, frame: str = "range", out: str = "running_total") -> DataFrame:
    """Cumulative sum of `value` per key ordered by `by`. With the default range frame rows tied on `by`
    share one total; `frame="rows"` counts them one at a time."""
    w = Window.partitionBy(key).orderBy(by)
    w = (w.rangeBetween if frame == "range" else w.rowsBetween)(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def running_and_group_total(df: DataFrame, key: str, value: str, order: str, floor=1000,
                            out=("running_total", "group_total")) -> DataFrame:
    """Drops groups having any value under `floor`, then adds running and whole-group totals."""
    kept = drop_violating_groups(df, key, F.col(value) < floor)
    run = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(key)
    return kept.withColumn(out[0], F.sum(value).over(run)).withColumn(out[1], F.sum(value).over(whole))


def consecutive_streaks(df: DataFrame, key: str, date: str, min_days: int = 2,
                        out=("start_date", "end_date", "streak_days")) -> DataFrame:
    """One row per maximal run of consecutive days per key, with start, end and length, from `min_days`.

    Days are made distinct first, so a key's window holds at most one row per calendar day.
    """
    s, e, n = out
    days = df.select(key, F.col(date).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    w = Window.partitionBy(key).orderBy("_d")
    islands = days.withColumn("_grp", F.date_sub(F.col("_d"), F.row_number().over(w).cast("int")))
    return (
        islands.groupBy(key, "_grp")
        .agg(F.min("_d").alias(s), F.max("_d").alias(e), F.count(F.lit(1)).cast("int").alias(n))
        .where(F.col(n) >= min_days)
        .drop("_grp")
    )


def adjacent_day_summary(df: DataFrame, key: str, date: str, min_pairs: int = 2,
                         out=("pair_count", "start_date", "end_date")) -> DataFrame:
    """Per key: the number of days d whose next day d + 1 is also present, the first such d and the last d + 1."""
    pc, s, e = out
    days = df.select(key, F.col(date).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    w = Window.partitionBy(key).orderBy("_d")
    pairs = days.withColumn("_next", F.lead("_d").over(w)).where(F.datediff("_next", "_d") == 1)
    return (
        pairs.groupBy(key)
        .agg(F.count(F.lit(1)).alias(pc), F.min("_d").alias(s), F.max("_next").alias(e))
        .where(F.col(pc) >= min_pairs)
    )


def repeated_increases(df: DataFrame, key: str, value: str, order: list, min_count: int = 3,
                       out: str = "increase_count") -> DataFrame:
    """Keys with at least `min_count` strict rises between neighbouring rows (not necessarily consecutive)."""
    w = Window.partitionBy(key).orderBy(*_cols(order))
    return (
        df.withColumn("_rise", F.col(value) > F.lag(value).over(w))
        .groupBy(key)
        .agg(F.count_if("_rise").alias(out))
        .where(F.col(out) >= min_count)
    )


def first_last_improvement(df: DataFrame, keys: list[str], value: str, order: list[str],
                           out=("first_value", "latest_value")) -> DataFrame:
    """First and latest value per group, for groups whose latest is strictly higher.

    `min_by` / `max_by` over the ordering struct are plain aggregates, combined map-side.
    """
    f, l_ = out
    o = F.struct(*[F.col(c) for c in order])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(value, o).alias(f), F.max_by(value, o).alias(l_))
        .where(F.col(l_) > F.col(f))
    )


def rising_last_n(df: DataFrame, key: str, value: str, order: list, n: int = 3, out: str = "improvement_score") -> DataFrame:
    """Keys with at least `n` rows whose latest `n` values rise strictly; score = newest minus oldest of them."""
    from tablecraft.operators.aggregates import pivot_last_n

    wide = pivot_last_n(df, key, value, order, n, prefix="_v")
    rising = None
    for i in range(1, n):
        c = F.col(f"_v{i}") > F.col(f"_v{i + 1}")
        rising = c if rising is None else rising & c
    return wide.where(F.col(f"_v{n}").isNotNull() & rising).select(
        key, (F.col("_v1") - F.col(f"_v{n}")).alias(out)
    )
