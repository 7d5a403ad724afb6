"""Grouped aggregations. All are expressed with built-in aggregate functions, so Spark combines
partial results map-side before the shuffle and a hot key costs one partial row per task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import minutes_between, round_half_up


def group_count(df: DataFrame, keys: list[str], counted: str | None = None, out: str = "count") -> DataFrame:
    """Per group, the count of non-NULL `counted` (all rows when None)."""
    c = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    return df.groupBy(*keys).agg(c.alias(out))


def collect_distinct(df: DataFrame, keys: list[str], value: str, out: str | None = None) -> DataFrame:
    """Sorted array of the distinct non-NULL values per group."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_set(value)).alias(out or value))


def distinct_items_summary(df: DataFrame, key: str, item: str, items_out: str = "items", count_out: str = "num_items") -> DataFrame:
    """Per key, the sorted distinct items and how many there are.

    Distinct (key, item) pairs are found first by a hash aggregate, so the per-group list holds
    each item once.
    """
    pairs = df.select(key, item).where(F.col(item).isNotNull()).distinct()
    return pairs.groupBy(key).agg(F.sort_array(F.collect_list(item)).alias(items_out)).select(
        key, F.size(items_out).alias(count_out), items_out
    )


def ordered_path(df: DataFrame, key: str, step: str, order: list[str], out: str = "path",
                 also: tuple[Column, ...] = ()) -> DataFrame:
    """A key's steps as an array in `order`, repeats kept, and any further aggregates in `also`."""
    ordered = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], F.col(step).alias("_step"))))
    return df.groupBy(key).agg(F.transform(ordered, lambda s: s["_step"]).alias(out), *also)


def signed_balance(df: DataFrame, key: str, amount: str, kind: Column, credit: str = "credit", debit: str = "debit",
                   out: str = "balance") -> DataFrame:
    """Credits minus debits per key; any other kind (or NULL) adds 0."""
    signed = F.when(kind == credit, F.col(amount)).when(kind == debit, -F.col(amount)).otherwise(F.lit(0))
    return df.groupBy(key).agg(F.sum(signed).alias(out))


def monthly_summary(df: DataFrame, ts: str, keys: list[str], amount: str, approved: Column,
                    month_out: str = "month") -> DataFrame:
    """Per yyyy-MM month and key: count, approved count, total and approved total (0, not NULL, when none)."""
    return df.groupBy(F.date_format(ts, "yyyy-MM").alias(month_out), *keys).agg(
        F.count(F.lit(1)).alias("trans_count"),
        F.count_if(approved).alias("approved_count"),
        F.sum(amount).alias("trans_total"),
        F.coalesce(F.sum(F.when(approved, F.col(amount))), F.lit(0)).alias("approved_total"),
    )


def null_profile(df: DataFrame, long: bool = True) -> DataFrame:
    """NULL count of every column: one wide row, or (column_name, null_count) rows sorted by name.

    One pass computes every count; the unpivot works on that single row.
    """
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    if not long:
        return wide
    return wide.unpivot([], df.columns, "column_name", "null_count").orderBy("column_name")


def revenue_by_item(sales: DataFrame, dim: DataFrame, key: str, qty: str, price: str, name: str,
                    keep_unsold: bool = True, out: str = "revenue") -> DataFrame:
    """Sum of quantity times price per item of `dim`, with its name; unsold items at 0 unless dropped.

    Sales are aggregated per item before the join, so the join sees one row per item.
    """
    totals = (
        sales.where(F.col(price).isNotNull())
        .groupBy(key)
        .agg(F.sum(F.col(qty) * F.col(price)).alias(out))
    )
    how = "left" if keep_unsold else "inner"
    return dim.select(key, name).join(totals, key, how).withColumn(out, F.coalesce(F.col(out), F.lit(0.0)))


def conversion_averages(df: DataFrame, key: str, value: str, is_trial: Column, is_paid: Column,
                        out=("trial_avg", "paid_avg"), scale: int = 2) -> DataFrame:
    """For keys with rows in both phases, each phase's mean value rounded half up (phase order not checked)."""
    t, p = out
    return (
        df.groupBy(key)
        .agg(
            F.count_if(is_trial).alias("_nt"),
            F.count_if(is_paid).alias("_np"),
            F.avg(F.when(is_trial, F.col(value))).alias(t),
            F.avg(F.when(is_paid, F.col(value))).alias(p),
        )
        .where((F.col("_nt") > 0) & (F.col("_np") > 0))
        .select(key, round_half_up(t, scale).alias(t), round_half_up(p, scale).alias(p))
    )


def loyal_entities(df: DataFrame, key: str, date: Column, is_purchase: Column, is_refund: Column,
                   min_purchases: int = 3, min_days: int = 30, max_rate: float = 0.2,
                   out=("purchase_count", "refund_count", "active_days")) -> DataFrame:
    """Keys with enough purchases over enough days whose refund share is strictly under `max_rate`.

    The day span covers all of the key's rows, whatever their kind.
    """
    pc, rc, ad = out
    g = df.groupBy(key).agg(
        F.count_if(is_purchase).alias(pc),
        F.count_if(is_refund).alias(rc),
        F.datediff(F.max(date), F.min(date)).alias(ad),
    )
    return g.where(
        (F.col(pc) >= min_purchases)
        & (F.col(ad) >= min_days)
        & (F.col(rc) < F.lit(max_rate) * (F.col(pc) + F.col(rc)))
    )


def half_year_improvement(df: DataFrame, key: str, month: Column, ratio: Column, scale: int = 2,
                          out=("first_half_avg", "second_half_avg", "efficiency_gain")) -> DataFrame:
    """Mean ratio for months 1-6 and 7-12 (years pooled) per key; keeps keys whose means are positive and
    whose gain, subtracted unrounded and then rounded half up, is above 0."""
    a, b, g = out
    h = df.groupBy(key).agg(
        F.avg(F.when(month <= 6, ratio)).alias("_a"),
        F.avg(F.when(month >= 7, ratio)).alias("_b"),
    )
    return (
        h.withColumn(g, round_half_up(F.col("_b") - F.col("_a"), scale))
        .where((F.col("_a") > 0) & (F.col("_b") > 0) & (F.col(g) > 0))
        .select(key, round_half_up("_a", scale).alias(a), round_half_up("_b", scale).alias(b), g)
    )


def idle_sessions(df: DataFrame, session: str, ts: str, kind: Column, owner: str | None = None,
                  scroll: str = "scroll", click: str = "click", purchase: str = "purchase",
                  minutes: int = 30, min_scrolls: int = 5, max_ratio: float = 0.2) -> DataFrame:
    """"Zombie" sessions: more whole minutes than `minutes`, at least `min_scrolls` scrolls, clicks per
    scroll strictly under `max_ratio`, and no purchase. Returns session, owner, duration, scroll count."""
    aggs = [
        F.min(ts).alias("_start"),
        F.max(ts).alias("_end"),
        F.count_if(kind == scroll).alias("scroll_count"),
        F.count_if(kind == click).alias("_clicks"),
        F.count_if(kind == purchase).alias("_purchases"),
    ]
    if owner:
        aggs.append(F.min(owner).alias(owner))
    g = df.groupBy(session).agg(*aggs).withColumn("duration_minutes", minutes_between("_start", "_end"))
    keep = (
        (F.col("duration_minutes") > minutes)
        & (F.col("scroll_count") >= min_scrolls)
        & (F.col("_clicks") < F.lit(max_ratio) * F.col("scroll_count"))
        & (F.col("_purchases") == 0)
    )
    cols = [session] + ([owner] if owner else []) + ["duration_minutes", "scroll_count"]
    return g.where(keep).select(*cols)


def pivot_last_n(df: DataFrame, key: str, value: str, order: list, n: int = 3, prefix: str = "value_") -> DataFrame:
    """A key's latest `n` values as columns prefix1..prefixN, newest first (NULL where fewer).

    The latest rows are chosen by a per-key limit and folded into columns with conditional
    aggregates, so no pivot value discovery job runs.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() if isinstance(c, str) else c for c in order])
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return ranked.groupBy(key).agg(
        *[F.max(F.when(F.col("_rn") == i, F.col(value))).alias(f"{prefix}{i}") for i in range(1, n + 1)]
    )
