"""Top-k and ranking operators.

Per-group maxima are found with a grouped aggregate and joined back on (group, value) instead of a
window over the whole group, so a group holding a third of the rows is still reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_by_total(df: DataFrame, key: str, value: str, k: int = 3, out=("rank", "total")) -> DataFrame:
    """The `k` keys with the largest sums, ties broken by smaller key; rank 1 is the largest.

    Sort-and-limit plans as a per-task top-k followed by one merge of k rows per task.
    """
    rank, total = out
    top = (
        df.groupBy(key)
        .agg(F.sum(value).alias(total))
        .orderBy(F.col(total).desc(), F.col(key).asc())
        .limit(k)
    )
    w = Window.orderBy(F.col(total).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).alias(rank), key, total)


def top_rows_per_group(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """All rows tied for their group's maximum `value` (NULL values never win).

    The maxima come from a grouped aggregate and join back on (group, value), so even a group
    with a third of all rows is matched on a well-spread key.
    """
    best = df.groupBy(*keys).agg(F.max(value).alias(value)).where(F.col(value).isNotNull())
    return _semi_join_null_safe(df, best, [*keys, value])


def _semi_join_null_safe(df: DataFrame, other: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of `df` matching a row of `other` on `cols`, NULL matching NULL."""
    renamed = other.select(*[F.col(c).alias(f"_o_{c}") for c in cols])
    cond = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(f"_o_{c}"))
        cond = eq if cond is None else cond & eq
    return df.join(renamed, cond, "left_semi").select(*df.columns)


def nth_highest(df: DataFrame, keys: list[str], value: str, n: int = 2) -> DataFrame:
    """All rows at the n-th highest distinct value of their group; groups with fewer distinct values give none.

    Ranking runs over the distinct (group, value) pairs, which are few even for a large group.
    """
    distinct = df.select(*keys, value).where(F.col(value).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    nth = distinct.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") == n).drop("_r")
    return _semi_join_null_safe(df, nth, [*keys, value])


def nth_highest_enriched(df: DataFrame, dim: DataFrame, key: str, value: str, take: list[str], n: int = 2) -> DataFrame:
    """`nth_highest` with the group's attributes joined on (inner)."""
    return nth_highest(df, [key], value, n).join(dim.select(key, *take), key)


def top_total_per_group(df: DataFrame, group: list[str], member: str, value: Column | str, out: str = "total") -> DataFrame:
    """Sums per group and member; keeps every member tied for the group's largest sum.

    Floating-point values are summed as decimals, so a sum is the same in whatever order its rows
    arrive, and equal totals tie.
    """
    v = F.col(value) if isinstance(value, str) else value
    floating = df.select(v).schema[0].dataType.typeName() in ("double", "float")
    totals = df.groupBy(*group, member).agg(F.sum(v.cast("decimal(28,8)") if floating else v).alias(out))
    best = top_rows_per_group(totals, group, out)
    return best.withColumn(out, F.col(out).cast("double")) if floating else best


def top_item_per_period(sales: DataFrame, dim: DataFrame, period: Column, item: str, qty: str, name: str,
                        period_out: str = "year", out: str = "units") -> DataFrame:
    """Each period's best-selling items by total quantity, with names; unknown items dropped first; ties kept."""
    known = sales.join(dim.select(item), item, "left_semi").withColumn(period_out, period)
    best = top_total_per_group(known, [period_out], item, qty, out)
    return best.join(dim.select(item, name), item).select(period_out, item, name, out)


def season(month: Column) -> Column:
    """Winter is December-February, then three-month Spring, Summer and Fall."""
    return (
        F.when(month.isin(12, 1, 2), F.lit("Winter"))
        .when(month.isin(3, 4, 5), F.lit("Spring"))
        .when(month.isin(6, 7, 8), F.lit("Summer"))
        .when(month.isin(9, 10, 11), F.lit("Fall"))
    )


def seasonal_leaders(sales: DataFrame, dim: DataFrame, item: str, category: str, date: str, qty: str, price: str,
                     out=("season", "category", "total_quantity", "total_revenue")) -> DataFrame:
    """Top category per season by quantity, then revenue; full ties kept; years pooled.

    Revenue is summed as decimals, so that equal sums tie in whatever order their rows arrive. Sales are joined to their category and summed per (season, category) first; the ranking then
    runs over at most four seasons times the number of categories.
    """
    s_out, c_out, q_out, r_out = out
    joined = sales.select(item, date, qty, price).join(
        dim.select(item, F.col(category).alias(c_out)).where(F.col(c_out).isNotNull()), item
    )
    totals = joined.groupBy(season(F.month(date)).alias(s_out), c_out).agg(
        F.sum(qty).cast("bigint").alias(q_out),
        F.coalesce(F.sum((F.col(qty) * F.col(price)).cast("decimal(28,8)")), F.lit(0)).alias(r_out),
    )
    w = Window.partitionBy(s_out).orderBy(F.col(q_out).desc(), F.col(r_out).desc())
    return totals.withColumn("_r", F.rank().over(w)).where("_r = 1").drop("_r").withColumn(r_out, F.col(r_out).cast("double"))


def most_occurrences(df: DataFrame, key: str, array: str, target=1, out: str = "occurrences") -> DataFrame:
    """Keys tied for the most elements equal to `target` in their arrays; none if `target` never occurs."""
    counted = df.groupBy(key).agg(
        F.sum(F.size(F.filter(F.col(array), lambda x: x == F.lit(target)))).cast("bigint").alias(out)
    )
    best = counted.select(F.max(out)).scalar()
    return counted.where((F.col(out) == best) & (F.col(out) > 0))
