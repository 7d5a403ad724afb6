"""Joins: enrichment, self-joins over edge lists, diffs, range matches, division and recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.columns import ratio_half_up
from tablecraft.operators.cooccurrence import pair_counts


def enrich_join(left: DataFrame, right: DataFrame, on: list[str], take: list[str]) -> DataFrame:
    """Inner equi-join keeping the left columns plus `take` from the right; the left wins name clashes."""
    extra = [c for c in take if c not in left.columns]
    return left.join(right.select(*on, *extra), on, "inner")


def shared_value_rows(df: DataFrame, value: str) -> DataFrame:
    """Each row whose non-NULL `value` also occurs in another row.

    A grouped count (combined map-side) finds the repeated values; a semi-join keeps their rows,
    each once, instead of a self-join that multiplies them.
    """
    repeated = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .select(value)
    )
    return df.join(repeated, value, "left_semi")


def unordered_pairs(df: DataFrame, item: str, sep: str = " Vs ", out: str = "label") -> DataFrame:
    """Every pair of different non-NULL items once, as 'smaller<sep>larger'. The output is quadratic by nature."""
    d = df.select(F.col(item).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    a = d.select(F.col("_v").alias("_a"))
    b = d.select(F.col("_v").alias("_b"))
    return a.join(b, F.col("_a") < F.col("_b")).select(F.concat_ws(sep, "_a", "_b").alias(out))


def round_trips(
    edges: DataFrame,
    src: str,
    dst: str,
    weight: str,
    reduce: str = "min",
    out: tuple[str, str, str, str, str] = ("city_a", "city_b", "a_to_b", "b_to_a", "round_trip"),
) -> DataFrame:
    """Pairs linked in both directions, once with a < b, with each direction's weight and their sum.

    Parallel edges are first reduced per direction (`min` by default); self-loops are ignored.
    """
    agg = {"min": F.min, "max": F.max, "sum": F.sum}[reduce]
    routes = (
        edges.where(F.col(src) != F.col(dst))
        .groupBy(src, dst)
        .agg(agg(weight).alias("_w"))
    )
    fwd = routes.select(F.col(src).alias("_a"), F.col(dst).alias("_b"), F.col("_w").alias("_ab"))
    back = routes.select(F.col(dst).alias("_a"), F.col(src).alias("_b"), F.col("_w").alias("_ba"))
    a, b, ab, ba, rt = out
    return (
        fwd.where(F.col("_a") < F.col("_b"))
        .join(back, ["_a", "_b"])
        .select(
            F.col("_a").alias(a),
            F.col("_b").alias(b),
            F.col("_ab").alias(ab),
            F.col("_ba").alias(ba),
            (F.col("_ab") + F.col("_ba")).alias(rt),
        )
    )


def grandparents(edges: DataFrame, child: str, parent: str, out=("child", "parent", "grandparent")) -> DataFrame:
    """Child, parent and grandparent; chains shorter than two hops are dropped."""
    c, p, g = out
    lower = edges.select(F.col(child).alias(c), F.col(parent).alias(p)).where(F.col(p).isNotNull())
    upper = edges.select(F.col(child).alias(p), F.col(parent).alias(g)).where(F.col(g).isNotNull())
    return lower.join(upper, p).select(c, p, g)


def table_diff(
    source: DataFrame,
    target: DataFrame,
    keys: list[str],
    compare: list[str],
    labels: tuple[str, str, str] = ("new in source", "new in target", "mismatch"),
    out: str = "comment",
    target_names: dict[str, str] | None = None,
    values: dict[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Key and a comment for every key that is only in source, only in target, or differs (NULL-safe, keys included).

    `target_names` gives the target's name of each column that is called differently there. `values` adds
    compared columns to the result: {column: (name of the source's value, name of the target's)}.
    """
    there = {c: (target_names or {}).get(c, c) for c in [*keys, *compare]}
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in [*keys, *compare]], F.lit(True).alias("_in_s"))
    t = target.select(*[F.col(name).alias(f"_t_{c}") for c, name in there.items()], F.lit(True).alias("_in_t"))
    j = s.join(t, [F.col(f"_s_{c}").eqNullSafe(F.col(f"_t_{c}")) for c in keys], "full")
    differs = None
    for c in compare:
        d = ~F.col(f"_s_{c}").eqNullSafe(F.col(f"_t_{c}"))
        differs = d if differs is None else differs | d
    comment = (
        F.when(F.col("_in_t").isNull(), F.lit(labels[0]))
        .when(F.col("_in_s").isNull(), F.lit(labels[1]))
        .when(differs, F.lit(labels[2]))
    )
    shown = [F.col(f"_{side}_{c}").alias(name) for c, names in (values or {}).items() for side, name in zip("st", names, strict=True)]
    return j.select(*[F.coalesce(f"_s_{c}", f"_t_{c}").alias(c) for c in keys], comment.alias(out), *shown).where(F.col(out).isNotNull())


def exclude_other_max(left: DataFrame, right: DataFrame, lcol: str, rcol: str) -> DataFrame:
    """Non-NULL right values other than the maximum of the left column (an empty left gives no rows).

    The maximum is a scalar subquery, so no join is planned at all.
    """
    m = left.select(F.max(lcol)).scalar()
    return right.where(F.col(rcol).isNotNull() & (F.col(rcol) != m)).select(rcol)


def range_match_leaders(
    points: DataFrame,
    ranges: DataFrame,
    key: str,
    value: str,
    lo: str,
    hi: str,
    bucket_width: int = 16,
    out: str = "match_count",
) -> DataFrame:
    """Counts the inclusive [lo, hi] ranges holding each point's value; returns every point tied for the most.

    Both sides may be large: each range is expanded into the fixed-width value buckets it touches,
    and points equi-join their own bucket before the exact `between` test. The work per range grows
    with its width / `bucket_width`, not with the number of points.
    """
    w = int(bucket_width)
    exploded = ranges.select(
        F.col(lo).alias("_lo"),
        F.col(hi).alias("_hi"),
        F.explode(F.sequence(F.floor(F.col(lo) / w), F.floor(F.col(hi) / w))).alias("_bucket"),
    ).where(F.col("_lo") <= F.col("_hi"))
    p = points.select(key, value).withColumn("_bucket", F.floor(F.col(value) / w))
    matched = (
        p.join(exploded, "_bucket", "left")
        .groupBy(key, value)
        .agg(F.count_if(F.col(value).between(F.col("_lo"), F.col("_hi"))).alias(out))
    )
    best = matched.select(F.max(out)).scalar()
    return matched.where(F.col(out) == best)


def relational_division(facts: DataFrame, required: DataFrame, key: str, item: str) -> DataFrame:
    """Keys having every item of `required` (other items do not count). An empty `required` gives no rows."""
    req = required.select(item).where(F.col(item).isNotNull()).distinct()
    n_required = req.select(F.count(F.lit(1))).scalar()
    have = facts.select(key, item).join(req, item, "left_semi").distinct()
    return (
        have.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") == n_required) & (F.col("_n") > 0))
        .select(key)
    )


def friend_recommendations(
    friends: DataFrame, likes: DataFrame, user: str, friend: str, item: str
) -> DataFrame:
    """Distinct (user, item) where some friend likes the item and the user does not. Edges are directed."""
    liked = likes.select(F.col(user).alias(friend), item).distinct()
    offered = friends.select(user, friend).join(liked, friend).select(user, item).distinct()
    own = likes.select(user, item).distinct()
    return offered.join(own, [user, item], "left_anti")


def drop_violating_groups(df: DataFrame, key: str, violation: Column) -> DataFrame:
    """Removes every row of a group when any of its rows meets `violation` (an anti-join, NULL-safe)."""
    bad = df.where(violation).select(key).distinct()
    return df.join(bad, key, "left_anti")


def category_pairs(
    facts: DataFrame, dim: DataFrame, user: str, item: str, category: str, min_users: int = 3,
    out=("category_1", "category_2", "customer_count"),
) -> DataFrame:
    """Pairs of categories (smaller first) with the number of distinct users who bought from both.

    Categories are few, so users with the same set of them are counted together before any pair is made.
    """
    bought = facts.select(user, item).join(dim.select(item, category).where(F.col(category).isNotNull()), item)
    per_user = bought.where(F.col(user).isNotNull()).groupBy(user).agg(F.sort_array(F.collect_set(category)).alias("_set"))
    sets = per_user.groupBy("_set").agg(F.count(F.lit(1)).alias("_n"))
    firsts = sets.select("_n", "_set", F.explode("_set").alias(out[0]))
    pairs = firsts.select("_n", out[0], F.explode("_set").alias(out[1])).where(F.col(out[0]) < F.col(out[1]))
    return pairs.groupBy(out[0], out[1]).agg(F.sum("_n").alias(out[2])).where(F.col(out[2]) >= min_users)


def product_pairs(
    facts: DataFrame, dim: DataFrame, user: str, item: str, category: str, min_users: int = 3,
    out=("product_1", "product_2", "category_1", "category_2", "customer_count"),
) -> DataFrame:
    """Pairs of items (smaller id first) bought by at least `min_users` of the same users, with both categories."""
    p1, p2, c1, c2, n = out
    known = facts.select(user, item).join(dim.select(item), item, "left_semi")
    pairs = pair_counts(known, user, item, min_users, (p1, p2, n))
    cat = dim.select(item, category)
    return (
        pairs.join(cat.select(F.col(item).alias(p1), F.col(category).alias(c1)), p1, "left")
        .join(cat.select(F.col(item).alias(p2), F.col(category).alias(c2)), p2, "left")
        .select(p1, p2, c1, c2, n)
    )


def time_to_followup(events: DataFrame, key: str, date: str, is_start: Column, is_end: Column,
                     out=("first_start", "first_end", "days")) -> DataFrame:
    """Per key: its first start date, the first end date strictly after it, and the days between.

    Keys lacking either are dropped. Both sides are reduced per key before the join.
    """
    fs, fe, d = out
    starts = events.where(is_start).groupBy(key).agg(F.min(date).alias(fs))
    ends = events.where(is_end).select(key, F.col(date).alias("_e")).distinct()
    return (
        ends.join(starts, key)
        .where(F.col("_e") > F.col(fs))
        .groupBy(key, fs)
        .agg(F.min("_e").alias(fe))
        .withColumn(d, F.datediff(F.col(fe), F.col(fs)))
    )


def at_capacity(items: DataFrame, loans: DataFrame, key: str, capacity: str, is_open: Column,
                out: str = "open_count") -> DataFrame:
    """Items whose open loans reach `capacity`, with that count; needs at least one open loan."""
    open_counts = loans.where(is_open).groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return (
        open_counts.join(items.select(key, capacity), key)
        .where(F.col(out) >= F.col(capacity))
        .select(key, capacity, out)
    )


def extremes_imbalance(
    stock: DataFrame,
    group: str,
    item: str,
    price: str,
    qty: str,
    min_items: int = 3,
    out=("dearest", "cheapest", "dearest_qty", "cheapest_qty", "ratio"),
) -> DataFrame:
    """Groups with at least `min_items` items where a dearest item has less quantity than a cheapest one.

    `stock` holds one row per (group, item) with its price and quantity. One row per qualifying
    (dearest, cheapest) pair; price ties give several. ratio = cheapest / dearest quantity, rounded
    half up to 2 places, NULL when the dearest quantity is 0.
    """
    dearest, cheapest, dq, cq, ratio = out
    stats = stock.groupBy(group).agg(
        F.max(price).alias("_pmax"), F.min(price).alias("_pmin"), F.count_distinct(item).alias("_k")
    ).where(F.col("_k") >= min_items)
    s = stock.join(stats, group)
    hi = s.where(F.col(price) == F.col("_pmax")).select(group, F.col(item).alias(dearest), F.col(qty).alias(dq))
    lo = s.where(F.col(price) == F.col("_pmin")).select(group, F.col(item).alias(cheapest), F.col(qty).alias(cq))
    return (
        hi.join(lo, group)
        .where(F.col(dq) < F.col(cq))
        .withColumn(ratio, ratio_half_up(cq, dq, 2))
    )
