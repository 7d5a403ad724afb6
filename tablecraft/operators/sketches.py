"""Approximate aggregates with stated error bounds (HyperLogLog and Greenwald-Khanna sketches)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, keys: list[str], value: str, lg_buckets: int = 14, out: str = "approx_distinct") -> DataFrame:
    """Estimated distinct count of non-NULL `value` per group, plus the exact row count, in one pass.

    A HyperLogLog sketch lists its few first values as they are, so small groups come out exact, and
    moves to 2**`lg_buckets` registers as a group grows; the relative standard error stays under 1% at 14.
    """
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_buckets)).cast("double").alias(out),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_quantiles_per_group(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                               accuracy: int = 10_000, count_out: str = "n_values") -> DataFrame:
    """Approximate quantiles of non-NULL `value` per group; rank error at most n / `accuracy`.

    Groups without any non-NULL value get NULL quantiles.
    """
    names = list(probs)
    q = F.percentile_approx(F.col(value), F.array(*[F.lit(float(probs[n])) for n in names]), accuracy)
    g = df.groupBy(*keys).agg(F.count(F.col(value)).alias(count_out), q.alias("_q"))
    return g.select(*keys, count_out, *[F.get(F.col("_q"), i).alias(n) for i, n in enumerate(names)])
