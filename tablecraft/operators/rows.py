"""Row-level labels, totals, filters and NULL handling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.functions.text import exactly_one_at
from tablecraft.operators.ordered import row_positions


def threshold_label(df: DataFrame, value: str, above: str, other: str, limit=10000, out: str = "label") -> DataFrame:
    """Adds `above` when `value` is strictly over `limit`, else `other` (NULL included)."""
    return df.withColumn(out, F.when(F.col(value) > F.lit(limit), F.lit(above)).otherwise(F.lit(other)))


def band_label(df: DataFrame, value: str, bands: list[tuple[Column | str, str]], default: str, out: str = "band") -> DataFrame:
    """The label of the first band whose condition holds, else `default`.

    `bands` is a list of (condition, label); conditions are Columns or SQL strings over `value`.
    """
    expr = None
    for cond, label in bands:
        c = F.expr(cond) if isinstance(cond, str) else cond
        expr = F.when(c, F.lit(label)) if expr is None else expr.when(c, F.lit(label))
    return df.withColumn(out, expr.otherwise(F.lit(default)) if expr is not None else F.lit(default))


def row_total(df: DataFrame, cols: list[str] | None = None, skip: int = 2, skip_nulls: bool = False, out: str = "total") -> DataFrame:
    """Adds the sum across `cols` (default: all columns but the first `skip`).

    By default any NULL makes the total NULL; with `skip_nulls` NULLs count as nothing.
    """
    cols = cols if cols is not None else df.columns[skip:]
    terms = [F.coalesce(F.col(c), F.lit(0)) if skip_nulls else F.col(c) for c in cols]
    return df.withColumn(out, reduce(lambda a, b: a + b, terms))


def valid_email_filter(df: DataFrame, email: str) -> DataFrame:
    """Rows whose email holds exactly one '@'; NULL is dropped."""
    return df.where(exactly_one_at(email))


def null_split(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """(complete rows, rows with a NULL in any of `cols`)."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.where(~any_null), df.where(any_null)


def null_consistent_index(df: DataFrame, cols: list[str], order: list, pos_col: str = "position") -> DataFrame:
    """Rows, with their 0-based position in `order`, whose `cols` are all NULL or all present."""
    all_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])
    none_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return row_positions(df, order, pos_col).where(all_null | none_null)


def impute_mean(df: DataFrame, value: str, scale: int = 0) -> DataFrame:
    """Replaces NULL `value` with the column mean rounded half up to `scale` places.

    The mean is one scalar aggregate planned as a subquery; no row leaves the executors.
    """
    mean = df.select(F.round(F.avg(F.col(value)).cast("decimal(38,12)"), scale).alias("m")).scalar()
    dtype = df.schema[value].dataType
    return df.withColumn(value, F.coalesce(F.col(value), mean.cast(dtype)))
