"""Set operations and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: list, descending: bool = False) -> list[Column]:
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.desc() if (descending and isinstance(c, str)) else col)
    return out


def union_with_defaults(frames: list[DataFrame], defaults: dict) -> DataFrame:
    """Bag union by column name; a column missing from a frame takes its default, existing NULLs stay."""
    names: list[str] = []
    for f in frames:
        for c in f.columns:
            if c not in names:
                names.append(c)
    types = {}
    for f in frames:
        for fld in f.schema.fields:
            types.setdefault(fld.name, fld.dataType)
    aligned = []
    for f in frames:
        cols = [
            F.col(c) if c in f.columns else F.lit(defaults.get(c)).cast(types[c]).alias(c)
            for c in names
        ]
        aligned.append(f.select(*cols))
    out = aligned[0]
    for f in aligned[1:]:
        out = out.unionByName(f)
    return out


def priority_merge(
    frames: list[DataFrame],
    keys: list[str],
    defaults: dict,
    valid: Column,
    order: list,
    priority_col: str = "_priority",
) -> DataFrame:
    """Union of `frames` (earlier frames have higher priority), invalid rows dropped, then one row per key:
    the highest-priority frame wins and `order` (descending) breaks ties inside a frame."""
    tagged = [f.withColumn(priority_col, F.lit(i)) for i, f in enumerate(frames)]
    merged = union_with_defaults(tagged, defaults).where(valid)
    w = Window.partitionBy(*keys).orderBy(F.col(priority_col).asc(), *_order(order, descending=True))
    return merged.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct rows, or distinct values of a projection."""
    return (df.select(*cols) if cols else df).distinct()


def dedup_keep_first(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first whole row per key in ascending `order`."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def dedup_keep_latest(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The last whole row per key in `order` (exactly one even on ties).

    `row_number() = 1` lets Spark insert a partial per-key limit before the shuffle, so repeated
    versions are thinned map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=True))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def dedup_by_identity(df: DataFrame, id_col: str) -> DataFrame:
    """Rows equal on every other column collapse to one, carrying the smallest id (NULL equals NULL)."""
    others = [c for c in df.columns if c != id_col]
    return df.groupBy(*others).agg(F.min(id_col).alias(id_col))


def earliest_by_text_date(df: DataFrame, keys: list[str], date: str, tiebreak: list[str], parsed: Column) -> DataFrame:
    """Replaces the text `date` with its parsed value and keeps each key's earliest row (NULL dates last)."""
    typed = df.withColumn(date, parsed)
    w = Window.partitionBy(*keys).orderBy(F.col(date).asc_nulls_last(), *[F.col(c).asc() for c in tiebreak])
    return typed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def drop_first_duplicate(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Removes only the first row of each key that occurs more than once; single rows stay."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    whole = Window.partitionBy(*keys)
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .withColumn("_n", F.count(F.lit(1)).over(whole))
        .where((F.col("_n") == 1) | (F.col("_rn") > 1))
        .drop("_rn", "_n")
    )
