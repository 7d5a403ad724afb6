"""Nested data: flattening structs and arrays of structs, and packing flat columns into documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_nested(df: DataFrame, outer: bool = False, sep: str = "_", keep_prefix_for: dict[str, str] | None = None) -> DataFrame:
    """Lifts struct fields to top-level columns and gives one row per array element.

    Field `f` of column `c` becomes `c<sep>f`; `keep_prefix_for` overrides the prefix of a column
    (an empty string keeps the bare field name). Arrays of structs are exploded (rows with empty
    or NULL arrays are dropped unless `outer`), then flattened the same way. One `select` per
    nesting level keeps the plan a single projection chain.
    """
    prefixes = keep_prefix_for or {}
    while True:
        arrays = [f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)
                  and isinstance(f.dataType.elementType, T.StructType)]
        structs = [f for f in df.schema.fields if isinstance(f.dataType, T.StructType)]
        if not arrays and not structs:
            return df
        if arrays:
            name = arrays[0]
            gen = F.explode_outer if outer else F.explode
            df = df.select(*[c for c in df.columns if c != name], gen(F.col(name)).alias(name))
            continue
        cols = []
        for f in df.schema.fields:
            if isinstance(f.dataType, T.StructType):
                p = prefixes.get(f.name, f.name)
                for sub in f.dataType.fields:
                    alias = f"{p}{sep}{sub.name}" if p else sub.name
                    cols.append(F.col(f"`{f.name}`.`{sub.name}`").alias(alias))
            else:
                cols.append(F.col(f"`{f.name}`"))
        df = df.select(*cols)


def nest_columns(df: DataFrame, structs: dict[str, list[str]], arrays: dict[str, list[str]], keep: list[str]) -> DataFrame:
    """Packs flat columns into structs and one-element arrays of structs; `keep` columns stay at top level.

    No grouping takes place: one output row per input row.
    """
    cols = [F.col(c) for c in keep]
    cols += [F.struct(*[F.col(c) for c in fields]).alias(name) for name, fields in structs.items()]
    cols += [F.array(F.struct(*[F.col(c) for c in fields])).alias(name) for name, fields in arrays.items()]
    return df.select(*cols)
