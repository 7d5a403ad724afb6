"""String, array and record-splitting operators."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.functions import text as tf
from tablecraft.functions.columns import strip_ws


def mask_contacts(df: DataFrame, email: str, phone: str, out=("masked_email", "masked_phone")) -> DataFrame:
    """Adds masked copies of an email (local part hidden) and a phone number (middle hidden)."""
    return df.withColumn(out[0], tf.mask_email(email)).withColumn(out[1], tf.mask_phone(phone))


def reverse_words(df: DataFrame, text: str, out: str = "reversed") -> DataFrame:
    """Reverses each space-separated word; word order and repeated spaces stay; NULL stays NULL."""
    return df.withColumn(out, tf.reverse_words(text))


def apply_scalar_udf(df: DataFrame, col: str, fn: Callable[[str], str], return_type=T.StringType(), out: str | None = None) -> DataFrame:
    """Applies a user's Python function to a column through an Arrow-batched pandas UDF (NULL in, NULL out)."""
    import pandas as pd

    @F.pandas_udf(return_type)
    def _apply(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else fn(v))

    return df.withColumn(out or col, _apply(F.col(col)))


def pattern_flags(df: DataFrame, text: str, patterns: dict[str, tuple[str, list[str]]]) -> DataFrame:
    """One 0/1 column per rule; NULL text gives 0.

    `patterns` maps an output name to (kind, values) with kind 'prefix', 'suffix' or 'contains';
    the flag is 1 when any value matches.
    """
    t = F.col(text)
    for name, (kind, values) in patterns.items():
        test = None
        for v in values:
            lit = F.lit(v)
            c = {"prefix": F.startswith, "suffix": F.endswith, "contains": F.contains}[kind](t, lit)
            test = c if test is None else test | c
        df = df.withColumn(name, F.when(F.coalesce(test, F.lit(False)), 1).otherwise(0))
    return df


def rating_bars(items: DataFrame, ratings: DataFrame, key: str, rating: str, symbol: str = "*", out: str = "stars") -> DataFrame:
    """Joins ratings to items (inner) and adds one `symbol` per rating point."""
    return items.join(ratings, key).withColumn(out, F.repeat(F.lit(symbol), F.col(rating).cast("int")))


LOG_LABELS = ("excess", "client", "server", "request", "host")


def parse_log_fields(df: DataFrame, text: str, labels=LOG_LABELS, message: str = "message") -> DataFrame:
    """Splits a web-server error message into its message and labelled parts.

    Double quotes are removed, the text is split on commas and every piece is trimmed. The first
    piece is the message; each label takes the first later piece starting with 'label:', without
    the label. Missing parts are NULL; unknown labels are ignored.
    """
    pieces = F.transform(F.split(F.regexp_replace(F.col(text), '"', ""), ","), lambda p: strip_ws(p))
    rest = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(1)))
    df = df.withColumn("_pieces", pieces).withColumn("_rest", F.when(F.size(pieces) > 1, rest).otherwise(F.array().cast("array<string>")))
    cols = {message: F.get(F.col("_pieces"), 0)}
    for label in labels:
        prefix = f"{label}:"
        hit = F.get(F.filter(F.col("_rest"), lambda p: F.startswith(p, F.lit(prefix))), 0)
        cols[label] = strip_ws(F.substring(hit, len(prefix) + 1, 1 << 30))
    return df.withColumns(cols).drop("_pieces", "_rest")


def split_records(df: DataFrame, text: str, fields: list[str], sep: str = "|", index_col: str = "seq", first: str | None = None) -> DataFrame:
    """Cuts a delimited string into rows of len(fields) values each, numbered from 0; a short tail pads with NULL.

    Where one long list is packed into several strings, the column `first` has the number of each string's first record.
    """
    k = len(fields)
    parts = F.split(F.col(text), re.escape(sep), -1)
    n_records = F.ceil(F.size(parts) / F.lit(k)).cast("int")
    starts = F.when(n_records > 0, F.sequence(F.lit(0), n_records - 1)).otherwise(F.array().cast("array<int>"))
    exploded = df.withColumn("_parts", parts).select("*", F.posexplode(starts).alias(index_col, "_start"))
    return exploded.withColumns(
        {f: F.get(F.col("_parts"), F.col("_start") * k + i) for i, f in enumerate(fields)}
    ).withColumn(index_col, F.col(index_col).cast("bigint") + (F.col(first) if first else 0)).drop("_parts", "_start", text)


def char_frequency(df: DataFrame, text: str, out: str = "char_counts") -> DataFrame:
    """Each distinct character in code-point order followed by its count: 'banana' -> 'a3b1n2'."""
    return df.withColumn(out, tf.char_frequency(text))


def columns_to_rows(df: DataFrame, key: list[str], cols: list[str], trailing_blank: bool = False,
                    out=("position", "value")) -> DataFrame:
    """One row per cell of `cols`, in column order, with its 0-based position; commas inside a cell are not split."""
    cells = [F.col(c).cast("string") for c in cols]
    if trailing_blank:
        cells.append(F.lit(""))
    return df.select(*key, F.posexplode(F.array(*cells)).alias(*out))
