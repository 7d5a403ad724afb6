"""Loading of the Parquet tables the jobs read.

Every table lives at `<folder>/<name>.parquet`. Reads are lazy: filters and projections written
later in a job reach the Parquet scan (pushed filters, pruned read schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` under `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Several tables at once, in the order named."""
    return [read_table(spark, folder, n) for n in names]


def inline_table(spark: SparkSession, rows: list[tuple], schema: list[str] | str | T.StructType) -> DataFrame:
    """A small lookup table from literal rows. `schema` is a list of names (types inferred), a DDL string
    or a full StructType. Meant for fixed, hand-written lookups, which are safe to broadcast."""
    return spark.createDataFrame(rows, schema)


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Runs `sql`, in which `{name}` stands for the DataFrame passed under that name.

    Views that the session already has stay as they are. CTEs, derived tables, scalar and IN
    subqueries and HAVING are all planned by Catalyst like the equivalent DataFrame code.
    """
    return spark.sql(sql, **tables)
