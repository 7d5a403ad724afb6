"""Tables kept current load by load, as plain Parquet partitioned by a column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "part"


def merge_load(load: DataFrame, root: str, part: Column, current: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Adds a load to `<root>/loaded`, brings `<root>/current` up to date and returns the latter.

    `current` works out the table's rows from all rows loaded so far and must keep the column `part`. Only the
    partitions that the load touches are worked out again and replaced. A load may come late or again, and one
    that was cut off is put right by running it again, provided that `current` counts repeated rows once.
    """
    spark, placed = load.sparkSession, load.withColumn(PART, F.coalesce(part.cast("string"), F.lit("none"))).persist()
    placed.hint("rebalance", PART).write.mode("append").partitionBy(PART).parquet(f"{root}/loaded")
    touched = [r[0] for r in placed.select(PART).distinct().collect()]
    placed.unpersist()
    rows = current(spark.read.schema(placed.schema).parquet(f"{root}/loaded").where(F.col(PART).isin(touched)))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(f"{root}/current")
    return spark.read.schema(rows.schema).parquet(f"{root}/current").drop(PART)
