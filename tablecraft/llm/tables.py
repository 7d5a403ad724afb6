"""Intermediate tables of multi-pass jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablecraft.sources.workspace import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` to the shared work folder and reads it back, so that later passes, and tasks redone
    after an executor is lost, read the file instead of repeating the work."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
