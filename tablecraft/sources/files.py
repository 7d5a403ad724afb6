"""File sources and sinks: CSV with and without malformed lines, quoted multi-line CSV, JSON documents,
partitioned CSV output and chunked JSON-array output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header, every column read as text; short rows padded with NULL.

    Quoted fields may hold commas, line breaks and doubled quotes.
    """
    reader = spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
    return reader.option("quote", '"').option("escape", '"').csv(path)


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def csv_parse_modes(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    mode: str = "PERMISSIVE",
    multiline: bool = True,
) -> DataFrame:
    """Reads CSV with an explicit schema under a parser mode.

    PERMISSIVE adds `_corrupt_record` holding the raw text of each line whose field count differs
    from the schema; DROPMALFORMED drops such lines; FAILFAST raises on the first one. Column
    pruning is switched off so that a count sees exactly the rows a full read sees.
    """
    reader = (
        spark.read.option("header", True)
        .option("mode", mode)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("columnPruning", False)
        .option("recursiveFileLookup", True)
    )
    if mode.upper() == "PERMISSIVE":
        schema = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT)
    return reader.schema(schema).csv(path)


def csv_drop_malformed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows with exactly the schema's number of fields; others are dropped during the read."""
    return csv_parse_modes(spark, path, schema, mode="DROPMALFORMED")


def clean_load_csv(
    spark: SparkSession,
    src: str,
    columns: list[str],
    out: str,
    quarantine: str,
) -> tuple[DataFrame, DataFrame]:
    """Loads a headed CSV export as text columns, keeping well-formed lines and setting malformed ones aside.

    Well-formed rows are written as Parquet to `out`; the raw text of malformed lines is written
    to `quarantine`. Both are returned as read back from storage, so a count of the loaded rows is
    the count of what was stored. The files are parsed once for each of the two outputs.
    """
    schema = text_schema(columns)
    csv_drop_malformed(spark, src, schema).write.mode("overwrite").parquet(out)
    # Spark does not read the corrupt column alone, so the few malformed rows are first held with all columns
    parsed = csv_parse_modes(spark, src, schema, mode="PERMISSIVE")
    bad = parsed.where(F.col(CORRUPT).isNotNull()).persist()
    bad.select(F.col(CORRUPT).alias("line")).write.mode("overwrite").parquet(quarantine)
    bad.unpersist()
    return spark.read.parquet(out), spark.read.parquet(quarantine)


def csv_quoted_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Headed CSV whose quoted fields may hold commas, doubled quotes and newlines; types inferred unless given.

    Multi-line files cannot be split, so read parallelism comes from the number of files.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def json_document_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Multi-line JSON files: an object gives one row, a top-level array one row per element."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def csv_partitioned_sink(df: DataFrame, path: str, by: list[str], header: bool = True) -> None:
    """Overwrites `path` with CSV files, one folder per value of the `by` columns (NULL has its own folder).

    The rebalance hint groups each value's rows into few tasks (splitting a large value over
    several) so every folder gets a few well-sized files instead of one file per task.
    """
    df.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).option("header", header).csv(path)


def json_array_chunks_sink(df: DataFrame, path: str, chunk_col: str, pos_col: str, fields: list[str]) -> None:
    """Writes each chunk as one file holding a single JSON array of its records in position order.

    Chunks are bounded in size by construction, so gathering one chunk into a row is safe.
    """
    records = F.struct(*[F.col(c).cast("string").alias(c) for c in fields])
    arrays = df.groupBy(chunk_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(pos_col).alias("_p"), records.alias("_r")))).alias("_a")
    )
    (
        arrays.select(chunk_col, F.to_json(F.transform("_a", lambda x: x["_r"])).alias("value"))
        .repartition(chunk_col)
        .write.mode("overwrite")
        .partitionBy(chunk_col)
        .text(path)
    )


def read_json_array_chunks(spark: SparkSession, path: str, chunk_col: str, fields: list[str]) -> DataFrame:
    """Reads back files written by `json_array_chunks_sink`: one row per chunk with its parsed records."""
    schema = T.ArrayType(text_schema(fields))
    raw = spark.read.option("wholetext", True).text(path)
    return raw.select(F.col(chunk_col).cast("bigint").alias(chunk_col), F.from_json("value", schema).alias("records"))


def csv_to_json_chunks(spark: SparkSession, src: str, dst: str, order: list, fields: list[str], size: int = 1000) -> DataFrame:
    """Converts a headed CSV into files that each hold one JSON array of up to `size` records.

    Records are put in the total order `order` (Columns or names) by a range-split row numbering,
    record p goes to chunk p div size, and each chunk is written as one file under `dst`. Returns
    the chunks read back from `dst`, one row per chunk with its parsed records.
    """
    from tablecraft.operators.ordered import row_positions

    rows = csv_scan(spark, src).select(*fields)
    positioned = row_positions(rows, order, "_pos").withColumn("chunk", F.floor(F.col("_pos") / size).cast("bigint"))
    json_array_chunks_sink(positioned, dst, "chunk", "_pos", fields)
    return read_json_array_chunks(spark, dst, "chunk", fields)
