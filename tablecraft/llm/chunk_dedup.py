"""Exact deduplication of long texts by the chunks they are made of.

Each text is cut where its content says so (after a line or sentence end), so passages that texts
share give the same chunks wherever they stand. Every distinct chunk gets a short identifier that is
checked against the chunk's text, and texts are compared as ordered lists of identifiers: a long text
crosses the network at most once, as chunks not yet seen by the same task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.tables import stored

CHUNK = r"(?s).{512,8192}?[\n.!?]|.{1,8192}"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z and nothing else."""
    return F.translate(text, UPPER, UPPER.lower())


def exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    normalise: Callable[[Column], Column] = lower_ascii,
    fingerprint: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """For every row, the row that stays of those with an equal text.

    Returns `key`, `keep_id` (the largest key of the group), `group_size`, `kept` and `text_sha256`
    (of the normalised text). Null texts count as empty, and all empty texts are equal. `key` names a
    unique column; a null key is a row like any other and stays only if its group has no other key.
    Rows of an empty table give an empty result.
    """
    texts = docs.select(F.col(key).alias("_key"), normalise(F.coalesce(F.col(text), F.lit(""))).alias("_text"))
    chunks = F.regexp_extract_all("_text", F.lit(CHUNK), F.lit(0))
    recipes = stored(
        texts.select(
            "_key",
            F.sha2("_text", 256).alias("_sha256"),
            F.transform(chunks, lambda chunk: fingerprint(chunk)).alias("_recipe"),
        ),
        "recipes",
    ).withColumn("_twins", F.array().cast("array<int>"))

    seen = texts.select(F.explode(chunks).alias("_chunk")).select(fingerprint(F.col("_chunk")).alias("_print"), "_chunk")
    unsure = stored(_shared_prints(seen.distinct()), "chunk-twins")
    if not unsure.isEmpty():
        recipes = _with_twins(recipes, texts.select("_key", F.posexplode(chunks).alias("_at", "_chunk")), unsure, fingerprint)

    groups = recipes.groupBy("_recipe", "_twins").agg(F.max("_key").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, ["_recipe", "_twins"]).select(
        F.col("_key").alias(key), "keep_id", "group_size",
        F.col("_key").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("_sha256").alias("text_sha256"),
    )


def _shared_prints(distinct_chunks: DataFrame) -> DataFrame:
    """Chunks whose fingerprint belongs to other chunks too, numbered within the fingerprint."""
    shared = distinct_chunks.groupBy("_print").count().where("count > 1").select("_print")
    twin = F.row_number().over(Window.partitionBy("_print").orderBy("_chunk"))
    return distinct_chunks.join(shared, "_print", "left_semi").withColumn("_twin", twin)


def _with_twins(recipes: DataFrame, placed: DataFrame, unsure: DataFrame, fingerprint: Callable[[Column], Column]) -> DataFrame:
    """Recipes that also hold, for each chunk with a shared fingerprint, its number among the chunks sharing it."""
    numbers = (
        placed.withColumn("_print", fingerprint(F.col("_chunk")))
        .join(unsure, ["_print", "_chunk"])
        .groupBy("_key")
        .agg(F.sort_array(F.collect_list(F.struct("_at", "_twin"))).alias("_numbers"))
        .select(F.col("_key").alias("_k"), F.col("_numbers._twin").alias("_found"))
    )
    return recipes.join(numbers, F.col("_key").eqNullSafe(F.col("_k")), "left").select(
        "_key", "_sha256", "_recipe", F.coalesce("_found", "_twins").alias("_twins")
    )
