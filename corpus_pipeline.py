"""Cleaning a document corpus for training, from raw documents to token ids.

Each stage takes the documents that the one before kept, and its result is written before the next one
starts, so a run that loses executors repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.chunk_dedup import exact_duplicates
from tablecraft.llm.jobs import piece_model
from tablecraft.llm.mixing import mix_sources
from tablecraft.llm.near_dedup import near_duplicates
from tablecraft.llm.rule_classifier import classify_quality
from tablecraft.llm.sentencepieces import encode_pieces
from tablecraft.llm.tables import stored
from tablecraft.llm.words import unused_name
from tablecraft.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out the documents that the classifier, fitted to all labels, rejects."""
    verdicts = classify_quality(docs, read_table(spark, sf_dir, "labels"))
    return _only(docs, verdicts.where("predicted = 1"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with equal texts."""
    return _only(docs, exact_duplicates(docs).where("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group connected by shared five-word shingles."""
    return _only(docs, near_duplicates(docs, size=5, percent=80).where("kept"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that their sources meet the target weights.

    The mix takes whole runs of documents; one that it takes in part is kept if that is half or more. A
    document without words adds nothing to any source and is left out.
    """
    copies = unused_name(docs)
    taken = mix_sources(docs).select("doc_id", F.round(F.try_divide("taken", "size")).cast("int").alias(copies))
    repeated = docs.join(taken.where(F.col(copies) > 0), "doc_id")
    return repeated.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the documents' piece ids and their number."""
    return encode_pieces(docs, piece_model()).withColumn("n_tokens", F.size("token_ids"))


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed),
    ("sentencepieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
