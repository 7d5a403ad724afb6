"""Corpus jobs: each applies one operator, with production settings, to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.chunk_dedup import exact_duplicates
from tablecraft.llm.collocations import collocations
from tablecraft.llm.language_model import score_texts
from tablecraft.llm.merkle import build_manifest, fold_proof, proof_digest, record_digest
from tablecraft.llm.mixing import mix_sources
from tablecraft.llm.near_dedup import near_duplicates
from tablecraft.llm.quality_rules import judge_quality
from tablecraft.llm.rule_classifier import classify_quality
from tablecraft.llm.sentencepieces import decode_pieces, encode_pieces
from tablecraft.llm.simhash import fingerprint_groups
from tablecraft.llm.substring_dedup import digest_kept, remove_repeats
from tablecraft.llm.suffix_dedup import repeated_spans
from tablecraft.llm.warc import read_archive, write_archive
from tablecraft.sources.tables import read_table
from tablecraft.sources.workspace import work_dir


def key_remainder(key: str, parts: int) -> Column:
    """Deals keys into parts by the CRC-32 of their decimal text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, how many there are, and whether decoding them gives the text back."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = decode_pieces(encode_pieces(docs, piece_model()), piece_model())
    return decoded.select(
        "doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), (F.col("decoded") == F.col("text")).alias("round_trip")
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts but for the case of A-Z; the latest of each group stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document when sources are mixed at weights 5, 2, 1."""
    return mix_sources(read_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to a web archive, equal payloads once, and lists the records read back from it."""
    path = work_dir(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), path)
    records = read_archive(spark, path, payloads=False)
    return records.select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long")
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the quality rules' verdict for every document."""
    return judge_quality(read_table(spark, folder, "documents"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document; a fifth of the labels is held out of the fit to measure it."""
    labels = read_table(spark, folder, "labels").where(key_remainder("doc_id", 5) != 0)
    scored = classify_quality(read_table(spark, folder, "documents"), labels)
    return scored.withColumn("held_out", key_remainder("doc_id", 5) == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs; the first of each group stays."""
    return near_duplicates(read_table(spark, folder, "documents"), size=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where passages of 50 words or more that occur more than once stand in the documents."""
    return repeated_spans(read_table(spark, folder, "documents"))


def remove_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the windows of 20 words that already occurred, as counts and a digest."""
    docs = read_table(spark, folder, "documents")
    return digest_kept(docs, remove_repeats(docs))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model that a seventh of the documents is held out of."""
    docs = read_table(spark, folder, "documents")
    scored = score_texts(docs, docs.where(key_remainder("doc_id", 7) != 2))
    return scored.withColumn("held_out", key_remainder("doc_id", 7) == 2)


def verify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Builds a manifest of all documents and checks copies against it, half of which have lost their line feeds.

    A copy without a line feed to lose is unchanged and still verified.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    altered = F.when(key_remainder("doc_id", 2) == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    records = read_table(spark, folder, "documents").select(
        "doc_id", "source", record_digest(*map(F.col, fields), F.col("text")).alias("leaf"), record_digest(*map(F.col, fields), altered).alias("copy")
    )
    manifest = build_manifest(records, "source", "doc_id", "leaf").withColumn("folded_root", fold_proof(F.col("copy"), F.col("proof")))
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of documents whose fingerprints are close to it."""
    return fingerprint_groups(read_table(spark, folder, "documents"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, folder, "documents"))
