"""Order-catalogue jobs over `part`, `lineitem`, `orders`, `customer` and `nation`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators import joins as jn
from tablecraft.operators.text import pattern_flags
from tablecraft.sources.tables import read_table


def parts_at_open_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Parts whose open order lines (status 'O') reach the part's capacity number p_size."""
    lines = read_table(spark, folder, "lineitem")
    parts = read_table(spark, folder, "part")
    return jn.at_capacity(parts, lines.withColumnRenamed("l_partkey", "p_partkey"), "p_partkey", "p_size",
                          F.col("l_linestatus") == "O", "open_count")


PARTS_AT_OPEN_CAPACITY_SQL = """
WITH o AS (SELECT l_partkey AS p_partkey, count(*) AS open_count FROM lineitem WHERE l_linestatus = 'O' GROUP BY 1)
SELECT p.p_partkey, p.p_size, o.open_count FROM o JOIN part p USING (p_partkey) WHERE o.open_count >= p.p_size
"""


def parts_in_most_size_ranges(parts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Parts whose size lies in the most [lo, hi] ranges, ties kept, keyed by part."""
    out = jn.range_match_leaders(parts, ranges, "p_partkey", "p_size", "lo", "hi", 16, "match_count")
    return out.select("p_partkey", "p_size", F.col("match_count").cast("bigint"))


def customer_brand_likes(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """(c_custkey, brand): the brands of every part a customer ordered (NULL brands ignored), once each."""
    lines = lineitem.select("l_orderkey", "l_partkey")
    o = orders.select(F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("c_custkey"))
    p = part.select(F.col("p_partkey").alias("l_partkey"), F.col("p_brand").alias("brand")).where(F.col("brand").isNotNull())
    return lines.join(p, "l_partkey").join(o, "l_orderkey").select("c_custkey", "brand").distinct()


def friend_brand_recommendations(friends: DataFrame, likes: DataFrame) -> DataFrame:
    """Brands some friend of a customer likes and the customer does not; `friends` holds (user_id, friend_id)."""
    l = likes.select(F.col("c_custkey").alias("user_id"), "brand")
    return jn.friend_recommendations(friends, l, "user_id", "friend_id", "brand").select("user_id", "brand")


# Motif rules over nucleotide text: name -> (kind, values).
SEQUENCE_MOTIFS = {
    "has_start": ("prefix", ["ATG"]),
    "has_stop": ("suffix", ["TAA", "TAG", "TGA"]),
    "has_atat": ("contains", ["ATAT"]),
    "has_ggg": ("contains", ["GGG"]),
}


def sequence_pattern_flags(sequences: DataFrame, key: str = "c_custkey", text: str = "sequence") -> DataFrame:
    """0/1 flags for start, stop and repeat motifs of each sequence (NULL sequence: all 0)."""
    return pattern_flags(sequences.select(key, text), text, SEQUENCE_MOTIFS)
