"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has a bit for each bit of the shingles' hashes, set if most of them have it set, so similar
texts differ in few bits. Fingerprints are looked up in tables that each see only some of the bits. The
masks come from a linear code: whichever `radius` bits two fingerprints differ in, one of the tables sees
none of these bits and puts both into one bucket. No pair within the radius is missed.

A bucket is compared in one task while it is small. Fingerprints in larger buckets meet in another way:
two of them are within the radius just if some value is at most half the radius away from both, so each is
listed under all values around it. That costs the same for each fingerprint, however crowded its bucket is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablecraft.llm.tables import stored
from tablecraft.llm.words import Words, map_texts
from tablecraft.operators.graph import connected_components

BITS = 64
SEED = 42
#: The largest bucket whose members are compared with each other.
CROWD = 1000


def text_fingerprints(words: Words, size: int) -> np.ndarray:
    """The fingerprint of each text: the majority of each bit over the hashes of its shingles of `size` words."""
    shingles = np.where(words.counts < size, words.counts > 0, words.counts - size + 1)
    text = np.repeat(np.arange(len(shingles)), shingles)
    begin = np.cumsum(shingles) - shingles
    start = words.first[text] + np.arange(len(text)) - begin[text]
    end = np.minimum(start + size, words.first[text + 1])
    data, at = words.spaced
    data = data.tobytes()
    spans = zip(at[start].tolist(), (at[end] - 1).tolist(), strict=True)
    hashes = np.fromiter((xxh64_intdigest(data[a:b], SEED) for a, b in spans), np.uint64, len(start))
    out = np.zeros(len(shingles), dtype=np.uint64)
    filled = np.flatnonzero(shingles)
    if len(filled):
        for bit in range(BITS):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), begin[filled])
            out[filled] |= (2 * ones > shingles[filled]).astype(np.uint64) << np.uint64(bit)
    return out


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one misses any `radius` bits.

    Each bit has a vector of radius + 1 binary digits. A mask, named by another such vector, has the bits
    whose vectors have an odd product with it. Any `radius` vectors leave a vector that is even with all.
    """
    vectors = 2 ** (radius + 1)
    codes = [1 + bit % (vectors - 1) for bit in range(BITS)]
    return [sum(1 << bit for bit, code in enumerate(codes) if (code & name).bit_count() % 2) for name in range(1, vectors)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _links_in_buckets(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links each member of a bucket to the first one that it is connected with inside the bucket."""
    for batch in batches:
        column = batch.column(0)
        codes, ends = column.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
        found = [np.zeros((2, 0), dtype=np.uint64)]
        for low, high in zip(ends[:-1], ends[1:], strict=True):
            members = codes[low:high]
            near = np.bitwise_count(members[:, None] ^ members[None, :]) <= radius
            first, before = near.argmax(axis=1), None
            while before is None or (first != before).any():
                before, first = first, np.where(near, first[None, :], len(members)).min(axis=1)
            linked = first < np.arange(len(members))
            found.append(np.stack([members[first[linked]], members[linked]]))
        a, b = np.unique(np.concatenate(found, axis=1), axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def close_fingerprints(codes: DataFrame, radius: int = 4, crowd: int = CROWD) -> DataFrame:
    """Links (`a`, `b`) whose connected components are those of all pairs that differ in at most `radius` bits.

    The column `_code` has distinct fingerprints. Each one gets a link or so per bucket, not one for each close pair.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    keys = [F.struct(F.lit(i).alias("table"), F.col("_code").bitwiseAND(F.lit(_signed(m))).alias("seen")) for i, m in enumerate(covering_masks(radius))]
    members = codes.select("_code", F.explode(F.array(*keys)).alias("_bucket"))
    sized = members.withColumn("_size", F.count("*").over(Window.partitionBy("_bucket")))
    shared = stored(sized.where("_size > 1"), "shared-buckets")
    small = shared.where(F.col("_size") <= crowd).groupBy("_bucket").agg(F.collect_list("_code").alias("_members"))
    links = small.select("_members").mapInArrow(lambda batches: _links_in_buckets(batches, radius), "a long, b long")
    crowded = shared.where(F.col("_size") > crowd).select("_code").distinct()
    if crowded.isEmpty():
        return links
    flips = [_signed(sum(1 << bit for bit in bits)) for n in range(radius // 2 + 1) for bits in combinations(range(BITS), n)]
    around = crowded.select("_code", F.explode(F.array(*map(F.lit, flips))).alias("_flip"))
    met = around.withColumn("a", F.min("_code").over(Window.partitionBy(F.col("_code").bitwiseXOR(F.col("_flip")))))
    return links.union(met.where("a < _code").select("a", F.col("_code").alias("b")).distinct())


def fingerprint_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 4, radius: int = 4, crowd: int = CROWD
) -> DataFrame:
    """Groups documents connected by fingerprints that differ in at most `radius` bits, an even number.

    Words are compared without regard to the case of A-Z, and repeated shingles count each time. A text
    with fewer than `size` words is one shingle; null texts and texts without words have the fingerprint
    zero, which is linked like any other. Returns one row for each input row: `key`, `fingerprint` (16
    hex digits) and `component_id`, the smallest key in the group, nulls aside.
    """

    def sign(words: Words, rows: pa.RecordBatch) -> dict:
        return {"_key": rows.column(0), "_code": text_fingerprints(words, size).view(np.int64)}

    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    signed = stored(map_texts(texts, "_text", ["_key"], f"_key {kind}, _code long", sign, lower=True), "fingerprints")
    classes = stored(signed.groupBy("_code").agg(F.min("_key").alias("_node")), "distinct-fingerprints")
    groups = connected_components(close_fingerprints(classes.select("_code"), radius, crowd), "a", "b", "_member", "_group")
    grouped = stored(
        classes.join(groups, F.col("_code") == F.col("_member"), "left").select("_code", "_node", F.coalesce("_group", "_code").alias("_group")), "groups"
    )
    names = grouped.groupBy("_group").agg(F.min("_node").alias("_name"))
    named = signed.join(grouped.join(names, "_group").select("_code", "_name"), "_code")
    return named.select(
        F.col("_key").alias(key), F.lower(F.lpad(F.hex("_code"), 16, "0")).alias("fingerprint"), F.col("_name").alias("component_id")
    )
