"""Near-duplicate documents by circulant MinHash.

A document is its set of word shingles. Two permutations give the whole signature: the first places
a shingle on a circle of 2**32 points, the second, turned by one more point for each coordinate,
ranks the points. Documents that agree in all rows of a band fall into one bucket, and links between
them are confirmed on the full sets. Equal sets are one member from the start.

A bucket is not expanded into all its pairs. In each round a few pivots of every bucket are compared
with the members of other components and then retired. They are drawn from outside the bucket's
largest component, so a group of copies that is already connected costs nothing more, and a bucket is
done once its members are all connected or compared. Each round draws four times as many as the last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.tables import stored
from tablecraft.llm.words import Words, bytes_of, map_texts, mix, text_runs
from tablecraft.operators.graph import connected_components

#: A pair at similarity 0.8 shares no band with probability (1 - 0.8**6)**48, under one in a million.
BANDS, ROWS = 48, 6
PIVOTS = 4
#: 64-bit words of the parity sketch that rules out distant pairs before their texts are read.
SKETCH = 8


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each distinct shingle, ordered by text. A shorter text is one shingle as a whole."""
    start, hashes = words.windows(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    text = np.concatenate([words.text[start], short])
    hashes = np.concatenate([hashes, words.whole()[short]])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _ranked(points: np.ndarray) -> np.ndarray:
    """The second permutation: a one-to-one scrambling of 32-bit integers, in place."""
    points ^= points >> np.uint32(16)
    points *= np.uint32(0x7FEB352D)
    points ^= points >> np.uint32(15)
    points *= np.uint32(0x846CA68B)
    points ^= points >> np.uint32(16)
    return points


def band_hashes(hashes: np.ndarray, first: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One row of band hashes for each set; `first` says where each set's (not empty) run of shingles begins."""
    points = (mix(hashes) >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(first), bands), dtype=np.uint64)
    for band in range(bands):
        code = np.full(len(first), band + 1, dtype=np.uint64)
        for turn in range(band * rows, (band + 1) * rows):
            code = mix(code + np.minimum.reduceat(_ranked(points + np.uint32(turn)), first))
        out[:, band] = code
    return out


def sketches(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of SKETCH words for each set: bit i is the parity of the number of shingles dealt to i.

    The sketches of two sets differ in at most as many bits as there are shingles in only one of the sets.
    """
    spread = mix(hashes + np.uint64(3))
    bits, place = np.uint64(1) << (spread & np.uint64(63)), (spread >> np.uint64(32)) % np.uint64(SKETCH)
    return np.stack([np.bitwise_xor.reduceat(bits * (place == i), first) for i in range(SKETCH)], axis=1)


def may_be_similar(size: Column, sketch: Column, other_size: Column, other_sketch: Column, percent: int) -> Column:
    """False only where the sketches prove that two sets share less than `percent` percent of their union."""
    differing = reduce(add, (F.bit_count(sketch[i].bitwiseXOR(other_sketch[i])) for i in range(SKETCH)))
    apart = F.greatest(differing.cast("long"), F.abs(size - other_size))
    return (100 - percent) * (size + other_size) >= (100 + percent) * apart


def signatures(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """For each document: `_key`, the size of its shingle set, a 128-bit hash of the set, its band hashes and sketch."""

    def sign(words: Words, rows: pa.RecordBatch) -> dict:
        owner, hashes = shingles(words, size)
        counts = np.bincount(owner, minlength=len(words.counts))
        filled = np.flatnonzero(counts)
        first = (np.cumsum(counts) - counts)[filled]
        codes = np.zeros((2, len(counts)), dtype=np.uint64)
        bands = parity = np.zeros(0, dtype=np.uint64)
        if len(filled):
            codes[:, filled] = [np.add.reduceat(mix(hashes + np.uint64(salt)), first) for salt in (1, 2)]
            bands, parity = band_hashes(hashes, first).ravel(), sketches(hashes, first).ravel()
        ends = np.concatenate([[0], np.cumsum(counts > 0)])
        return {
            "_key": rows.column(0), "_size": counts.astype(np.int64),
            "_set_a": codes[0].view(np.int64), "_set_b": codes[1].view(np.int64),
            "_bands": pa.ListArray.from_arrays(pa.array(ends * BANDS, pa.int32()), pa.array(bands.view(np.int64))),
            "_sketch": pa.ListArray.from_arrays(pa.array(ends * SKETCH, pa.int32()), pa.array(parity.view(np.int64))),
        }

    kind = docs.schema[key].dataType.simpleString()
    schema = f"_key {kind}, _size long, _set_a long, _set_b long, _bands array<long>, _sketch array<long>"
    return map_texts(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_text", ["_key"], schema, sign, lower=True)


def similar(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (`a`, `b`) whose full shingle sets share at least `percent` percent of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(2)):
                other = batch.column(3).slice(low, high - low)
                sides = []
                for part, ends in [(data, offsets), *((d, o) for _, _, d, o in text_runs(other, whole=True))]:
                    owner, hashes = shingles(Words(part, ends, lower=True), size)
                    sides.append((owner, mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))))
                (left, left_keys), (right, right_keys) = sides
                at = np.intersect1d(left_keys, right_keys, assume_unique=True, return_indices=True)[1]
                shared = np.bincount(left[at], minlength=high - low)
                union = np.bincount(left, minlength=high - low) + np.bincount(right, minlength=high - low) - shared
                near = pa.array(100 * shared >= percent * union)
                rows = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([rows.column(i).filter(near) for i in (0, 1)], names=["a", "b"])

    kind = pairs.schema["a"].dataType.simpleString()
    return (
        pairs.join(texts.select(F.col("_node").alias("a"), F.col("_text").alias("_left")), "a")
        .join(texts.select(F.col("_node").alias("b"), F.col("_text").alias("_right")), "b")
        .select("a", "b", "_left", "_right")
        .mapInArrow(confirm, f"a {kind}, b {kind}")
    )


def _components(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """`_node` and `_label`, the smallest node it is connected with, for all nodes in shared buckets."""
    labels = texts.select("_node", F.col("_node").alias("_label"))
    pivots = PIVOTS
    while True:
        tagged = members.join(labels, "_node")
        largest = (
            tagged.groupBy("_bucket", "_label").count()
            .groupBy("_bucket")
            .agg(F.max_by("_label", F.struct("count", "_label")).alias("_main"), (F.sum("count") - F.max("count")).alias("_outside"))
            .where("_outside > 0")
        )
        chance = F.pmod(F.xxhash64("_node", F.lit(pivots)), F.lit(1 << 20)) / (1 << 20)
        drawn = (F.col("_label") != F.col("_main")) & (chance * F.col("_outside") < pivots)
        tagged = stored(tagged.join(largest, "_bucket").select(*members.columns, "_label", drawn.alias("_pivot")), "open-buckets")
        if tagged.isEmpty():
            return labels
        other = tagged.where("_pivot").select("_bucket", *(F.col(c).alias(f"{c}_2") for c in ("_node", "_label", "_size", "_sketch")))
        near = may_be_similar(*(F.col(c) for c in ("_size", "_sketch", "_size_2", "_sketch_2")), percent)
        pairs = (
            tagged.join(other, "_bucket").where((F.col("_label") != F.col("_label_2")) & near)
            .select(F.least("_node", "_node_2").alias("a"), F.greatest("_node", "_node_2").alias("b"))
            .distinct()
        )
        links = stored(similar(pairs, texts, size, percent), "links")
        members = tagged.where("NOT _pivot").select(members.columns)
        pivots *= 4
        if not links.isEmpty():
            named = [labels.select(F.col("_node").alias(side), F.col("_label").alias(f"_{side}")) for side in ("a", "b")]
            joined = connected_components(links.join(named[0], "a").join(named[1], "b"), "_a", "_b", "_old", "_new")
            labels = stored(
                labels.join(joined, F.col("_label") == F.col("_old"), "left").select("_node", F.coalesce("_new", "_label").alias("_label")),
                "labels",
            )


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents connected by links of at least `percent` percent shared shingles of `size` words.

    Words are compared without regard to the case of A-Z. Returns `key`, `n_shingles` (distinct ones),
    `component_id` (the smallest key in the document's group) and `kept`, true for that one document.
    A text with fewer than `size` words is one shingle; null texts and texts without words have none
    and are linked with nothing. `key` should be unique and not null. `percent` is 80 or more: the bands are
    too narrow to find all pairs below.
    """
    if percent < 80:
        raise ValueError("percent must be 80 or more")
    signed = stored(signatures(docs, key, text, size), "signatures")
    sets = ["_set_a", "_set_b", "_size"]
    classes = stored(signed.where("_size > 0").groupBy(*sets).agg(F.min("_key").alias("_node")), "classes")
    placed = signed.join(classes.select("_node"), F.col("_key") == F.col("_node"), "left_semi").select(
        F.col("_key").alias("_node"), F.explode("_bands").alias("_bucket")
    )
    # Buckets with the same members are compared once: they agree in size and in two hashes of the members.
    hashes = [F.bit_xor(F.xxhash64("_node", F.lit(salt))).alias(f"_members_{salt}") for salt in (1, 2)]
    filled = placed.groupBy("_bucket").agg(F.count("*").alias("_count"), *hashes).where("_count > 1")
    shared = filled.groupBy("_count", "_members_1", "_members_2").agg(F.min("_bucket").alias("_bucket")).select("_bucket")
    sketched = signed.select(F.col("_key").alias("_node"), "_size", "_sketch")
    members = stored(placed.join(shared, "_bucket").join(sketched, "_node"), "buckets")
    texts = docs.select(F.col(key).alias("_node"), bytes_of(F.col(text)).alias("_text"))
    texts = stored(texts.join(members.select("_node").distinct(), "_node", "left_semi"), "candidates")
    labels = _components(members, texts, size, percent)
    groups = classes.join(labels, "_node", "left").select(*sets, F.coalesce("_label", "_node").alias("_group"))
    return signed.join(groups, sets, "left").select(
        F.col("_key").alias(key), F.col("_size").alias("n_shingles"), F.coalesce("_group", "_key").alias("component_id")
    ).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
