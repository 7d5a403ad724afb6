"""Removing passages that already occurred, by seed and extend.

Runs of a few words, winnowed so that any repeated window holds one, are joined across all documents.
From each run found twice the match is extended both ways to the windows around it; neighbouring
windows that repeat make up the maximal repeat, and its words are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.repeats import confirm_repeats, minimisers, runs
from tablecraft.llm.words import Words, map_texts

ANCHOR = 6


def anchors(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Winnowed runs of ANCHOR words: `_anchor` (hash), `_key` and `_at`, at least one in any `size` words."""

    def pick(words: Words, rows: pa.RecordBatch) -> dict:
        start, hashes = words.windows(ANCHOR)
        chosen = minimisers(hashes, words.text[start], size - ANCHOR + 1)
        at, owner = start[chosen], words.text[start[chosen]]
        return {
            "_anchor": hashes[chosen].view(np.int64),
            "_key": rows.column(0).take(pa.array(owner)),
            "_at": (at - words.first[owner]).astype(np.int32),
        }

    kind = docs.schema[key].dataType.simpleString()
    return map_texts(docs, text, [key], f"_anchor long, _key {kind}, _at int", pick)


def _cut(key: object, text: bytes, later: np.ndarray, _: np.ndarray, size: int) -> Iterator[tuple]:
    words = text.split()
    kept, done = [], 0
    for low, high in runs(later, size):
        kept += words[done:low]
        done = high
    kept += words[done:]
    yield key, len(words) - len(kept), b" ".join(kept).decode()


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 20) -> DataFrame:
    """Documents with repeats, without every word in a window of `size` words that also starts earlier.

    Earlier means in a document with a smaller key, or further up in the same one. Returns `key`,
    `n_removed` and `kept_text` (the words left, one space between them) for each document that shares
    an anchor with another place; all others stay as they are. Null and short texts share none.
    """
    repeated = anchors(docs, key, text, size).groupBy("_anchor").count().where("count > 1").select("_anchor")
    seeds = anchors(docs, key, text, size).join(repeated, "_anchor", "left_semi").select("_key", "_at")
    kind = docs.schema[key].dataType.simpleString()
    return confirm_repeats(
        docs, seeds, key, text, size, size - ANCHOR, f"`{key}` {kind}, n_removed long, kept_text string",
        lambda *found: _cut(*found, size),
    )


def digest_kept(docs: DataFrame, cut: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For all documents: words, words removed, and the SHA-256 of the words kept, joined by one space."""

    def whole(words: Words, rows: pa.RecordBatch) -> dict:
        texts = [words.data[a:b].tobytes().split() for a, b in zip(words.offsets, words.offsets[1:])]
        hashes = [hashlib.sha256(b" ".join(t)).hexdigest() for t in texts]
        return {key: rows.column(0), "n_words": words.counts.astype(np.int64), "_sha256": pa.array(hashes, pa.string())}

    kind = docs.schema[key].dataType.simpleString()
    everything = map_texts(docs, text, [key], f"`{key}` {kind}, n_words long, _sha256 string", whole)
    changed = cut.where("n_removed > 0").select(key, "n_removed", F.sha2("kept_text", 256).alias("_cut_sha256"))
    return everything.join(changed, key, "left").select(
        key, "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("_cut_sha256", "_sha256").alias("kept_sha256")
    )
