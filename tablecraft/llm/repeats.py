"""What the searches for repeated passages share: picking seeds by content, and confirming repeats around them.

A search first finds seeds, word positions whose surroundings occur more than once. Every window of
words around a seed is then compared with all others like it, so that what is reported repeats word
for word. Only documents with seeds are looked at again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.tables import stored
from tablecraft.llm.words import Words, bytes_of, text_runs


def minimisers(hashes: np.ndarray, text: np.ndarray, span: int) -> np.ndarray:
    """Positions that hold the smallest hash of any `span` neighbours in one text.

    Equal passages give the same positions, and every `span` neighbours hold at least one.
    """
    if len(hashes) < span:
        return np.zeros(0, dtype=np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes, span).min(axis=1)
    least[text[: len(least)] != text[span - 1 :]] = 0  # a window across two texts picks nothing
    around = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
    most = np.lib.stride_tricks.sliding_window_view(around, span).max(axis=1)
    return np.flatnonzero(most == hashes)


def _starts(words: Words, seeds: pa.ListArray, size: int, before: int) -> np.ndarray:
    """First words of all windows of `size` that begin at a seed or up to `before` words ahead of it."""
    counts = np.diff(seeds.offsets.to_numpy())
    text = np.repeat(np.arange(len(counts)), counts)
    at = words.first[text] + seeds.flatten().to_numpy()
    low = np.maximum(at - before, words.first[text])
    change = np.bincount(low, minlength=len(words) + 2) - np.bincount(at + 1, minlength=len(words) + 2)
    start = np.flatnonzero(np.cumsum(change)[: len(words)] > 0)
    return start[start + size <= words.first[words.text[start] + 1]]


def confirm_repeats(
    docs: DataFrame,
    seeds: DataFrame,
    key: str,
    text: str,
    size: int,
    before: int,
    schema: str,
    report: Callable[[object, bytes, np.ndarray, np.ndarray], Iterator[tuple]],
) -> DataFrame:
    """Compares the windows of `size` words around seeds (`_key`, `_at`) and reports on each document that has any.

    `report` gets a document's key, its text, and the first words of two kinds of windows: those that
    also start earlier (in a document with a smaller key or further up), and those that are the first of
    several. It gives rows of `schema`, whose first column is the key.
    """
    spots = seeds.groupBy("_key").agg(F.sort_array(F.collect_set("_at")).alias("_seeds"))
    texts = docs.select(F.col(key).alias("_key"), bytes_of(F.col(text)).alias("_text"))
    touched = stored(texts.join(spots, "_key"), "seeded-documents")
    kind = docs.schema[key].dataType.simpleString()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(1)):
                words = Words(data, offsets)
                start = _starts(words, batch.column(2).slice(low, high - low), size, before)
                owner = words.text[start]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(words.hashes_of(start, size).view(np.int64)),
                        batch.column(0).slice(low, high - low).take(pa.array(owner)),
                        pa.array((start - words.first[owner]).astype(np.int32)),
                    ],
                    names=["_hash", "_key", "_start"],
                )

    first = (
        touched.select("_key", "_text", "_seeds")
        .mapInArrow(windows, f"_hash long, _key {kind}, _start int")
        .groupBy("_hash")
        .agg(F.min(F.struct("_key", "_start")).alias("_first"), F.count("*").alias("_times"))
        .groupBy("_first._key")
        .agg(
            F.collect_list("_first._start").alias("_firsts"),
            F.collect_list(F.when(F.col("_times") > 1, F.col("_first._start"))).alias("_repeated"),
        )
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_runs(batch.column(1)):
                words = Words(data, offsets)
                part = batch.slice(low, high - low)
                start = _starts(words, part.column(2), size, before)
                cuts = np.searchsorted(start, words.first)
                rows: list[tuple] = []
                for i in range(len(part)):
                    own = start[cuts[i] : cuts[i + 1]] - words.first[i]
                    firsts = np.array(part.column(3)[i].as_py() or [], dtype=np.int64)
                    repeated = np.sort(np.array(part.column(4)[i].as_py() or [], dtype=np.int64))
                    later = np.setdiff1d(own, firsts, assume_unique=True)
                    rows += report(part.column(0)[i].as_py(), data[offsets[i] : offsets[i + 1]].tobytes(), later, repeated)
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    empty = docs.sparkSession.createDataFrame([], schema).toArrow().schema
    names, types = empty.names, empty.types
    return touched.join(first, "_key", "left").select("_key", "_text", "_seeds", "_firsts", "_repeated").mapInArrow(judge, schema)


def runs(starts: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The longest stretches of words (first, past the last) that windows starting at `starts` cover."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > size)
    return list(zip(starts[np.append(0, cut + 1)].tolist(), (starts[np.append(cut, len(starts) - 1)] + size).tolist()))
