"""Long repeated passages found from sparsely retained suffixes.

Only suffixes that begin at minimisers are retained, positions that content picks alike wherever a
passage stands. They are sorted by their words, so each suffix stands next to the one it shares most
words with. Where neighbours share enough words, the match is extended left and right over the windows
of words around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablecraft.llm.repeats import confirm_repeats, minimisers, runs
from tablecraft.llm.words import Words, map_texts

GRAM = 5


def sparse_suffixes(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Retained suffixes: `_key`, `_at` and `_suffix`, the first `size` / 2 words in two bytes each.

    The order of the alphabet is that of the words' codes. Two words may share a code, which only adds matches to look at.
    """
    head = size // 2

    def pick(words: Words, rows: pa.RecordBatch) -> dict:
        start, hashes = words.windows(GRAM)
        chosen = start[minimisers(hashes, words.text[start], size - head + 1)]
        chosen = chosen[chosen + head <= words.first[words.text[chosen] + 1]]
        owner = words.text[chosen]
        codes = (words.hashes >> np.uint64(48)).astype(np.uint16)[chosen[:, None] + np.arange(head)]
        ends = pa.array(np.arange(len(chosen) + 1) * 2 * head, pa.int32())
        return {
            "_suffix": pa.Array.from_buffers(pa.binary(), len(chosen), [None, ends.buffers()[1], pa.py_buffer(codes.tobytes())]),
            "_key": rows.column(0).take(pa.array(owner)),
            "_at": (chosen - words.first[owner]).astype(np.int32),
        }

    kind = docs.schema[key].dataType.simpleString()
    return map_texts(docs, text, [key], f"_suffix binary, _key {kind}, _at int", pick)


def common_words(suffixes: pa.Array, head: int) -> np.ndarray:
    """How many of their first `head` words each suffix and the next one begin with alike."""
    codes = np.frombuffer(b"".join(suffixes.to_pylist()), np.uint16).reshape(-1, head)
    return np.cumprod(codes[1:] == codes[:-1], axis=1).sum(axis=1)


def _neighbours(batches: Iterator[pa.RecordBatch], head: int) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes, those that share `head` words with the one before or after.

    The first and last suffix of a sorted part are passed on too, as their other neighbour is elsewhere.
    """
    held, before = None, True  # the suffix whose next neighbour is still to come, and whether it matched the one before
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        if not len(batch):
            continue
        alike = common_words(batch.column(0), head) >= head
        matched = np.append(before, alike)
        yield batch.slice(0, len(batch) - 1).filter(pa.array(matched[:-1] | alike)).select(["_key", "_at"])
        held, before = batch.slice(len(batch) - 1), matched[-1]
    if held is not None:
        yield held.select(["_key", "_at"])


def _spans(key: object, text: bytes, later: np.ndarray, first: np.ndarray, size: int) -> Iterator[tuple]:
    for starts, earlier in ((later, True), (first, False)):
        for low, high in runs(starts, size):
            yield key, low, high - low, earlier, b" ".join(text.split()[low:high]).decode()


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 50) -> DataFrame:
    """Every passage of at least `size` words that occurs more than once, wherever it stands.

    Returns one row per occurrence: `key`, `start_word`, `n_words`, `seen_earlier` (false for the first
    occurrence, which a deduplicated corpus keeps) and the `passage`. Documents without repeats have no
    row; null and short texts are among them.
    """
    order = ["_suffix", "_key", "_at"]
    kind = docs.schema[key].dataType.simpleString()
    suffixes = sparse_suffixes(docs, key, text, size).repartitionByRange(*order).sortWithinPartitions(*order)
    return confirm_repeats(
        docs, suffixes.mapInArrow(lambda batches: _neighbours(batches, size // 2), f"_key {kind}, _at int"), key, text, size, size - size // 2,
        f"`{key}` {kind}, start_word int, n_words int, seen_earlier boolean, passage string",
        lambda *found: _spans(*found, size),
    )
