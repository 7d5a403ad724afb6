"""Words of many texts at once, found and hashed with NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Texts arrive as Arrow batches; each batch is worked through in runs of about a megabyte of
text, so memory follows the longest single text and not the size of a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_BYTES = 1 << 20
WORD = r"[^\x20\x09-\x0D]+"

BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, extended when a longer text needs them."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def until(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
                for b in (self.base, self.inverse)
            )
        return self.up, self.down


BY_BYTE, _BY_WORD = _Powers(0xD6E8FEB86659FD93), _Powers(0xA0761D6478BD642F)


def range_hash(codes: np.ndarray, start: np.ndarray, end: np.ndarray, powers: _Powers) -> np.ndarray:
    """A polynomial hash of codes[start:end] for every pair of ends, from one running sum."""
    up, down = powers.until(len(codes) + 1)
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


class Words:
    """The words of a run of texts: byte positions, the text of each word, and hashes on demand.

    `first[i]:first[i + 1]` are the words of text i; `data` holds the texts' bytes end to end.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        n = len(data)
        blank = np.ones(n + 2, dtype=bool)
        blank[1:-1] = BLANK[data]
        border = np.zeros(n + 1, dtype=bool)
        border[offsets] = True
        inside = ~blank[1:-1]
        self.start = np.flatnonzero(inside & (blank[:-2] | border[:-1]))
        self.end = np.flatnonzero(inside & (blank[2:] | border[1:])) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(offsets) - 1), self.counts)

    def __len__(self) -> int:
        return len(self.start)

    @cached_property
    def hashes(self) -> np.ndarray:
        return range_hash(BYTE_CODES[self.data], self.start, self.end, BY_BYTE)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of `size` words that lies within one text."""
        start = np.arange(len(self) - size + 1) if len(self) >= size else np.zeros(0, dtype=np.int64)
        start = start[start + size <= self.first[self.text[start] + 1]]
        return start, self.hashes_of(start, size)

    def hashes_of(self, start: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the runs of `size` words that begin at `start`."""
        return range_hash(self.hashes, start, start + size, _BY_WORD)

    def whole(self) -> np.ndarray:
        """A hash of each text's whole word sequence."""
        return range_hash(self.hashes, self.first[:-1], self.first[1:], _BY_WORD)

    def take(self, texts: np.ndarray) -> Words:
        """The words of some of the texts, given as a mask."""
        if texts.all():
            return self
        sizes = np.diff(self.offsets)
        return Words(self.data[np.repeat(texts, sizes)], np.concatenate([[0], np.cumsum(sizes[texts])]))

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """The words' bytes with one space after each word, and where each word begins in them."""
        size = self.end - self.start + 1
        begin = np.concatenate([[0], np.cumsum(size)])
        data = self.data.take(np.repeat(self.start - begin[:-1], size) + np.arange(begin[-1]), mode="clip")
        data[begin[1:] - 1] = 32
        return data, begin

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def unused_name(df: DataFrame) -> str:
    """A column name that `df` doesn't have."""
    return "_" * (1 + max(map(len, df.columns)))


def bytes_of(column: Column) -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(column.cast("binary"), F.lit(b""))


def text_runs(column: pa.Array, whole: bool = False) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row range, bytes and offsets of consecutive texts with about RUN_BYTES bytes in each run, or of all at once."""
    if not len(column):
        return
    wide = pa.types.is_large_binary(column.type)
    ends = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(ends, int(ends[low]) + RUN_BYTES, "right")) - 1)
        high = len(column) if whole else min(high, len(column))
        yield low, high, data[ends[low] : ends[high]], (ends[low : high + 1] - ends[low]).astype(np.int64)
        low = high


def map_texts(
    docs: DataFrame, text: str, keep: list[str], schema: str, work: Callable[[Words, pa.RecordBatch], dict], lower: bool = False
) -> DataFrame:
    """Runs `work` on the words of every run of texts and returns the columns it names in `schema`.

    `work` also gets the run's rows of the `keep` columns. Its result may have any number of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(keep))
            for low, high, data, offsets in text_runs(column):
                out = work(Words(data, offsets, lower), batch.slice(low, high - low))
                yield pa.RecordBatch.from_arrays([a if isinstance(a, pa.Array) else pa.array(a) for a in out.values()], names=list(out))

    return docs.select(*keep, bytes_of(F.col(text)).alias("_bytes")).mapInArrow(run, schema)
