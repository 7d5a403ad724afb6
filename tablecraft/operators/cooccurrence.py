"""Co-occurrence counting: how many baskets hold both items of a pair.

Baskets are hash-partitioned by basket id and sorted, and each task counts the pairs of its
baskets with NumPy, combining counts for the whole slice before anything is shuffled. Only the
partial (item_1, item_2, count) rows travel; a task that meets very many different pairs hands them on
in parts. No per-basket pair rows are ever produced by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BLOCK_PAIRS = 1_000_000
#: Different pairs that a task holds before it hands their counts on, in blocks.
_HELD_BLOCKS = 6
_BLOCK_ROWS = 500_000


def _pairs_of_sorted(baskets: np.ndarray, items: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All (a, b) with a before b inside each basket run of the sorted arrays, about `limit` pairs at a time.

    Each row is paired with the later rows of its basket, so even one basket can be cut into parts.
    """
    if len(baskets) < 2:
        return
    ends = np.append(np.flatnonzero(baskets[1:] != baskets[:-1]) + 1, len(baskets))
    later = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(baskets)) - 1
    before = np.cumsum(later) - later
    cuts = np.flatnonzero(np.diff(before // limit, prepend=-1))
    for low, high in zip(cuts, np.append(cuts[1:], len(baskets))):
        n = later[low:high]
        first = np.repeat(np.arange(low, high), n)
        yield items[first], items[first + 1 + np.arange(len(first)) - np.repeat(before[low:high] - before[low], n)]


class _PairTotals:
    """Counts of item pairs, added up in sorted arrays. Items are numbered in the order in which they turn up."""

    def __init__(self):
        self.numbers: dict = {}
        self.clear()

    def clear(self) -> None:
        self.codes = self.n = np.zeros(0, dtype=np.int64)

    def numbered(self, items: pd.Series) -> np.ndarray:
        place, values = pd.factorize(items)
        return np.array([self.numbers.setdefault(v, len(self.numbers)) for v in values], dtype=np.int64)[place]

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        codes, n = np.unique(a << 32 | b, return_counts=True)
        at = np.searchsorted(self.codes, codes)
        known = at < len(self.codes)
        known[known] = self.codes[at[known]] == codes[known]
        self.n[at[known]] += n[known]
        if not known.all():
            self.codes, self.n = (np.insert(old, at[~known], new[~known]) for old, new in ((self.codes, codes), (self.n, n)))

    def frames(self, rows: int) -> Iterator[pd.DataFrame]:
        items = pd.Series(list(self.numbers))
        for low in range(0, len(self.codes), rows):
            codes = self.codes[low : low + rows]
            a, b = (items.take(side).to_numpy() for side in (codes >> 32, codes & 0xFFFFFFFF))
            yield pd.DataFrame({"_a": a, "_b": b, "_n": self.n[low : low + rows]})


def pair_counts(
    df: DataFrame,
    basket: str,
    item: str,
    min_count: int = 1,
    out: tuple[str, str, str] = ("item_1", "item_2", "basket_count"),
    block_rows: int = _BLOCK_ROWS,
    block_pairs: int = _BLOCK_PAIRS,
) -> DataFrame:
    """One row per pair item_1 < item_2 with the number of distinct baskets holding both, kept from `min_count`.

    Each task reads its sorted slice in blocks of about `block_rows` rows; a basket cut by a
    block border is carried into the next block. Memory holds about `block_pairs` pairs at a time and
    the counts of a few times as many different ones, however large the baskets are.
    """
    item_type = df.schema[item].dataType
    distinct = df.select(basket, item).where(F.col(basket).isNotNull() & F.col(item).isNotNull()).distinct()
    sliced = distinct.repartition(basket).sortWithinPartitions(basket, item)
    schema = T.StructType(
        [T.StructField("_a", item_type), T.StructField("_b", item_type), T.StructField("_n", T.LongType())]
    )

    def count(batches):
        totals = _PairTotals()

        def add(frame):
            """Counts the pairs of whole baskets; hands counts on once many different pairs or items are held."""
            nonlocal totals
            if len(totals.numbers) > block_rows:
                yield from totals.frames(block_pairs)
                totals = _PairTotals()
            for a, b in _pairs_of_sorted(frame[basket].to_numpy(), totals.numbered(frame[item]), block_pairs):
                totals.add(a, b)
                if len(totals.codes) > _HELD_BLOCKS * block_pairs:
                    yield from totals.frames(block_pairs)
                    totals.clear()

        pending, pending_rows = [], 0
        for pdf in batches:
            pending.append(pdf)
            pending_rows += len(pdf)
            if pending_rows < block_rows:
                continue
            block = pd.concat(pending, ignore_index=True)
            tail = block[basket].to_numpy() == block[basket].iloc[-1]
            pending, pending_rows = [block[tail]], 0
            yield from add(block[~tail])
        if pending:
            yield from add(pd.concat(pending, ignore_index=True))
        yield from totals.frames(block_pairs)

    a, b, n = out
    return (
        sliced.mapInPandas(count, schema)
        .groupBy("_a", "_b")
        .agg(F.sum("_n").alias(n))
        .where(F.col(n) >= min_count)
        .select(F.col("_a").alias(a), F.col("_b").alias(b), n)
    )
