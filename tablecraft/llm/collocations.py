"""Phrases whose words occur together far more often than apart, mined with the partitioning of SON.

A phrase that reaches the support in the whole corpus reaches a SHARDS-th of it in at least one of SHARDS
shards. So each shard is mined completely at that lower support, whatever is frequent in one of them is a
candidate unless the shards' counts add up to less than the support, and all candidates are then counted in
the texts exactly. Only longer phrases whose word pairs
are all candidates are mined at all.

A shard is as large as the corpus makes it: its phrases travel as hashes of four bytes, sorted into parts
of bounded size, and each part is counted in one task. Candidates are marked in a filter of fixed size, which every
task gets. A false mark only makes the exact count longer, so results do not depend on the filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.llm.tables import stored
from tablecraft.llm.words import Words, bytes_of, mix, text_runs

LONGEST = 4
#: The fewer shards, the fewer phrases are candidates in vain. At most 4: a shard's number takes two bits.
SHARDS = 3
FILTER_BITS = 1 << 27
#: Hashes that a task gathers before it sends them on, and bytes of text whose phrases share a part.
GATHERED = 1 << 22
PART_BYTES = 1 << 24

#: Lower-cases A-Z, and writes a line feed for whatever ends a piece and a space for a tab.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[*b".,;:!?", 10, 11, 12, 13]] = 10
_FOLD[9] = 32


class _Pieces:
    """The words of a run of texts, and their phrases, which never cross the end of a piece."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        folded = _FOLD[data]
        self.words = Words(folded, offsets)
        self.langs = rows.column(0)
        self._piece = np.cumsum(folded == 10)[self.words.start] + self.words.text
        self._seed, self.shard = (rows.column(i).to_numpy().view(np.uint64)[self.words.text] for i in (1, 2))

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every phrase of `size` words. Hashes differ between languages."""
        last = self._piece[size - 1 :]
        start = np.flatnonzero(self._piece[: len(last)] == last)
        return start, mix(self.words.hashes_of(start, size) + self._seed[start])

    def texts(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """The words from `start` up to `end` as strings, with one space between them."""
        data, at = self.words.spaced
        begin, length = at[start], at[end] - 1 - at[start]
        ends = np.concatenate([[0], np.cumsum(length)])
        joined = data[np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])]
        return pa.StringArray.from_buffers(len(start), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(joined))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[_Pieces]:
    for batch in batches:
        for low, high, data, offsets in text_runs(batch.column(3)):
            yield _Pieces(batch.slice(low, high - low), data, offsets)


@dataclass
class _Marks:
    """A filter with one bit for each candidate. Each part of the hashes has a stretch of whole bytes for itself."""

    parts: int
    stretch: int
    bits: np.ndarray

    def keys(self, hashes: np.ndarray, shard: np.ndarray) -> np.ndarray:
        """Part, slot and shard of each phrase in one number, in this order from the highest bits. The lowest bit is free.

        The upper half of a hash gives the part and the lower half the slot. Parts are small enough for their
        phrases to rarely share a slot.
        """
        part = ((hashes >> np.uint64(32)) * np.uint64(self.parts)) >> np.uint64(32)
        return part << np.uint64(32) | hashes & np.uint64(0xFFFFFFF8) | shard << np.uint64(1)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        keys = self.keys(hashes, np.uint64(0))
        place = (keys >> np.uint64(32)) * np.uint64(self.stretch) + self.place(keys)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0

    def place(self, keys: np.ndarray) -> np.ndarray:
        """The bit of each phrase, counted from the beginning of its part's stretch."""
        return ((keys & np.uint64(0xFFFFFFFF)) >> np.uint64(3)) % np.uint64(self.stretch)


def _mine(texts: DataFrame, sizes: tuple[int, ...], marks: _Marks, support: int) -> None:
    """Marks every phrase of these sizes that reaches the lowered support in one of the shards, and the support in all.

    Phrases of over two words count only if all their word pairs are marked already.
    """
    local = -(-support // SHARDS)
    known = texts.sparkSession.sparkContext.broadcast(marks)

    def hashes(pieces: _Pieces) -> Iterator[np.ndarray]:
        frequent = np.zeros(len(pieces.words), dtype=bool)
        if max(sizes) > 2:
            start, found = pieces.phrases(2)
            frequent[start] = known.value.has(found)
        for size in sizes:
            start, found = pieces.phrases(size)
            if size > 2:
                keep = np.logical_and.reduce([frequent[start + i] for i in range(size - 1)])
                start, found = start[keep], found[keep]
            yield known.value.keys(found, pieces.shard[start])

    def packed(gathered: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(gathered), return_counts=True)
        full = np.minimum(n // local, SHARDS)  # keys that count `local` times; SHARDS of them reach the support
        keys = np.sort(np.concatenate([np.repeat(keys | np.uint64(1), full), np.repeat(keys, np.where(full < SHARDS, n % local, 0))]))
        part, first = np.unique(keys >> np.uint64(32), return_index=True)
        ends = pa.py_buffer(np.append(first, len(keys)).astype(np.int32) * 4)
        slots = pa.Array.from_buffers(pa.binary(), len(part), [None, ends, pa.py_buffer(keys.astype(np.uint32))])
        return pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), slots], names=["part", "slots"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, count = [], 0
        for pieces in _runs(batches):
            for found in hashes(pieces):
                gathered.append(found)
                count += len(found)
            if count >= GATHERED:
                yield packed(gathered)
                gathered, count = [], 0
        if count:
            yield packed(gathered)

    def mark(table: pa.Table) -> pa.Table:
        keys, n = np.unique(np.frombuffer(b"".join(table["slots"].to_pylist()), np.uint32), return_counts=True)
        n = np.where(keys & 1, n * local, n)

        def reaching(least: int, bits: int) -> np.ndarray:
            """Slots whose keys count `least` times when the lowest `bits` are left out."""
            groups = keys >> np.uint32(bits)
            first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
            return keys[first][np.add.reduceat(n, first) >= least] >> np.uint32(3)

        frequent = np.intersect1d(reaching(local, 1), reaching(support, 3)).astype(np.uint64) << np.uint64(3)
        bits = np.zeros(known.value.stretch, dtype=bool)
        bits[known.value.place(frequent)] = True
        return pa.table({"part": table["part"][:1], "marks": [np.packbits(bits, bitorder="little").tobytes()]})

    found = texts.mapInArrow(send, "part long, slots binary").groupBy("part").applyInArrow(mark, "part long, marks binary")
    for row in found.collect():  # FILTER_BITS in all, however large the corpus
        marks.bits[row.part * len(row.marks) : (row.part + 1) * len(row.marks)] |= np.frombuffer(row.marks, np.uint8)


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", support: int = 30) -> DataFrame:
    """`lang`, `phrase` and `n`, its exact number of occurrences, for all phrases of 1 to 4 words with at least `support`.

    The empty phrase stands for any word: its `n` is the number of words in the language.
    """
    named = F.coalesce(F.col(lang), F.lit("und"))
    content = bytes_of(F.col(text))
    texts = docs.select(named.alias("lang"), F.xxhash64(named).alias("seed"), F.pmod(F.xxhash64(content), F.lit(SHARDS)).alias("shard"), content.alias("bytes"))
    parts = 1 + (texts.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) // PART_BYTES
    stretch = 8 * max(1, FILTER_BITS // parts // 8)
    marks = _Marks(parts, stretch, np.zeros(parts * stretch // 8, dtype=np.uint8))
    _mine(texts, (1, 2), marks, support)
    _mine(texts, tuple(range(3, LONGEST + 1)), marks, support)
    candidates = texts.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _runs(batches):
            words = np.bincount(pieces.words.text, minlength=len(pieces.langs))
            yield pa.RecordBatch.from_arrays([pieces.langs, pa.array([""] * len(words)), pa.array(words)], names=["lang", "phrase", "n"])
            for size in range(1, LONGEST + 1):
                start, hashes = pieces.phrases(size)
                keep = candidates.value.has(hashes)
                _, first, n = np.unique(hashes[keep], return_index=True, return_counts=True)
                start = start[keep][first]
                langs = pieces.langs.take(pa.array(pieces.words.text[start]))
                yield pa.RecordBatch.from_arrays([langs, pieces.texts(start, start + size), pa.array(n)], names=["lang", "phrase", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= support) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", support: int = 30, top: int = 2000) -> DataFrame:
    """The `top` phrases of 2 to 4 words of each language, by how much more often their parts occur together than apart.

    Texts are cut into pieces at `.,;:!?` and line ends, and phrases stay within a piece; A-Z count as a-z.
    A phrase that occurs `a` times is cut in two where that gives the lowest score, 2,000,000 a / (l + r),
    rounded down, with `l` and `r` the occurrences of its parts; of equal cuts the first counts. A phrase
    goes if a longer one around it has at least 80% of its occurrences. Null texts are empty, and a null
    language is `und`. Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` (words in the language), `score`.
    """
    phrases = stored(frequent_phrases(docs, text, lang, support), "phrases")
    words = F.split("phrase", " ")
    candidates = phrases.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("_words"))

    def joined(first, length):
        return F.array_join(F.slice("_words", first, length), " ")

    cuts = candidates.withColumn("_cut", F.explode(F.sequence(F.lit(1), F.size("_words") - 1))).select(
        "lang", "phrase", "a", "_cut", joined(F.lit(1), F.col("_cut")).alias("_left"), joined(F.col("_cut") + 1, F.size("_words")).alias("_right")
    )
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "_cut", "l", "r")).alias("_lowest"))

    inner = F.explode(F.sequence(F.lit(2), F.size("_words") - 1))
    around = (
        candidates.where(F.size("_words") > 2).withColumn("_length", inner)
        .withColumn("_first", F.explode(F.sequence(F.lit(1), F.size("_words") - F.col("_length") + 1)))
        .groupBy("lang", joined(F.col("_first"), F.col("_length")).alias("phrase")).agg(F.max("a").alias("_around"))
    )
    wide = {name: F.col(name).cast("decimal(20,0)") for name in ("_around", "a")}
    own = scored.join(around, ["lang", "phrase"], "left").where(F.col("_around").isNull() | (100 * wide["_around"] < 80 * wide["a"]))

    order = [F.col("_lowest.score").desc(), F.col("a").desc(), F.col("phrase")]
    slices = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = own.withColumn("_place", F.row_number().over(slices)).where(F.col("_place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = phrases.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "_lowest.l", "_lowest.r", "n", "_lowest.score")
