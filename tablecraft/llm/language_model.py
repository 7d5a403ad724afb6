"""A bigram language model held in a log-frequency Bloom filter.

The filter stores no n-grams, only bits. An n-gram with a count in the q-th step of a geometric scale is
entered q times, as (n-gram, 1) to (n-gram, q), and its count is read back by probing one step after
the other until a probe fails. Counts cover the whole training text. They are gathered in parts by
hash, and each part sets the bits of its own segment in a shared table. The filter has room for every
n-gram, so it grows with the training text and no task holds more of it than a segment: texts are
scored in runs, each run sends its distinct n-grams to their segments, and their steps come back. The exact
counts of single tokens lie beside the segments and come back the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.tables import stored
from tablecraft.llm.words import Words, bytes_of, map_texts, mix, text_runs

BITS_PER_ENTRY, PROBES = 12, 8
BASE, MOST_STEPS = 1.5, 100
#: Weight of the single-word probabilities, in tokens, against what followed a word in training.
PRIOR = 300.0
PART_TOKENS = 2_000_000
#: Text scored at once, and the bytes of it that are taken for a token when parts are planned.
SCORED_BYTES, TOKEN_BYTES = 8 << 20, 6
#: Bytes of an n-gram's hash that tell it from the others of its part.
KEY_BYTES = 5
END = np.uint64(0x5851F42D4C957F2D)
_NEXT = np.uint64(0x9E3779B97F4A7C15)


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words and its end, and where each text begins."""
    first = words.first[:-1] + np.arange(len(words.counts))
    out = np.full(len(words) + len(words.counts), END)
    out[np.arange(len(words)) + words.text] = words.hashes
    return out, first


def _grams(token: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the single tokens and of the pairs they form with the token before; a text begins after an end."""
    before = np.roll(token, 1)
    before[first] = END
    return mix(token + np.uint64(1)), mix(before * _NEXT + token)


def level(counts: np.ndarray) -> np.ndarray:
    """The step of the scale that a count lies in; 1 for a count of one."""
    return 1 + np.floor(np.log(counts) / math.log(BASE) + 1e-9).astype(np.int64)


def level_counts(most: int = MOST_STEPS) -> np.ndarray:
    """The count each step stands for, the geometric mean of its ends; 0 for no step."""
    low = np.ceil(BASE ** np.arange(most) - 1e-6)
    high = np.maximum(low, np.ceil(BASE ** np.arange(1, most + 1) - 1e-6) - 1)
    return np.concatenate([[0.0], np.sqrt(low * high)])


def _codes(grams: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Where an n-gram's probes for a step begin, and how far apart they lie."""
    code = mix(grams + np.uint64(step * int(_NEXT) % (1 << 64)))
    return code, mix(code) | np.uint64(1)


def fill_segment(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits of one segment for n-grams with their counts."""
    steps = level(counts)
    bits = np.zeros(8 * max(1, math.ceil(steps.sum() * BITS_PER_ENTRY / 8)), dtype=bool)
    for step in range(1, int(steps.max(initial=0)) + 1):
        code, apart = _codes(grams[steps >= step], step)
        for i in range(PROBES):
            bits[(code + np.uint64(i) * apart) % np.uint64(len(bits))] = True
    return np.packbits(bits)


def read_levels(segment: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The step of each n-gram's count in training, 0 for none."""
    levels, live = np.zeros(len(grams), dtype=np.uint8), np.arange(len(grams) if len(segment) else 0)
    step, size = 0, np.uint64(8 * len(segment))
    while len(live):
        step += 1
        code, apart = _codes(grams[live], step)
        for i in range(PROBES):  # most absent n-grams are gone after a probe or two
            at = ((code + np.uint64(i) * apart) % size).astype(np.int64)
            hit = (segment[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
            live, code, apart = live[hit], code[hit], apart[hit]
        levels[live] = step
        if step == MOST_STEPS:
            break
    return levels


def part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    """Which of `parts` ranges of equal width a key lies in."""
    return ((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _cut(grams: np.ndarray, parts: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The parts that sorted n-grams lie in, and from where to where each part's stand."""
    part = part_of(grams, parts)
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    return part[cuts[:-1]], list(zip(cuts, cuts[1:]))


def _to_keys(grams: np.ndarray) -> bytes:
    return grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def _from_keys(keys: list[bytes]) -> np.ndarray:
    short = np.frombuffer(b"".join(keys), dtype=np.uint8).reshape(-1, KEY_BYTES)
    out = np.zeros((len(short), 8), dtype=np.uint8)
    out[:, :KEY_BYTES] = short
    return out.view("<u8").ravel()


def gram_parts(texts: DataFrame, parts: int) -> DataFrame:
    """N-gram counts of the texts (column `_text`), packed as one row per part for every few million tokens."""

    def pack(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(held), return_counts=True)
        part, spans = _cut(grams, parts)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(part),
                pa.array([_to_keys(grams[a:b]) for a, b in spans], pa.binary()),
                pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in spans], pa.binary()),
            ],
            names=["part", "grams", "counts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, _, data, offsets in text_runs(batch.column(0)):
                held += _grams(*tokens(Words(data, offsets, lower=True)))
                if sum(map(len, held)) > 2 * PART_TOKENS:
                    yield pack(held)
                    held = []
        if held:
            yield pack(held)

    return texts.select(bytes_of(F.col("_text"))).mapInArrow(run, "part long, grams binary, counts binary")


def build_filter(texts: DataFrame, parts: int) -> DataFrame:
    """The filter of all n-grams in the texts: the bits (`bits`) of the segment of every part (`part`).

    An n-gram however common comes to its part once from every few million tokens.
    """

    def merge(group: pa.Table) -> pa.Table:
        grams = _from_keys(group["grams"].to_pylist())
        counts = np.frombuffer(b"".join(group["counts"].to_pylist()), dtype=np.uint32)
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order].astype(np.int64)
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        segment = fill_segment(grams[first], np.add.reduceat(counts, first))
        return pa.table({"part": group["part"][:1], "bits": pa.array([segment.tobytes()], pa.binary())})

    return gram_parts(texts, parts).groupBy("part").applyInArrow(merge, "part long, bits binary")


def _tokens_of(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """`tokens` of a whole column, hashed a run at a time."""
    found = [tokens(Words(data, offsets, lower=True)) for c in texts.chunks for _, _, data, offsets in text_runs(c)]
    begins = np.cumsum([0] + [len(token) for token, _ in found])
    return np.concatenate([token for token, _ in found]), np.concatenate([f + b for (_, f), b in zip(found, begins)])


def word_counts(texts: DataFrame) -> DataFrame:
    """Exact count (`_count`) of every distinct token in the column `_text`, by its whole key as an n-gram (`_gram`)."""

    def count(words: Words, _) -> dict:
        token, first = tokens(words)
        found, times = np.unique(_grams(token, first)[0], return_counts=True)
        return {"_gram": found.view(np.int64), "_count": times}

    some = map_texts(texts, "_text", [], "_gram long, _count long", count, lower=True)
    return some.groupBy("_gram").agg(F.sum("_count").alias("_count"))


def counts_by_part(vocabulary: DataFrame, parts: int) -> DataFrame:
    """The counts of `word_counts` as one row for each part: keys in ascending order (`words`) and their `times`."""

    def pack(group: pa.Table) -> pa.Table:
        grams, counts = group["_gram"].to_numpy().view(np.uint64), group["_count"].to_numpy()
        order = np.argsort(grams)
        return pa.table({
            "part": group["part"][:1],
            "words": pa.array([grams[order].tobytes()], pa.binary()), "times": pa.array([counts[order].tobytes()], pa.binary()),
        })

    part = F.shiftright(F.shiftrightunsigned("_gram", 32) * F.lit(parts), 32).alias("part")
    return vocabulary.select(part, "_gram", "_count").groupBy("part").applyInArrow(pack, "part long, words binary, times binary")


def _joined(column: pa.ChunkedArray) -> bytes:
    return b"".join(column.drop_null().to_pylist())


def gram_levels(runs: DataFrame, segments: DataFrame, parts: int) -> DataFrame:
    """What training knows of every run's distinct n-grams, in the order of their keys, as one row for each part.

    `runs` has texts as bytes (`_bytes`) and the run each belongs to (`_run`); `segments` has the rows of
    `build_filter` and `counts_by_part`. Returns the steps of single tokens (`alone`) and of pairs
    (`together`), and the tokens' exact counts (`times`).
    """

    def ask(group: pa.Table) -> pa.Table:
        words, pairs = (np.unique(g) for g in _grams(*_tokens_of(group["_bytes"])))
        places = part_of(words, parts), part_of(pairs, parts)
        part = np.unique(np.concatenate(places))
        spans = [list(zip(np.searchsorted(p, part), np.searchsorted(p, part, "right"), strict=True)) for p in places]
        return pa.table({
            "run": pa.array(np.full(len(part), group["_run"][0].as_py())), "part": part,
            "words": pa.array([words[a:b].tobytes() for a, b in spans[0]], pa.binary()),
            "pairs": pa.array([_to_keys(pairs[a:b]) for a, b in spans[1]], pa.binary()),
        })

    def answer(asked: pa.Table, segment: pa.Table) -> pa.Table:
        bits = np.frombuffer(_joined(segment["bits"]), dtype=np.uint8)
        known, times = np.frombuffer(_joined(segment["words"]), np.uint64), np.frombuffer(_joined(segment["times"]), np.int64)
        words = np.frombuffer(_joined(asked["words"]), np.uint64)
        exact = np.zeros(len(words), dtype=np.int64)
        if len(known):
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            exact = np.where(known[at] == words, times[at], 0)
        out = {"run": asked["run"], "part": asked["part"]}
        for name, keys, size, found in (
            ("alone", "words", 8, read_levels(bits, _from_keys([_to_keys(words)]))),
            ("together", "pairs", KEY_BYTES, read_levels(bits, _from_keys(asked["pairs"].to_pylist()))),
            ("times", "words", 8, exact),
        ):
            ends = np.cumsum([0] + [len(k) // size for k in asked[keys].to_pylist()])
            out[name] = pa.array([found[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
        return pa.table(out)

    asked = runs.groupBy("_run").applyInArrow(ask, "run long, part long, words binary, pairs binary")
    both = asked.groupBy("part").cogroup(segments.groupBy("part"))
    return both.applyInArrow(answer, "run long, part long, alone binary, together binary, times binary")


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every text under a model of the `training` rows' texts.

    Words are lower-cased in A-Z; each text ends with an end token. Returns `key`, `n_tokens`, `n_known`
    (tokens that training has), `train_tokens`, `base_score` (single tokens with exact counts, one added
    to each) and `score` (the filter's bigram model). Null texts count as empty and consist of their end.
    """
    spark = docs.sparkSession
    texts = training.select(F.col(text).alias("_text"))
    vocabulary = stored(word_counts(texts), "vocabulary")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("_count"), F.lit(0)), F.count("*")).first()
    size = total + distinct + 1
    n_bytes = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    parts = max(1, math.ceil(max(total, n_bytes / TOKEN_BYTES) / PART_TOKENS))
    segments = stored(build_filter(texts, parts).unionByName(counts_by_part(vocabulary, parts), allowMissingColumns=True), "segments")

    def score(rows: pa.Table, steps: pa.Table) -> pa.Table:
        token, first = _tokens_of(rows["_bytes"])
        single, pair = (np.unique(g, return_inverse=True)[1] for g in _grams(token, first))
        steps = steps.sort_by("part")
        alone, together = (level_counts()[np.frombuffer(_joined(steps[c]), np.uint8)] for c in ("alone", "together"))
        alone, together, exact = alone[single], together[pair], np.frombuffer(_joined(steps["times"]), np.int64)[single]
        history = np.roll(alone, 1)  # before a text's first token stands the end of another
        chance = (np.minimum(together, history) + PRIOR * (alone + 1) / size) / (history + PRIOR)
        return pa.table({
            "_key": rows["_key"],
            "_tokens": np.diff(first, append=len(token)),
            "_known": np.add.reduceat(exact > 0, first, dtype=np.int64),
            "_base": np.add.reduceat(np.log10(exact + 1.0), first),
            "_score": np.add.reduceat(np.log10(chance), first),
        })

    kind = docs.schema[key].dataType.simpleString()
    n_runs = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(n_bytes / SCORED_BYTES))
    run = F.pmod(F.xxhash64(key, text), F.lit(n_runs)).cast("long")
    runs = docs.select(run.alias("_run"), F.col(key).alias("_key"), bytes_of(F.col(text)).alias("_bytes"))
    schema = f"_key {kind}, _tokens long, _known long, _base double, _score double"
    levels = gram_levels(runs, segments, parts)
    scored = runs.groupBy("_run").cogroup(levels.groupBy("run")).applyInArrow(score, schema)
    return scored.select(
        F.col("_key").alias(key),
        F.col("_tokens").alias("n_tokens"),
        F.col("_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("_base") - F.col("_tokens") * math.log10(size)).alias("base_score"),
        F.col("_score").alias("score"),
    )
