"""Collocations against a brute-force version that counts every phrase in plain Python."""

import collections
import random
import re

import numpy as np
import pytest

from tablecraft.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def _expected(rows, support, top):
    counts, total = collections.Counter(), collections.Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= support}
    around = collections.Counter()
    for (lang, words), a in candidates.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                key = lang, words[i : i + size]
                around[key] = max(around[key], a)
    out = collections.defaultdict(list)
    for (lang, words), a in candidates.items():
        sides = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (lo + hi), k, lo, hi) for k, (lo, hi) in enumerate(sides))
        if 100 * around[lang, words] < 80 * a:
            out[lang].append((-score, -a, b" ".join(words), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["a", "B", "cc", "é", "ß", "d-d", "e'e", "ff", "g", "\x1ch"]
    phrases = ["New York City", "as well as the", "é B", "ff ff ff"]
    out = []
    for i in range(500):
        parts = [rng.choice(phrases if rng.random() < 0.3 else words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n", "!"]) for _ in range(30)]
        out.append((i, "".join(parts), rng.choice(["en", "en", "de", None, "und", ""]), "clash", 1))
    return out + [(1, None, "en", "", 0), (1, "", "xx", "", 0), (None, " \n,;", "yy", "", 0), (2, "ff " * 3000, None, "", 0), (2, "x" * 9000, "en", "", 0)]


def test_collocations_equal_brute_force(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    assert {tuple(r) for r in collocations.collocations(docs).collect()} == _expected(rows, 30, 2000)
    # many small parts, a filter so small that most phrases are marked, and fewer places than phrases
    for name, value in {"PART_BYTES": 1 << 12, "FILTER_BITS": 1 << 9}.items():
        monkeypatch.setattr(collocations, name, value)
    assert {tuple(r) for r in collocations.collocations(docs, support=7, top=9).collect()} == _expected(rows, 7, 9)


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_in_one_shard_are_no_candidates_below_the_support(spark):
    """Copies of a made-up text share a shard, where 12 reach the lowered support of 10."""
    def marked(shards):
        texts = spark.createDataFrame([("en", 1, s, bytearray(b"one two three")) for s in shards], "lang string, seed long, shard long, bytes binary")
        marks = collocations._Marks(1, 1 << 16, np.zeros(1 << 13, dtype=np.uint8))
        collocations._mine(texts, (1, 2), marks, 30)
        return int(np.unpackbits(marks.bits).sum())

    assert marked([0] * 12) == marked([0] * 20 + [1] * 9) == 0
    assert marked([0] * 30) == marked([0] * 11 + [1] * 10 + [2] * 9) == 5
