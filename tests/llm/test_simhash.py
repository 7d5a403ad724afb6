"""SimHash fingerprints and groups against a brute-force version on small made-up texts."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablecraft.llm import simhash

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, _code string, fingerprint int"


def _fingerprint(text):
    words = WORD.findall((text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(codes, radius):
    """The smallest index connected with each code, by comparing all pairs."""
    label = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, j in combinations(range(len(codes)), 2):
            if label[i] != label[j] and (codes[i] ^ codes[j]).bit_count() <= radius:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return label


def _texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=n)) for n in [300] * 8 + [5, 4, 3, 2, 1] * 3]
    for text in texts[:8]:
        for _ in range(6):
            words = text.split(" ")
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    return texts + [None, "", " \n\t", texts[0].upper().replace("É", "é").replace("SS", "ß"), texts[1].replace(" ", "\t\n "), "ab " * 500, texts[2]]


def test_groups_equal_all_pairs(spark):
    texts = _texts()
    codes = [_fingerprint(t) for t in texts]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    want = {i: (f"{c:016x}", label) for i, (c, label) in enumerate(zip(codes, _groups(codes, 4), strict=True))}
    assert len({label for _, label in want.values()}) < len(set(codes)), "some different fingerprints should be linked"
    for crowd in (1000, 1):  # with 1, every shared bucket counts as crowded
        got = simhash.fingerprint_groups(docs, crowd=crowd).collect()
        assert len(got) == len(texts) and {r.doc_id: (r.fingerprint, r.component_id) for r in got} == want


def test_repeated_and_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e", "", 0), (1, "a b c d e", "", 0), (None, "A b c d e", "", 0), (None, "lone", "", 0)], SCHEMA)
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.fingerprint_groups(docs).collect())
    assert got == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert simhash.fingerprint_groups(docs.where("doc_id > 5")).count() == 0


def test_some_mask_misses_any_bits_within_the_radius():
    masks = simhash.covering_masks(2)
    assert all(any(not mask & (1 << a | 1 << b) for mask in masks) for a, b in combinations(range(64), 2))
    rng, masks = random.Random(1), simhash.covering_masks(4)
    differing = [sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(20_000)]
    assert all(any(not mask & bits for mask in masks) for bits in differing)


@pytest.mark.parametrize("crowd", [1000, 20])
def test_dense_fingerprints_are_all_connected(spark, crowd):
    rng = random.Random(2)
    unsigned = {sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5))) for _ in range(150)}
    codes = sorted(c - (c >> 63 << 64) for c in unsigned)
    df = spark.createDataFrame([(c,) for c in codes], "_code long")
    links = [(codes.index(r.a), codes.index(r.b)) for r in simhash.close_fingerprints(df, crowd=crowd).collect()]
    unsigned = [c % (1 << 64) for c in codes]
    label = list(range(len(codes)))
    for _ in codes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == _groups(unsigned, 4)
    with pytest.raises(ValueError, match="even"):
        simhash.close_fingerprints(df.where(F.lit(False)), radius=3)
