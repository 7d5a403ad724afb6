"""The Merkle manifest against trees built node by node in plain Python."""

import hashlib

from pyspark.sql import functions as F

from tablecraft.llm import merkle

SCHEMA = "doc_id long, source string, text string, proof_of string, root_note string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*fields):
    return _hash(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _tree(level):
    """The root over `level` and the siblings of each leaf on its way up."""
    places, proofs = list(range(len(level))), [""] * len(level)
    while len(level) > 1:
        for i, place in enumerate(places):
            run = place // 3 * 3
            proofs[i] += "".join(level[run:place] + level[place + 1 : run + 3])
            places[i] = place // 3
        level = [_hash(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], proofs


def _manifest(df):
    fields = [F.col(c) for c in ("doc_id", "source", "text")]
    records = df.withColumn("leaf", merkle.record_digest(*fields)).withColumn("copy", merkle.record_digest(fields[0], fields[1], F.translate("text", "\n", "")))
    built = merkle.build_manifest(records, "source", "doc_id", "leaf")
    return built.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof"),
        merkle.fold_proof(F.col("leaf"), F.col("proof")).alias("folded"), merkle.fold_proof(F.col("copy"), F.col("proof")).alias("altered"),
    )


def test_manifest_equals_trees_built_by_hand(spark):
    sources = [None] * 4 + ["é", "web", "Web", ""]  # the null source gets half of the rows and needs several blocks
    rows = [(i, sources[i % 8], None if i % 50 == 0 else f"text {i}\n" * (i % 3), "x", "y") for i in range(1700)]
    rows += [(5000, "lone", "é\n", "x", "y"), (7, "web", "repeated id", "x", "y"), (7, "web", "repeated id", "x", "y"), (None, "web", None, "x", "y")]
    groups = {}
    for doc_id, source, text, *_ in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, _leaf(doc_id, source, text)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([leaf for *_, leaf in sorted(groups[s])]) for s in names}
    root, upper = _tree([trees[s][0] for s in names])
    want = [
        (leaf, trees[s][0], root, _hash(proof, above), root)
        for s, above in zip(names, upper, strict=True)
        for (*_, leaf), proof in zip(sorted(groups[s]), trees[s][1], strict=True)
    ]
    got = _manifest(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(tuple(r)[1:6] for r in got) == sorted(want)
    texts = {r[0]: r[2] for r in rows}
    assert all((r.altered == r.root) == ("\n" not in (texts[r.doc_id] or "")) for r in got if r.doc_id not in (None, 7))


def test_single_record_and_no_records(spark):
    (only,) = _manifest(spark.createDataFrame([(1, None, None, "x", "y")], SCHEMA)).collect()
    assert only.leaf == only.subroot == only.root == only.folded and only.proof == _hash("")
    assert _manifest(spark.createDataFrame([], SCHEMA)).count() == 0
