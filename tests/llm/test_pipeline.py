"""The whole corpus pipeline on made-up documents with missing, empty and repeated texts."""

import random
import tempfile

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
LABELS = "doc_id long, quality int, toxic int"


def _documents():
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(rng.choices(vocabulary, k=80)) + "." for _ in range(60)]
    texts += [texts[0].upper(), texts[1], texts[2] + " more", None, "", " \n", "!!! ### $$$"]
    return [(i, t, "en", None if i % 9 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]


@pytest.mark.parametrize("documents, labelled", [(_documents(), True), (_documents(), False), ([], False)], ids=["labels", "no labels", "no documents"])
def test_pipeline(spark, documents, labelled):
    folder = tempfile.mkdtemp(prefix="corpus-")
    labels = [(i, int(i < 60), 0) for i, *_ in documents if i % 2 or i > 60] if labelled else []
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*DOCUMENTS.replace(",", "").split()[::2], "token_ids", "n_tokens"]
    got = out.collect()
    kept = {r.doc_id for r in got}
    assert not kept & {63, 64, 65}, "texts without words have nothing to mix"
    assert len(kept & {0, 60}) < 2 and len(kept & {1, 61}) < 2 and len(kept & {2, 62}) < 2, "one of each group of copies stays at most"
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in got) and bool(got) == bool(documents)
