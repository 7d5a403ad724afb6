"""A quality classifier made of readable rules.

Shallow trees are grown on statistics of the labelled texts. Every path from a root is a rule, a
conjunction of bounds on statistics; a lasso logistic regression over the rules keeps the few that
matter. The result is one Spark column expression, which scores any number of texts without the model.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.statistics import FEATURES
from tablecraft.llm.tables import stored
from tablecraft.llm.words import map_texts


class Bound(NamedTuple):
    """One step of a path: a statistic at most (or above) a threshold."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold


Rule = frozenset[Bound]


class RuleModel(NamedTuple):
    """Weighted rules; the score is the logistic function of the sum of those that hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = reduce(lambda a, b: a + b, (F.when(holds(r), w).otherwise(0.0) for r, w in self.weights.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))

    def __str__(self) -> str:
        lines = [
            f"{w:+.3f}  " + " and ".join(f"{b.feature} {'>' if b.above else '<='} {b.threshold:.4g}" for b in sorted(r))
            for r, w in sorted(self.weights.items(), key=lambda x: -abs(x[1]))
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (b.column() for b in sorted(rule)))


def text_statistics(docs: DataFrame, key: str, text: str) -> DataFrame:
    """`key` and the statistics in FEATURES of every whole text; a null text counts as empty."""
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, " + ", ".join(f"{name} double" for name in FEATURES)
    return map_texts(
        docs, text, [key], schema,
        lambda words, rows: {key: rows.column(0), **{name: f(words).astype("float64") for name, f in FEATURES.items()}},
    )


def _paths(node, names: list[str], path: tuple[Bound, ...] = ()) -> list[Rule]:
    """The path to every node below a tree's root."""
    found = [_tightest(path)] if path else []
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        name, threshold = names[split.featureIndex()], split.threshold()
        found += _paths(node.leftChild(), names, (*path, Bound(name, False, threshold)))
        found += _paths(node.rightChild(), names, (*path, Bound(name, True, threshold)))
    return found


def _tightest(path: tuple[Bound, ...]) -> Rule:
    bounds: dict[tuple[str, bool], float] = {}
    for b in path:
        pick = max if b.above else min
        bounds[b.feature, b.above] = pick(b.threshold, bounds.get((b.feature, b.above), b.threshold))
    return frozenset(Bound(f, above, t) for (f, above), t in bounds.items())


def fit_rules(labelled: DataFrame, label: str = "label", trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fits the rules to rows that hold the statistics and a 0/1 label.

    With one kind of label only, every text scores near it; with no rows at all, one half.
    """
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    if len(counts) < 2:
        share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
        return RuleModel(math.log(share / (1 - share)), {})
    names = list(FEATURES)
    rows = VectorAssembler(inputCols=names, outputCol="_statistics").transform(labelled)
    forest = RandomForestClassifier(
        labelCol=label, featuresCol="_statistics", numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=5
    ).fit(rows)
    rules = sorted({p for tree in forest.trees for p in _paths(tree._call_java("rootNode"), names)}, key=sorted)
    truth = labelled.select(label, *[holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="_rules").transform(truth)
    lasso = LogisticRegression(
        labelCol=label, featuresCol="_rules", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60
    ).fit(held.select(label, "_rules"))
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients.toArray()) if abs(w) > 1e-6}
    return RuleModel(float(lasso.intercept), weights)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    most_labelled: int = 20_000,
    threshold: float = 0.3,
) -> DataFrame:
    """Scores every text by rules learned from `labels` (`key`, `label`).

    Returns `key`, `score` (0 to 1, higher where label 1 is likelier) and `predicted` (1 from `threshold`
    on). Rules are fitted to at most `most_labelled` labelled texts, picked by a hash of the key; null
    labels are left out. Null and empty texts are scored like any other, by statistics that are all 0.
    """
    facts = stored(text_statistics(docs, key, text), "statistics")
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("_labelled"), F.col(label).cast("double").alias("label"))
    sample = facts.join(known, F.col(key) == F.col("_labelled")).orderBy(F.xxhash64(key), key).limit(most_labelled)
    model = fit_rules(stored(sample.select("label", *FEATURES), "labelled"))
    return facts.select(key, model.score().alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
