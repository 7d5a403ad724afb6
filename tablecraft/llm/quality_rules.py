"""Quality rules as a short-circuit cascade.

Every rule bounds one statistic of the text. What a rule costs and how many texts it turns away are
measured on a sample; the rules then run in order of texts rejected per second, and each sees only the
texts that all earlier ones let pass. The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm import statistics as S
from tablecraft.llm.words import Words, map_texts


class Rule(NamedTuple):
    """Texts pass if `low` <= `measure` <= `high`."""

    name: str
    measure: Callable[[Words], np.ndarray]
    low: float = -np.inf
    high: float = np.inf

    def passes(self, words: Words) -> np.ndarray:
        value = self.measure(words)
        return (value >= self.low) & (value <= self.high)


#: Junk is told by its form: symbols or shouting between words, endless repetition, and lists of
#: fragments. The bounds lie well outside what prose with addresses, numbers or quotations reaches.
RULES = [
    Rule("symbols", S.per(S.n_symbols, S.n_words), high=0.25),
    Rule("punctuation", S.per(S.bytes_of_class(S.PUNCTUATION), S.n_words), high=1.0),
    Rule("capitals", S.per(S.bytes_of_class(S.UPPER), S.bytes_of_class(S.LETTER)), high=0.5),
    Rule("word length", S.per(S.word_chars, S.n_words), low=2.5, high=12),
    Rule("repeated lines", S.per(S.n_dup_lines, S.n_lines), high=0.4),
    Rule("variety", S.per(S.fresh_words, S.n_words), low=0.25),
]


def rule_order(docs: DataFrame, text: str, rules: list[Rule], fraction: float = 0.01, most: int = 2000) -> list[Rule]:
    """The rules by texts rejected per second on a sample of at most `most` rows; as given if it is empty."""

    def measure(words: Words, _) -> dict:
        spent, rejected = [], []
        for rule in rules:
            fresh = Words(words.data, words.offsets)
            began = time.perf_counter()
            rejected.append(int((~rule.passes(fresh)).sum()))
            spent.append(time.perf_counter() - began)
        return {"rule": np.arange(len(rules)), "rejected": np.array(rejected), "spent": np.array(spent)}

    sample = docs.sample(fraction, seed=1).limit(most)
    told = map_texts(sample, text, [], "rule long, rejected long, spent double", measure).groupBy("rule").agg(
        (F.sum("rejected") / F.sum("spent")).alias("gain")
    )
    gains = {r.rule: r.gain for r in told.collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gains.get(i, 0))]


def judge_quality(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    rules: list[Rule] | None = None,
    least_words: int = 20,
    most_repeated: int = 30,
) -> DataFrame:
    """Basic counts of every text and whether it is kept.

    Returns `key`, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words` (words in
    8-word windows found twice or more), `base_failed` (under `least_words` words, or over
    `most_repeated` percent of them repeated) and `kept`, which also asks for every rule of the cascade.
    Null and empty texts have no words and fail. Only texts that pass the basic test enter the cascade.
    """
    ordered = rule_order(docs, text, RULES if rules is None else rules)

    def judge(words: Words, rows) -> dict:
        counts = {f.__name__: f(words) for f in (S.n_words, S.word_chars, S.n_symbols, S.n_dup_lines, S.n_repeat_words)}
        n = counts["n_words"]
        failed = (n < least_words) | (100 * counts["n_repeat_words"] > most_repeated * n)
        left = ~failed
        for rule in ordered:
            if not left.any():
                break
            left[left] = rule.passes(words.take(left))
        return {key: rows.column(0), **counts, "base_failed": failed, "kept": left}

    kind = docs.schema[key].dataType.simpleString()
    longs = ", ".join(f"{name} long" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    return map_texts(docs, text, [key], f"`{key}` {kind}, {longs}, base_failed boolean, kept boolean", judge)
