"""Score documents for quality by a sparse ensemble of rules.

Numpy counts a few statistics of each text. Shallow trees over them propose rules: every path from
a root to a node is a conjunction of comparisons. A logistic regression with a lasso penalty keeps
the few rules that matter, and these become one Spark column expression over the statistics, so a
score can be read, stored and run as SQL.

Defined cases: missing and empty texts are scored by their statistics, which are all 0; without
labelled documents of both kinds the score is the share of good documents, or 0.5 if there are
none; repeated rows score alike; further columns don't matter.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.common import documents, held_out, labelled_sample, per_text
from tablescope.llm.tokens import groups, mix, read_words, slices, span_hashes
from tablescope.session import materialise
from tablescope.sources.tables import read_table

GOOD_FROM = 0.7
#: Labelled documents to learn from, at most.
SAMPLE_DOCUMENTS = 20_000
TREES, DEPTH, LASSO = 20, 3, 0.002

STATISTICS = ("words", "word_length", "capitals", "symbols", "digits", "stops", "distinct_words", "distinct_runs", "word_lines")

_KINDS = np.zeros((4, 256), bool)
_KINDS[0, 65:91] = True  # capitals
_KINDS[1, [*range(33, 44), 45, 47, *range(58, 63), 64, *range(91, 97), *range(123, 127)]] = True  # symbols
_KINDS[2, 48:58] = True  # digits
_KINDS[3, [33, 46, 63]] = True  # stops


def _distinct(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """How many different values each text has."""
    tagged = mix(values + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(tagged)
    return np.bincount(text[order[groups(tagged[order])[:-1]]], minlength=n)


def statistics(texts: pa.Array) -> list[pa.Array]:
    """One column for each of ``STATISTICS``: shares of bytes or words, but for the first two."""
    found: list[np.ndarray] = [np.empty((len(STATISTICS), 0))]
    for _, part in slices(texts):
        words = read_words(part)
        n = len(part)
        bounds = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + n + 1] - np.frombuffer(part.buffers()[1], np.int64)[part.offset]
        count = np.diff(words.of_text)
        text = np.repeat(np.arange(n), count)
        letters = np.bincount(text, words.ends - words.begins, n)
        shares = [np.diff(np.r_[0, np.cumsum(kind[words.data])][bounds]) if len(words.data) else np.zeros(n) for kind in _KINDS]
        lines = np.diff(np.r_[0, np.cumsum(words.data == 10)][bounds]) if len(words.data) else np.zeros(n)
        inside = np.flatnonzero(np.arange(len(text)) + 3 <= words.of_text[text + 1]) if len(text) else text
        runs = span_hashes(words.hashes, inside, inside + 3)
        some = np.maximum(count, 1)
        found.append(np.stack([
            count, letters / some, *(s / np.maximum(letters, 1) for s in shares),
            _distinct(words.hashes, text, n) / some, (_distinct(runs, text[inside], n) + 1) / np.maximum(count - 1, 1), lines / some,
        ]))
    return [pa.array(column) for column in np.concatenate(found, axis=1).astype(float)]


class Rule(NamedTuple):
    weight: float
    #: Comparisons that must all hold: statistic, whether it must be at most the limit, limit.
    tests: tuple[tuple[str, bool, float], ...]


class Model(NamedTuple):
    bias: float
    rules: list[Rule]


def holds(tests: tuple[tuple[str, bool, float], ...]) -> Column:
    """Whether all comparisons hold, as 0.0 or 1.0."""
    met = F.lit(True)
    for name, at_most, limit in tests:
        met = met & ((F.col(name) <= limit) if at_most else (F.col(name) > limit))
    return met.cast("double")


def tree_paths(described: str) -> set[tuple[tuple[str, bool, float], ...]]:
    """The comparisons that lead to each node of a tree, given as Spark describes it."""
    paths, path = set(), []
    for indent, feature, sign, limit in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", described, re.M):
        path = [p for p in path if p[0] < len(indent)] + [(len(indent), (STATISTICS[int(feature)], sign == "<=", float(limit)))]
        paths.add(tuple(sorted(test for _, test in path)))
    return paths


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Model:
    """Learn from up to ``SAMPLE_DOCUMENTS`` labelled documents outside the held-out fold."""
    sample = per_text(labelled_sample(docs, labels, label, SAMPLE_DOCUMENTS), statistics, ", ".join(f"{s} double" for s in STATISTICS))
    sample = materialise(sample)
    n, good = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < good < n:
        return Model(float(np.log((good + 0.5) / (n - good + 0.5))) if n else 0.0, [])
    vectors = sample.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=1).fit(vectors)
    rules = sorted(set().union(*(tree_paths(tree.toDebugString) for tree in forest.trees)))
    if not rules:
        return Model(float(np.log(good / (n - good))), [])
    held = sample.select("label", array_to_vector(F.array(*map(holds, rules))).alias("features"))
    fitted = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=LASSO, standardization=False).fit(held)
    return Model(float(fitted.intercept), [Rule(float(w), r) for w, r in zip(fitted.coefficients.toArray(), rules, strict=True) if w])


def score(model: Model) -> Column:
    """The rules as one expression over the statistics: the chance that a text is good."""
    total = F.lit(model.bias)
    for rule in model.rules:
        total = total + F.lit(rule.weight) * holds(rule.tests)
    return 1 / (1 + F.exp(-total))


def quality(rows: DataFrame, model: Model) -> DataFrame:
    """Replace ``text`` by its ``statistics``, as one column, and its ``score``."""
    others = [c for c in rows.columns if c != "text"]
    kept = rows.select(F.struct(*others).alias("document"), "text")
    found = per_text(kept, statistics, ", ".join(f"{s} double" for s in STATISTICS))
    return found.select("document.*", F.struct(*STATISTICS).alias("statistics"), score(model).alias("score"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document of the corpus."""
    docs = documents(spark, base_dir)
    scored = quality(docs.select("doc_id", "text"), train(docs, read_table(spark, base_dir, "labels")))
    predicted = (F.col("score") >= GOOD_FROM).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"), "statistics")
