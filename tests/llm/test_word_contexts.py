"""The suffix tree over words against a plain version with dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablescope.llm import suffix_tree

END = None


def plain_chances(texts: list[list[str]]):
    """The chance of a word after the words before it, by the definition of the tree."""
    rows = [[END, *words, END] for words in texts]
    words = Counter(w for row in rows for w in row[1:])
    total, different = sum(words.values()), len(words)
    after: dict[tuple, Counter] = defaultdict(Counter)
    for row in rows:
        for k in range(1, suffix_tree.WORDS_BEFORE + 1):
            for i in range(k, len(row)):
                after[tuple(row[i - k : i])][row[i]] += 1
    stored: dict[tuple, bool] = {}

    def chance(context: tuple, word) -> float:
        if not context:
            return words[word] / (total + different + 1)
        if not is_stored(context):
            return chance(context[1:], word)
        seen = after[context]
        several = sum(n > 1 for n in seen.values())
        n = seen[word] if seen[word] > 1 else 0
        return (n + len(seen) * chance(context[1:], word)) / (seen.total() + several)

    def is_stored(context: tuple) -> bool:
        if after[context].total() < suffix_tree.LEAST_COUNT or context[1:] and not is_stored(context[1:]):
            return False
        if context not in stored:
            seen, gain = after[context], 0.0
            every = seen.total() + sum(n > 1 for n in seen.values())
            for word, n in seen.items():
                if n > 1:
                    gain += n * math.log(((n - 1 if n > 2 else 0) / chance(context[1:], word) + len(seen)) / (every - 1))
                else:
                    gain += math.log(max(len(seen) - 1, 0.5) / (every - 1))
            stored[context] = max(seen.values()) > 1 and gain >= suffix_tree.LEAST_GAIN
        return stored[context]

    return chance, stored


def sentences(seed: int, n: int) -> list[list[str]]:
    """Made-up texts whose words mostly follow each other in a fixed order, onwards or backwards."""
    pick = random.Random(seed)
    order = [f"w{i}" for i in range(40)]
    texts = []
    for _ in range(n):
        at, words, step = pick.randrange(40), [], pick.choice([1, -1])
        for _ in range(pick.randint(0, 30)):
            at = (at + step) % 40 if pick.random() < 0.8 else pick.randrange(40)
            words.append(order[at])
        texts.append(words)
    return texts


@pytest.mark.parametrize("frequent", [1 << 18, 20])
def test_scores_equal_the_plain_tree(spark, monkeypatch, frequent):
    monkeypatch.setattr(suffix_tree, "FREQUENT_RUNS", frequent)
    texts = sentences(1, 150)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    chance, stored = plain_chances(texts)
    found = {r["doc_id"]: r["score"] for r in suffix_tree.language_model_scores(docs, docs).collect()}
    for i, words in enumerate(texts):
        row = [END, *words, END]
        before = lambda at: tuple(row[max(0, at - suffix_tree.WORDS_BEFORE) : at])
        assert found[i] == pytest.approx(sum(math.log10(chance(before(at), row[at])) for at in range(1, len(row))), abs=1e-4)
    assert {len(c) for c, kept in stored.items() if kept} == {1, 2}


def test_looked_up_runs_travel_packed(spark, monkeypatch):
    """A run takes about the 12 bytes of its hash and spelling, not a row, and columns without gaps are kept."""
    monkeypatch.setattr(suffix_tree, "FREQUENT_RUNS", 20)
    texts = [" ".join(t) for t in sentences(5, 60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("even", F.col("doc_id").isNotNull())
    scored = suffix_tree.language_model_scores(docs, docs)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "explode" not in plan and "FlatMapCoGroupsInArrow" in plan
    found = {r["doc_id"]: r for r in scored.collect()}
    assert all(found[i]["even"] and found[i]["n_tokens"] == found[i]["n_known"] == len(t.split()) + 1 for i, t in enumerate(texts))


def test_many_shares_give_the_same_scores_in_one_row_per_pack(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "FREQUENT_RUNS", 20)
    texts = [" ".join(t) for t in sentences(6, 80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    scores = lambda: {r["doc_id"]: (r["n_known"], r["base_score"], r["score"]) for r in suffix_tree.language_model_scores(docs, docs).collect()}
    whole = scores()
    monkeypatch.setattr(suffix_tree, "LOOKUPS", 100)
    returned, add_weights = spark.sparkContext.accumulator(0), suffix_tree._add_weights

    def counted(asked, weights):
        found = add_weights(asked, weights)
        returned.add(len(found))
        return found

    monkeypatch.setattr(suffix_tree, "_add_weights", counted)
    assert scores() == {i: pytest.approx(own) for i, own in whole.items()}
    shares = sum(len(t.split()) + 1 for t in texts) // 100 + 1
    assert shares > 5 and returned.value <= len(texts) + shares


def test_the_order_of_words_matters(spark):
    training, held_out = sentences(2, 400), [t for t in sentences(3, 40) if len(t) > 9]
    shuffled = [random.Random(4).sample(t, len(t)) for t in held_out]
    frame = lambda texts: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in suffix_tree.language_model_scores(frame([*held_out, *shuffled]), frame(training)).collect()}
    n = len(held_out)
    assert all(found[i] > found[n + i] for i in range(n))
    assert sum(found[i] for i in range(n)) > 0.7 * sum(found[n + i] for i in range(n))
