"""Score documents for toxicity, and find the sentences that make them toxic.

Labels exist for whole documents only. Each sentence gets a probability from a logistic model of
its words and word beginnings, and a document is toxic if at least one of its sentences is: its
score is the noisy-or 1 - product(1 - p) over its sentences. The weights are fitted to document
labels through that formula, so that the model works out by itself which sentences are to blame.

Only words that are clearly more frequent in toxic documents count as evidence, and a sentence
without any has probability 0, whatever the length of the document.

Defined cases: missing and empty texts score 0; without labelled documents of both kinds all
documents score 0; repeated rows score alike; further columns don't matter.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablescope.llm.common import documents, held_out, labelled_sample, per_text
from tablescope.llm.tokens import NOT_LETTER, Words, beginnings, groups, read_words, slices
from tablescope.session import materialise
from tablescope.sources.tables import read_table

TOXIC_FROM = 0.3
#: Labelled documents to learn from, at most.
SAMPLE_DOCUMENTS = 20_000
#: Words and word beginnings that the model weighs, at most.
EVIDENCE = 4_096
STEPS, RATE, RIDGE = 400, 0.1, 1e-4

_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


class Model(NamedTuple):
    #: Sorted hashes of words and word beginnings, and their weights.
    keys: np.ndarray
    weights: np.ndarray
    bias: float


def _sentences(found: Words) -> np.ndarray:
    """The number of the sentence that each word belongs to; no sentence spans two texts."""
    if not len(found.begins):
        return found.begins
    stops = np.r_[0, np.cumsum(_ENDS[found.data])]
    first = np.zeros(len(found.begins), bool)
    first[1:] = stops[found.begins[1:]] > stops[found.ends[:-1]]
    first[found.of_text[:-1][np.diff(found.of_text) > 0]] = True
    return np.cumsum(first) - 1


def _evidence(found: Words) -> np.ndarray:
    """The hashes that stand for each word: itself and two of its beginnings."""
    return np.stack([found.hashes, beginnings(found, 4), beginnings(found, 6)])


def _count_evidence(batches):
    """In how many documents, and toxic ones, each hash occurs."""
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for row, texts in slices(batch.column("text")):
            found = read_words(texts, NOT_LETTER)
            of = np.repeat(np.arange(len(texts)), np.diff(found.of_text))
            hashes = _evidence(found)
            pairs = np.unique(np.stack([hashes.ravel(), np.tile(of, len(hashes)).astype(np.uint64)], 1), axis=0)
            bounds = groups(pairs[:, 0])[:-1]
            if len(bounds):
                toxic = np.add.reduceat(labels[row + pairs[:, 1].astype(np.int64)].astype(np.int64), bounds)
                columns = [pairs[bounds, 0].view(np.int64), np.diff(np.r_[bounds, len(pairs)]), toxic]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "n", "toxic"])


def _known(found: Words, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a sentence and a known key in it, once each."""
    sentences, pairs = _sentences(found), []
    for hashes in _evidence(found) if len(keys) else ():
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        hit = np.flatnonzero(keys[at] == hashes)
        pairs.append(sentences[hit] * len(keys) + at[hit])
    pairs = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.int64)
    return np.divmod(pairs, max(len(keys), 1))


def _text_of(found: Words) -> np.ndarray:
    """The text that each sentence belongs to."""
    sentences = _sentences(found)
    of = np.repeat(np.arange(len(found.of_text) - 1), np.diff(found.of_text))
    return of[groups(sentences)[:-1]]


def _training_rows(keys: np.ndarray):
    """For each text the known keys of its sentences, with the sentences numbered."""

    def read(texts: pa.Array) -> list[pa.Array]:
        rows = []
        for _, part in slices(texts):
            found = read_words(part, NOT_LETTER)
            sentences, known = _known(found, keys)
            bounds = np.searchsorted(_text_of(found)[sentences], np.arange(len(part) + 1))
            rows += [(sentences[a:b], known[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return [pa.array([r[k].tolist() for r in rows], pa.list_(pa.int64())) for k in (0, 1)]

    return read


def fit_noisy_or(labels: np.ndarray, text: np.ndarray, sentence: np.ndarray, known: np.ndarray, n_keys: int) -> tuple[np.ndarray, float]:
    """Weights and bias of the sentence model that make document scores fit their labels.

    ``text`` is the text of each sentence; ``sentence`` and ``known`` are the pairs of a sentence
    and a key in it. Adam's steps over all pairs at once.
    """
    values = np.r_[np.ones(n_keys), -2.0]
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        z = np.bincount(sentence, values[known], len(text)) + values[-1]
        clean = np.bincount(text, np.logaddexp(0, z), len(labels))  # -log of the chance that no sentence is toxic
        slope = np.where(labels == 1, -1 / np.maximum(np.expm1(np.minimum(clean, 500)), 1e-9), 1.0)
        by_sentence = slope[text] / (1 + np.exp(-z))
        gradient = np.r_[np.bincount(known, by_sentence[sentence], n_keys), by_sentence.sum()] / len(labels) + RIDGE * values
        mean += 0.1 * (gradient - mean)
        spread += 0.001 * (gradient**2 - spread)
        values -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return values[:-1], float(values[-1])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> Model:
    """Learn from up to ``SAMPLE_DOCUMENTS`` labelled documents outside the held-out fold."""
    sample = materialise(labelled_sample(docs, labels, label, SAMPLE_DOCUMENTS))
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < n:
        return Model(np.empty(0, np.uint64), np.empty(0), 0.0)
    share = toxic / n
    counted = sample.mapInArrow(_count_evidence, "key long, n long, toxic long").groupBy("key").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    surplus = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    best = counted.where("n >= 4").withColumn("surplus", surplus).where("surplus > 5").orderBy(F.desc("surplus"), "key").limit(EVIDENCE)
    keys = np.sort(np.array([r[0] for r in best.select("key").collect()], np.int64).view(np.uint64))
    rows = per_text(sample, _training_rows(keys), "sentences array<long>, known array<long>").where(F.size("known") > 0).toPandas()
    if not len(rows):
        return Model(keys, np.zeros(len(keys)), 0.0)
    text = np.repeat(np.arange(len(rows)), rows["known"].map(len))
    both = np.stack([text, np.concatenate(rows["sentences"])], 1)
    sentences, sentence = np.unique(both, axis=0, return_inverse=True)
    weights, bias = fit_noisy_or(rows["label"].to_numpy(), sentences[:, 0], sentence.ravel(), np.concatenate(rows["known"]), len(keys))
    return Model(keys, weights, bias)


def _score(model: Model):
    def read(texts: pa.Array) -> list[pa.Array]:
        scores, spans = [], []
        for _, part in slices(texts):
            found = read_words(part, NOT_LETTER)
            sentence, known = _known(found, model.keys)
            score, blamed = np.zeros(len(part)), [[] for _ in range(len(part))]
            if len(sentence):
                bounds = groups(sentence)[:-1]
                chance = 1 / (1 + np.exp(-np.add.reduceat(model.weights[known], bounds) - model.bias))
                hit = sentence[bounds]
                text = _text_of(found)[hit]
                score = -np.expm1(np.bincount(text, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(part)))
                words = groups(_sentences(found))
                inner = np.r_[0, np.cumsum((found.data & 0xC0) != 0x80)]  # characters before each byte
                text_start = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part)]
                text_start = inner[text_start - text_start[0]]
                for s, t, p in zip(hit, text, chance, strict=True):
                    if p >= TOXIC_FROM:
                        at = inner[[found.begins[words[s]], found.ends[words[s + 1] - 1]]] - text_start[t]
                        blamed[t].append({"start": int(at[0]), "end": int(at[1]), "score": float(p)})
            scores.append(score + 0.0)
            spans += blamed
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return [pa.array(np.concatenate([*scores, np.empty(0)])), pa.array(spans, kind)]

    return read


def toxicity(rows: DataFrame, model: Model) -> DataFrame:
    """Replace ``text`` by its ``score`` and the ``sentences`` that are toxic, as spans of characters."""
    return per_text(rows, _score(model), "score double, sentences array<struct<start:int,end:int,score:double>>")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    read = _score(train(docs, labels))

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:  # only the text leaves the JVM
        return read(texts)[0]

    return docs.where(score("text") < TOXIC_FROM)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document of the corpus, and its toxic sentences."""
    docs = documents(spark, base_dir)
    scored = toxicity(docs.select("doc_id", "text"), train(docs, read_table(spark, base_dir, "labels")))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"), "sentences")
