"""Tell the language of texts by string kernels.

The blended-spectrum presence kernel of two texts is the number of runs of one to four letters
that both hold, divided by the geometric mean of what each holds. A bounded set of landmark texts
spans the kernel space (Nyström's method), and one ridge regression per language against the rest
is fitted there. Since the kernel is an inner product of presence vectors, the landmarks and the
regressions multiply out to one weight per run and language, and a batch of texts is scored by one
matrix product of whole texts' presence vectors.

Runs are taken over the bytes of lower-case words, with all that is no letter as blank.

Defined cases: missing texts and texts without a letter are ``und`` with score 0; so is every text
if no language is known to learn from; repeated rows score alike; further columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.llm.common import documents, held_out, per_text, small_side
from tablescope.llm.tokens import NOT_LETTER, slices
from tablescope.session import materialise

#: Length of the longest run, and bits of a run's hash.
LONGEST, BITS = 4, 14
#: Texts to learn from over all languages, and how many of them are landmarks.
SAMPLE_TEXTS, LANDMARKS, RIDGE = 4_000, 400, 1e-3
#: Texts in one matrix product.
TOGETHER = 256

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[65:91] += 32
_LETTERS[NOT_LETTER] = 32


class Model(NamedTuple):
    languages: list[str]
    #: One row per hashed run, one column per language.
    weights: np.ndarray
    bias: np.ndarray


def presence(texts: pa.Array) -> Iterator[np.ndarray]:
    """Which runs each text holds, for up to ``TOGETHER`` texts at a time."""
    for _, part in slices(texts):
        bounds = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        for first in range(0, len(part), TOGETHER):
            edges = bounds[first : first + TOGETHER + 1]
            n = len(edges) - 1
            found = np.zeros(n << BITS, bool)
            if edges[-1] > edges[0]:
                letters = _LETTERS[np.frombuffer(part.buffers()[2], np.uint8)[edges[0] : edges[-1]]]
                text = np.repeat(np.arange(n, dtype=np.int64) << BITS, np.diff(edges))
                run, single = letters, None
                for length in range(1, min(LONGEST, len(letters)) + 1):
                    if length > 1:
                        run = run[:-1] << np.uint32(8) | letters[length - 1 :]
                    hashes = (run ^ np.uint32(length * 0x1F351F35 & 0xFFFFFFFF)) * np.uint32(0x9E3779B1)
                    at = text[: len(run)] + (hashes >> np.uint32(32 - BITS))
                    single = at if single is None else single
                    # a run that would leave its text stands for its first letter alone
                    across = (edges[1:-1, None] - edges[0] - np.arange(1, length)).ravel()
                    across = across[(across >= 0) & (across < len(at))]
                    at[across] = single[across]
                    found[at] = True
            yield found.reshape(n, 1 << BITS)


def _unit_rows(found: np.ndarray) -> np.ndarray:
    return found.astype(np.float32) / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1)).astype(np.float32)


def _packed(texts: pa.Array) -> list[pa.Array]:
    return [pa.array([bits.tobytes() for found in presence(texts) for bits in np.packbits(found, axis=1)], pa.binary())]


def has_letter(text: Column) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def _sample(docs: DataFrame) -> DataFrame:
    """Texts of each language in equal number, chosen by hash; rare languages give all they have."""
    known = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")) & has_letter(F.col("text")))
    known = known.select(F.col("lang").cast("string").alias("lang"), "text", F.xxhash64("text").alias("place"))
    counts = materialise(known.groupBy("lang").agg(F.count("*").alias("texts")))
    each = max(1, SAMPLE_TEXTS // max(counts.count(), 1))
    # twice the number wanted comes through by hash, and the first of those are taken
    share = F.pmod("place", F.lit(1_000_003)) / 1_000_003
    likely = known.join(small_side(counts), "lang").where(share * F.col("texts") <= 2 * each + 20)
    first = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    return likely.withColumn("first", first).where(F.col("first") <= each).select("lang", "first", "text")


def fit_ridge(kernel: np.ndarray, landmarks: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ridge regressions in the space that the landmarks span: coefficients per landmark, and biases.

    ``kernel`` holds texts by landmarks, ``landmarks`` landmarks by landmarks.
    """
    values, vectors = np.linalg.eigh(landmarks)
    good = values > 1e-6 * values[-1]
    whiten = vectors[:, good] / np.sqrt(values[good])
    space = kernel @ whiten
    middle, rate = space.mean(0), targets.mean(0)
    centred = space - middle
    left = centred.T @ centred + RIDGE * len(space) * np.eye(space.shape[1])
    fitted = np.linalg.solve(left, centred.T @ (targets - rate))
    return whiten @ fitted, rate - middle @ fitted


def train(docs: DataFrame) -> Model:
    """Learn the languages that occur in ``lang`` from up to ``SAMPLE_TEXTS`` texts outside the held-out fold."""
    rows = per_text(_sample(docs), _packed, "runs binary").orderBy("first", "lang").toPandas()
    if not len(rows):
        return Model([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0))
    languages = sorted(rows["lang"].unique())
    bits = np.frombuffer(b"".join(rows["runs"]), np.uint8).reshape(len(rows), -1)
    landmarks = _unit_rows(np.unpackbits(bits[:LANDMARKS], axis=1))
    kernel = np.concatenate([_unit_rows(np.unpackbits(b, axis=1)) @ landmarks.T for b in np.array_split(bits, len(bits) // TOGETHER + 1)])
    targets = (rows["lang"].to_numpy()[:, None] == np.array(languages, object)).astype(float)
    coefficients, bias = fit_ridge(kernel.astype(float), kernel[: len(landmarks)].astype(float), targets)
    return Model(languages, (landmarks.T @ coefficients).astype(np.float32), bias)


def _predict(model: Model):
    def read(texts: pa.Array) -> list[pa.Array]:
        scores = [_unit_rows(found) @ model.weights + model.bias for found in presence(texts)]
        scores = np.concatenate([*scores, np.empty((0, len(model.languages)))])
        best = scores.argmax(1)
        return [pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(np.clip(scores.max(1), 0.0, 1.0).astype(float))]

    return read


def languages(rows: DataFrame, model: Model) -> DataFrame:
    """Replace ``text`` by its language ``lang_pred`` and a ``score`` from 0 to 1."""
    if not model.languages:
        return rows.drop("text").withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    legible = rows.withColumn("legible", has_letter(F.col("text")))
    found = per_text(legible, _predict(model), "lang_pred string, score double")
    return found.withColumns({
        "lang_pred": F.when(F.col("legible"), F.col("lang_pred")).otherwise("und"),
        "score": F.when(F.col("legible"), F.col("score")).otherwise(0.0),
    }).drop("legible")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document of the corpus."""
    docs = documents(spark, base_dir)
    found = languages(docs.select("doc_id", "text"), train(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
