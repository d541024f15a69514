"""Remove passages that repeat across documents, sentence by sentence.

From every sentence a span runs on over as many sentences as it takes to reach 20 words, and
another runs back from it in the same way, so that the ends of a passage are covered like its
beginning. A sentence of 20 words or more is a span of its own. Spans are hashed on their
lower-case words and joined over the whole corpus. A sentence goes if a span covers it that also
occurs earlier, so each sentence stays where it first occurs. Earlier means a smaller document id, then an earlier place in the text.

A sentence ends with a word that ends in a stop, or with a line.

Defined cases: missing texts stay missing; passages of under 20 words are never repeats; rows
that repeat both id and text are one document and treated alike; documents without an id count
as the last ones; further columns are kept as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.common import documents, small_side
from tablescope.llm.tokens import Words, read_words, slices, span_hashes
from tablescope.session import materialise

SPAN_WORDS = 20

_STOP = np.isin(np.arange(256), [ord(c) for c in ".!?"])


def sentence_starts(found: Words) -> np.ndarray:
    """The first word of each sentence of a slice, with the number of words at the end."""
    if not len(found.hashes):
        return np.zeros(1, np.int64)
    lines = np.r_[0, np.cumsum(found.data == ord("\n"))]
    last = _STOP[found.data[found.ends - 1]]
    last[:-1] |= lines[found.begins[1:]] > lines[found.ends[:-1]]
    last[found.of_text[1:][found.of_text[1:] > 0] - 1] = True
    return np.r_[0, np.flatnonzero(last) + 1]


def _runs(starts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest spans on and back from each sentence: first sentence, the one after the last, and text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    each = np.arange(len(text))
    on = np.searchsorted(starts, starts[:-1] + SPAN_WORDS)
    back = np.searchsorted(starts, starts[1:] - SPAN_WORDS, "right") - 1
    ends, begins = on <= first[text + 1], back >= first[text]
    begins[begins] = on[back[begins]] != each[begins] + 1  # not the same span twice
    return np.r_[each[ends], back[begins]], np.r_[on[ends], each[begins] + 1], np.r_[text[ends], text[begins]]


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in slices(batch.column("text")):
            found = read_words(texts)
            starts = sentence_starts(found)
            first = np.searchsorted(starts, found.of_text)  # each text's first sentence
            at, end, text = _runs(starts, first)
            rows = pa.array(row + text)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(span_hashes(found.hashes, starts[at], starts[end]).view(np.int64)),
                    batch.column("doc_id").take(rows),
                    batch.column("text_key").take(rows),
                    pa.array((at - first[text]).astype(np.int32)),
                    pa.array((end - first[text]).astype(np.int32)),
                ],
                ["span", "doc_id", "text_key", "start", "end"],
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the sentences of ``covered`` out of each text; count them and their words."""
    for batch in batches:
        covered = batch.column("covered").to_pylist()
        texts, counts = [], []
        for row, part in slices(batch.column("text")):
            for i in range(len(part)):
                found = read_words(part.slice(i, 1))
                starts = sentence_starts(found)
                gone = np.zeros(len(starts) - 1, bool)
                for span in covered[row + i]:
                    gone[span["start"] : span["end"]] = True
                # a sentence takes the blanks after it along
                edges = np.r_[found.begins[starts[:-1]], len(found.data)]
                kept = [found.data[: edges[0]], *(found.data[edges[k] : edges[k + 1]] for k in np.flatnonzero(~gone))]
                texts.append(b"".join(k.tobytes() for k in kept).decode())
                counts.append((int(gone.sum()), int(np.diff(starts)[gone].sum())))
        columns = [batch.column(n) for n in ("doc_id", "text_key", "kept_in")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(texts, pa.string()), *(pa.array([c[k] for c in counts], pa.int64()) for k in (0, 1))],
            ["doc_id", "text_key", "kept_in", "text", "removed_sentences", "removed_words"],
        )


def _keyed(docs: DataFrame, *further: Column) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"), *further)


def shortened(docs: DataFrame) -> DataFrame:
    """The documents that lose sentences, once each.

    ``doc_id``, ``text_key``, ``text`` (what is left), ``removed_sentences``, ``removed_words``
    and ``kept_in``, the ids of the documents where the removed spans occur first.
    """
    texts = _keyed(docs).where("text is not null")
    spans = texts.mapInArrow(_spans, "span long, doc_id long, text_key long, start int, end int")
    place = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "text_key", "start")
    firsts = spans.groupBy("span").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = spans.join(firsts, "span").where(place != F.col("first"))
    covered = later.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "end")).alias("covered"), F.array_sort(F.collect_set("first.doc_id")).alias("kept_in")
    )
    covered = small_side(materialise(covered)).withColumnsRenamed({"doc_id": "of_doc", "text_key": "of_text"})
    losing = texts.join(covered, (F.col("text_key") == F.col("of_text")) & F.col("doc_id").eqNullSafe(F.col("of_doc")))
    return losing.select("doc_id", "text_key", "text", "covered", "kept_in").dropDuplicates(["doc_id", "text_key"]).mapInArrow(
        _cut, "doc_id long, text_key long, kept_in array<long>, text string, removed_sentences long, removed_words long"
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """All documents with all their columns, less the sentences that repeat earlier ones."""
    shorter = shortened(docs).select(
        F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"), F.col("text").alias("left_text")
    )
    whole = _keyed(docs, F.struct("*").alias("document"))
    same = (F.col("text_key") == F.col("of_text")) & F.col("doc_id").eqNullSafe(F.col("of_doc"))
    text = F.coalesce("left_text", "text")
    return whole.join(shorter, same, "left").select(F.col("document").withField("text", text).alias("document")).select("document.*")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of the corpus that hold passages of earlier ones, and what is left of them."""
    return shortened(documents(spark, base_dir)).drop("text_key")
