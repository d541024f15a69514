"""Rank documents for search items by the words they share.

Every item is compared with all documents by matrix products. Items come in tiles with a compact
vocabulary of their own, documents in tiles of what each word contributes to them, and one product
of two tiles gives the scores of all their pairs. Scores are whole numbers; a tile is split until
no sum in it can reach 2**53, so products of doubles are exact.

Only the best documents of a task leave it. The best of all tasks are found in two steps, so that
no task gathers them from the whole corpus at once. Among equal scores the smaller id is first.

Item words have a size bound: larger sets of items are ranked block by block.

Defined cases: texts without a word match nothing; texts that share an item's id make one item,
exact repeats counting once; documents without an id count in the corpus statistics but aren't
listed; documents that repeat are listed as often.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablescope.llm.common import documents
from tablescope.llm.tokens import groups, read_words, slices
from tablescope.session import materialise
from tablescope.sources.tables import read_table

#: Different words of an item, summed over the items that are ranked at once, about.
BLOCK_TERMS = 2_000_000
ITEM_TILE, DOCUMENT_TILE = 64, 512
#: No word contributes more than this to a document, before its weight.
MOST_IMPACT = 1_000_000
#: Parts that a task's best documents are dealt to before the last choice.
PARTS = 64

#: Words are runs of ASCII letters, digits and characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in slices(batch.column("text")):
            found = read_words(texts, _BETWEEN)
            items = batch.column("item_id").take(pa.array(np.repeat(np.arange(len(texts)), np.diff(found.of_text)) + row))
            yield pa.RecordBatch.from_arrays([items, pa.array(found.hashes.view(np.int64))], ["item_id", "term"])


class Matches(NamedTuple):
    """Which terms stand in which texts, and how often."""

    text: np.ndarray
    term: np.ndarray
    times: np.ndarray
    #: The number of words of every text.
    sizes: np.ndarray


def _matches(texts: pa.Array, terms: np.ndarray) -> Matches:
    found = read_words(texts, _BETWEEN)
    sizes = np.diff(found.of_text)
    at = np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)
    hit = terms[at] == found.hashes
    pairs, times = np.unique(np.repeat(np.arange(len(sizes)), sizes)[hit] * len(terms) + at[hit], return_counts=True)
    return Matches(*np.divmod(pairs, len(terms)), times, sizes)


def _statistics(terms: np.ndarray):
    """In how many of a task's texts each term stands; then the number of texts with words, and of words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for _, texts in slices(batch.column("text")):
                found = _matches(texts, terms)
                counts[:-2] += np.bincount(found.term, minlength=len(terms))
                counts[-2:] += np.count_nonzero(found.sizes), found.sizes.sum()
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["place", "n"])

    return read


class Best:
    """The best documents of each item so far."""

    def __init__(self, items: int, most: int):
        self.most = most
        self.least = np.ones(items, np.int64)  # what a document must reach
        self.rows = np.empty((3, 0), np.int64)
        self.new: list[np.ndarray] = []

    def add(self, items: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.new.append(np.stack([items, scores, ids]))

    def choose(self) -> None:
        rows = np.concatenate([self.rows, *self.new], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        bounds = groups(rows[0])
        place = np.arange(rows.shape[1]) - np.repeat(bounds[:-1], np.diff(bounds))
        last = rows[:, place == self.most - 1]
        self.least[last[0]] = last[1]  # an equal score with a smaller id may still come
        self.rows, self.new = rows[:, place < self.most], []


def exact_parts(weights: np.ndarray, first: int = 0) -> Iterator[tuple[int, np.ndarray]]:
    """Split a matrix of items and terms so that no score of a part can reach 2**53; gives each part's first term."""
    if weights.sum(1).max(initial=0) < 2**53 // MOST_IMPACT:
        yield first, weights.astype(np.float64)
    elif weights.shape[1] > 1:
        middle = weights.shape[1] // 2
        yield from exact_parts(weights[:, :middle], first)
        yield from exact_parts(weights[:, middle:], first + middle)
    else:
        yield from exact_parts(weights // 2, first)
        yield from exact_parts(weights - weights // 2, first)


class Tile(NamedTuple):
    """Some items, the terms in them, and the weights in parts that give exact sums."""

    items: slice
    terms: np.ndarray
    parts: list[tuple[int, np.ndarray]]

    def scores(self, documents: int, text: np.ndarray, term: np.ndarray, impact: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        own = self.terms[at] == term
        impacts = np.zeros((len(self.terms), documents))
        impacts[at[own], text[own]] = impact[own]
        return sum((weights @ impacts[first : first + weights.shape[1]]).astype(np.int64) for first, weights in self.parts)


def _tiles(item: np.ndarray, term: np.ndarray, weight: np.ndarray) -> list[Tile]:
    """Deal items, which are numbered and sorted, out to tiles."""
    tiles = []
    for first in range(0, int(item.max(initial=-1)) + 1, ITEM_TILE):
        lo, hi = np.searchsorted(item, [first, first + ITEM_TILE])
        terms, column = np.unique(term[lo:hi], return_inverse=True)
        weights = np.zeros((ITEM_TILE, len(terms)), np.int64)
        weights[item[lo:hi] - first, column] = weight[lo:hi]
        tiles.append(Tile(slice(first, first + ITEM_TILE), terms, list(exact_parts(weights))))
    return tiles


def _rank(item_ids: pa.Array, item: np.ndarray, term: np.ndarray, weight: np.ndarray, terms: np.ndarray, texts_in_all: int, words_in_all: int, most: int):
    """The best documents of a task for each item."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, best = _tiles(item, term, weight), Best(len(item_ids), most)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, texts in slices(batch.column("text")):
                found = _matches(texts, terms)
                length = 75 + 25 * found.sizes * texts_in_all // words_in_all
                impact = 1_000_000_000 * found.times // (1000 * found.times + 12 * length[found.text])
                for first in range(0, len(texts), DOCUMENT_TILE):
                    lo, hi = np.searchsorted(found.text, [first, first + DOCUMENT_TILE])
                    n = min(DOCUMENT_TILE, len(texts) - first)
                    for tile in tiles if hi > lo else ():
                        scores = tile.scores(n, found.text[lo:hi] - first, found.term[lo:hi], impact[lo:hi])
                        least = best.least[tile.items]
                        of, doc = np.nonzero(scores[: len(least)] >= least[:, None])
                        best.add(of + tile.items.start, ids[row + first + doc], scores[of, doc])
                    best.choose()
        of, scores, docs = best.rows
        yield pa.RecordBatch.from_arrays([item_ids.take(pa.array(of)), pa.array(docs), pa.array(scores)], ["item_id", "doc_id", "score"])

    return read


def _ranked_block(docs: DataFrame, terms: DataFrame, most: int) -> DataFrame:
    """The best documents of every task for the items of a block, from their terms."""
    table = terms.orderBy("item_id", "term").toArrow().combine_chunks()
    item_ids = table["item_id"].combine_chunks()
    coded = item_ids.dictionary_encode("encode")
    item = coded.indices.to_numpy()
    vocabulary, term = np.unique(table["term"].to_numpy().view(np.uint64), return_inverse=True)
    counted = docs.select("text").mapInArrow(_statistics(vocabulary), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary) + 2, np.int64)
    counts[counted["place"].to_numpy()] = counted["n"].to_numpy()
    texts_in_all, words_in_all = map(int, counts[-2:])
    weights = np.array([math.floor(1000 * math.log((2 * texts_in_all + 2) / (2 * df + 1))) for df in counts[:-2].tolist()])
    weight = weights[term] * table["n"].to_numpy()
    schema = StructType([terms.schema["item_id"], StructField("doc_id", LongType()), StructField("score", LongType())])
    rank = _rank(coded.dictionary, item, term, weight, vocabulary, texts_in_all, max(words_in_all, 1), most)
    return docs.where("doc_id is not null").mapInArrow(rank, schema)


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A word counts for more if it is rare in the corpus, if it is frequent in the document, and if
    the document is short; a document's score sums this over the item's words, repeats included.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select("item_id", "text").where("text is not null").distinct()
    terms = items.mapInArrow(_item_terms, StructType([items.schema["item_id"], StructField("term", LongType())]))
    terms = materialise(terms.groupBy("item_id", "term").agg(F.count("*").alias("n")))
    blocks = math.ceil(terms.count() / BLOCK_TERMS)
    found = docs.sparkSession.createDataFrame([], StructType([items.schema["item_id"], StructField("doc_id", LongType()), StructField("score", LongType())]))
    for block in range(blocks):
        found = found.unionByName(_ranked_block(docs, terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), most))
    order = [F.desc("score"), "doc_id"]
    for of in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*of).orderBy(*order))).where(F.col("rank") <= most)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents of the corpus that fit each benchmark item best."""
    return ranked_documents(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
