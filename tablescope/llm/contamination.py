"""Find benchmark items inside documents, as wholes or lightly edited.

Texts are read as lower-case words, and compared by their runs of five words. A window of a
document holds as many words as the item it is compared with. The steps are:

1. Runs that occur in some item are marked in the documents. A window can only be similar to
   an item if four fifths of its runs are marked, and of overlapping windows one that begins
   with a marked run is at least as similar; so only such windows go on.
2. Each window and item gets a 64-bit SimHash of its runs. Cut into 4 blocks, two fingerprints
   within 15 bits of each other have a block with at most 3 wrong bits. Items are listed under
   every block value within 3 bits of theirs, so that an equality join on blocks finds all
   pairs within that radius, and one in 25 of unrelated pairs. Pairs that meet go on up to 23
   wrong bits; so at least 99.6 % of the pairs just at the similarity are found, and more above it.
3. The pairs are verified on the runs themselves: the sum of the smaller weights over the sum
   of the larger, where a run weighs as much as it occurs.

Defined cases: missing or empty texts and items of under five words match nothing; an item that
is repeated under one number counts once; repeated documents each get the result of their text;
a document without an id is reported without one; further columns don't matter.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.common import ascii_lower, documents, let, small_side, text_key, words
from tablescope.session import materialise
from tablescope.sources.tables import read_table

RUN = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, BLOCK_ERRORS = 4, 16, 3
#: Pairs that meet in a block are verified if their fingerprints differ in at most so many bits.
DISTANCE = 23


def runs(tokens: Column) -> Column:
    """Hashes of all runs of five words, in order."""

    def hashed(t: Column) -> Column:
        last = F.size(t) - RUN + 1
        each = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(t, i, RUN)))
        return F.when(last > 0, each).otherwise(F.array().cast("array<long>"))

    return let(tokens, hashed)


def weighted(hashes: Column) -> Column:
    """Tell repeated runs apart by number, so that set operations count their weights."""
    numbered = lambda ordered: F.transform(ordered, lambda h, i: F.xxhash64(h, i - F.array_position(ordered, h)))
    return let(F.array_sort(hashes), numbered)


def fingerprint(hashes: Column) -> Column:
    """SimHash: each bit is what most runs have there; ties give 0."""
    half = F.size(hashes) / 2

    def bit(i: int) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.shiftrightunsigned(h, i).bitwiseAND(F.lit(1)).cast("int"))
        return F.shiftleft((ones > half).cast("long"), i)

    bits = bit(0)
    for i in range(1, 64):
        bits = bits.bitwiseOR(bit(i))
    return bits


def blocks(mark: Column) -> Column:
    """The fingerprint's blocks, numbered."""
    return F.array(*(
        F.struct(F.lit(b).alias("block"), F.shiftrightunsigned(mark, b * BLOCK_BITS).bitwiseAND(F.lit(2**BLOCK_BITS - 1)).alias("value"))
        for b in range(BLOCKS)
    ))


def _benchmark_items(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select("item_id", words(ascii_lower(F.col("text"))).alias("tokens"))
    items = items.select("item_id", F.size("tokens").alias("length"), runs(F.col("tokens")).alias("item_runs"))
    return materialise(items.where(F.size("item_runs") > 0).distinct())


def _marked_windows(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Windows that could reach the similarity: text_key, length, start, window_runs."""
    needed = F.ceil(SIMILARITY * (F.col("length") - RUN + 1)).cast("int")
    item_runs = small_side(materialise(items.select(F.explode("item_runs").alias("run"), "length").distinct()))
    marked = texts.select("text_key", F.posexplode(runs(words(ascii_lower(F.col("text"))))).alias("place", "run")).join(item_runs, "run")
    places = F.array_sort(F.collect_set("place"))
    # a window has enough marked runs if the last one needed lies within it
    dense = lambda at, i: F.get(F.col("places"), i + needed - 1) <= at + F.col("length") - RUN
    starts = (
        marked.groupBy("text_key", "length")
        .agg(places.alias("places"))
        .select("text_key", "length", F.filter("places", dense).alias("starts"))
        .where(F.size("starts") > 0)
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("length", "starts")).alias("sizes"))
    )
    starts = small_side(materialise(starts))
    found = texts.join(starts, "text_key").dropDuplicates(["text_key"])
    found = found.select("text_key", "sizes", runs(words(ascii_lower(F.col("text")))).alias("runs"))
    sized = found.select("text_key", "runs", F.explode("sizes").alias("of"))
    windows = sized.select("text_key", "runs", "of.length", F.explode("of.starts").alias("start"))
    return windows.select(
        "text_key", "length", "start", F.expr(f"slice(runs, start + 1, length - {RUN} + 1)").alias("window_runs")
    )


def _similar_windows(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a different window and an item that reach the similarity: window_key, item_id, similarity."""
    different = windows.select("window_key", "length", "window_runs").dropDuplicates(["window_key"])
    different = materialise(different.withColumn("mark", fingerprint(F.col("window_runs"))))
    errors = [sum(1 << b for b in wrong) for n in range(BLOCK_ERRORS + 1) for wrong in combinations(range(BLOCK_BITS), n)]
    listed = (
        items.withColumn("item_mark", fingerprint(F.col("item_runs")))
        .select("item_id", "length", "item_mark", F.explode(blocks(F.col("item_mark"))).alias("at"))
        .select("item_id", "length", "item_mark", "at.block", "at.value", F.explode(F.array(*map(F.lit, errors))).alias("error"))
        .select("item_id", "length", "item_mark", "block", F.col("value").bitwiseXOR(F.col("error")).alias("value"))
    )
    near = (
        different.select("window_key", "length", "mark", F.explode(blocks(F.col("mark"))).alias("at"))
        .select("window_key", "length", "mark", "at.block", "at.value")
        .join(small_side(materialise(listed)), ["length", "block", "value"])
        .where(F.bit_count(F.col("mark").bitwiseXOR(F.col("item_mark"))) <= DISTANCE)
        .select("window_key", "item_id")
        .distinct()
    )
    both = near.join(different.select("window_key", "window_runs"), "window_key").join(items.select("item_id", "item_runs"), "item_id")
    both = both.select("window_key", "item_id", weighted(F.col("window_runs")).alias("a"), weighted(F.col("item_runs")).alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    similarity = shared / (F.size("a") + F.size("b") - shared)
    return both.select("window_key", "item_id", similarity.alias("similarity")).where(F.col("similarity") >= SIMILARITY)


def contaminated_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per different text and benchmark item that it holds.

    ``text_key`` (``text_key(text)``), ``item_id``, ``similarity`` of the best window and
    ``first_word``, where it begins.
    """
    items = _benchmark_items(benchmark)
    texts = docs.where("text is not null").select("text", text_key(F.col("text")).alias("text_key"))
    windows = materialise(_marked_windows(texts, items).withColumn("window_key", F.xxhash64("window_runs", "length")))
    matches = materialise(_similar_windows(windows, items))
    return (
        windows.select("text_key", "start", "window_key")
        .join(small_side(matches), "window_key")
        .groupBy("text_key", "item_id")
        .agg(F.max("similarity").alias("similarity"), F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("first_word"))
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = small_side(materialise(contaminated_texts(docs, benchmark).select("text_key").distinct()))
    kept = docs.select(F.struct("*").alias("document"), text_key(F.col("text")).alias("text_key"))
    return kept.join(found, "text_key", "left_anti").select("document.*")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents of the corpus hold which benchmark items."""
    docs = documents(spark, base_dir)
    found = small_side(materialise(contaminated_texts(docs, read_table(spark, base_dir, "benchmark"))))
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
    return keyed.join(found, "text_key").select("doc_id", "item_id", "similarity", "first_word")
