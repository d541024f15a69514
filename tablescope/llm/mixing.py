"""Mix document sources to target weights by weighted fair queueing.

Every document waits in its source's queue, in shuffled order. Its virtual finish time is
the source's tokens up to and including it, divided by the source's target; a source that
is due more than it has queues up again, up to a set number of passes. All queues are
served in order of finish time until the total budget is spent.

A queue is cut into ranges of the shuffled order, so that a source holding most of the
corpus is summed by many tasks; only the ranges' totals are summed in sequence.

Defined cases: a missing text has size 0 and is never taken; documents without a source form
one source, which sorts last; an empty table gives an empty mix; repeated rows count each on
their own; further columns of the input don't matter, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.llm.common import documents, small_side
from tablescope.session import materialise

#: Documents of one source that one task sums up in sequence, about.
RANGE_ROWS = 2_000
#: Ranges of finish time below 4 times the time at which all targets are met.
TIME_STEPS = 4096


def measure(docs: DataFrame, *further: str) -> DataFrame:
    """``doc_id``, ``source``, the size in words, the place in the shuffled order and further columns."""
    return docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("place"),
        *further,
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], passes: int) -> DataFrame:
    """One row per source: its number, size, documents and target.

    Sources in code-point order take the weights in turn and share the size of the corpus.
    No target exceeds ``passes`` times its source; the rest goes to the others by weight. With
    sources ordered by the level at which they fill up, the common level is the highest that
    any prefix of full sources leaves to the others.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    numbered = by_source.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    shared = numbered.withColumn("weight", turn).withColumn("most", F.col("source_size") * float(passes))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    since = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    return (
        shared.withColumn("level", left / F.sum("weight").over(since))
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_no", "source_size", "source_rows", "target")
    )


def _in_range(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Attach the source's figures and the range of the shuffled order that a row belongs to."""
    figures = sources.withColumnRenamed("source", "of_source")
    ranges = F.ceil(F.col("source_rows") / RANGE_ROWS)
    share = F.col("place") / F.lit(float(2**64)) + 0.5
    return rows.join(figures, F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
        "range", F.least(F.floor(share * ranges), ranges - 1)
    )


def _finish_times(rows: DataFrame, sources: DataFrame, offsets: DataFrame, passes: int) -> DataFrame:
    """Attach ``finish``, the finish time of the document in each pass over its source."""
    queue = Window.partitionBy("source_no", "range").orderBy("place", "size", "doc_id")
    served = F.col("offset") + F.sum("size").over(queue.rowsBetween(Window.unboundedPreceding, 0))
    return (
        _in_range(rows, sources)
        .join(offsets, ["source_no", "range"])
        .withColumn("served", served)
        .withColumn("finish", F.array(*((F.col("served") + F.col("source_size") * k) / F.col("target") for k in range(passes))))
    )


def _closing_time(queued: DataFrame, budget: int) -> float:
    """The finish time at which the budget is spent.

    Totals of narrow ranges of time show in which of them that happens; only that range is
    then sorted.
    """
    entries = (
        queued.where("size > 0 and target > 0")
        .select("size", F.explode("finish").alias("finish"))
        .withColumn("step", F.floor(F.least("finish", F.lit(4.0)) * TIME_STEPS))
    )
    running = Window.orderBy("step")
    steps = entries.groupBy("step").agg(F.sum("size").alias("total"))
    last = (
        steps.withColumn("taken", F.sum("total").over(running))
        .where(F.col("taken") > budget)
        .orderBy("step")
        .select("step", (F.col("taken") - F.col("total")).alias("taken"))
        .first()
    )
    if last is None:
        return float("inf")
    in_step = entries.where(F.col("step") == last["step"]).groupBy("finish").agg(F.sum("size").alias("size"))
    closing = (
        in_step.withColumn("taken", F.sum("size").over(Window.orderBy("finish")) + last["taken"])
        .where(F.col("taken") <= budget)
        .agg(F.max("finish"))
        .first()[0]
    )
    return last["step"] / TIME_STEPS if closing is None else closing


def mix(sizes: DataFrame, rows: DataFrame | None = None, weights: Sequence[float] = (1, 2, 3), passes: int = 3) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    ``sizes`` comes from ``measure``, and is best materialised. ``rows`` may be the same rows
    with further columns, which are returned as well. Adds ``source_size``, ``target``,
    ``copies`` and ``taken``, the words that the copies hold.
    """
    sources = materialise(source_targets(sizes, weights, passes))
    of_sources = small_side(sources)
    totals = _in_range(sizes, of_sources).groupBy("source_no", "range").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = small_side(materialise(
        totals.select("source_no", "range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    ))
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    closing = _closing_time(_finish_times(sizes, of_sources, offsets, passes), budget)
    rows = sizes if rows is None else rows
    copies = F.size(F.filter("finish", lambda t: t <= closing))
    return (
        _finish_times(rows, of_sources, offsets, passes)
        .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select(*rows.columns, "source_size", "target", "copies", "taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it."""
    whole = docs.select("doc_id", "source", "text", F.struct("*").alias("document"))
    taken = mix(materialise(measure(docs)), measure(whole, "document")).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document of the corpus a mix of its sources takes."""
    mixed = mix(materialise(measure(documents(spark, base_dir))))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
