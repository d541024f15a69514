"""Distributed average ranks, exact quantiles and per-group top-k.

An unpartitioned ``Window.orderBy`` would sort every value on one task, and a
window partitioned only by column puts a whole column on one task. Instead:

1. count rows per ``(group, value)``, so a value repeated a billion times is one
   row (map-side combined before the shuffle);
2. cut each group's distinct values into value ranges at approximate quantile
   split points, so every range holds a bounded number of distinct values;
3. per-range totals form a tiny table (groups x ranges) whose running sum gives
   each range's offset;
4. a window over ``(group, range)`` ordered by value adds the rows before each
   value inside its range.

``rank = offset + before + (count + 1) / 2`` is the average of the positions a
value occupies, the tie rule of Spearman's rho and Mann-Whitney's U. Exact
quantiles read the value(s) covering position ``q * (n - 1)`` from the same
table. Range boundaries are values, not partition ids, so results do not depend
on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.session import materialise


def value_counts(long_df: DataFrame, group_cols: Sequence[str], value: str = "value") -> DataFrame:
    """``(*group_cols, value, count)``: rows per distinct value."""
    return long_df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("count"))


def splits_below(splits: Column, value: Column, most: int) -> Column:
    """How many of up to ``most`` sorted split points are below a value, by binary search."""
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(most.bit_length()))))
    return F.aggregate(
        steps, F.lit(0), lambda found, step: F.when(F.get(splits, found + step - 1) < value, found + step).otherwise(found)
    )


def ranked_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    value: str = "value",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``before`` (rows with a smaller value), ``n`` and ``rank`` to value counts.

    ``counts`` holds ``(*group_cols, value, count, ...)`` with one row per
    distinct value; further columns pass through. ``ranges`` sets how many value
    ranges each group is cut into; by default as many as the session has shuffle
    partitions.
    """
    groups = list(group_cols)
    spark = counts.sparkSession
    nranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    probs = [i / nranges for i in range(1, nranges)] or [0.5]
    counts = materialise(counts)  # read three times below
    # written once, as two branches below must cut at the very same values
    splits = materialise(
        counts.groupBy(*groups).agg(F.array_distinct(F.percentile_approx(value, probs, 10_000)).alias("_splits"))
    )
    # one row per group, and groups are columns or pairs of columns of one table
    counts = counts.join(F.broadcast(splits), groups).withColumn(
        "_range", splits_below(F.col("_splits"), F.col(value), len(probs))
    ).drop("_splits")
    totals = counts.groupBy(*groups, "_range").agg(F.sum("count").alias("_range_n"))
    by_group = Window.partitionBy(*groups)
    offsets = totals.select(
        *groups,
        "_range",
        (
            F.sum("_range_n").over(by_group.orderBy("_range"))
            - F.col("_range_n")
        ).alias("_offset"),
        F.sum("_range_n").over(by_group).alias("n"),
    )
    joined = counts.join(F.broadcast(offsets), [*groups, "_range"])
    inside = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = F.col("_offset") + F.coalesce(F.sum("count").over(inside), F.lit(0))
    return (
        joined.withColumn("before", before)
        .withColumn("rank", F.col("before") + (F.col("count") + 1) / 2.0)
        .drop("_range", "_offset")
    )


def average_ranks(
    long_df: DataFrame, group_cols: Sequence[str] = ("column",), value: str = "value"
) -> DataFrame:
    """``(*group_cols, value, count, before, n, rank)`` for non-null values."""
    return ranked_counts(value_counts(long_df, group_cols, value), group_cols, value)


def quantiles_from_ranks(
    ranked: DataFrame,
    probs: Sequence[float],
    group_cols: Sequence[str] = ("column",),
    value: str = "value",
) -> DataFrame:
    """Exact quantiles ``(*group_cols, prob, quantile)`` by linear interpolation.

    The quantile at ``q`` lies at 0-based position ``p = q * (n - 1)`` of the
    sorted values: ``v[floor p] + (p - floor p) * (v[ceil p] - v[floor p])``.
    A distinct value covers positions ``before .. before + count - 1``.
    """
    groups = list(group_cols)
    targets = F.array(
        *[
            F.struct(
                F.lit(float(q)).alias("prob"),
                F.floor(F.lit(float(q)) * (F.col("n") - 1)).alias("lo"),
                F.ceil(F.lit(float(q)) * (F.col("n") - 1)).alias("hi"),
                (F.lit(float(q)) * (F.col("n") - 1)).alias("pos"),
            )
            for q in probs
        ]
    )

    def covers(pos: Column) -> Column:
        return (pos >= F.col("before")) & (pos < F.col("before") + F.col("count"))

    hit = ranked.select(
        *groups,
        value,
        F.explode(
            F.filter(targets, lambda t: covers(t["lo"]) | covers(t["hi"]))
        ).alias("t"),
        "before",
        "count",
    )
    t = F.col("t")
    return hit.groupBy(*groups, t["prob"].alias("prob")).agg(
        F.max(F.when(covers(t["lo"]), F.col(value))).alias("_vlo"),
        F.max(F.when(covers(t["hi"]), F.col(value))).alias("_vhi"),
        F.max(t["pos"] - t["lo"]).alias("_frac"),
    ).select(
        *groups,
        "prob",
        (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("quantile"),
    )


def exact_quantiles(
    long_df: DataFrame,
    probs: Sequence[float],
    group_cols: Sequence[str] = ("column",),
    value: str = "value",
) -> DataFrame:
    """Exact linearly interpolated quantiles per group, distributed."""
    return quantiles_from_ranks(average_ranks(long_df, group_cols, value), probs, group_cols, value)


def wide_quantiles(
    quantiles: DataFrame, names: dict[float, str], group_cols: Sequence[str] = ("column",)
) -> DataFrame:
    """One row per group with one column per named probability."""
    aggs = [
        F.max(F.when(F.col("prob") == F.lit(float(q)), F.col("quantile"))).alias(name)
        for q, name in names.items()
    ]
    return quantiles.groupBy(*group_cols).agg(*aggs)


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    salt_buckets: int = 64,
    salt_col: str = "value",
) -> DataFrame:
    """First ``k`` rows per group in ``order``, ranked 1..k, in two stages.

    Stage one keeps the first ``k`` inside ``(group, hash(salt_col) % buckets)``
    so no task sorts a whole high-cardinality group; stage two ranks at most
    ``k * buckets`` candidates per group.
    """
    groups = list(group_cols)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets)))
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*groups, "_salt").orderBy(*order))
    ).where(F.col("_r") <= k).drop("_r", "_salt")
    return first.withColumn(
        rank_name, F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    ).where(F.col(rank_name) <= k)
