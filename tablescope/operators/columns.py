"""Column-level rules: shape and roles, distinct counts, ID-like and grouping columns.

Decisions about columns (which are IDs, which group tests, which is the
target) need exact distinct counts. They come from one shuffle of
``(column, value-as-text)`` rows, counted map-side first; the approximate
variant is a single HyperLogLog pass that only re-counts exactly the columns
small enough for that to be cheap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from tablescope.functions.names import (
    BINARY_TARGET_WORDS,
    TARGET_NAME_PRIORITY,
    id_name_rule,
)
from tablescope.operators import ranks
from tablescope.operators.categorical import string_value_counts
from tablescope.operators.describe import moments
from tablescope.roles import (
    any_long,
    attach_row,
    column_frame,
    normalised_name,
    numeric_columns,
    numeric_long,
    numeric_value,
    role_of,
    string_columns,
    text_value,
)

#: Cells whose different values a task can keep in memory, at about 100 bytes each. Larger partitions are dealt out anew before they are counted.
VALUES_PER_TASK = 16_000_000


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def shape_roles(df: DataFrame) -> DataFrame:
    """``(column, position, dtype, role, rows, columns)`` for every column."""
    spark = df.sparkSession
    schema = spark.createDataFrame(
        [
            (f.name, i, f.dataType.simpleString(), role_of(f.dataType))
            for i, f in enumerate(df.schema.fields)
        ],
        "column string, position int, dtype string, role string",
    )
    out = attach_row(schema, row_count(df).withColumn("columns", F.lit(len(df.columns))))
    return out.orderBy("position").select(
        "column", "position", "dtype", "role", "rows", F.col("columns").cast("int")
    )


def distinct_counts(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    known: Mapping[str, int] | None = None,
    partition_rows: int | None = None,
) -> DataFrame:
    """``(column, position, distinct_count)``: exact distinct non-missing values per column.

    ``known`` has the counts where ``known_counts`` took them before. ``partition_rows`` is the most rows
    that a partition of ``df`` holds, where that is known.
    """
    cols = list(columns) if columns is not None else df.columns
    if known is not None:
        rows = [(c, i, known[c]) for i, c in enumerate(cols)]
        return df.sparkSession.createDataFrame(rows, "column string, position int, distinct_count bigint")
    texts = df.select(*[text_value(df, c).alias(c) for c in cols])
    if partition_rows is None or partition_rows * len(cols) > VALUES_PER_TASK:
        # a task keeps the values of its rows in memory until they are counted, so it gets a bounded share, however large the files are
        texts = texts.hint("rebalance", *map(F.col, cols))
    counts = ranks.value_counts(any_long(texts, cols), ["column"])
    per_col = counts.groupBy("column").agg(F.count(F.lit(1)).alias("distinct_count"))
    return column_frame(df.sparkSession, cols).join(per_col, "column", "left").select(
        "column",
        "position",
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
    )


def known_counts(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, int]:
    """The distinct count of each column, taken once for all rules that ask for it.

    ``df`` is a table or a materialised result: its partitions are measured first, and small ones are
    counted where they are, without a shuffle of whole rows.
    """
    largest = df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    counts = distinct_counts(df, columns, partition_rows=largest or 0)
    return {r["column"]: r["distinct_count"] for r in counts.collect()}  # one row per column


def id_like_columns(df: DataFrame, known: Mapping[str, int] | None = None) -> DataFrame:
    """``(column, name_rule, distinct_count, unique_rule, id_like)`` per column."""
    names = df.sparkSession.createDataFrame(
        [(c, id_name_rule(c)) for c in df.columns], "column string, name_rule boolean"
    )
    d = attach_row(distinct_counts(df, known=known).join(names, "column"), row_count(df))
    unique = F.col("distinct_count") == F.col("rows")
    return d.orderBy("position").select(
        "column",
        "name_rule",
        "distinct_count",
        unique.alias("unique_rule"),
        (F.col("name_rule") | unique).alias("id_like"),
    )


def low_cardinality_categoricals(
    df: DataFrame, max_distinct: int = 20, known: Mapping[str, int] | None = None
) -> DataFrame:
    """``(column, position, distinct_count, eligible)`` for string columns."""
    cols = string_columns(df)
    d = distinct_counts(df, cols, known)
    return d.orderBy("position").select(
        "column",
        "position",
        "distinct_count",
        (F.col("distinct_count") <= max_distinct).alias("eligible"),
    )


def distinct_counts_approx(df: DataFrame, lg_entries: int = 14) -> DataFrame:
    """``(column, rows, approx_distinct, likely_id)`` in one pass, by one theta sketch per column.

    A sketch of ``2 ** lg_entries`` entries is exact below that number and has a standard error of
    about 0.8 % above it, at the default.
    """
    cols = df.columns
    spark = df.sparkSession

    def typed(c: str):
        dtype = df.schema[c].dataType
        # a sketch leaves empty strings out
        return numeric_value(df, c) if role_of(dtype) == "numeric" else F.concat(F.lit("'"), text_value(df, c))

    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.theta_sketch_estimate(F.theta_sketch_agg(typed(c), lg_entries)).alias(c) for c in cols],
    )
    approx = wide.unpivot(["_rows"], cols, "column", "approx_distinct")
    out = approx.join(column_frame(spark, cols), "column").select(
        "column", "position", F.col("_rows").alias("rows"), F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct")
    )
    return out.orderBy("position").select(
        "column",
        "rows",
        "approx_distinct",
        (F.col("approx_distinct") >= 0.95 * F.col("rows")).alias("likely_id"),
    )


def nonconstant_numeric_columns(df: DataFrame) -> DataFrame:
    """``(column, n, variance, kept)``: numeric columns with sample variance > 0."""
    cols = numeric_columns(df)
    stats = moments(numeric_long(df, cols))
    out = column_frame(df.sparkSession, cols).join(stats, "column", "left")
    return out.orderBy("position").select(
        "column",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "variance",
        F.coalesce(
            (F.col("variance") > 0) & (F.col("min") < F.col("max")), F.lit(False)
        ).alias("kept"),
    )


def non_id_numeric_columns(df: DataFrame, known: Mapping[str, int] | None = None) -> DataFrame:
    """``(column, position)`` of numeric columns that are not ID-like."""
    ids = id_like_columns(df.select(*numeric_columns(df)), known)
    pos = column_frame(df.sparkSession, numeric_columns(df))
    return pos.join(ids.where(~F.col("id_like")).select("column"), "column")


def _target_priority(name: str) -> int | None:
    low = name.lower()
    for i, word in enumerate(TARGET_NAME_PRIORITY):
        if word in low:
            return i
    return None


def pick_numeric_target(df: DataFrame, known: Mapping[str, int] | None = None) -> DataFrame:
    """One row ``(target, rule)``: business-name priority, else largest CV."""
    spark = df.sparkSession
    cols = numeric_columns(df)
    prio = spark.createDataFrame(
        [(c, _target_priority(c)) for c in cols], "column string, prio int"
    )
    cands = non_id_numeric_columns(df, known).join(prio, "column")
    cv = moments(numeric_long(df, cols)).select(
        "column", F.abs(F.try_divide(F.col("std"), F.col("mean"))).alias("cv")
    )
    ranked = cands.join(cv, "column", "left").where(
        F.col("prio").isNotNull() | F.col("cv").isNotNull()
    )
    # candidates are a handful of columns: the global window sorts a few rows
    order = Window.orderBy(
        F.col("prio").isNull(), F.col("prio"), F.when(F.col("prio").isNull(), F.col("cv")).desc_nulls_last(), F.col("position")
    )
    best = ranked.withColumn("_r", F.row_number().over(order)).where("_r = 1").select(
        F.col("column").alias("target"),
        F.when(F.col("prio").isNotNull(), "name").otherwise("cv").alias("rule"),
    )
    anchor = spark.createDataFrame([(1,)], "_one int")
    return anchor.join(best.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")


def binary_split_choice(df: DataFrame, max_distinct: int = 20) -> DataFrame:
    """One row ``(grouped_by, group_a, group_b, n_a, n_b)``.

    Eligible columns are string columns with at most ``max_distinct`` values:
    the first with exactly two values, else the first with at least two; its
    two smallest values in binary order form the groups.
    """
    spark = df.sparkSession
    cols = string_columns(df)
    counts = string_value_counts(df, cols)
    per_col = counts.groupBy("column").agg(F.count(F.lit(1)).alias("d"))
    first_two = ranks.top_k(counts, ["column"], [F.col("value").asc()], 2, rank_name="_vr")
    pairs = first_two.groupBy("column").agg(
        F.max(F.when(F.col("_vr") == 1, F.col("value"))).alias("group_a"),
        F.max(F.when(F.col("_vr") == 2, F.col("value"))).alias("group_b"),
        F.max(F.when(F.col("_vr") == 1, F.col("count"))).alias("n_a"),
        F.max(F.when(F.col("_vr") == 2, F.col("count"))).alias("n_b"),
    )
    cands = (
        column_frame(spark, cols)
        .join(per_col, "column")
        .where((F.col("d") >= 2) & (F.col("d") <= max_distinct))
        .join(pairs, "column")
    )
    # one row per eligible column: the global window sorts a few rows
    order = Window.orderBy(F.col("d") != 2, F.col("position"))
    best = cands.withColumn("_r", F.row_number().over(order)).where("_r = 1").select(
        F.col("column").alias("grouped_by"),
        "group_a",
        "group_b",
        F.col("n_a").cast("bigint").alias("n_a"),
        F.col("n_b").cast("bigint").alias("n_b"),
    )
    anchor = spark.createDataFrame([(1,)], "_one int")
    return anchor.join(best.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")


def detect_binary_target(df: DataFrame) -> DataFrame:
    """One row ``(target, values)``: first column named like an outcome with two values."""
    spark = df.sparkSession
    named = [
        c for c in df.columns if any(w in normalised_name(c) for w in BINARY_TARGET_WORDS)
    ]
    anchor = spark.createDataFrame([(1,)], "_one int")
    if not named:
        return anchor.select(
            F.lit(None).cast("string").alias("target"),
            F.lit(None).cast("array<string>").alias("values"),
        )

    def typed(c: str):
        return numeric_value(df, c) if isinstance(df.schema[c].dataType, FractionalType) else F.col(c)

    d = distinct_counts(df, named).select("column", "position", "distinct_count")
    ends = df.agg(
        *[F.min(typed(c)).cast("string").alias(f"_lo{i}") for i, c in enumerate(named)],
        *[F.max(typed(c)).cast("string").alias(f"_hi{i}") for i, c in enumerate(named)],
    )
    lo = F.create_map(*[x for i, c in enumerate(named) for x in (F.lit(c), F.col(f"_lo{i}"))])
    hi = F.create_map(*[x for i, c in enumerate(named) for x in (F.lit(c), F.col(f"_hi{i}"))])
    both = attach_row(d.where(F.col("distinct_count") == 2), ends).select(
        "column", "position", F.array(lo[F.col("column")], hi[F.col("column")]).alias("values")
    )
    # at most one row per named column: the global window sorts a few rows
    best = both.withColumn("_r", F.row_number().over(Window.orderBy("position"))).where(
        "_r = 1"
    ).select(F.col("column").alias("target"), "values", F.lit(1).alias("_one"))
    return anchor.join(best, "_one", "left").drop("_one")
