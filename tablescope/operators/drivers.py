"""What explains the rows: drivers of an outcome, causes of anomalies, drift between batches.

All columns are worked out together, from one grouped aggregate each for numbers and texts, so
the number of Spark jobs does not depend on the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions import pvalues
from tablescope.functions.names import id_name_rule
from tablescope.operators.columns import detect_binary_target, id_like_columns, known_counts
from tablescope.operators.hypothesis import exclude_flagged_rows, latest_flags
from tablescope.roles import attach_row, column_frame, is_missing, numeric_columns, numeric_value, string_columns, text_value


def _by_column(df: DataFrame, columns: Sequence[str], value, keys: dict[str, Column]) -> DataFrame:
    """Long form ``(*keys, column, value)`` without missing values; ``value`` makes the cell of a column."""
    hidden = [f"__key_{k}" for k in keys]
    wide = df.select(*[c.alias(h) for c, h in zip(keys.values(), hidden)], *[value(df, c).alias(c) for c in columns])
    long = wide.unpivot(hidden, list(columns), "column", "value").where(F.col("value").isNotNull())
    return long.select(*[F.col(h).alias(k) for k, h in zip(keys, hidden)], "column", "value")


# ---------------------------------------------------------------- drivers of an outcome


def _numeric_drivers(df: DataFrame, columns: Sequence[str], is_first: Column) -> DataFrame:
    """Student's t-test of every column between the two outcomes."""
    first, value = F.col("first"), F.col("value")
    groups = _by_column(df, columns, numeric_value, {"first": is_first}).where(first.isNotNull()).groupBy("column").agg(
        F.count_if(first).alias("n_a"),
        F.count_if(~first).alias("n_b"),
        F.avg(F.when(first, value)).alias("mean_a"),
        F.avg(F.when(~first, value)).alias("mean_b"),
        F.var_samp(F.when(first, value)).alias("var_a"),
        F.var_samp(F.when(~first, value)).alias("var_b"),
    )
    n_a, n_b, n = F.col("n_a"), F.col("n_b"), F.col("n_a") + F.col("n_b")
    pooled = F.try_divide((n_a - 1) * F.col("var_a") + (n_b - 1) * F.col("var_b"), n - 2)
    error = F.sqrt(pooled * (F.try_divide(F.lit(1.0), n_a) + F.try_divide(F.lit(1.0), n_b)))
    t = F.when((n_a >= 2) & (n_b >= 2), F.try_divide(F.col("mean_a") - F.col("mean_b"), error))
    tested = column_frame(df.sparkSession, columns).join(groups, "column", "left").select(
        "column", F.coalesce(n, F.lit(0)).cast("bigint").alias("n"), t.alias("statistic")
    )
    square = F.col("statistic") * F.col("statistic")
    return tested.select(
        "column",
        F.lit("t-test").alias("test"),
        "n",
        "statistic",
        pvalues.t_two_sided_p(F.col("statistic"), F.col("n") - 2).alias("p_value"),
        F.sqrt(F.try_divide(square, square + F.col("n") - 2)).alias("strength"),
    )


def _text_drivers(df: DataFrame, columns: Sequence[str], is_first: Column) -> DataFrame:
    """Chi-squared test of every column against the two outcomes, Yates-corrected on 2x2 tables."""
    first = F.col("first")
    rows = _by_column(df, columns, text_value, {"first": is_first}).where(first.isNotNull()).groupBy("column", "value").agg(
        F.count_if(first).alias("a"), F.count_if(~first).alias("b")
    )
    # from here on one row per column and value, and the columns have few values
    whole = Window.partitionBy("column")
    rows = rows.select("*", F.sum("a").over(whole).alias("all_a"), F.sum("b").over(whole).alias("all_b"))
    total = F.col("all_a") + F.col("all_b")
    expected_a, expected_b = [(F.col("a") + F.col("b")) * F.col(c) / total for c in ("all_a", "all_b")]
    gap = F.abs(F.col("a") - expected_a)
    inverse = F.try_divide(F.lit(1.0), expected_a) + F.try_divide(F.lit(1.0), expected_b)
    sums = rows.groupBy("column").agg(
        F.max(total).alias("n"),
        F.count(F.lit(1)).alias("values"),
        F.sum(gap * gap * inverse).alias("plain"),
        F.max(gap).alias("gap"),
        F.sum(inverse).alias("inverse"),
        F.min(F.least("all_a", "all_b")).alias("rarer"),
    )
    corrected = F.col("gap") - F.least(F.lit(0.5), F.col("gap"))
    statistic = F.when(F.col("values") == 2, corrected * corrected * F.col("inverse")).otherwise(F.col("plain"))
    testable = (F.col("values") >= 2) & (F.col("rarer") > 0)
    tested = column_frame(df.sparkSession, columns).join(sums, "column", "left").select(
        "column",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(testable, statistic).otherwise(0.0).alias("statistic"),
        F.when(testable, F.col("values") - 1).alias("dof"),
    )
    return tested.select(
        "column",
        F.lit("chi-squared").alias("test"),
        "n",
        "statistic",
        F.when(F.col("dof").isNull(), 1.0).otherwise(pvalues.chi2_upper_p(F.col("statistic"), F.col("dof"))).alias("p_value"),
        F.when(F.col("statistic") == 0, 0.0).otherwise(F.sqrt(F.try_divide(F.col("statistic"), F.col("n")))).alias("strength"),
    )


def target_drivers(df: DataFrame, max_values: int = 20) -> DataFrame:
    """Which columns go with the binary outcome, and how strongly: one row per tested column.

    The outcome is what ``detect_binary_target`` finds; without one there are no rows. Numeric
    columns that are not identifiers get a t-test between the two outcomes, texts of 2 to
    ``max_values`` values a chi-squared test, each over the rows that have both. ``strength`` is
    the correlation that belongs to the statistic, from 0 to 1. A t-test with fewer than two values
    on a side, or without any variance, has a count only.
    """
    found = detect_binary_target(df).first()
    target = found["target"]
    schema = "target string, column string, test string, n bigint, statistic double, p_value double, significant boolean, strength double"
    if target is None:
        return df.sparkSession.createDataFrame([], schema)
    tested = df.select(*numeric_columns(df), *string_columns(df))
    about = {r["column"]: r for r in id_like_columns(tested, known_counts(tested)).collect()}  # one row per column
    numbers = [c for c in numeric_columns(df) if c != target and not about[c]["id_like"]]
    texts = [c for c in string_columns(df) if c != target and 2 <= about[c]["distinct_count"] <= max_values]
    is_first = text_value(df, target) == found["values"][0]
    parts = [make(df, columns, is_first) for make, columns in ((_numeric_drivers, numbers), (_text_drivers, texts)) if columns]
    if not parts:
        return df.sparkSession.createDataFrame([], schema)
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return both.select(
        F.lit(target).alias("target"), "column", "test", "n", "statistic", "p_value", (F.col("p_value") < 0.05).alias("significant"), "strength"
    )


# ---------------------------------------------------------------- causes of anomalies


def flagged_causes(df: DataFrame, flags: DataFrame, measures: Sequence[str], key: str = "order_id") -> DataFrame:
    """``(key, column, value, z_score)``: the measure that sets each flagged key furthest apart from normal rows.

    Distances are in standard deviations of the normal rows. All rows of a key compete; of equal
    distances the measure named first wins, then the larger value. Where no measure can be
    compared, the key has NULLs.
    """
    rows = df.select(key, *[numeric_value(df, c).alias(c) for c in measures])
    normal = exclude_flagged_rows(rows, flags, key).agg(
        *[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("std")).alias(f"_normal_{c}") for c in measures]
    )
    flagged = rows.join(latest_flags(flags, key).where(F.col("label") == -1).select(key), key)

    def candidate(place: int, name: str) -> Column:
        known = F.col(f"_normal_{name}")
        z = F.try_divide(F.col(name) - known["mean"], known["std"])
        return F.when(
            z.isNotNull(),
            F.struct(
                F.abs(z).alias("distance"), F.lit(-place).alias("place"), F.col(name).alias("value"), z.alias("z_score"), F.lit(name).alias("column")
            ),
        )

    furthest = F.array_max(F.array(*[candidate(i, c) for i, c in enumerate(measures)]))
    best = attach_row(flagged, normal).groupBy(key).agg(F.max(furthest).alias("cause"))
    return best.select(key, "cause.column", "cause.value", "cause.z_score")


# ---------------------------------------------------------------- drift between batches


def monthly_drift(df: DataFrame, arrived: str, measures: Sequence[str] | None = None) -> DataFrame:
    """Each month's arrivals against the month before: one row per month with rows, and column.

    ``measures`` (numeric columns not named like identifiers, if not given) get mean, deviation and
    ``shift``, the change of the mean in deviations of the month before. Texts get ``new_values``,
    the number of values never seen in an earlier month. The first month has neither.
    """
    names = [c for c in numeric_columns(df) if not id_name_rule(c)] if measures is None else list(measures)
    month = F.trunc(F.col(arrived), "month")
    nothing = F.lit(None).cast("double")
    batches = df.where(F.col(arrived).isNotNull()).groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.count_if(is_missing(df, c)).alias("missing"),
                    (F.avg(numeric_value(df, c)) if c in names else nothing).alias("mean"),
                    (F.stddev_samp(numeric_value(df, c)) if c in names else nothing).alias("std"),
                )
                for c in df.columns
            ]
        ).alias("columns"),
    )
    batches = batches.select("month", "rows", F.inline("columns"))
    texts = string_columns(df)
    if texts:
        first_seen = _by_column(df, texts, text_value, {"month": month}).groupBy("column", "value").agg(F.min("month").alias("month"))
        fresh = first_seen.groupBy("month", "column").agg(F.count(F.lit(1)).alias("fresh"))
        batches = batches.join(fresh, ["month", "column"], "left")
    else:
        batches = batches.withColumn("fresh", F.lit(None).cast("bigint"))
    before = Window.partitionBy("column").orderBy("month")  # as many rows as months
    later = F.lag("rows").over(before).isNotNull() & F.col("column").isin(texts)
    return batches.select(
        "month",
        "column",
        "rows",
        (F.col("missing") * 100.0 / F.col("rows")).alias("missing_pct"),
        "mean",
        "std",
        F.try_divide(F.col("mean") - F.lag("mean").over(before), F.lag("std").over(before)).alias("shift"),
        F.when(later, F.coalesce("fresh", F.lit(0))).cast("bigint").alias("new_values"),
    )
