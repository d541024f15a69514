"""Missing values, descriptive statistics and distribution shape.

All per-column statistics come from one grouped aggregate over the long form
``(column, value)``: partial aggregates are combined on the map side, so each
column costs one row per task in the shuffle whatever its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.operators import ranks
from tablescope.roles import column_frame, is_missing, numeric_columns, numeric_long


def corrected_skewness(n: Column, g1: Column, mn: Column, mx: Column) -> Column:
    """Bias-corrected sample skewness G1 from population skewness g1; 0.0 when constant."""
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(mn == mx, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def corrected_kurtosis(n: Column, g2: Column, mn: Column, mx: Column) -> Column:
    """Bias-corrected excess kurtosis G2 from population excess kurtosis g2; 0.0 when constant."""
    return (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(mn == mx, F.lit(0.0))
        .otherwise((n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * g2 + 6))
    )


def moments(long_df: DataFrame) -> DataFrame:
    """Per column: n, mean, std (sample), var, sd_pop, min, max, skewness G1, kurtosis G2."""
    agg = long_df.groupBy("column").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.var_samp("value").alias("variance"),
        F.stddev_pop("value").alias("sd_pop"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.skewness("value").alias("_g1"),
        F.kurtosis("value").alias("_g2"),
    )
    n = F.col("n").cast("double")
    return agg.select(
        "column",
        "n",
        "mean",
        "std",
        "variance",
        "sd_pop",
        "min",
        "max",
        corrected_skewness(n, F.col("_g1"), F.col("min"), F.col("max")).alias("skewness"),
        corrected_kurtosis(n, F.col("_g2"), F.col("min"), F.col("max")).alias("kurtosis"),
    )


def missing_by_column(df: DataFrame) -> DataFrame:
    """``(column, missing_count, missing_pct)`` for columns with at least one missing cell."""
    cols = df.columns
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column string, missing_count bigint, missing_pct double"
        )
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(df, c)).alias(c) for c in cols],
    )
    long = wide.unpivot(["_rows"], cols, "column", "missing_count")
    return long.where(F.col("missing_count") > 0).select(
        "column",
        F.col("missing_count").cast("bigint").alias("missing_count"),
        (F.lit(100.0) * F.col("missing_count") / F.col("_rows")).alias("missing_pct"),
    )


def missing_totals(df: DataFrame) -> DataFrame:
    """One row: rows, total_missing_cells, total_cells, overall_missing_pct, complete rows."""
    cols = df.columns
    ncols = len(cols)
    cell_missing = [F.when(is_missing(df, c), 1).otherwise(0) for c in cols]
    per_row = sum(cell_missing[1:], cell_missing[0]) if cols else F.lit(0)
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(per_row), F.lit(0)).cast("bigint").alias("total_missing_cells"),
        F.count_if(per_row == 0).alias("complete_rows"),
    )
    total_cells = F.col("rows") * F.lit(ncols)
    return agg.select(
        "rows",
        "total_missing_cells",
        total_cells.cast("bigint").alias("total_cells"),
        F.coalesce(
            F.try_divide(F.lit(100.0) * F.col("total_missing_cells"), total_cells), F.lit(0.0)
        ).alias("overall_missing_pct"),
        F.col("complete_rows").cast("bigint").alias("complete_rows"),
        F.coalesce(
            F.try_divide(F.lit(100.0) * F.col("complete_rows"), F.col("rows")), F.lit(0.0)
        ).alias("complete_rows_pct"),
    )


QUARTILES = {0.25: "p25", 0.5: "p50", 0.75: "p75"}


def quartiles(long_df: DataFrame, method: str = "exact", accuracy: int = 10_000) -> DataFrame:
    """``(column, p25, p50, p75)``: exact (distributed ranks) or approximate."""
    if method == "exact":
        return ranks.wide_quantiles(ranks.exact_quantiles(long_df, list(QUARTILES)), QUARTILES)
    q = F.percentile_approx("value", list(QUARTILES), accuracy)
    return long_df.groupBy("column").agg(q.alias("_q")).select(
        "column",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(QUARTILES.values())],
    )


def describe_numeric(
    df: DataFrame, columns: Sequence[str] | None = None, quantiles: str = "exact"
) -> DataFrame:
    """Descriptive statistics per numeric column, one row per column in table order."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    long = numeric_long(df, cols)
    stats = moments(long)
    quart = quartiles(long, quantiles)
    frame = column_frame(df.sparkSession, cols)
    out = frame.join(stats, "column", "left").join(quart, "column", "left")
    return out.orderBy("position").select(
        "column",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
        F.col("p50").alias("median"),
        "skewness",
        "kurtosis",
        (F.col("p75") - F.col("p25")).alias("iqr"),
        F.abs(F.try_divide(F.col("std"), F.col("mean"))).alias("cv"),
        (F.col("max") - F.col("min")).alias("range"),
    )


def skew_label(skew: Column) -> Column:
    return (
        F.when(F.abs(skew) < 0.5, "symmetric")
        .when(skew < 0, "left-skewed")
        .otherwise("right-skewed")
    )


def kurtosis_label(kurt: Column) -> Column:
    return (
        F.when(kurt > 1, "leptokurtic (heavy tails)")
        .when(kurt < -1, "platykurtic (light tails)")
        .otherwise("mesokurtic (normal-like)")
    )


CONSTANT_NOTE = "constant column — skipped normality test"


def distribution_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Shape labels per numeric column with at least 3 values."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    stats = moments(numeric_long(df, cols)).where(F.col("n") >= 3)
    frame = column_frame(df.sparkSession, cols)
    constant = F.col("min") == F.col("max")
    kurtosis = F.when(constant, 0.0).otherwise(F.col("kurtosis"))
    return frame.join(stats, "column").orderBy("position").select(
        "column",
        F.col("n").cast("bigint").alias("n"),
        constant.alias("constant"),
        F.when(constant, F.lit(CONSTANT_NOTE)).alias("note"),
        "skewness",
        skew_label(F.col("skewness")).alias("skew_label"),
        kurtosis.alias("kurtosis"),
        kurtosis_label(kurtosis).alias("kurtosis_label"),
    )


def skewness_chart(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Skewness bars: columns by G1 ascending with a severity colour class."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    stats = moments(numeric_long(df, cols)).where(F.col("skewness").isNotNull())
    order = Window.orderBy(F.col("skewness").asc(), F.col("column").asc())
    a = F.abs(F.col("skewness"))
    # one row per column: the window sorts a handful of rows
    return stats.select(
        F.row_number().over(order).cast("int").alias("position"),
        "column",
        "skewness",
        F.when(a < 0.5, "green").when(a < 1, "orange").otherwise("red").alias("severity"),
    )
