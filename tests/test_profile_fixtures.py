"""Small hand-built frames with known answers, including odd rows (NULL, NaN, ties)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tablescope.operators import columns, describe


def test_missing_counts_and_totals(spark):
    df = spark.createDataFrame(
        [(1.0, 10.0, 1), (None, 20.0, 2), (3.0, float("nan"), 3), (4.0, None, 4), (5.0, 50.0, 5)],
        "a double, b double, c int",
    )
    miss = {r["column"]: r for r in describe.missing_by_column(df).collect()}
    assert set(miss) == {"a", "b"}
    assert miss["a"]["missing_count"] == 1 and miss["a"]["missing_pct"] == 20.0
    assert miss["b"]["missing_count"] == 2
    tot = describe.missing_totals(df).first()
    assert tot["total_missing_cells"] == 3 and tot["total_cells"] == 15
    assert tot["complete_rows"] == 2


def test_missing_totals_empty_table(spark):
    df = spark.createDataFrame([], "a double")
    tot = describe.missing_totals(df).first()
    assert tot["rows"] == 0 and tot["overall_missing_pct"] == 0.0 and tot["complete_rows_pct"] == 0.0


def test_describe_median_quartiles_and_nan(spark):
    df = spark.createDataFrame(
        [(25,), (30,), (35,), (40,), (45,), (None,)], "age int"
    ).withColumn("score", F.when(F.col("age") == 30, F.lit(float("nan"))).otherwise(F.col("age") * 1.0))
    rows = {r["column"]: r for r in describe.describe_numeric(df).collect()}
    assert rows["age"]["median"] == 35.0 and rows["age"]["count"] == 5
    assert rows["age"]["p25"] == 30.0 and rows["age"]["p75"] == 40.0
    assert rows["score"]["count"] == 4  # NaN is missing
    assert math.isclose(rows["score"]["median"], 37.5)


def test_describe_constant_and_empty_columns(spark):
    df = spark.createDataFrame([(7, None), (7, None), (7, None), (7, None)], "x int, y double")
    rows = {r["column"]: r for r in describe.describe_numeric(df).collect()}
    assert rows["x"]["skewness"] == 0.0 and rows["x"]["kurtosis"] == 0.0
    assert rows["y"]["count"] == 0 and rows["y"]["mean"] is None


def test_id_like_and_low_cardinality(spark):
    df = spark.createDataFrame(
        [(1, "x", 1.5), (2, "y", 1.5), (3, "x", 2.5)], "row_no bigint, grp string, paid double"
    )
    ids = {r["column"]: r for r in columns.id_like_columns(df).collect()}
    assert ids["row_no"]["unique_rule"] and not ids["row_no"]["name_rule"]
    assert ids["paid"]["name_rule"]  # ends with "id"
    low = columns.low_cardinality_categoricals(df).first()
    assert low["distinct_count"] == 2 and low["eligible"]
