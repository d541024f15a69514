"""Cases that lie between the rules: cut-off payloads, groups without a pair, empty strings, small leaves."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablescope.operators import anomalies, columns, ranks
from tablescope.plans import runs

#: Payloads made up for the test, and whether they are JSON.
PAYLOADS = {
    '{"a": [1, 2.5e3, null]}': True,
    '{"a": 1, "a": 2}': True,
    " 12 ": True,
    '{"a": 1} cut': False,
    "2024 was a good year": False,
    "1, 2": False,
    '{"a": [1, 2': False,
    "NaN": False,
    "": False,
    None: False,
}


def test_combined_tests_compare_the_two_smallest_values_without_a_binary_column(spark):
    rows = [(float(i % 7) + (i % 3), "abc"[i % 3]) for i in range(60)]
    found = runs.test_run(spark.createDataFrame(rows, "price double, kind string")).collect()
    assert [(r["test"], r["grouped_by"], r["n_groups"]) for r in found] == [("t-test", "kind", 2), ("mann-whitney", "kind", 2), ("anova", "kind", 3)]


def test_combined_tests_need_two_values_a_group(spark):
    rows = [(1.0, "a"), *((float(i), "b") for i in range(9))]
    assert runs.test_run(spark.createDataFrame(rows, "price double, kind string")).count() == 0


def test_approximate_distinct_counts_include_the_empty_string(spark):
    rows = spark.createDataFrame([("",), ("x",), ("y",), (None,), ("",)], "word string")
    assert columns.distinct_counts_approx(rows).first()["approx_distinct"] == 3


def test_path_length_of_two_points():
    assert anomalies.average_path([1.0, 2.0])[1] == pytest.approx(2 * 0.5772156649 - 1)
    assert anomalies.average_path([256.0])[0] == pytest.approx(2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256)


@pytest.mark.parametrize("n", [0, 1, 2, 7, 8, 100])
def test_split_points_below_a_value(spark, n):
    values = spark.range(-1, 2 * n + 2).select(F.col("id").cast("double").alias("v"))
    splits = F.array(*(F.lit(2.0 * i) for i in range(n))).cast("array<double>")
    for row in values.select("v", ranks.splits_below(splits, F.col("v"), n).alias("below")).collect():
        assert row["below"] == sum(2.0 * i < row["v"] for i in range(n))
