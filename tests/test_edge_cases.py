"""Small tables whose right answers are plain to see: ties, single values, constants, wide lines, growing folders."""

import tempfile

from pyspark.sql import functions as F

from tablescope.operators import anomalies, columns, describe
from tablescope.plans.runs import Patterns
from tablescope.session import work_path


def test_first_of_equally_named_targets_wins(spark):
    df = spark.createDataFrame([(100.0 + i % 3, float(i * i % 17)) for i in range(40)], "list_price double, sale_price double")
    assert columns.pick_numeric_target(df).first()["target"] == "list_price"


def test_binary_target_lists_values_as_they_are(spark):
    df = spark.createDataFrame([(i % 2,) for i in range(10)], "churned int")
    assert columns.detect_binary_target(df).first()["values"] == ["0", "1"]


def test_constant_column_of_three_values_has_no_shape(spark):
    row = describe.distribution_profile(spark.createDataFrame([(2.0,)] * 3, "v double")).first()
    assert (row["constant"], row["skewness"], row["kurtosis"]) == (True, 0.0, 0.0)


def test_patterns_need_ten_rows(spark):
    df = spark.createDataFrame([(i, float(i), float(i % 2)) for i in range(5)], "key long, a double, b double")
    points = df.select("key", F.array("a", "b").alias("features"))
    assert anomalies.isolation_forest(points).count() == 0
    assert Patterns(df, "key").cluster_labels().count() == 0


def test_approximate_distinct_counts(spark):
    row = columns.distinct_counts_approx(spark.range(100_000).select(F.col("id"), (F.col("id") % 7).cast("string").alias("few"))).collect()
    assert abs(row[0]["approx_distinct"] / 100_000 - 1) < 0.05 and row[0]["likely_id"]
    assert row[1]["approx_distinct"] == 7


def test_stores_do_not_move_with_the_session(spark):
    below = spark.sparkContext.getCheckpointDir().rstrip("/").rpartition("/")[2]
    assert below not in work_path(spark, "store")
