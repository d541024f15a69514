"""Cases that once met a limit: many categories, many value ranges, all points as seeds."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablescope.operators import anomalies, clustering, columns, ranks
from tablescope.plans import runs


@pytest.mark.parametrize("ranges", [1, 2, 50])
def test_ranks_do_not_depend_on_the_ranges(spark, ranges):
    values = [1.0, 1.0, 1.0, 2.0, 5.0, 5.0, 9.0]
    df = spark.createDataFrame([("c", v) for v in values], "column string, value double")
    got = ranks.ranked_counts(ranks.value_counts(df, ["column"]), ["column"], ranges=ranges)
    assert {r["value"]: r["rank"] for r in got.collect()} == {1.0: 2.0, 2.0: 4.0, 5.0: 5.5, 9.0: 7.0}


def test_centres_are_the_means_of_their_points(spark):
    x = np.random.default_rng(1).normal(size=(400, 2))
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "key long, features array<double>")
    for k, model in clustering.kmeans_models(points, [2, 5], starts=3).items():
        nearest = ((x[:, None] - model["centres"]) ** 2).sum(axis=2).argmin(axis=1)
        means = np.array([x[nearest == c].mean(axis=0) for c in range(k)])
        assert np.allclose(means, model["centres"])
        assert model["wcss"] == pytest.approx(((x - means[nearest]) ** 2).sum())


def test_more_clusters_than_different_points(spark):
    points = spark.createDataFrame([(i, [float(i % 2), 0.0]) for i in range(12)], "key long, features array<double>")
    assert clustering.kmeans_models(points, [3], starts=2)[3]["wcss"] == 0


@pytest.mark.parametrize("rows, others", [(10_000, 8_000), (10_000, 3_000_000), (5, 1), (0, 7)])
def test_distances_held_at_once_are_bounded(rows, others):
    parts = [range(rows)[part] for part in clustering._parts(rows, others)]
    assert [i for part in parts for i in part] == list(range(rows))
    assert all(len(part) == 1 or len(part) * others <= clustering.DISTANCES for part in parts)


def test_packed_points_are_taken_out_one_matrix_at_a_time():
    points = np.arange(12.0).reshape(4, 3)
    batch = pa.RecordBatch.from_pydict({"matrix": [points[:1].tobytes(), points[1:].tobytes()]})
    read = clustering._matrices(iter([batch]), dims=3)
    assert np.array_equal(next(read), points[:1])
    assert np.array_equal(next(read), points[1:])


def test_distance_sums_are_exact_for_cells_of_one_value():
    rng = np.random.default_rng(0)
    x, centres = rng.normal(size=(clustering.POINT_BLOCK + 5, 3)), rng.normal(size=(clustering.CELL_BLOCK + 5, 3))
    centres[0] = x[0]
    weights = rng.integers(0, 4, (len(centres), 2)).astype(float)
    sums = clustering._distance_sums(x, centres, np.zeros(len(centres)), weights)
    expected = np.linalg.norm(x[:, None] - centres, axis=2) @ weights
    assert np.allclose(sums, expected, rtol=1e-7)


def test_path_lengths_follow_every_branch():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 4)).round(1)
    tree = anomalies.grow_tree(x, rng, 8)

    def length(row: np.ndarray) -> float:
        node, depth = 0, 0
        while tree["feature"][node] >= 0:
            side = "left" if row[tree["feature"][node]] < tree["threshold"][node] else "right"
            node, depth = tree[side][node], depth + 1
        return depth + float(anomalies.average_path(tree["size"][node]))

    walk = anomalies.prepared(tree, 8)
    assert walk.steps == 8
    assert anomalies.walked(x, walk).tolist() == [length(row) for row in x]


def test_distinct_values_are_counted_in_bounded_shares(spark, capsys):
    df = spark.range(1_000).select("id", (F.col("id") % 7).cast("string").alias("few"), F.create_map(F.lit("a"), F.col("id") % 3).alias("map"))
    counts = columns.distinct_counts(df)
    counts.explain(True)
    assert "RebalancePartitions" in capsys.readouterr().out
    assert {r["column"]: r["distinct_count"] for r in counts.collect()} == {"id": 1_000, "few": 7, "map": 3}


def test_small_partitions_are_counted_without_a_shuffle_of_whole_rows(spark, capsys):
    rows = [(1, 0.0, "x", None), (1, -0.0, "X", None), (2, float("nan"), "", None), (None, None, None, None)]
    df = spark.createDataFrame(rows * 3, "id long, number double, text string, nothing string")
    for partition_rows, dealt_out in ((12, False), (columns.VALUES_PER_TASK, True)):
        counts = columns.distinct_counts(df, partition_rows=partition_rows)
        counts.explain(True)
        assert ("RebalancePartitions" in capsys.readouterr().out) == dealt_out
        assert {r["column"]: r["distinct_count"] for r in counts.collect()} == {"id": 2, "number": 1, "text": 3, "nothing": 0}
    assert columns.known_counts(df) == {"id": 2, "number": 1, "text": 3, "nothing": 0}
    assert columns.known_counts(df.limit(0)) == dict.fromkeys(df.columns, 0)


def test_known_counts_answer_all_rules_on_columns(spark):
    df = spark.createDataFrame(
        [(1, 5.0, "a", None), (2, 5.0, "b", 1), (3, None, "b", 1), (4, 7.0, None, 2)], "key long, price double, side string, rating int"
    )
    known = columns.known_counts(df)
    for rule in (columns.id_like_columns, columns.low_cardinality_categoricals, columns.pick_numeric_target):
        assert rule(df, known=known).collect() == rule(df).collect()


def test_columns_of_the_tests_are_chosen_from_one_count(spark, monkeypatch):
    counted = []
    count = columns.any_long
    monkeypatch.setattr(columns, "any_long", lambda df, names: counted.append(names) or count(df, names))
    rows = [(1, 5.0, "a", "u"), (1, float("nan"), "b", None), (2, 5.0, None, "v"), (3, 7.0, "b", "w")]
    df = spark.createDataFrame(rows, "key long, price double, side string, kind string")
    assert runs.test_columns(df) == ("price", [("side", 2), ("kind", 3)])
    assert counted == [["key", "price", "side", "kind"]]
    assert runs.test_columns(df.limit(0)) == (None, [("side", 0), ("kind", 0)])
    assert runs.test_columns(spark.sql("SELECT current_date() AS day")) == (None, [])
