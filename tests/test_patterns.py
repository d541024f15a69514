"""Clustering, silhouettes, anomalies and projection on small built frames."""

from __future__ import annotations

import numpy as np

from tablescope.operators import anomalies, clustering, features


def _blobs(spark, per=10):
    rng = np.random.default_rng(0)
    rows = []
    i = 0
    for cx in (0.0, 10.0, 20.0):
        for _ in range(per):
            rows.append((i, float(cx + rng.normal(scale=0.5)), float(cx + rng.normal(scale=0.5))))
            i += 1
    return spark.createDataFrame(rows, "id bigint, x double, y double")


def _brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == g].mean() for g in set(labels) if g != labels[i])
        s.append((b - a) / max(a, b))
    return np.array(s)


def test_kmeans_finds_three_blobs(spark):
    df = _blobs(spark)
    pts, kept = features.standardised_features(df, "id", include_key=False)
    sweep, labelled = clustering.kmeans_sweep(pts, key="id")
    best = sweep.where("is_best").first()
    assert best["k"] == 3 and best["quality"] == "strong"


def test_kmeans_skipped_for_small_input(spark):
    df = spark.createDataFrame([(i, float(i), float(i)) for i in range(5)], "id bigint, x double, y double")
    pts, _ = features.standardised_features(df, "id", include_key=False)
    sweep, labelled = clustering.kmeans_sweep(pts, key="id")
    assert sweep.count() == 0 and labelled is None


def test_exact_and_anchor_silhouette_match_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(120, 3))
    g = np.array(["a"] * 50 + ["b"] * 40 + ["c"] * 29 + ["d"])
    rows = [(i, [float(v) for v in x[i]], str(g[i])) for i in range(len(x))]
    pts = spark.createDataFrame(rows, "key bigint, features array<double>, group string")
    brute = _brute_silhouette(x, g)
    exact = {r["group"]: r["mean_silhouette"] for r in clustering.silhouette_by_group(pts).collect()}
    anchor = {r["group"]: r["mean_silhouette"] for r in clustering.silhouette_anchor(pts.repartition(7)).collect()}
    assert abs(exact["*"] - brute.mean()) < 1e-9
    assert abs(exact["a"] - brute[g == "a"].mean()) < 1e-9
    assert exact["d"] == 0.0
    for k in exact:
        assert abs(anchor[k] - exact[k]) < 1e-9


def test_exact_silhouettes_over_many_blocks_copy_no_points(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(90, 3))
    x[1] = x[0]
    first, second = np.arange(90) % 3, np.arange(90) // 60
    rows = [(i, x[i].tolist(), [str(first[i]), str(second[i]), "0"]) for i in range(90)]
    labelled = spark.createDataFrame(rows, "id bigint, features array<double>, labels array<string>")
    found = clustering.point_silhouettes(labelled, 3, key="id", block_size=4)
    # a copy of every point for every block would grow with the square of the points
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()
    values = {(r["labeling"], r["id"]): r["s"] for r in found.collect()}
    assert len(values) == 270
    for j, labels in enumerate((first, second)):
        assert np.allclose([values[j, i] for i in range(90)], _brute_silhouette(x, labels), atol=1e-7)
    assert all(values[2, i] is None for i in range(90))


def test_silhouettes_from_cells(spark):
    rng = np.random.default_rng(8)
    for size, tolerance in ((300, 1e-7), (7000, 1e-4)):
        # skewed measures, repeated points, one far-off point and a cluster of its own
        x = np.round(rng.lognormal(size=(size, 3)), 2)
        x[1::50], x[0] = x[2], 60.0
        first, second = (x[:, 0] > 1).astype(int), np.digitize(x[:, 1], [0.7, 2.0])
        second[0] = 3
        rows = [(i, x[i].tolist(), [str(first[i]), str(second[i]), "0"]) for i in range(size)]
        labelled = spark.createDataFrame(rows, "id bigint, features array<double>, labels array<string>")
        found = {r["labeling"]: r["silhouette"] for r in clustering.mean_silhouettes(labelled, 3, key="id").collect()}
        apart = np.sqrt(clustering.squared_distances(x, x))
        for j, labels in enumerate((first, second)):
            sizes = np.bincount(labels)
            sums = apart @ np.eye(len(sizes))[labels]
            a = sums[np.arange(size), labels] / np.maximum(sizes[labels] - 1, 1)
            means = sums / sizes
            means[np.arange(size), labels] = np.inf
            b = means.min(axis=1)
            exact = np.where(sizes[labels] > 1, (b - a) / np.maximum(a, b), 0.0).mean()
            assert abs(found[j] - exact) < tolerance
        assert found[2] is None  # a single cluster


def test_impute_median_and_standardise(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 5), (2, None, 5), (3, 3.0, 5), (4, float("nan"), 5), (5, 4.0, 5)],
        "id bigint, x double, c int",
    )
    imputed, kept = features.impute_median(df, "id")
    vals = {r["id"]: r["x"] for r in imputed.collect()}
    assert vals[2] == 3.0 and vals[4] == 3.0
    scaled = features.standardise(imputed, "id", kept).collect()
    assert all(r["c"] == 0.0 for r in scaled)
    xs = np.array([r["x"] for r in scaled])
    assert abs(xs.mean()) < 1e-12 and abs(xs.std() - 1) < 1e-12


def test_isolation_forest_flags_injected_extremes(spark):
    rng = np.random.default_rng(11)
    rows = [(i, float(rng.normal()), float(rng.normal())) for i in range(398)]
    rows += [(1000, 100.0, 100.0), (1001, -100.0, -100.0)]
    df = spark.createDataFrame(rows, "id bigint, x double, y double")
    pts, _ = features.standardised_features(df, "id", include_key=False)
    labels = anomalies.isolation_forest(pts, key="id")
    out = {r["id"]: r for r in labels.collect()}
    assert out[1000]["label"] == -1 and out[1001]["label"] == -1
    summary = anomalies.anomaly_summary(labels).first()
    assert summary["anomaly_count"] + summary["normal_count"] == 400
    # with n a multiple of 20 the interpolated 5th percentile leaves exactly 5 %
    assert summary["anomaly_pct"] == 5.0
    assert all(-1.0 <= r["score"] <= 0.0 for r in out.values())
