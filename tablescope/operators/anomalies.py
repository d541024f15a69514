"""Isolation-forest anomaly scores and labels.

1. Each tree's training rows are drawn without replacement by a per-tree key
   hash: rows pass a hash threshold giving about four times the sample size,
   then the smallest hashes per tree are kept (windows of bounded size).
2. Trees grow inside a grouped pandas function, one group per tree.
3. The forest (trees x at most 511 nodes) is collected and broadcast.
4. Every task scores its rows against all trees, vectorised per batch.
5. The label threshold is the exact contamination quantile of all scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.operators import ranks
from tablescope.roles import attach_row
from tablescope.session import materialise

EULER_GAMMA = 0.5772156649


def average_path(m: float | np.ndarray) -> np.ndarray:
    """c(m): mean path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m >= 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict[str, list]:
    feature, threshold, left, right, size = [], [], [], [], []

    def node(idx: np.ndarray, depth: int) -> int:
        me = len(feature)
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(idx))
        if depth >= max_depth or len(idx) <= 1:
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if len(usable) == 0:
            return me
        q = int(usable[rng.integers(len(usable))])
        p = float(rng.uniform(lo[q], hi[q]))
        go_left = sub[:, q] < p
        feature[me] = q
        threshold[me] = p
        left[me] = node(idx[go_left], depth + 1)
        right[me] = node(idx[~go_left], depth + 1)
        return me

    node(np.arange(len(x)), 0)
    return {"feature": feature, "threshold": threshold, "left": left, "right": right, "size": size}


class Walk(NamedTuple):
    """A tree as arrays in which a leaf leads back to itself, so that all rows can take the same steps."""

    feature: np.ndarray
    threshold: np.ndarray
    #: Two entries per node: where rows go that are not below the threshold, and where the others go.
    children: np.ndarray
    #: Per node the path length of rows that end there.
    length: np.ndarray
    steps: int


def prepared(tree: dict, max_depth: int) -> Walk:
    feature, left, right = (np.asarray(tree[c]) for c in ("feature", "left", "right"))
    own, inner = np.arange(len(feature)), feature >= 0
    children = np.column_stack([np.where(inner, right, own), np.where(inner, left, own)])
    depth, level, steps = np.zeros(len(feature)), np.array([0]), 0
    while steps <= max_depth and inner[level].any():
        level = children[level[inner[level]]].reshape(-1)
        steps += 1
        depth[level] = steps
    length = depth + average_path(np.asarray(tree["size"], dtype=float))
    return Walk(np.where(inner, feature, 0), np.asarray(tree["threshold"]), children.reshape(-1), length, steps)


def walked(x: np.ndarray, walk: Walk) -> np.ndarray:
    """The path length of each row of ``x`` in one tree."""
    values, first = x.reshape(-1), np.arange(len(x)) * x.shape[1]
    node = np.zeros(len(x), dtype=int)
    for _ in range(walk.steps):
        below = values.take(first + walk.feature.take(node)) < walk.threshold.take(node)
        node = walk.children.take(2 * node + below)
    return walk.length.take(node)


def path_lengths(x: np.ndarray, tree: dict, max_depth: int) -> np.ndarray:
    return walked(x, prepared(tree, max_depth))


def isolation_forest(
    points: DataFrame,
    key: str = "key",
    n_trees: int = 100,
    sample_size: int = 256,
    contamination: float = 0.05,
    max_depth: int = 8,
    seed: int = 42,
    min_rows: int = 10,
) -> DataFrame:
    """``(key, score, label)``: score in [-1, 0], lower is more anomalous; label -1/1.

    Empty for fewer than ``min_rows`` rows or 2 features.
    """
    spark = points.sparkSession
    pts = points.select(key, "features")
    n = pts.count()
    if n < min_rows or len(pts.first()["features"]) < 2:
        return pts.limit(0).select(key, F.lit(0.0).alias("score"), F.lit(1).alias("label"))
    psi = min(sample_size, n)
    rate = min(1.0, 4.0 * psi / max(n, 1))
    space = 1 << 30

    def h(t):
        return F.pmod(F.xxhash64(F.col(key), F.lit(seed), t), F.lit(space))

    picked = pts.select(
        key,
        "features",
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda t: h(t) < rate * space)).alias(
            "tree"
        ),
    ).withColumn("_h", h(F.col("tree")))
    # each tree window holds about 4 * sample_size rows
    ranked = picked.withColumn(
        "_r", F.row_number().over(Window.partitionBy("tree").orderBy("_h", key))
    ).where(F.col("_r") <= psi)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_r")
        t = int(pdf["tree"].iloc[0])
        x = np.stack(pdf["features"].to_numpy()).astype(float)
        tree = grow_tree(x, np.random.default_rng([seed, t]), max_depth)
        return pd.DataFrame({"tree": [t], **{k: [v] for k, v in tree.items()}})

    schema = (
        "tree int, feature array<int>, threshold array<double>, left array<int>, "
        "right array<int>, size array<int>"
    )
    forest = [r.asDict() for r in ranked.groupBy("tree").applyInPandas(grow, schema).collect()]
    forest.sort(key=lambda r: r["tree"])
    norm = float(average_path(np.array([float(sample_size)]))[0])
    bc = spark.sparkContext.broadcast(forest)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = [prepared(tree, max_depth) for tree in bc.value]
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(float)
            total = np.zeros(len(x))
            for tr in trees:
                total += walked(x, tr)
            mean = total / max(len(trees), 1)
            yield pd.DataFrame({key: pdf[key].to_numpy(), "score": -np.power(2.0, -mean / norm)})

    key_type = pts.schema[key].dataType.simpleString()
    scores = materialise(pts.mapInPandas(score, f"{key} {key_type}, score double"))
    threshold = ranks.exact_quantiles(
        scores.select(F.lit("score").alias("column"), F.col("score").alias("value")),
        [contamination],
    ).select(F.col("quantile").alias("_thr"))
    return attach_row(scores, threshold).select(
        key,
        "score",
        F.when(F.col("score") < F.col("_thr"), F.lit(-1)).otherwise(F.lit(1)).cast("int").alias("label"),
    )


def anomaly_summary(labels: DataFrame) -> DataFrame:
    """One row: rows, anomaly and normal counts, anomaly percent, score range."""
    agg = labels.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == -1).alias("anomaly_count"),
        F.count_if(F.col("label") == 1).alias("normal_count"),
        F.min("score").alias("score_min"),
        F.max("score").alias("score_max"),
        F.avg("score").alias("score_mean"),
    )
    return agg.select(
        F.col("rows").cast("bigint"),
        F.col("anomaly_count").cast("bigint"),
        F.col("normal_count").cast("bigint"),
        F.coalesce(
            F.try_divide(F.lit(100.0) * F.col("anomaly_count"), F.col("rows")), F.lit(0.0)
        ).alias("anomaly_pct"),
        "score_min",
        "score_max",
        "score_mean",
    )
