"""Distributed average ranks and exact quantiles against pandas/numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tablescope.operators import ranks


def _values():
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.integers(0, 50, 400).astype(float), [0.0, -0.0, 3.5, 3.5]])
    return vals


def test_average_ranks_match_pandas_and_partitioning(spark):
    vals = _values()
    df = spark.createDataFrame([("v", float(v)) for v in vals], "column string, value double")
    expected = pd.Series(vals).rank(method="average")
    by_value = dict(zip(vals + 0.0, expected))
    for parts in (1, 13):
        got = ranks.average_ranks(df.repartition(parts)).collect()
        assert sum(r["count"] for r in got) == len(vals)
        for r in got:
            assert abs(r["rank"] - by_value[r["value"]]) < 1e-9


def test_ranks_with_several_value_ranges(spark):
    vals = _values()
    df = spark.createDataFrame([("v", float(v)) for v in vals], "column string, value double")
    counts = ranks.value_counts(df, ["column"])
    got = ranks.ranked_counts(counts, ["column"], ranges=5).collect()
    expected = pd.Series(vals).rank(method="average")
    by_value = dict(zip(vals + 0.0, expected))
    for r in got:
        assert abs(r["rank"] - by_value[r["value"]]) < 1e-9


def test_exact_quantiles_match_numpy(spark):
    vals = _values()
    df = spark.createDataFrame([("v", float(v)) for v in vals], "column string, value double")
    q = {r["prob"]: r["quantile"] for r in ranks.exact_quantiles(df, [0.05, 0.25, 0.5, 0.75]).collect()}
    for p, v in q.items():
        assert abs(v - np.percentile(vals, p * 100)) < 1e-9


def test_top_k_two_stage_equals_full_sort(spark):
    rng = np.random.default_rng(3)
    rows = [("c", f"v{int(i)}") for i in rng.integers(0, 300, 3000)]
    df = spark.createDataFrame(rows, "column string, value string")
    counts = ranks.value_counts(df, ["column"])
    got = [
        (r["value"], r["count"])
        for r in ranks.top_k(counts, ["column"], [F.col("count").desc(), F.col("value").asc()], 10, salt_buckets=7)
        .orderBy("rank")
        .collect()
    ]
    full = pd.Series([v for _, v in rows]).value_counts()
    ordered = sorted(full.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert got == [(k, int(v)) for k, v in ordered]
