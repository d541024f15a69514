"""Drivers of an outcome, causes of anomalies, drift between months and cluster profiles on small built frames."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tablescope.operators import drivers
from tablescope.plans import runs


def test_flagged_causes(spark):
    # normal rows: a has mean 2 and deviation 1, b has mean 20 and deviation 10, c never varies
    rows = [(1, 1.0, 10.0, 5.0), (2, 3.0, 30.0, 5.0), (3, 5.0, 50.0, 9.0), (4, 2.0, 0.0, 5.0), (4, 4.0, None, 5.0), (5, None, float("nan"), 7.0)]
    df = spark.createDataFrame(rows, "order_id bigint, a double, b double, c double")
    at = datetime(2024, 1, 1)
    flags = spark.createDataFrame([(k, -1, at) for k in (3, 4, 5, 99)], "order_id bigint, label int, flagged_at timestamp")
    found = {r["order_id"]: tuple(r)[1:] for r in drivers.flagged_causes(df, flags, ["a", "b", "c"]).collect()}
    # equal distances: the measure named first; a key whose values are all missing has no cause
    assert found == {3: ("a", 5.0, 3.0), 4: ("a", 4.0, 2.0), 5: (None, None, None)}


def test_monthly_drift(spark):
    rows = [
        (1, datetime(2024, 1, 5), 1.0, "a"),
        (2, datetime(2024, 1, 31), 3.0, "b"),
        (3, datetime(2024, 3, 1), 4.0, "a"),
        (4, datetime(2024, 3, 2), float("nan"), "A"),
        (5, datetime(2024, 4, 2), None, None),
    ]
    df = spark.createDataFrame(rows, "order_id bigint, arrived timestamp, amount double, kind string")
    found = {(r["month"], r["column"]): r for r in drivers.monthly_drift(df, "arrived").collect()}
    assert len(found) == 12
    march = found[date(2024, 3, 1), "amount"]
    assert (march["rows"], march["missing_pct"], march["mean"], march["std"]) == (2, 50.0, 4.0, None)
    assert march["shift"] == pytest.approx(2 / 2**0.5) and march["new_values"] is None
    assert [found[date(2024, m, 1), "kind"]["new_values"] for m in (1, 3, 4)] == [None, 1, 0]
    assert found[date(2024, 4, 1), "amount"]["shift"] is None and found[date(2024, 1, 1), "order_id"]["mean"] is None


def test_cluster_profile(spark):
    rows = [(i, float(i % 2) * 10 + i / 100, None if i == 3 else 4.0) for i in range(20)]
    df = spark.createDataFrame(rows, "id bigint, x double, flat double")
    patterns = runs.Patterns(df, "id", anomaly_scores=False)
    found = patterns.cluster_profile().collect()
    sizes = {r["cluster"]: r["size"] for r in found}
    assert sum(sizes.values()) == 20 and {r["feature"] for r in found} == {"id", "x", "flat"}
    for feature in ("id", "x", "flat"):
        assert sum(r["size"] * r["mean_standardised"] for r in found if r["feature"] == feature) == pytest.approx(0, abs=1e-9)
        assert sum(r["size"] * r["mean"] for r in found if r["feature"] == feature) == pytest.approx(
            {"id": 190, "x": 101.9, "flat": 80}[feature]
        )
    assert all(r["mean_standardised"] == 0 for r in found if r["feature"] == "flat")
