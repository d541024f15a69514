"""Roles, correlations, outliers, rules and chart data of a small table, against pandas and plain rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tablescope.operators import columns, describe
from tablescope.plans import runs

NUMBERS = ["order_id", "price", "cost", "tax", "noise", "same"]


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    draw = np.random.default_rng(5)
    price = draw.lognormal(2, 1, 80)
    table = pd.DataFrame(
        {
            "order_id": np.arange(80.0),
            "price": price,
            "cost": price * 0.5 + draw.normal(0, 1, 80),
            "tax": -price + draw.normal(0, 12, 80),
            "noise": draw.normal(0, 1, 80),
            "same": 3.0,
            "region": draw.choice(["north", "south", "west"], 80),
            "returned": draw.choice(["no", "yes"], 80),
            "order_date": "2024-01-01",
        }
    )
    # mostly different values would count as identifiers
    table[["price", "cost", "tax"]] = table[["price", "cost", "tax"]].round()
    table.loc[:4, "noise"] = np.nan
    table.loc[5, "noise"] = 40.0
    return table


@pytest.fixture(scope="module")
def df(spark, rows):
    kinds = ", ".join(f"{c} {'double' if c in NUMBERS else 'string'}" for c in rows.columns)
    return spark.createDataFrame(rows.astype(object).where(rows.notna(), None).values.tolist(), kinds).cache()


def by(frame, key):
    return {r[key]: r for r in frame.collect()}


def test_shapes_and_skewness_bars(df, rows):
    shapes = by(describe.distribution_profile(df), "column")
    bars = describe.skewness_chart(df).orderBy("position").collect()
    for c in NUMBERS:
        skew, tails = rows[c].skew(), rows[c].kurt()
        assert shapes[c]["skewness"] == pytest.approx(skew, abs=1e-9) and shapes[c]["kurtosis"] == pytest.approx(tails, abs=1e-9)
        assert shapes[c]["skew_label"] == ("symmetric" if abs(skew) < 0.5 else "right-skewed" if skew > 0 else "left-skewed")
        assert shapes[c]["kurtosis_label"].split()[0] == ("leptokurtic" if tails > 1 else "platykurtic" if tails < -1 else "mesokurtic")
    assert [r["skewness"] for r in bars] == sorted(r["skewness"] for r in bars)
    assert all(r["severity"] == ("green" if abs(r["skewness"]) < 0.5 else "orange" if abs(r["skewness"]) < 1 else "red") for r in bars)


def test_pair_plot_takes_the_columns_that_vary_most(df, rows):
    complete = rows.dropna()
    spread = (complete[NUMBERS].std() / complete[NUMBERS].mean()).abs().sort_values(ascending=False)
    found = runs.pair_columns(df).collect()
    assert [r["column"] for r in found] == list(spread.index[:5])
    assert {r["complete_rows"] for r in found} == {75}
