"""Jobs against their reference SQL in DuckDB over the sf0.01 tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tablescope import jobs


def _duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base_dir, name)}')"
            )
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name", sorted(jobs.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf01, name):
    ours = jobs.__dict__[name](spark, sf01)
    cols = ours.columns
    got = sorted(
        (tuple(_norm(r[c]) for c in cols) for r in ours.collect()), key=lambda t: [str(x) for x in t]
    )
    con = _duck(sf01)
    rel = con.execute(jobs.REFERENCE_SQL[name])
    names = [d[0] for d in rel.description]
    want_rows = rel.fetchall()
    want = sorted(
        (tuple(_norm(row[names.index(c)]) for c in cols) for row in want_rows),
        key=lambda t: [str(x) for x in t],
    )
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
