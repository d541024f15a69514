"""Feature preparation: median imputation and standardisation.

Medians are exact (distributed ranks); means and population standard
deviations come from one aggregate. Both are one value per column, so they are
collected as literals and applied as column expressions in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators import ranks
from tablescope.operators.clustering import spread
from tablescope.roles import numeric_columns, numeric_long, numeric_value


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Exact median of each column over non-missing values (one value per column)."""
    q = ranks.exact_quantiles(numeric_long(df, columns), [0.5])
    return {r["column"]: r["quantile"] for r in q.collect() if r["quantile"] is not None}


def impute_median(
    df: DataFrame, key: str, columns: Sequence[str] | None = None
) -> tuple[DataFrame, list[str]]:
    """``(key, *columns as double)`` with NULL/NaN replaced by the column median.

    Columns without any value have no median and are left out; the second
    result lists the columns kept.
    """
    cols = list(columns) if columns is not None else [c for c in numeric_columns(df) if c != key]
    med = column_medians(df, cols)
    kept = [c for c in cols if c in med]
    out = df.select(
        F.col(key),
        *[F.coalesce(numeric_value(df, c), F.lit(float(med[c]))).alias(c) for c in kept],
    )
    return out, kept


def standardise(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``(key, *columns)`` as (x - mean) / population sd; 0.0 for constant columns."""
    cols = list(columns)
    if not cols:
        return df.select(key)
    stats = df.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)],
    ).first()
    exprs = []
    for i, c in enumerate(cols):
        mean, sd = stats[f"m_{i}"], stats[f"s_{i}"]
        if sd is None or sd == 0:
            exprs.append(F.lit(0.0).alias(c))
        else:
            exprs.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return df.select(F.col(key), *exprs)


def standardised_features(
    df: DataFrame, key: str, include_key: bool = True
) -> tuple[DataFrame, list[str]]:
    """``(key, features array<double>)`` over every numeric column, median-imputed.

    With ``include_key`` the key column, when numeric, is a feature as well
    (kept raw in ``key`` and standardised inside ``features``).
    """
    cols = [c for c in numeric_columns(df) if include_key or c != key]
    keyed = df.select(F.col(key).alias("_key"), *cols)
    imputed, kept = impute_median(keyed, "_key", cols)
    scaled = standardise(imputed, "_key", kept)
    points = scaled.select(F.col("_key").alias(key), F.array(*[F.col(c) for c in kept]).alias("features"))
    return spread(points, key), kept
