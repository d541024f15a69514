"""Column roles, missing-value semantics and long-form reshaping.

A value is *missing* when it is NULL or, in a float/double column, NaN. Spark
keeps NaN as an ordinary value (``avg`` and ``max`` return NaN, ``count``
includes it), so every numeric operator reads columns through
:func:`numeric_value`, which maps NaN to NULL. Strings are compared exactly:
case, blanks and Unicode forms distinguish values and the empty string is a
value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)
STRING_TYPES = (T.StringType, T.CharType, T.VarcharType)
DATETIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def role_of(dtype: T.DataType) -> str:
    """Analysis role of a Spark type: numeric, categorical, datetime, boolean, other."""
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, STRING_TYPES):
        return "categorical"
    if isinstance(dtype, DATETIME_TYPES):
        return "datetime"
    return "other"


def columns_with_role(df: DataFrame, role: str) -> list[str]:
    return [f.name for f in df.schema.fields if role_of(f.dataType) == role]


def numeric_columns(df: DataFrame) -> list[str]:
    return columns_with_role(df, "numeric")


def string_columns(df: DataFrame) -> list[str]:
    return columns_with_role(df, "categorical")


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def is_missing(df: DataFrame, name: str) -> Column:
    """True where the cell is NULL, or NaN in a float/double column."""
    c = F.col(name)
    if _is_floating(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def numeric_value(df: DataFrame, name: str) -> Column:
    """The column as double with NaN turned into NULL and -0.0 into 0.0."""
    c = F.col(name)
    if _is_floating(df, name):
        c = F.when(~F.isnan(c), c)
    return c.cast("double") + F.lit(0.0)


def numeric_long(
    df: DataFrame, columns: Sequence[str] | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """Long form ``(*keys, column, value)`` of numeric columns, missing values dropped."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    if not cols:
        schema = [f"{k} {df.schema[k].dataType.simpleString()}" for k in keys]
        return df.sparkSession.createDataFrame(
            [], ", ".join(schema + ["column string", "value double"])
        )
    hidden = [f"__key_{k}" for k in keys]
    wide = df.select(
        *[F.col(k).alias(h) for k, h in zip(keys, hidden)],
        *[numeric_value(df, c).alias(c) for c in cols],
    )
    long = wide.unpivot(hidden, cols, "column", "value").where(F.col("value").isNotNull())
    return long.select(
        *[F.col(h).alias(k) for k, h in zip(keys, hidden)], "column", "value"
    )


def string_long(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Long form ``(column, value)`` of string columns, NULLs dropped."""
    cols = list(columns) if columns is not None else string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, value string")
    wide = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    return wide.unpivot([], cols, "column", "value").where(F.col("value").isNotNull())


def text_value(df: DataFrame, name: str) -> Column:
    """Exact text form of any cell for distinct counting; missing cells are NULL.

    Doubles print in their shortest round-trip form, -0.0 counts as 0.0 and
    NaN as missing, so distinct text equals distinct value.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, NUMERIC_TYPES):
        return numeric_value(df, name).cast("string") if _is_floating(df, name) else F.col(
            name
        ).cast("string")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(F.col(name))
    return F.col(name).cast("string")


def any_long(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Long form ``(column, value string)`` of any columns, missing values dropped."""
    cols = list(columns) if columns is not None else df.columns
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, value string")
    wide = df.select(*[text_value(df, c).alias(c) for c in cols])
    return wide.unpivot([], cols, "column", "value").where(F.col("value").isNotNull())


def column_frame(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Tiny frame ``(column, position)`` naming the columns an operator reports on."""
    return spark.createDataFrame(
        [(c, i) for i, c in enumerate(columns)], "column string, position int"
    )


def normalised_name(name: str) -> str:
    """Column name lower-cased with blanks as underscores, for name rules."""
    return name.lower().replace(" ", "_")


def with_table_name(df: DataFrame, table_name: str) -> DataFrame:
    return df.select(F.lit(table_name).alias("table_name"), *df.columns)


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` is a global aggregate, so it is broadcast; the join key is a
    constant, which keeps the plan an ordinary broadcast hash join.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")
