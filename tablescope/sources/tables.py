"""Reading input tables.

Inputs are parquet tables named ``<name>.parquet`` below a folder; the scan is
lazy so Catalyst prunes columns and pushes filters into the reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))
