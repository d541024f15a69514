"""Structured Streaming jobs: upload intake and an incrementally kept order profile."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, source_path: str, files_per_trigger: int = 1) -> DataFrame:
    """A parquet file stream over a folder, or over one parquet file of a folder.

    New files dropped into the folder (or files matching the single file's
    name) are picked up by later triggers; ``files_per_trigger`` bounds each
    micro-batch.
    """
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if os.path.isfile(source_path):
        folder, name = os.path.split(source_path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source_path)
