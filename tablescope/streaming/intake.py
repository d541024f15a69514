"""Streaming intake of uploads: validate, parse and count each new file once.

The upload table (or a folder of upload batches) is read as a file stream.
Every micro-batch is validated and parsed by the batch operators and written
to ``<sink>/files/batch_id=<id>`` with overwrite, so a batch replayed after a
failure replaces its own output instead of adding to it; the checkpoint
records which input files were consumed, so a restart resumes where it
stopped. Rejected and unsupported uploads also go to ``<sink>/quarantine``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.streaming import file_stream
from tablescope.sources.uploads import csv_columns, upload_status


def _intake_batch(sink: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        status = upload_status(batch)
        per_file = csv_columns(batch).groupBy("file_id").agg(
            F.max("rows").alias("rows"),
            F.count(F.lit(1)).cast("int").alias("columns"),
            F.sum("missing_count").cast("bigint").alias("missing_cells"),
        )
        parsed = F.col("status") == "accepted"
        out = status.join(per_file, "file_id", "left").select(
            "file_id",
            "status",
            F.when(parsed, F.col("rows")).cast("bigint").alias("rows"),
            F.when(parsed, F.col("columns")).cast("int").alias("columns"),
            F.when(parsed, F.col("missing_cells")).cast("bigint").alias("missing_cells"),
        )
        out.write.mode("overwrite").parquet(os.path.join(sink, "files", f"batch_id={batch_id}"))
        status.where(F.col("status") != "accepted").write.mode("overwrite").parquet(
            os.path.join(sink, "quarantine", f"batch_id={batch_id}")
        )

    return handle


def run_upload_intake(
    spark: SparkSession,
    source_path: str,
    sink_path: str,
    checkpoint_path: str,
    files_per_trigger: int = 1,
) -> None:
    """Process every upload file not yet seen by the checkpoint, then stop."""
    stream = file_stream(spark, source_path, files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(_intake_batch(sink_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def intake_results(spark: SparkSession, sink_path: str) -> DataFrame:
    """``(file_id, status, rows, columns, missing_cells)``: one row per file taken in."""
    files = spark.read.parquet(os.path.join(sink_path, "files"))
    # a file id appears once per batch that saw it; keep its first batch
    first = Window.partitionBy("file_id").orderBy("batch_id")
    return (
        files.withColumn("_r", F.row_number().over(first))
        .where("_r = 1")
        .select("file_id", "status", "rows", "columns", "missing_cells")
    )


def quarantined(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(os.path.join(sink_path, "quarantine"))
