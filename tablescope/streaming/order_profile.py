"""Incremental profile of an order feed: counts, missing values, mean, min, max.

Records are read as a file stream and unpivoted to ``(column, missing,
value)``; a streaming aggregation keyed by column keeps running totals in the
checkpointed state store, so each record is counted once across stops and
restarts. Every micro-batch rewrites the complete (tiny) profile to the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.streaming import file_stream
from tablescope.roles import is_missing, numeric_columns, numeric_value

#: Files of a micro-batch, at most. Each batch runs a task per part of the state and rewrites the
#: profile, so with few files a batch this outgrows the work on the records.
FILES_PER_BATCH = 1_000


def profile_rows(df: DataFrame) -> DataFrame:
    """``(column, missing, value)`` per cell; value is the numeric value or NULL."""
    numeric = set(numeric_columns(df))
    cells = [
        F.struct(
            F.lit(c).alias("column"),
            is_missing(df, c).alias("missing"),
            (numeric_value(df, c) if c in numeric else F.lit(None).cast("double")).alias("value"),
        )
        for c in df.columns
    ]
    return df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")


def running_profile(cells: DataFrame) -> DataFrame:
    return cells.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("missing").alias("missing_count"),
        F.count("value").alias("n"),
        F.sum("value").alias("total"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def run_order_profile(
    spark: SparkSession, source_path: str, sink_path: str, checkpoint_path: str
) -> None:
    """Fold every new file of the feed into the profile, then stop."""
    stream = file_stream(spark, source_path, FILES_PER_BATCH)
    profile = running_profile(profile_rows(stream))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink_path)

    query = (
        profile.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def profile_result(spark: SparkSession, sink_path: str, columns: list[str], numeric: list[str]) -> DataFrame:
    """``(column, rows, missing_count, n, mean, min, max)`` in table column order."""
    prof = spark.read.parquet(sink_path)
    order = spark.createDataFrame(
        [(c, i, c in numeric) for i, c in enumerate(columns)],
        "column string, position int, is_numeric boolean",
    )
    num = F.col("is_numeric")
    return order.join(prof, "column", "left").orderBy("position").select(
        "column",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("missing_count"), F.lit(0)).cast("bigint").alias("missing_count"),
        F.when(num, F.col("n")).cast("bigint").alias("n"),
        F.when(num, F.try_divide(F.col("total"), F.col("n"))).alias("mean"),
        F.when(num, F.col("min")).alias("min"),
        F.when(num, F.col("max")).alias("max"),
    )
