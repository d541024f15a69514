"""Session-level helpers: shared folders for checkpoints, stores and streams."""

from __future__ import annotations

import gc
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local session without it gets
    a private folder of its own (tests, notebooks); a cluster session without
    the setting is an error, because a machine-local folder would be lost with
    its executor.
    """
    sc = spark.sparkContext
    # Spark puts each session's checkpoints into a new folder below the configured one
    below = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_CONF, None) or (below and os.path.dirname(below.rstrip("/")))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tablescope-")
    if below is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once, and go on from the files.

    Unlike a cached frame, the result never answers a later query over the same tables, and it
    survives the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def release_disk(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files of results that are no longer used.

    Spark does so once the plans that made them are collected as garbage in its driver. A driver with
    memory to spare may not come to that before a job ends, so that the files of all its steps pile up.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root, for stores, stream state and sinks."""
    return os.path.join(checkpoint_root(spark), *parts)
