"""Turn a raw document collection into a training mix.

Toxic documents go, near copies are reduced to one document each, documents that hold benchmark
items go, personal data are masked, and the sources are mixed to their target weights. Every stage
works on what the one before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablescope.llm.common import documents
from tablescope.llm.contamination import without_contaminated
from tablescope.llm.identifiers import without_identifiers
from tablescope.llm.mixing import mixed_documents
from tablescope.llm.near_copies import without_near_copies
from tablescope.llm.toxicity import without_toxic
from tablescope.session import work_path
from tablescope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return without_toxic(docs, read_table(spark, base_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return without_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return without_identifiers(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mixed_documents(docs)


#: Each stage takes the session, the documents and the folder of the other tables.
STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark items", drop_contaminated),
    ("personal data", mask_identifiers),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``; each writes its result, which the next one reads."""
    docs = documents(spark, base_dir)
    folder = work_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
