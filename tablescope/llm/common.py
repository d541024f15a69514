"""Shared steps of the document operators: reliable cuts, sized broadcasts, held-out folds."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablescope.sources.tables import read_table

#: A side of a join is broadcast only if it has at most this many rows of a few numbers each.
BROADCAST_ROWS = 400_000

#: Words are runs of characters other than the six ASCII blanks.
BLANKS = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def small_side(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a materialised join side for broadcast if its row count is proven small.

    Larger sides are returned as they are, and Spark shuffles the join.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= BROADCAST_ROWS else df


def per_text(rows: DataFrame, read: Callable[..., Sequence[pa.Array]], columns: str, taken: Sequence[str] = ("text",)) -> DataFrame:
    """Put the ``columns`` that ``read`` makes of a batch of texts in the place of column ``text``.

    ``taken`` may name further columns to hand to ``read``. All others are passed on as they are.
    """
    others = [c for c in rows.columns if c not in taken]
    schema = StructType([*(rows.schema[c] for c in others), *StructType.fromDDL(columns).fields])

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = read(*map(batch.column, taken))
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), *found], names=schema.names)

    return rows.mapInArrow(read_batches, schema)


def text_key(text: Column) -> Column:
    """128 bits that stand for a text."""
    return F.md5(text.cast("binary"))


def fold(doc_id: Column, parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to; a missing id belongs to fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(0))


def held_out(doc_id: Column, parts: int = 4) -> Column:
    """Documents that no model may learn from."""
    return fold(doc_id, parts) == 2


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: Column) -> Column:
    """The words of a text; none for a missing or blank one."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Up to ``limit`` labelled documents outside the held-out fold, chosen by a hash of their id.

    The bound is on training data only. Returns ``text`` and ``label``; a document whose
    label is missing is not used, and one that is labelled twice counts once, with the higher label.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
