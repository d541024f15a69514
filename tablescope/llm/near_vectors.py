"""Find near-duplicate vectors by balanced binary codes.

Only vectors with the same label and length are compared. The steps are:

1. Iterative quantisation learns a rotation of the principal axes on a bounded sample, so that the
   signs of a vector's rotated coordinates are a code that loses as little as possible. Every
   vector gets its code. Two vectors at cosine 0.98 differ in about 4 of 64 bits.
2. Codes are cut into 4 chunks of 16 bits. Codes that differ in at most 7 bits have a chunk with at
   most one wrong bit, so each chunk is listed 16 times with one bit left out, and equal entries
   meet. Codes that are connected by such pairs form a cluster.
3. Inside clusters the original vectors are compared in double precision, block by block, as
   matrix products. Tasks put out the number of each vector's links and only as many links as
   connect the vectors.

Equal vectors are compared once and counted as often as they occur. The sample bounds what the
rotation is learned from, not what is compared.

Defined cases: vectors without a label, and those that are missing, zero, or hold missing or
non-finite numbers, are linked with nothing; a missing id never names a group that holds others;
repeated rows are links of each other; further columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.common import small_side
from tablescope.llm.components import components
from tablescope.llm.near_copies import sorted_groups, spanning_links
from tablescope.llm.tokens import groups, mix
from tablescope.session import materialise
from tablescope.sources.tables import read_table

#: Vectors that the rotation is learned from, and rounds of learning.
SAMPLE_VECTORS, ROUNDS = 10_000, 50
BITS, CHUNKS = 64, 4
CHUNK_BITS = BITS // CHUNKS
#: Codes that meet are near if they differ in at most so many bits; unrelated ones differ in about 32.
DISTANCE = 14
#: Codes of one entry that are compared with each other; a larger entry is taken as one cluster, in all its parts.
ENTRY_CODES = 4_096
#: Vectors in a block of a cluster, about.
BLOCK_VECTORS = 1_024


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of length 1, filled up with zeros to ``width``."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    offsets = vectors.offsets.to_numpy()
    sizes = np.diff(offsets)
    width = width or int(sizes.max(initial=0))
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(row)) - np.repeat(offsets[:-1] - offsets[0], sizes)
    rows = np.zeros((len(sizes), width))
    rows[row[column < width], column[column < width]] = vectors.flatten().to_numpy()[column < width]
    rows /= np.maximum(np.abs(rows).max(1, keepdims=True), np.finfo(float).tiny)  # so that squares stay in range
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny)


def learn_rotation(sample: np.ndarray) -> np.ndarray:
    """Directions whose signs are the code: principal axes, turned to lie close to the signs."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, ::-1][:, :BITS]
    reduced = sample @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((axes.shape[1], axes.shape[1])))
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(np.where(reduced @ turn > 0, 1.0, -1.0).T @ reduced)
        turn = (left @ right).T
    return axes @ turn


def codes(rows: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    bits = np.zeros((len(rows), BITS), bool)
    bits[:, : rotation.shape[1]] = rows @ rotation > 0
    return np.packbits(bits, axis=1).view(np.int64).ravel()


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk of a code with one bit left out, together with the vectors' group."""
    chunk = np.repeat(np.arange(CHUNKS, dtype=np.uint64), CHUNK_BITS)
    left_out = np.tile(np.uint64(1) << np.arange(CHUNK_BITS, dtype=np.uint64), CHUNKS)
    for batch in batches:
        code = batch.column("code").to_numpy().view(np.uint64)[:, None]
        values = (code >> chunk * np.uint64(CHUNK_BITS) & np.uint64((1 << CHUNK_BITS) - 1)) & ~left_out
        keys = mix(batch.column("group").to_numpy().view(np.uint64)[:, None] + mix(values | left_out << np.uint64(16) | chunk << np.uint64(32)))
        repeated = [pa.array(np.repeat(batch.column(c).to_numpy(), keys.shape[1])) for c in ("node", "code")]
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), *repeated], ["entry", "node", "code"])


def _near_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between codes that meet in an entry and are within the distance."""
    last = None
    for batch in sorted_groups(batches, "entry", ENTRY_CODES):
        entries, nodes, code = (batch.column(c).to_numpy() for c in ("entry", "node", "code"))
        bounds = groups(entries)
        sizes = np.diff(bounds)
        continued, last = entries[0] == last, entries[-1]  # a further part of a larger entry
        pairs = [nodes[[(0, j) for j in range(1, sizes[0])]] if continued and sizes[0] > 1 else np.empty((0, 2), np.int64)]
        for lo, n in zip(bounds[:-1][sizes > 1], sizes[sizes > 1], strict=True):
            own = code[lo : lo + n]
            if n > ENTRY_CODES:
                found = [(0, j) for j in range(1, n)]
            else:
                found = spanning_links(n, lambda i, others, own=own: np.bitwise_count((own[others] ^ own[i]).view(np.uint64)) <= DISTANCE)
            pairs.append(nodes[np.array(found, np.int64).reshape(-1, 2) + lo])
        pairs = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _compare(similarity: float):
    """For two blocks of a cluster, or one with itself: each vector's links, and links that connect them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sorted_groups(batches, "task"):
            tasks, classes, times, block = (batch.column(c).to_numpy() for c in ("task", "class", "n", "block"))
            bounds = groups(tasks)
            a, b, n = [], [], []
            for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
                if hi - lo < 2:
                    continue
                rows = matrix(batch.column("vector").slice(lo, hi - lo))
                linked = rows @ rows.T >= similarity
                np.fill_diagonal(linked, False)
                found = spanning_links(hi - lo, lambda i, others, linked=linked: linked[i, others])
                own = block[lo:hi]
                if own.min() < own.max():  # pairs within a block are counted where it meets itself
                    linked &= own[:, None] != own
                a += [classes[lo:hi], classes[lo + np.array([i for i, _ in found], np.int64)]]
                b += [pa.nulls(hi - lo, pa.int64()), pa.array(classes[lo + np.array([j for _, j in found], np.int64)])]
                n += [linked @ times[lo:hi], np.zeros(len(found), np.int64)]
            if a:
                columns = [pa.array(np.concatenate(a)), pa.concat_arrays(b), pa.array(np.concatenate(n))]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "n"])

    return read


def _classes(vectors: DataFrame) -> DataFrame:
    """Different vectors that can have links: ``class``, ``group``, ``vector``, ``n`` and ``first_id``."""
    finite = F.forall("vector", lambda x: F.coalesce((F.abs(x) <= 1.7976931348623157e308) & ~F.isnan(x), F.lit(False)))
    usable = vectors.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return materialise(
        usable.groupBy("class").agg(
            F.first("vector").alias("vector"), F.count("*").alias("n"), F.min("vec_id").alias("first_id"), F.first(F.xxhash64("label", F.size("vector"))).alias("group")
        )
    )


def _coded(classes: DataFrame) -> DataFrame:
    """Add each vector's code, and ``node``, which stands for group and code."""
    sample = classes.orderBy(F.xxhash64("class"), "class").select("vector").limit(SAMPLE_VECTORS).toArrow().column("vector").combine_chunks()
    rows = matrix(sample)
    rotation = learn_rotation(rows) if len(rows) else np.zeros((0, 0))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = codes(matrix(batch.column("vector"), len(rotation)), rotation)
            yield pa.RecordBatch.from_arrays([batch.column("class"), batch.column("group"), pa.array(code)], ["class", "group", "code"])

    coded = classes.select("class", "group", "vector").mapInArrow(read, "class long, group long, code long")
    return materialise(coded.withColumn("node", F.xxhash64("group", "code")))


def near_vectors(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vec_id``, ``vector`` and ``label``."""
    vectors = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"), F.col("label").cast("string").alias("label"))
    vectors = vectors.withColumn("class", F.xxhash64("label", "vector"))
    classes = _classes(vectors)
    coded = _coded(classes)
    entries = coded.select("node", "group", "code").distinct().mapInArrow(_entries, "entry long, node long, code long")
    near = components(entries.repartition("entry").sortWithinPartitions("entry").mapInArrow(_near_codes, "a long, b long"))
    members = coded.select("class", "node").join(near, "node", "left").select("class", F.coalesce("component", "node").alias("cluster"))
    sizes = members.groupBy("cluster").agg(F.count("*").alias("members")).where("members > 1")
    blocks = sizes.select("cluster", F.ceil(F.col("members") / BLOCK_VECTORS).cast("int").alias("blocks"))
    clustered = members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.least("block", b) * F.col("blocks") + F.greatest("block", b))
    tasks = clustered.select("class", "block", "cluster", F.explode(pairs).alias("pair")).join(classes.select("class", "n", "vector"), "class")
    tasks = tasks.select(F.xxhash64("cluster", "pair").alias("task"), "class", "n", "block", "vector")
    compared = materialise(tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_compare(similarity), "a long, b long, n long"))
    counts = compared.where("b is null").groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("others"))
    found = components(compared.where("b is not null").select("a", "b")).withColumnRenamed("node", "class")
    least = found.join(classes.select("class", "first_id"), "class").groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_class = classes.select("class", "n", "first_id").join(counts, "class", "left").join(found.join(least, "component"), "class", "left")
    of_class = materialise(
        of_class.select("class", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    )
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id", "class").join(small_side(of_class), "class", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, component.isNull()).alias("kept"),
    )


def near_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicates among all embeddings of one label."""
    return near_vectors(read_table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"), "label"))
