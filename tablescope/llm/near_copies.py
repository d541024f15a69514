"""Find near copies of documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its runs of ``run`` words; two are linked if their sets' Jaccard
similarity reaches ``similarity``. The steps are:

1. Documents with equal sets form a class. Each class has a signature of 60 MinHash values of
   16 bits. A pair just at the similarity differs in 12 of them on average, and in more than
   29 about three times in a million.
2. The signature is cut into 15 chunks of 4 values. By the pigeonhole principle, signatures
   that differ in at most 29 values have a chunk with at most one wrong value, so each chunk is
   listed four times with one value left out, and equal entries meet. All pairs within the
   distance are found; those that meet are compared by signature.
3. Classes connected by such pairs form a cluster. Inside clusters the full sets are compared,
   and only links that reach the similarity count. A large cluster is dealt out in blocks, each
   pair of which is one task's work.

No step puts out all pairs of a group: a class that is known to belong to a group is not
compared with the rest of that group again.

Defined cases: texts without words have an empty set and are linked with nothing; shorter texts
than a run are one run; repeated ids and missing ids are allowed, and a missing id never names a
group that holds others; further columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.common import documents, small_side
from tablescope.llm.components import components
from tablescope.llm.tokens import groups, mix, read_words, slices, span_hashes
from tablescope.session import materialise

VALUES, CHUNK = 60, 4
DISTANCE = 2 * (VALUES // CHUNK) - 1
#: Members of one entry that are compared by signature; a larger entry is one cluster unseen, in all its parts.
ENTRY_ROWS = 4_096
#: Runs in a block of a cluster, about.
BLOCK_RUNS = 500_000

_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_OFFSETS = mix(np.arange(1001, VALUES + 1001, dtype=np.uint64)).astype(np.uint32)


def _sets(texts: pa.Array, run: int) -> Iterator[np.ndarray]:
    """The sorted set of hashed runs of each text of a slice."""
    found = read_words(texts)
    n = len(found.hashes)
    begins = np.arange(n)
    ends = np.minimum(begins + run, found.of_text[np.searchsorted(found.of_text, begins, "right")]) if n else begins
    hashes = span_hashes(found.hashes, begins, ends)
    for lo, hi in zip(found.of_text[:-1], found.of_text[1:], strict=True):
        yield np.unique(hashes[lo : max(hi - run + 1, min(lo + 1, hi))])


def _signature(runs: np.ndarray) -> np.ndarray:
    """16 bits of the least value of each of the hash functions over the set."""
    short = runs.astype(np.uint32)
    least = np.full(VALUES, 2**32 - 1, np.uint32)
    for part in np.array_split(short, len(short) // 4096 + 1):
        np.minimum(least, (part[:, None] * _FACTORS + _OFFSETS).min(0), out=least)
    return (least * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16)


def _read_signatures(run: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, sizes, signatures = [], [], []
            for _, texts in slices(batch.column("text")):
                for runs in _sets(texts, run):
                    sizes.append(len(runs))
                    classes.append(int(mix(runs).sum(dtype=np.uint64).view(np.int64)) if len(runs) else None)
                    signatures.append(_signature(runs).tobytes() if len(runs) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(classes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary())],
                ["doc_id", "text_key", "class", "n_shingles", "signature"],
            )

    return read


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk of a signature with one value left out, as one number."""
    for batch in batches:
        if not batch.num_rows:
            continue
        chunks = _signatures(batch).astype(np.uint64).reshape(batch.num_rows, -1, CHUNK)
        keys = []
        for skip in range(CHUNK):
            kept = np.delete(chunks, skip, axis=2)
            packed = kept[:, :, 0] | kept[:, :, 1] << np.uint64(16) | kept[:, :, 2] << np.uint64(32)
            keys.append(mix(packed * np.uint64(CHUNK) + np.uint64(skip) + mix(np.arange(packed.shape[1], dtype=np.uint64) + np.uint64(7))))
        keys = np.concatenate(keys, axis=1)
        classes = np.repeat(batch.column("class").to_numpy(), keys.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(classes)], ["entry", "class"])


def _signatures(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("signature").cast(pa.large_binary())
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(batch.num_rows, VALUES)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str, most: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches so that rows with one key stay together; a group of over ``most`` rows comes in parts."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if rest and rest[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.concat_batches(rest)
            rest = []
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield pa.concat_batches([*rest, batch.slice(0, last)])
            rest = []
        rest.append(batch.slice(last))
        if most and sum(b.num_rows for b in rest) > most:
            yield pa.concat_batches(rest)
            rest = [rest[-1].slice(rest[-1].num_rows - 1)]  # the parts share a row, and so stay linked
    if rest:
        yield pa.concat_batches(rest)


def spanning_links(n: int, linked) -> list[tuple[int, int]]:
    """Links that connect what ``linked`` connects; ``linked(i, others)`` tells which others i is linked with.

    A member is compared only with those that no earlier member has reached.
    """
    links, left = [], np.arange(n)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            near = linked(i, left)
            links += [(i, j) for j in left[near]]
            queue += [*left[near]]
            left = left[~near]
    return links


def _near_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between classes that meet in an entry and whose signatures are within the distance."""
    last = None
    for batch in sorted_groups(batches, "entry", ENTRY_ROWS):
        entries, classes, signatures = batch.column("entry").to_numpy(), batch.column("class").to_numpy(), _signatures(batch)
        bounds = groups(entries)
        sizes = np.diff(bounds)
        continued, last = entries[0] == last, entries[-1]  # a further part of a larger entry
        pairs = [np.array([(0, j) for j in range(1, sizes[0] if continued else 0)], np.int64).reshape(-1, 2)]
        for step in range(1, 8):  # small entries, all at once
            i = np.flatnonzero((entries[step:] == entries[:-step]) & (np.repeat(sizes, sizes) <= 8)[step:])
            for some in np.array_split(i, len(i) // 100_000 + 1):
                near = (signatures[some] != signatures[some + step]).sum(1) <= DISTANCE
                pairs.append(np.column_stack([some[near], some[near] + step]))
        for lo, n in zip(bounds[:-1][sizes > 8], sizes[sizes > 8], strict=True):
            own = signatures[lo : lo + n]
            if n > ENTRY_ROWS:
                found = [(0, j) for j in range(1, n)]
            else:
                found = spanning_links(n, lambda i, others, own=own: (own[others] != own[i]).sum(1) <= DISTANCE)
            pairs.append(np.array(found, np.int64).reshape(-1, 2) + lo)
        pairs = np.unique(np.sort(classes[np.concatenate(pairs)], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _read_sets(run: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs.tobytes() for _, texts in slices(batch.column("text")) for runs in _sets(texts, run)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("class"), batch.column("cluster"), batch.column("blocks"), pa.array(found, pa.binary())],
                ["class", "cluster", "blocks", "runs"],
            )

    return read


def _similar_sets(similarity: int):
    """Links between classes of one cluster (or of two blocks of it) by their full sets."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sorted_groups(batches, "task"):
            tasks, classes = batch.column("task").to_numpy(), batch.column("class").to_numpy()
            sets = batch.column("runs")
            found: list[tuple[int, int]] = []
            bounds = groups(tasks)
            for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
                if hi - lo < 2:
                    continue
                members = [np.frombuffer(s.as_buffer(), np.uint64) for s in sets.slice(lo, hi - lo)]
                found += [(classes[lo + i], classes[lo + j]) for i, j in spanning_links(hi - lo, _by_sets(members, similarity))]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return read


def _by_sets(members: list[np.ndarray], similarity: int):
    sizes = np.array([len(m) for m in members])
    edges = np.r_[0, np.cumsum(sizes)]
    everything = np.concatenate(members)
    holders = np.repeat(np.arange(len(members)), sizes)
    order = np.argsort(everything, kind="stable")
    ordered, holders = everything[order], holders[order]
    run_no = np.empty(len(everything), np.int64)
    run_no[order] = np.repeat(np.arange(len(groups(ordered)) - 1), np.diff(groups(ordered)))
    holds = groups(ordered)

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        own = run_no[edges[i] : edges[i + 1]]
        lo, n = holds[own], holds[own + 1] - holds[own]
        # all members that hold a run of i, run by run
        at = np.repeat(lo - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        shared = np.bincount(holders[at], minlength=len(members))[others]
        return 100 * shared >= similarity * (sizes[i] + sizes[others] - shared)

    return linked


def near_copies(docs: DataFrame, run: int = 5, similarity: int = 80) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    ``similarity`` is in hundredths. ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks the document with that id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    signed = texts.mapInArrow(_read_signatures(run), "doc_id long, text_key long, class long, n_shingles long, signature binary")
    signed = materialise(signed)
    classes = materialise(
        signed.where("class is not null").groupBy("class").agg(
            F.min("doc_id").alias("first_doc"), F.min("text_key").alias("text_key"), F.min("signature").alias("signature"), F.min("n_shingles").alias("size")
        )
    )
    entries = classes.select("class", "signature").mapInArrow(_entries, "entry long, class long")
    shared = entries.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1").select("entry")
    meeting = entries.join(shared, "entry").join(classes.select("class", "signature"), "class")
    near = meeting.repartition("entry").sortWithinPartitions("entry").mapInArrow(_near_signatures, "a long, b long")
    clusters = _in_blocks(components(near), classes)
    sets = (
        texts.select("text_key", "text")
        .join(small_side(clusters), "text_key")
        .dropDuplicates(["class"])
        .select("class", "cluster", "blocks", "text")
        .mapInArrow(_read_sets(run), "class long, cluster long, blocks int, runs binary")
    )
    own = F.pmod(F.xxhash64("class"), "blocks")
    pair = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.least(own, b) * F.col("blocks") + F.greatest(own, b))
    )
    tasks = sets.select("class", "runs", "cluster", F.explode(pair).alias("pair")).select("class", "runs", F.xxhash64("cluster", "pair").alias("task"))
    links = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_similar_sets(similarity), "a long, b long")
    found = components(links).withColumnRenamed("node", "class")
    least = found.join(classes.select("class", "first_doc"), "class").groupBy("component").agg(F.min("first_doc").alias("component_id"))
    of_class = classes.select("class", "first_doc").join(found.join(least, "component"), "class", "left")
    of_class = materialise(of_class.select("class", F.coalesce("component_id", "first_doc").alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return signed.drop("signature").join(small_side(of_class), "class", "left").select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.col("component_id").isNull()).alias("kept")
    )


def _in_blocks(found: DataFrame, classes: DataFrame) -> DataFrame:
    """The classes of each cluster, and into how many blocks the cluster is dealt out."""
    members = found.select(F.col("node").alias("class"), F.col("component").alias("cluster")).join(classes.select("class", "text_key", "size"), "class")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("size") / BLOCK_RUNS).cast("int").alias("blocks"))
    return materialise(members.join(blocks, "cluster").select("class", "text_key", "cluster", "blocks"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    Of rows that repeat id and text one is kept; documents without an id are kept unless
    they copy one that has an id.
    """
    found = near_copies(docs).where("kept").groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text")).agg(F.count("*").alias("rows"))
    found = materialise(found)
    whole = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"))
    same = (F.col("text_key") == F.col("of_text")) & F.col("doc_id").eqNullSafe(F.col("of_doc"))
    kept = whole.join(small_side(found), same)
    if found.where("rows > 1").isEmpty():
        return kept.select("document.*")
    repeated = kept.where("rows > 1").dropDuplicates(["doc_id", "text_key"])
    return kept.where("rows = 1").unionByName(repeated).select("document.*")


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document of the corpus belongs to, on runs of four words."""
    return near_copies(documents(spark, base_dir), run=4).select("doc_id", "n_shingles", "component_id", "kept", "text_key")
