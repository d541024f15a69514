"""K-means sweeps and silhouettes.

K-means tries its starts on a weighted summary of the points, of bounded size,
and finishes the best ones on all points. These are trained together: each Lloyd
iteration is one pass over the points in which every task assigns its
points to the nearest centre of every model and emits per-cluster partial
sums; a grouped sum combines them. Only centres (sum of k over models, times
dimensions) and the summary travel to the driver.

Silhouettes need the mean distance from each point to every cluster:

* cells: nearby points of one cluster are summed up in a cell, each point is measured
  against the cells, and what that gets wrong is corrected by points measured exactly;
  two passes over the data, and exact while there are no more points than cells;
* exact: points are packed into blocks of bounded size, and each task compares some of
  them with others inside numpy, emitting per-point cluster distance sums, never pairs;
* anchors: a bounded, hash-chosen set of anchor points per group is broadcast
  and every task adds its points' distances to the anchors, a cost linear in
  the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.session import materialise

HASH_SPACE = 1 << 30
#: Weighted points on which all starts of k-means run, at most; and the starts per k that go on.
SUMMARY, FINALISTS = 2_000, 2
#: Points around which silhouettes form cells, and further points whose exact silhouettes correct the estimate.
LANDMARKS, PROBES = 2_000, 1_000
#: Distances that a task holds at once, at most (8 MB a matrix).
DISTANCES = 1 << 20
#: Points and cells that are compared at once, so that their distances stay in the processor's cache.
POINT_BLOCK, CELL_BLOCK = 256, 512


def _hash_unit(key: str, seed: int, *extra) -> Column:
    """Deterministic pseudo-uniform value in [0, 1) from the key and a seed."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed), *extra), F.lit(HASH_SPACE)) / float(
        HASH_SPACE
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition by key, one partition per core, for passes that run in Python."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


# ---------------------------------------------------------------- k-means


def _features(pdf: pd.DataFrame) -> np.ndarray:
    if len(pdf) == 0:
        return np.zeros((0, 0))
    return np.stack(pdf["features"].to_numpy()).astype(float)


def _matrix(features: pa.Array) -> np.ndarray:
    """An Arrow column of equally long arrays as a matrix, without an object per row."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def _packed(points: DataFrame, key: str, seed: int) -> DataFrame:
    """The points as matrices of one Arrow batch each.

    Every pass over the points then moves a few binary values into numpy instead
    of one array per point.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"matrix": [_matrix(batch.column("features")).tobytes()]})

    cores = points.sparkSession.sparkContext.defaultParallelism
    dealt = points.select("features", F.xxhash64(F.col(key), F.lit(seed)).alias("_h")).repartition(cores, "_h")
    return materialise(dealt.select("features").mapInArrow(pack, "matrix binary"))


def _matrices(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[np.ndarray]:
    """The packed matrices, taken out one at a time: a batch has many, and copies of all would add up."""
    for batch in batches:
        for matrix in batch.column("matrix"):
            yield np.frombuffer(matrix.as_buffer()).reshape(-1, dims)


def _partial_sums(total: np.ndarray) -> pa.RecordBatch:
    """One row per number, to be added up over all tasks."""
    return pa.RecordBatch.from_pydict({"slot": np.arange(total.size, dtype=np.int32), "part": total.reshape(-1)})


def _parts(rows: int, others: int) -> Iterator[slice]:
    """Cut ``rows`` so that the distances of each part to ``others`` points stay within ``DISTANCES``."""
    size = max(1, DISTANCES // max(others, 1))
    return (slice(first, first + size) for first in range(0, rows, size))


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    d2 = np.sum(x * x, axis=1)[:, None] - 2 * x @ centres.T + np.sum(centres * centres, axis=1)
    return np.maximum(d2, 0.0)


def partition(
    x: np.ndarray, k: int, rng: np.random.Generator, starts: int = 10, weights: np.ndarray | None = None
) -> tuple[float, np.ndarray, np.ndarray]:
    """K-means of a matrix that fits one task: the least sum of squares, its labels and its centres.

    Every start draws its centres by k-means++ and runs until no point changes its cluster.
    """
    weights = np.ones(len(x)) if weights is None else weights
    best = (np.inf, np.zeros(len(x), int), x[:k])
    for _ in range(starts):
        centres = x[[rng.choice(len(x), p=weights / weights.sum())]]
        while len(centres) < k:
            far = squared_distances(x, centres).min(axis=1) * weights
            centres = np.vstack([centres, x[rng.choice(len(x), p=far / far.sum() if far.sum() > 0 else None)]])
        labels = None
        while True:
            now = squared_distances(x, centres).argmin(axis=1)
            if labels is not None and (now == labels).all():
                break
            labels, member = now, np.eye(k)[now] * weights[:, None]
            sizes = member.sum(axis=0)[:, None]
            centres = np.where(sizes > 0, member.T @ x / np.maximum(sizes, 1e-300), centres)
        within = float((((x - centres[labels]) ** 2).sum(axis=1) * weights).sum())
        if within < best[0]:
            best = within, labels, centres
    return best


def _summary(points: DataFrame, packed: DataFrame, key: str, seed: int, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``SUMMARY`` weighted points that stand for all: the means of what lies nearest to each drawn point.

    The points are drawn by hash. As every point counts towards one mean, none is left out, and
    with fewer points than ``SUMMARY`` the summary is the points themselves.
    """
    drawn = points.select("features").orderBy(F.xxhash64(F.col(key), F.lit(seed)), key).limit(SUMMARY).collect()
    near = np.unique(np.array([r["features"] for r in drawn], dtype=float), axis=0)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(near), dims + 1))
        for matrix in _matrices(batches, dims):
            for part in _parts(len(matrix), len(near)):
                x = matrix[part]
                nearest = squared_distances(x, near).argmin(axis=1)
                total[:, 0] += np.bincount(nearest, minlength=len(near))
                for d in range(dims):
                    total[:, d + 1] += np.bincount(nearest, x[:, d], len(near))
        yield _partial_sums(total)

    total = np.zeros((len(near), dims + 1))
    # as many rows as the summary has numbers, however many points there are
    for r in packed.mapInArrow(gather, "slot int, part double").groupBy("slot").agg(F.sum("part").alias("total")).collect():
        total.flat[r["slot"]] = r["total"]
    total = total[total[:, 0] > 0]
    return total[:, 1:] / total[:, :1], total[:, 0]


def kmeans_models(
    points: DataFrame,
    k_values: Sequence[int],
    starts: int = 30,
    seed: int = 42,
    tol: float = 1e-10,
    key: str = "key",
) -> dict:
    """Train k-means models for each k; return the best per k.

    All ``starts`` run on a weighted summary of the points. The best ones go on over all points
    until no centre moves.

    ``points`` is ``(key, features array<double>)``. The result maps k to
    ``{"centres": array, "wcss": float, "empty": bool}``.
    """
    first = points.select("features").first()
    if first is None or not k_values:
        return {}
    dims = len(first["features"])
    packed = _packed(points, key, seed)
    few, weights = _summary(points, packed, key, seed, dims)
    ks, centres = [], []
    for k in k_values:
        rng = np.random.default_rng([seed, k])
        tried = sorted((partition(few, k, rng, 1, weights) for _ in range(starts)), key=lambda found: found[0])
        ks += [k] * len(tried[:FINALISTS])
        centres += [found[2] for found in tried[:FINALISTS]]
    wcss, empty = [math.inf] * len(ks), [True] * len(ks)
    active = list(range(len(ks)))
    while active:
        stacked = np.concatenate([centres[m] for m in active])
        ends = np.cumsum([ks[m] for m in active])
        # per centre: the number of its points, their squared distances, their sum
        shape = (len(stacked), dims + 2)

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for x in _matrices(batches, dims):
                d2 = squared_distances(x, stacked)
                nearest = np.zeros_like(d2)
                rows = np.arange(len(x))
                for start, end in zip([0, *ends[:-1]], ends):
                    nearest[rows, start + np.argmin(d2[:, start:end], axis=1)] = 1.0
                total[:, 0] += nearest.sum(axis=0)
                total[:, 1] += np.einsum("ij,ij->j", nearest, d2)
                total[:, 2:] += nearest.T @ x
            yield _partial_sums(total)

        sums = np.zeros(shape)
        # as many rows as centres times dimensions, however many points there are
        for r in packed.mapInArrow(partial, "slot int, part double").groupBy("slot").agg(F.sum("part").alias("total")).collect():
            sums.flat[r["slot"]] = r["total"]
        moving = []
        for m, start, end in zip(active, [0, *ends[:-1]], ends):
            counts = sums[start:end, :1]
            new = np.where(counts > 0, sums[start:end, 2:] / np.maximum(counts, 1), centres[m])
            wcss[m], empty[m] = float(sums[start:end, 1].sum()), bool((counts == 0).any())
            if np.max(np.abs(new - centres[m])) > tol:
                moving.append(m)
            centres[m] = new
        active = moving
    best: dict[int, dict] = {}
    for m, k in enumerate(ks):
        model = {"centres": centres[m], "wcss": wcss[m], "empty": empty[m]}
        if k not in best or (empty[m], wcss[m]) < (best[k]["empty"], best[k]["wcss"]):
            best[k] = model
    return best


def assign_clusters(points: DataFrame, models: dict, key: str = "key") -> DataFrame:
    """``(key, features, labels array<string>)``: nearest centre per model, in k order."""
    centres = [models[k]["centres"] for k in sorted(models)]

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                x = _features(pdf)
                labels = np.stack([np.argmin(squared_distances(x, c), axis=1) for c in centres], axis=1)
                yield pdf.assign(labels=labels.astype(str).tolist())

    schema = points.select(key, "features").schema.simpleString()[len("struct<") : -1]
    return points.select(key, "features").mapInPandas(label, f"{schema}, labels array<string>")


# ---------------------------------------------------------------- silhouettes


def _distance_sums(x: np.ndarray, centres: np.ndarray, scatter: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Summed distances from each row of ``x`` to the points of every cluster, estimated from cells.

    A cell is known by its mean and ``scatter``, the mean squared distance of its points from that
    mean. The root's expansion to second order around the mean squared distance gives the mean
    distance to its points, taken to scatter alike in all directions. It is exact for a cell of one
    value. ``weights`` says how many points of a cell each cluster has.
    """
    left = np.column_stack([x, (x * x).sum(axis=1), np.ones(len(x))])
    right = np.column_stack([-2 * centres, np.ones(len(centres)), (centres * centres).sum(axis=1) + scatter]).T
    least, slope, bend = scatter + 1e-60, scatter / (2 * x.shape[1]), scatter * scatter / (4 * x.shape[1])
    sums = np.zeros((len(x), weights.shape[1]))
    for first in range(0, len(centres), CELL_BLOCK):
        cells = slice(first, first + CELL_BLOCK)
        for start in range(0, len(x), POINT_BLOCK):
            rows = slice(start, start + POINT_BLOCK)
            # root - slope / root + bend / root^3, where root^2 is the mean squared distance
            distance = left[rows] @ right[:, cells]
            np.sqrt(np.maximum(distance, least[cells], out=distance), out=distance)
            inverse = 1 / distance
            change = inverse * inverse
            change *= bend[cells]
            change -= slope[cells]
            change *= inverse
            distance += change
            sums[rows] += distance @ weights[cells]
    return sums


def _silhouettes(sums: np.ndarray, own: np.ndarray, sizes: np.ndarray, bounds: Sequence[int]) -> np.ndarray:
    """Silhouettes, points by labelings, from the distance sums of points to the clusters of all labelings.

    ``own`` holds the column of each point's cluster per labeling, and ``bounds`` the first column of
    each labeling. A labeling with one cluster has no silhouettes (NaN).
    """
    found, rows = np.full(own.shape, np.nan), np.arange(len(sums))
    for j, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        if end - start < 2 or not len(sums):
            continue
        mine = own[:, j]
        a = sums[rows, mine] / np.maximum(sizes[mine] - 1, 1)
        others = sums[:, start:end] / sizes[start:end]
        others[rows, mine - start] = np.inf
        b = others.min(axis=1)
        larger = np.maximum(a, b)
        found[:, j] = np.where((sizes[mine] > 1) & (larger > 0), (b - a) / np.where(larger > 0, larger, 1), 0.0)
    return found


def _counted_clusters(labelled: DataFrame, n_labelings: int) -> tuple[dict, np.ndarray, list[int]]:
    """The clusters of all labelings: the column of each, their sizes, and the first column of each labeling."""
    found = labelled.select(F.posexplode("labels").alias("labeling", "label")).groupBy("labeling", "label").agg(F.count(F.lit(1)).alias("n"))
    clusters = sorted(map(tuple, found.collect()), key=lambda c: (c[0], c[1] is None, c[1] or ""))
    column = {(j, label): i for i, (j, label, _) in enumerate(clusters)}
    sizes = np.array([n for _, _, n in clusters], dtype=float)
    return column, sizes, [sum(c[0] < j for c in clusters) for j in range(n_labelings + 1)]


def mean_silhouettes(labelled: DataFrame, n_labelings: int, key: str = "key", seed: int = 42) -> DataFrame:
    """Mean silhouette of each labeling over all points: ``(labeling, silhouette)``.

    ``labelled`` is ``(key, features, labels array<string>)`` with few clusters per labeling; it is
    read four times, so write it first if it is costly. The time grows in line with the points.

    The first pass measures every point against drawn points. This gives the exact silhouettes
    of the drawn ones, and assigns every point to the cell of its nearest landmark. The second
    estimates each point's silhouette from the cells. The mean of these estimates is corrected by
    their mean error on the drawn points, landmarks and others weighed by how many points they stand for.
    """
    spark = labelled.sparkSession
    column, sizes, bounds = _counted_clusters(labelled, n_labelings)
    schema = "labeling int, silhouette double"
    if not column:
        return spark.createDataFrame([], schema)
    points = int(sizes[: bounds[1]].sum())

    def columns(labels: pa.Array) -> np.ndarray:
        found = labels.flatten().dictionary_encode("encode")
        place = np.array([[column.get((j, name), -1) for name in found.dictionary.to_pylist()] for j in range(n_labelings)])
        return place[np.arange(n_labelings), found.indices.to_numpy().reshape(-1, n_labelings)]

    drawn = labelled.orderBy(F.xxhash64(F.col(key), F.lit(seed)), key).limit(LANDMARKS + PROBES).collect()
    x_drawn, own_drawn = np.array([r["features"] for r in drawn], dtype=float), columns(pa.array([r["labels"] for r in drawn], pa.list_(pa.string())))
    dims = x_drawn.shape[1]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact, cells = np.zeros((len(x_drawn), len(sizes))), {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x, own = _matrix(batch.column("features")), columns(batch.column("labels"))
            member, nearest = np.zeros((len(x), len(sizes))), np.zeros(len(x), int)
            np.put_along_axis(member, own, 1.0, axis=1)
            for part in _parts(len(x), len(x_drawn)):
                apart = squared_distances(x[part], x_drawn)
                nearest[part] = apart[:, :LANDMARKS].argmin(axis=1)
                exact += np.sqrt(apart, out=apart).T @ member[part]
            kinds, which = np.unique(np.column_stack([nearest, own]), axis=0, return_inverse=True)
            moments = np.zeros((len(kinds), dims + 2))
            np.add.at(moments, which.reshape(-1), np.column_stack([np.ones(len(x)), x, (x * x).sum(axis=1)]))
            for kind, moment in zip(map(tuple, kinds.tolist()), moments):
                if kind in cells:
                    cells[kind] += moment
                else:
                    cells[kind] = moment.copy()
        # a drawn point's sums are marked by a kind of one number, a cell by its landmark and clusters
        kinds, parts = [[i] for i in range(len(exact))] + [list(kind) for kind in cells], [*exact, *cells.values()]
        for start in range(0, len(kinds), 10_000):
            some = slice(start, start + 10_000)
            yield pa.RecordBatch.from_pydict({"kind": pa.array(kinds[some], pa.list_(pa.int32())), "part": pa.array(parts[some], pa.list_(pa.float64()))})

    gathered = (
        labelled.select("features", "labels")
        .mapInArrow(gather, "kind array<int>, part array<double>")
        .select("kind", F.posexplode("part").alias("slot", "part"))
        .groupBy("kind", "slot").agg(F.sum("part").alias("total"))
        .groupBy("kind").agg(F.array_sort(F.collect_list(F.struct("slot", "total")))["total"].alias("totals"))
        .collect()  # one row per drawn point and per cell
    )
    exact, cells = np.zeros((len(x_drawn), len(sizes))), []
    for r in gathered:
        if len(r["kind"]) == 1:
            exact[r["kind"][0]] = r["totals"]
        else:
            cells.append((r["kind"][1:], r["totals"]))
    moments = np.array([m for _, m in cells])
    centres = moments[:, 1:-1] / moments[:, :1]
    scatter = np.maximum(moments[:, -1] / moments[:, 0] - (centres * centres).sum(axis=1), 0.0)
    scatter[moments[:, 0] == 1] = 0.0
    weights = np.zeros((len(cells), len(sizes)))
    np.put_along_axis(weights, np.array([kind for kind, _ in cells]), moments[:, :1], axis=1)

    def estimates(x: np.ndarray, own: np.ndarray) -> np.ndarray:
        return _silhouettes(_distance_sums(x, centres, scatter, weights), own, sizes, bounds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_labelings)
        for batch in batches:
            if batch.num_rows:
                total += estimates(_matrix(batch.column("features")), columns(batch.column("labels"))).sum(axis=0)
        yield _partial_sums(total)

    error = _silhouettes(exact, own_drawn, sizes, bounds) - estimates(x_drawn, own_drawn)
    correction = error[:LANDMARKS].sum(axis=0) / points
    if len(drawn) > LANDMARKS:
        correction += error[LANDMARKS:].mean(axis=0) * (points - LANDMARKS) / points
    totals = labelled.select("features", "labels").mapInArrow(score, "slot int, part double").withColumnRenamed("slot", "labeling")
    known = spark.createDataFrame([(j, float(c)) for j, c in enumerate(correction)], "labeling int, correction double")
    return (
        totals.groupBy("labeling").agg(F.sum("part").alias("total")).join(F.broadcast(known), "labeling")
        .select("labeling", F.nanvl(F.col("total") / points + F.col("correction"), F.lit(None)).alias("silhouette"))
    )


def point_silhouettes(
    labelled: DataFrame, n_labelings: int, key: str = "key", block_size: int = 2000, blocks_per_part: int = 500
) -> DataFrame:
    """Exact silhouette per point and labeling: ``(key, labeling, label, s)``.

    ``labelled`` is ``(key, features, labels array<string>)`` with few clusters per labeling. Points
    are packed into blocks of at most ``block_size``, and every block meets every other. The blocks are
    read again from where they were written, not copied, and a block's distance sums are added
    up over ``blocks_per_part`` others before they are passed on.
    """
    column, sizes, bounds = _counted_clusters(labelled, n_labelings)
    key_type = labelled.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, labeling int, label string, s double"
    first = labelled.select("features").first()
    if first is None:
        return labelled.sparkSession.createDataFrame([], schema)
    dims = len(first["features"])
    names = [label for _, label in column]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), block_size):
                part = pdf.iloc[start : start + block_size]
                own = np.array([[column[j, label] for j, label in enumerate(row)] for row in part["labels"]])
                yield pd.DataFrame(
                    {"keys": [part["_k"].tolist()], "own": [own.astype(np.int32).tobytes()], "matrix": [_features(part).tobytes()]}
                )

    parts = max(labelled.sparkSession.sparkContext.defaultParallelism, math.ceil(sizes[: bounds[1]].sum() / block_size / blocks_per_part))
    packed = (
        labelled.select(F.col(key).alias("_k"), "features", "labels")
        .repartition(parts, F.xxhash64(F.col(key)))
        .mapInPandas(pack, f"keys array<{key_type}>, own binary, matrix binary")
    )
    blocks = materialise(packed.withColumn("block", F.monotonically_increasing_id()))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, sums, x = None, None, None
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                if row.block != block:
                    if block is not None:
                        yield pd.DataFrame({"block": [block], "sums": [sums.tobytes()]})
                    block, x = row.block, np.frombuffer(row.matrix).reshape(-1, dims)
                    sums = np.zeros((len(x), len(sizes)))
                y, own = np.frombuffer(row.other_matrix).reshape(-1, dims), np.frombuffer(row.other_own, np.int32)
                member = np.zeros((len(y), len(sizes)))
                np.put_along_axis(member, own.reshape(-1, n_labelings), 1.0, axis=1)
                # one product gives the squared distances: |x|^2 - 2xy + |y|^2
                right = np.column_stack([-2 * y, np.ones(len(y)), (y * y).sum(axis=1)]).T
                for start in range(0, len(x), 100):
                    some = x[start : start + 100]
                    apart = np.column_stack([some, (some * some).sum(axis=1), np.ones(len(some))]) @ right
                    np.sqrt(np.maximum(apart, 0.0, out=apart), out=apart)
                    if row.block == row.other:
                        apart[np.arange(len(some)), start + np.arange(len(some))] = 0.0
                    sums[start : start + 100] += apart @ member
        if block is not None:
            yield pd.DataFrame({"block": [block], "sums": [sums.tobytes()]})

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                own = np.frombuffer(row.own, np.int32).reshape(-1, n_labelings)
                sums = sum(np.frombuffer(part) for part in row.parts).reshape(len(own), -1)
                found = _silhouettes(sums, own, sizes, bounds)
                for j in range(n_labelings):
                    yield pd.DataFrame({key: list(row.keys), "labeling": j, "label": [names[i] for i in own[:, j]], "s": found[:, j]})

    others = blocks.select(F.col("block").alias("other"), F.col("own").alias("other_own"), F.col("matrix").alias("other_matrix"))
    # the hint keeps the other blocks from being gathered in the driver and sent to all executors
    pairs = blocks.select("block", "matrix").crossJoin(others.hint("shuffle_replicate_nl"))
    sums = pairs.mapInPandas(measure, "block long, sums binary").groupBy("block").agg(F.collect_list("sums").alias("parts"))
    found = blocks.select("block", "keys", "own").join(sums, "block").select("keys", "own", "parts").mapInPandas(finish, schema)
    return found.withColumn("s", F.when(F.col("label").isNotNull(), F.nanvl("s", F.lit(None))))


def anchor_silhouettes(
    labelled: DataFrame,
    n_labelings: int,
    anchor_rate: Column,
    key: str = "key",
    max_anchors: int = 50_000,
    seed: int = 42,
) -> DataFrame:
    """Exact silhouette of anchor points: ``(key, labeling, label, s)``.

    Anchors are the points whose key hash falls below ``anchor_rate`` (a
    column expression, so rates may differ per group). Their features and
    labels are broadcast (at most ``max_anchors``, checked); each task adds
    the distances from its points to every anchor, summed per point label,
    so the work is anchors times points and nothing pairwise is emitted.
    """
    spark = labelled.sparkSession
    anchors = (
        labelled.where(_hash_unit(key, seed) < anchor_rate)
        .select(key, "features", "labels")
        .limit(max_anchors + 1)
        .collect()
    )
    if len(anchors) > max_anchors:
        raise ValueError(f"more than {max_anchors} anchors; lower the anchor rate")
    anchors.sort(key=lambda r: str(r[key]))
    xa = np.array([r["features"] for r in anchors], dtype=float)
    bc = spark.sparkContext.broadcast(xa)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        xa_ = bc.value
        acc: dict[tuple[int, str], tuple[np.ndarray, int]] = {}
        for pdf in batches:
            if len(pdf) == 0 or len(xa_) == 0:
                continue
            labels = np.array(pdf["labels"].tolist(), dtype=object).astype(str)
            for part in _parts(len(pdf), len(xa_)):
                d = np.sqrt(squared_distances(_features(pdf.iloc[part]), xa_))
                for j in range(n_labelings):
                    col = labels[part, j]
                    for lab in np.unique(col):
                        mask = col == lab
                        s, c = acc.get((j, lab), (np.zeros(len(xa_)), 0))
                        acc[(j, lab)] = (s + d[mask].sum(axis=0), c + int(mask.sum()))
        frames = [
            pd.DataFrame(
                {"anchor": np.arange(len(xa_)), "labeling": j, "label": lab, "dist_sum": s, "cnt": c}
            )
            for (j, lab), (s, c) in acc.items()
        ]
        if frames:
            yield pd.concat(frames, ignore_index=True)

    sums = (
        labelled.select("features", "labels")
        .mapInPandas(partial, "anchor int, labeling int, label string, dist_sum double, cnt bigint")
        .groupBy("anchor", "labeling", "label")
        .agg(F.sum("dist_sum").alias("dist_sum"), F.sum("cnt").alias("cnt"))
    )
    key_type = labelled.schema[key].dataType.simpleString()
    own = spark.createDataFrame(
        [(i, r[key], j, str(lab)) for i, r in enumerate(anchors) for j, lab in enumerate(r["labels"])],
        f"anchor int, {key} {key_type}, labeling int, own string",
    )
    j = sums.join(own, ["anchor", "labeling"])
    per = j.groupBy("anchor", key, "labeling").agg(
        F.first("own").alias("label"),
        F.max(F.when(F.col("label") == F.col("own"), F.col("dist_sum"))).alias("own_sum"),
        F.max(F.when(F.col("label") == F.col("own"), F.col("cnt"))).alias("own_cnt"),
        F.min(F.when(F.col("label") != F.col("own"), F.col("dist_sum") / F.col("cnt"))).alias("b"),
    )
    return per.select(key, "labeling", "label", _silhouette_value().alias("s"))


def _silhouette_value() -> Column:
    a = F.try_divide(F.col("own_sum"), F.col("own_cnt") - 1)
    return (
        F.when(F.col("b").isNull(), F.lit(None).cast("double"))
        .when(F.col("own_cnt") <= 1, F.lit(0.0))
        .otherwise(F.coalesce(F.try_divide(F.col("b") - a, F.greatest(a, F.col("b"))), F.lit(0.0)))
    )


def silhouette_anchor(
    points: DataFrame,
    key: str = "key",
    group: str = "group",
    anchors_per_group: int = 2000,
    max_anchors: int = 50_000,
    seed: int = 42,
) -> DataFrame:
    """Estimated silhouette per group and overall: ``(group, n, mean_silhouette)``.

    About ``anchors_per_group`` anchors are drawn per group (all points of
    smaller groups), chosen by key hash so the estimate does not depend on
    partitioning. A group's estimate is the mean over its anchors; the overall
    value weights the group estimates by group size.
    """
    spark = points.sparkSession
    sizes = {
        r[group]: r["n"]
        for r in points.groupBy(group).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    per_group = max(1, min(anchors_per_group, max_anchors // (2 * max(1, len(sizes)))))
    rate_map = F.create_map(
        *[x for g, n in sizes.items() for x in (F.lit(g), F.lit(min(1.0, per_group / n)))]
    )
    labelled = points.select(key, "features", F.array(F.col(group).cast("string")).alias("labels"), group)
    s = anchor_silhouettes(
        labelled, 1, rate_map[F.col(group)], key=key, max_anchors=max_anchors, seed=seed
    )
    by_group = s.groupBy(F.col("label").alias(group)).agg(F.avg("s").alias("mean_silhouette"))
    names = spark.createDataFrame(
        [(str(g), int(n)) for g, n in sizes.items()], f"{group} string, n bigint"
    )
    rows = names.join(by_group, group, "left")
    overall = rows.agg(
        F.lit("*").alias(group),
        F.sum("n").cast("bigint").alias("n"),
        F.try_divide(F.sum(F.col("n") * F.col("mean_silhouette")), F.sum("n")).alias(
            "mean_silhouette"
        ),
    )
    return rows.select(group, "n", "mean_silhouette").unionByName(overall)


def silhouette_by_group(
    points: DataFrame, key: str = "key", group: str = "group"
) -> DataFrame:
    """Exact silhouette per group and overall: ``(group, n, mean_silhouette)``."""
    labelled = points.select(key, "features", F.array(F.col(group).cast("string")).alias("labels"))
    s = point_silhouettes(labelled, 1, key=key)
    per = s.groupBy(F.col("label").alias(group)).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("s").alias("mean_silhouette")
    )
    overall = s.agg(
        F.lit("*").alias(group),
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("s").alias("mean_silhouette"),
    )
    return per.unionByName(overall)


def quality_label(s: Column) -> Column:
    return F.when(s.isNull(), F.lit(None)).when(s < 0.25, "weak").when(s < 0.5, "moderate").otherwise("strong")


def kmeans_sweep(
    points: DataFrame,
    max_k: int = 6,
    starts: int = 30,
    seed: int = 42,
    key: str = "key",
    min_rows: int = 10,
    silhouette: str = "cells",
) -> tuple[DataFrame, DataFrame | None]:
    """Sweep k = 2..min(max_k, n-1): ``(k, wcss, silhouette, is_best, quality)``.

    Also returns the labelled points ``(key, features, labels)`` (labels in k
    order) for the cluster label and size sections; ``None`` when the sweep
    does not run (fewer than 2 features or ``min_rows`` rows). Silhouettes
    come from ``mean_silhouettes``, in time that grows in line with the points;
    "exact" compares all pairs instead.
    """
    spark = points.sparkSession
    empty = spark.createDataFrame(
        [], "k int, wcss double, silhouette double, is_best boolean, quality string"
    )
    first = points.select("features").first()
    n = points.count()
    if first is None or len(first["features"]) < 2 or n < min_rows:
        return empty, None
    ks = list(range(2, min(max_k, n - 1) + 1))
    models = kmeans_models(points, ks, starts=starts, seed=seed, key=key)
    labelled = materialise(assign_clusters(points, models, key=key))
    if silhouette == "exact":
        per_k = point_silhouettes(labelled, len(ks), key=key).groupBy("labeling").agg(F.avg("s").alias("silhouette"))
    else:
        per_k = mean_silhouettes(labelled, len(ks), key=key, seed=seed)
    ks_df = spark.createDataFrame(
        [(i, k, float(models[k]["wcss"])) for i, k in enumerate(ks)],
        "labeling int, k int, wcss double",
    )
    # one row per k: the global windows sort a handful of rows
    j = ks_df.join(per_k, "labeling", "left")
    best_s = F.max("silhouette").over(Window.partitionBy(F.lit(1)))
    first_best = F.min(F.when(F.col("silhouette") == best_s, F.col("k"))).over(
        Window.partitionBy(F.lit(1))
    )
    j = j.withColumn("_best_k", first_best)
    out = j.select(
        F.col("k").cast("int").alias("k"),
        "wcss",
        "silhouette",
        F.coalesce(F.col("k") == F.col("_best_k"), F.lit(False)).alias("is_best"),
        quality_label(F.col("silhouette")).alias("quality"),
    ).orderBy("k")
    return out, labelled
