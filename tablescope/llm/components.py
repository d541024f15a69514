"""Connected components of a link table, by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.session import materialise


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "to") % 1_000_003)).first())


def _point_to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Point each node's larger (or smaller) neighbours, and itself, at its least neighbour."""
    if larger:
        links = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = links.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    moved = links.join(least, "node")
    if larger:
        out = moved.where(F.col("to") > F.col("node")).select(F.col("to").alias("node"), F.col("least").alias("to"))
    else:
        out = moved.select(F.col("to").alias("node"), F.col("least").alias("to")).unionByName(
            least.select("node", F.col("least").alias("to"))
        )
    return out.where(F.col("node") != F.col("to")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link; the component is its least node.

    ``links`` has two long columns ``a`` and ``b``. Links with a missing end or from a node
    to itself are ignored, repeated links count once. Each round points neighbours at the
    least node they know of, which turns every component into a star; a node with many
    links is aggregated before it moves, and its rows are never gathered in one place.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    links = materialise(links.distinct())
    seen = _state(links)
    while seen[0]:
        links = materialise(_point_to_least(_point_to_least(links, True), False))
        now = _state(links)
        if now == seen:
            break
        seen = now
    stars = links.select("node", F.col("to").alias("component"))
    return stars.unionByName(links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
