"""Connected components of an edge table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edges that one task joins up at a time, on average.
BUCKET_EDGES = 1_000_000


def join_up(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the given edges with the smallest that it is connected
    with, but for the smallest ones themselves."""
    nodes, place = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = place[: len(u)], place[len(u) :]
    lowest = np.arange(len(nodes))
    while True:
        low, known = np.minimum(lowest[a], lowest[b]), lowest.copy()
        for at in (a, b, known[a], known[b]):
            np.minimum.at(lowest, at, low)
        lowest = lowest[lowest]
        if (lowest == known).all():
            moved = np.flatnonzero(lowest != np.arange(len(nodes)))
            return nodes[moved], nodes[lowest[moved]]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    ``edges`` has the columns u and v. Nodes without an edge to another node
    are left out. Nulls and loops are ignored; repeated edges count once.

    Edges point from the larger node to the smaller one and are dealt into
    buckets by the larger one. A task joins up its bucket, so each node keeps one
    edge, and a join then moves every edge on to where its end points. Both
    repeat until no edge moves. A bucket grows with a node's edges to smaller
    nodes only, so callers link many nodes to one small one, not one large one.
    The edges of each step are checkpointed.
    """
    kind = edges.schema["u"].dataType.simpleString()
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = edges.where("u != v").distinct().checkpoint()

    def join_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
        u, v = join_up(bucket["u"].to_numpy(), bucket["v"].to_numpy())
        return pd.DataFrame({"u": u, "v": v})

    while True:
        buckets = F.pmod(F.xxhash64("u"), F.lit(-(-edges.count() // BUCKET_EDGES) or 1))
        joined = edges.groupBy(buckets.alias("bucket")).applyInPandas(join_bucket, f"u {kind}, v {kind}").checkpoint()
        # A node can be in several buckets; then it has an edge from each.
        on = joined.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("next"))
        edges = joined.join(on, "v", "left").select("u", F.coalesce("next", "v").alias("v"), "next").checkpoint()
        if edges.where("next is not null").isEmpty() and not _repeats(edges):
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        edges = edges.select("u", "v").distinct()


def _repeats(edges: DataFrame) -> bool:
    return not edges.groupBy("u").count().where("count > 1").isEmpty()
