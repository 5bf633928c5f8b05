"""Approximate nearest neighbours by a permutation index.

Vectors are represented by the order of their nearest pivots. An inverted file
holds, for each pivot, the place it takes in the order of every vector. A
query adds up, over its own nearest pivots, how far their places differ (the
footrule distance), and the vectors that come first are ranked again by true
distance. The index is built in blocks of vectors and searched by blocks of
queries, so a task's memory does not grow with the tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pivots, a sample of the vectors, and how many of them order a vector.
PIVOTS, ORDERED = 256, 64
#: The part of a block that is ranked again by true distance, and the least number.
RERANKED, LEAST_RERANKED = 0.15, 100
BLOCK = 2_000
_FIELDS = ["query_id", "vec_id", "score"]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the vectors that can be compared:
    neither null nor zero, only finite components, and as long as most are."""
    wide = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id is not null and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and abs(x) < double('Infinity') and not isnan(x))"
    )
    length = wide.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    return wide.where(F.size("embedding") == F.lit(length))


def pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector its nearest pivots, nearest first."""
    far = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :ORDERED]


def search_block(vectors: pd.DataFrame, queries: pd.DataFrame, pivots: np.ndarray, nearest: int) -> pd.DataFrame:
    """The nearest rows of one block for each query: query_id, vec_id, score."""
    vectors = vectors.drop_duplicates("vec_id").sort_values("vec_id")
    queries = queries.drop_duplicates("vec_id")
    if not len(vectors) or not len(queries):
        return pd.DataFrame(columns=_FIELDS)
    ids, points = vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"].to_numpy())
    wanted = np.stack(queries["embedding"].to_numpy())
    order = pivot_order(points, pivots)
    width = order.shape[1]
    postings = np.full((len(pivots), len(ids)), width, dtype=np.int16)
    postings[order, np.arange(len(ids))[:, None]] = np.arange(width, dtype=np.int16)
    places = np.arange(width, dtype=np.int16)[:, None]
    count = min(len(ids), max(LEAST_RERANKED, 2 * nearest, int(RERANKED * len(ids))))
    found = []
    for query_id, point, own in zip(queries["vec_id"], wanted, pivot_order(wanted, pivots)):
        # A pivot outside an order takes the place after its last one. All pivots' places add up to
        # the same for every vector, so those outside the query's order follow from those inside.
        listed = postings[own]
        footrule = (np.abs(listed - places) + listed).sum(axis=0, dtype=np.int64)
        # Among equals the smaller ids come first.
        first = np.argpartition(footrule * len(ids) + np.arange(len(ids)), count - 1)[:count]
        first = first[ids[first] != query_id]
        score = np.sqrt(((points[first] - point) ** 2).sum(axis=1))
        best = np.lexsort((ids[first], score))[:nearest]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[first[best]], "score": score[best]}))
    return pd.concat(found)


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``nearest`` vectors found.

    Queries are the rows for which ``is_query`` (over vec_id) holds; each is
    searched among all other rows by Euclidean distance, with ties to the
    smaller vec_id. Vectors that are null, zero, not finite or of another length
    than most take no part. Of rows that repeat an id one takes part.
    """
    rows = usable_vectors(vectors)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([r["embedding"] for r in sample], dtype=float)
    total, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, query_blocks = -(-total // BLOCK) or 1, -(-asked // BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    number = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    indexed = rows.withColumn("block", number(blocks)).withColumn("part", every(query_blocks))
    queries = rows.where(is_query).withColumn("part", number(query_blocks)).withColumn("block", every(blocks))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = (
        indexed.groupBy("block", "part")
        .cogroup(queries.groupBy("block", "part"))
        .applyInPandas(
            lambda left, right: search_block(left, right, pivots, nearest),
            f"query_id {kind}, vec_id {kind}, score double",
        )
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")
