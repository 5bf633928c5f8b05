import numpy as np
from pyspark.sql import functions as F

from tessera.llm import neighbours
from tessera.sources.tables import read_table


def brute_force(ids, points, query, nearest=10):
    far = np.sqrt(((points - points[ids == query][0]) ** 2).sum(axis=1))
    order = [i for i in np.lexsort((ids, far)) if ids[i] != query][:nearest]
    return [(int(ids[i]), float(far[i])) for i in order]


def test_recall_on_stored_vectors(spark, sf_dir):
    vectors = read_table(spark, sf_dir.replace("sf0.01", "sf0.1"), "embeddings")
    rows = vectors.collect()
    ids = np.array([r["vec_id"] for r in rows])
    points = np.array([r["embedding"] for r in rows], dtype=float)
    got = {}
    for r in neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    queries = [int(i) for i in ids if i % 100 == 0]
    assert sorted(got) == sorted(queries)
    hits = 0
    for query in queries:
        assert [s for _, s in got[query]] == sorted(s for _, s in got[query])
        hits += len(dict(got[query]).keys() & dict(brute_force(ids, points, query)).keys())
    assert hits >= 0.9 * 10 * len(queries)


def test_odd_vectors_and_ties(spark):
    good = [(i, [float(i % 3), 1.0]) for i in range(30)]
    odd = [(100, None), (101, []), (102, [0.0, 0.0]), (103, [float("nan"), 1.0]), (104, [1.0, None]), (105, [float("inf"), 1.0]),
           (106, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (3, [0.0, 1.0])]
    vectors = spark.createDataFrame([(*r, 7) for r in good + odd], "vec_id long, embedding array<float>, block int")
    rows = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in sorted(rows, key=lambda r: r["rank"])] == [
        (0, k + 1, i, s) for k, (i, s) in enumerate([(3 * j, 0.0) for j in range(1, 10)] + [(1, 1.0)])
    ]
    assert neighbours.nearest_neighbours(vectors.limit(0), F.col("vec_id") == 0).count() == 0
    assert neighbours.nearest_neighbours(vectors.where("vec_id < 4"), F.col("vec_id") == 0).count() == 3
