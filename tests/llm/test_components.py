import random

import pytest

from tessera.llm import components


def brute_force(edges):
    lowest = {n: n for e in edges for n in e}
    while True:
        before = dict(lowest)
        for a, b in edges:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if lowest == before:
            return lowest


@pytest.mark.parametrize("bucket_edges", [7, 1_000_000])
def test_components_match_brute_force(spark, monkeypatch, bucket_edges):
    monkeypatch.setattr(components, "BUCKET_EDGES", bucket_edges)
    draw = random.Random(1)
    edges = [(draw.randrange(60), draw.randrange(60)) for _ in range(35)]
    edges += [(100 + i, 101 + i) for i in range(12)] + [(200 + i, 230 - i) for i in range(12)] + edges[:3]
    df = spark.createDataFrame(edges + [(1, None), (None, None)], "u long, v long")
    got = [tuple(r) for r in components.connected_components(df).collect()]
    assert len(got) == len(dict(got))
    assert dict(got) == {n: c for n, c in brute_force([e for e in edges if e[0] != e[1]]).items()}
    assert components.connected_components(df.limit(0)).count() == 0
