from collections import Counter

import numpy as np
import pytest

from tessera.llm import mixing
from tessera.sources.tables import read_table
from tests.llm.rows import ODD_TEXTS, documents


def test_targets_are_shared_by_weight_up_to_a_limit():
    targets = mixing.target_sizes({"b": 100, "a": 10, None: 100, "c": 0})
    assert targets["a"] == 20 and targets["c"] == 0
    assert sum(targets.values()) == pytest.approx(315)
    assert targets["b"] / 1 == pytest.approx(targets[None] / 3) or targets[None] == 200


def test_quotas_stay_exact():
    quotas = np.array([7, 100, 0, 33])
    parts = mixing.split_quotas(quotas, 9, np.random.default_rng(1))
    assert parts.shape == (9, 4) and (parts.sum(axis=0) == quotas).all()
    assert np.ptp(parts.sum(axis=1)) <= 4


def test_taken_words_meet_the_targets(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    rows = mixing.taken_words(mixing.plan_mixture(docs)).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in docs.select("doc_id").collect())
    source = {r["doc_id"]: r["source"] for r in docs.select("doc_id", "source").collect()}
    taken, largest, target, total = Counter(), Counter(), {}, Counter()
    for r in rows:
        s = source[r["doc_id"]]
        taken[s] += r["taken"]
        total[s] += r["size"]
        largest[s] = max(largest[s], r["size"])
        target[s] = r["target"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    assert all(0 <= taken[s] - target[s] <= largest[s] for s in target)
    assert all(r["source_size"] == total[source[r["doc_id"]]] for r in rows)
    assert sorted(rows) == sorted(mixing.taken_words(mixing.plan_mixture(docs.repartition(7))).collect())


def test_mixture_holds_what_the_plan_takes(spark):
    texts = ODD_TEXTS + [f"text {i} " * (i + 1) for i in range(60)]
    docs = documents(spark, texts + texts[:20], ids=[*range(len(texts)), *range(20)], source=["x"] * 40 + [None, "y"] * 25)
    plan = mixing.plan_mixture(docs, shard_words=500)
    wanted = Counter()
    for r in plan.collect():
        wanted[r["doc_id"]] += r["copies"] * len(r["shards"])
    mixed = mixing.mix_documents(docs, shard_words=500).collect()
    assert Counter(r["doc_id"] for r in mixed) == +wanted
    assert len({r["shard"] for r in mixed}) > 1
    assert mixing.plan_mixture(documents(spark, [])).count() == 0
    assert mixing.mix_documents(documents(spark, [])).count() == 0


def test_shards_stay_small_however_large_the_source(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCKS", 2)
    docs = documents(spark, [f"text {i} " * 50 for i in range(200)], source=["x"] * 200)
    rows = mixing.mix_documents(docs, shard_words=1_000).groupBy("shard").count().collect()
    assert len(rows) > 15 and max(r["count"] for r in rows) < 40
    assert sum(r["count"] for r in rows) == 300
