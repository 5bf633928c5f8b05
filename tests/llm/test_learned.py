"""Held-out accuracy of the models that the library trains."""

import os
import random

from pyspark.sql import functions as F

from tessera.llm import jobs, languages, quality
from tessera.sources.tables import read_table
from tests.llm.rows import ODD_TEXTS, documents


def test_quality_on_held_out_labels(spark, sf_dir):
    folder = os.path.join(os.path.dirname(sf_dir), "sf0.1")
    scores = jobs.quality_scores(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("held_out")
    good, bad = ([r["score"] for r in scores.where(F.col("quality") == q).collect()] for q in (1, 0))
    above = sum(a > b for a in good for b in bad) / (len(good) * len(bad))
    assert above > 0.97
    assert sum(s >= jobs.GOOD for s in good) > 0.97 * len(good)
    assert sum(s < jobs.GOOD for s in bad) > 0.85 * len(bad)


def test_word_vectors_match_brute_force(spark):
    import numpy as np

    # Two words that stand in the same surroundings, one that does not, and rare ones.
    texts = [f"the {w} sat down, r{i} x{i}" for i in range(300) for w in ("cat", "dog")] + ["a fish swims"] * 300 + ODD_TEXTS
    docs = documents(spark, texts)
    common = quality.common_words(docs, rare=1e-3)
    hashes = {w: quality.word_hashes(w)[0] for w in ("the", "cat", "dog", "sat", "fish", ",", "r7")}
    assert set(common.tolist()) >= {int(h) for w, h in hashes.items() if w != "r7"} and int(hashes["r7"]) not in common.tolist()
    rows = {w: quality.word_rows(w, common)[0] for w in hashes}
    assert len({rows[w] for w in rows if w != "r7"}) == 6 and rows["r7"] < quality.SHARED <= min(rows[w] for w in rows if w != "r7")
    vectors = quality.word_vectors(docs, common)
    assert vectors[rows["cat"]] @ vectors[rows["dog"]] > 0.99 > 0.5 > vectors[rows["cat"]] @ vectors[rows["fish"]]
    for text, pooled in zip(["the cat sat", "", "fish"], quality.pool(["the cat sat", "", "fish"], vectors, common)):
        own = [vectors[r] for r in quality.word_rows(text, common)] or [np.zeros(quality.SIZE)]
        assert np.allclose(pooled, np.hstack([np.mean(own, axis=0), np.std(own, axis=0)]), atol=1e-4)


def test_language_on_held_out_documents(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    found = jobs.document_languages(spark, sf_dir).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.where("lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.98 * len(rows)


def test_language_with_few_documents_beside_a_rich_one(spark):
    draw = random.Random(3)
    rich = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=60_000)) for _ in range(10)]
    docs = documents(spark, rich + ["zu zo zuzo ozu"], lang=["a"] * 10 + ["z"])
    trees = languages.train_languages(docs)
    assert trees.languages == ["a", "z"]
    assert trees.predict("zuzo zo ozu zu")[0] == "z"
    assert trees.predict(rich[0][:200])[0] == "a"


def test_many_languages_keep_all_their_contexts(spark):
    # Invented languages, each with a few letters of its own.
    draw = random.Random(8)
    texts = ["".join(draw.choices([chr(0x100 + 9 * i + k) for k in range(9)] + [" "], k=3_000)) for i in range(40)]
    trees = languages.train_languages(documents(spark, texts * 2, ids=range(80), lang=[f"l{i}" for i in range(40)] * 2))
    runs = {text[i : i + 2].encode() for text in texts for i in range(len(text) - 2)}
    assert len(trees.languages) == 40 and len(trees.shorter) > len(runs) > 3_000
    assert all(trees.predict(text[:100])[0] == f"l{i}" for i, text in enumerate(texts))
    assert [trees.predict(text)[0] for text in ("² ½", "①Ⅷ_9", "a²")][:2] == ["und", "und"]


def test_odd_texts_and_tables(spark):
    docs = documents(spark, ODD_TEXTS, lang=["a", None, "a", "b", "b", "a", "b", "a", None, "b"])
    labels = spark.createDataFrame([(3, 1), (6, 0), (3, 1), (4, None), (99, 0), (None, 1)], "doc_id long, quality int")
    scores = [r["score"] for r in quality.score_quality(docs, labels).collect()]
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)
    unlearned = quality.score_quality(docs, labels.limit(0)).collect()
    assert {r["score"] for r in unlearned} == {0.5}
    assert quality.score_quality(docs.limit(0), labels).count() == 0
    for sample in (docs, docs.limit(0)):
        rows = languages.predict_languages(docs, languages.train_languages(sample)).collect()
        found = {r["doc_id"]: r["lang_pred"] for r in rows}
        assert [found[i] for i in (0, 1, 2, 8, 9)] == ["und"] * 5
        assert (found[6] == "b") == (sample is docs)


def test_code_lengths_are_those_of_the_trees():
    import numpy as np
    import pandas as pd

    text = b"abracadabra abracadabra"
    runs = [int.from_bytes(text[i : i + 5], "big") for i in range(len(text) - 4)]
    counted = pd.Series(runs).value_counts()
    trees = languages.build_trees(pd.DataFrame({"lang": "x", "run": counted.index, "n": counted.to_numpy()}))

    def bits(context, byte):
        """Escape from the longest seen context to shorter ones."""
        follow = [r & 255 for r in runs if not context or (r >> 8) & ((1 << 8 * len(context)) - 1) == int.from_bytes(context, "big")]
        if not follow:
            return bits(context[1:], byte)
        whole = len(follow) + len(set(follow))
        if byte in follow:
            return -np.log2(follow.count(byte) / whole)
        return -np.log2(len(set(follow)) / whole) + (bits(context[1:], byte) if context else 8)

    other = b"cadabra brad abz"
    expected = sum(bits(other[max(0, i - 4) : i], other[i]) for i in range(len(other)))
    assert abs(trees.code_lengths(other.decode())[0] - expected) < 1e-3
