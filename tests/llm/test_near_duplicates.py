import random
import re

import pytest

from tessera.llm import near_duplicates
from tessera.sources.tables import read_table
from tests.llm.rows import ODD_TEXTS, documents


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute_force(rows, words, percent):
    sets = [(i, shingles(t, words)) for i, t in rows]
    first = {i: i for i, _ in sets}

    def root(i):
        while first[i] != i:
            i = first[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)) > 0 and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                first[high] = low
    return {i: (len(s), root(i)) for i, s in sets}


def result(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def copies(count, seed, edits):
    """Invented texts: copies of a few base texts with some words replaced."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    bases = [[word() for _ in range(draw.choice((8, 60, 150)))] for _ in range(4)]
    texts = []
    for _ in range(count):
        words = list(draw.choice(bases))
        for _ in range(draw.randint(0, edits)):
            words[draw.randrange(len(words))] = word()
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_components_match_brute_force(spark, words, percent, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 25)
    texts = copies(220, 3, 5) + ODD_TEXTS
    df = near_duplicates.near_duplicate_components(documents(spark, texts), words, percent)
    assert result(df) == brute_force(list(enumerate(texts)), words, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in df.collect())


def test_stored_documents_match_brute_force(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    got = result(near_duplicates.near_duplicate_components(docs, 3, 85))
    assert got == brute_force(rows, 3, 85)
    assert len({c for _, c in got.values()}) < len(got)


def test_empty_table_repeated_rows_and_null_ids(spark):
    assert near_duplicates.near_duplicate_components(documents(spark, [])).count() == 0
    text = "some words that are repeated as they stand here"
    df = near_duplicates.near_duplicate_components(documents(spark, [text] * 4 + ["other"], ids=[5, 5, 2, None, None]))
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in df.collect())[2:] == [
        (2, 2, True), (5, 2, False), (5, 2, False)
    ]


def test_one_document_of_each_group_stays(spark):
    texts = ["the same ten words stand in all of these texts"] * 3 + [None, "", "another text"]
    kept = near_duplicates.drop_near_duplicates(documents(spark, texts + texts[:1], ids=[4, 2, 3, 5, 6, 7, 2]))
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 5, 6, 7]
    assert kept.columns == documents(spark, []).columns


def test_shared_values_bound():
    assert near_duplicates.shared_values(64, 100) == 64
    assert 0 < near_duplicates.shared_values(64, 80) < near_duplicates.shared_values(64, 90) < 64
