import random
import re

from tessera.llm.passages import remove_repeated_passages
from tests.llm.rows import ODD_TEXTS, documents

WORD = r"[^\x20\x09-\x0D]+"


def brute_force(texts, least):
    """The words that are left when every run that occurred before is removed."""
    seen, kept = {}, []
    for d, text in enumerate(texts):
        words = re.findall(WORD, text or "")
        gone = set()
        for a in range(len(words) - least + 1):
            e, first = seen.setdefault(tuple(words[a : a + least]), (d, a))
            if (e, first) != (d, a):
                gone.update(range(max(a, first + least) if e == d else a, a + least))
        kept.append([w for i, w in enumerate(words) if i not in gone])
    return kept


def test_matches_brute_force(spark):
    draw = random.Random(5)
    words = lambda k: [draw.choice("abcdefghijklmnopqrstuvwxyz") + draw.choice(["", "1"]) for _ in range(k)]
    passages = [words(draw.randint(5, 40)) for _ in range(8)] + [["x"] * 30, ["x", "y"] * 12]
    texts = []
    for _ in range(60):
        text = [w for p in draw.choices(passages, k=3) for w in p[draw.randint(0, 4) :] + words(draw.randint(0, 5))]
        texts.append("".join(w + draw.choice([" ", " ", "\n", " \n\t"]) for w in text))
    texts += ODD_TEXTS
    for least in (1, 7, 20):
        rows = remove_repeated_passages(documents(spark, texts), least).orderBy("doc_id").collect()
        assert [re.findall(WORD, r["text"] or "") for r in rows] == brute_force(texts, least)
        assert all((r["text"] is None) == (t is None) and r["key"] == "k" for r, t in zip(rows, texts))


def test_passages_that_begin_and_end_inside_lines(spark):
    passage = " ".join(f"w{i}" for i in range(25)) + "\n" + " ".join(f"v{i}" for i in range(26))
    texts = [f" first{i}\nbefore{i} {passage} after{i}\nlast{i}" for i in range(20)]
    rows = remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert rows[0]["text"] == texts[0]
    assert [r["text"] for r in rows[1:]] == [f" first{i}\nbefore{i} after{i}\nlast{i}" for i in range(1, 20)]
    assert [r["removed_lines"] for r in rows] == [0] + [1] * 19


def test_lines_around_a_passage_stay_apart(spark):
    passage = " ".join(f"w{i}" for i in range(50))
    texts = [f"{passage}", f"one {passage}\ntwo", f"three\n{passage}\nfour", passage, passage[: passage.rindex(" ")]]
    rows = remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [texts[0], "one \ntwo", "three\nfour", "", texts[4]]
    assert [r["removed_lines"] for r in rows] == [0, 0, 1, 1, 0]


def test_rows_without_an_id_and_repeated_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    passage = " ".join(f"w{i}" for i in range(50))
    texts = [f"{passage} a", f"{passage} b", f"{passage} b"]
    found = [r["text"] for r in remove_repeated_passages(documents(spark, texts, ids=[None] * 3)).collect()]
    assert sorted(found) in (sorted([texts[0], "b", "b"]), sorted(["a", texts[1], texts[2]]))
