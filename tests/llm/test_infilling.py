from hashlib import sha256

from tessera.llm.infilling import infilling_digests, infilling_examples, restored_texts, split, whole
from tests.llm.rows import ODD_TEXTS, documents


def brute_force(doc_id, text):
    """form, prefix, middle and example of one text, by slicing it."""
    text = text or ""
    draws = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(draws[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or c % 100 >= 90:
        return "plain", None, None, text
    low, high = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if d % 100 < 20:
        return "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = ODD_TEXTS + ["a<P>b", "<S", "M>", "<<S>", "<S<M", "😀é" * 40_000] + [f"{'<SP>M' * i}" for i in range(60)]


def test_examples_match_brute_force(spark):
    rows = infilling_examples(documents(spark, TEXTS)).orderBy("doc_id").collect()
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS):
        expected = brute_force(row["doc_id"], text)
        assert (row["form"], row["prefix_chars"], row["middle_chars"], row["example"]) == expected
        assert row["example_sha256"] == sha256(expected[3].encode()).hexdigest()
        assert (row["text"], row["key"], row["block"]) == (text, "k", 1)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_texts_come_back_from_their_examples(spark):
    examples = infilling_examples(documents(spark, TEXTS), seed=7, plain=0, spm=50)
    rows = restored_texts(examples).orderBy("doc_id").collect()
    assert [r["restored"] for r in rows] == [text or "" for text in TEXTS]
    digests = infilling_digests(examples).orderBy("doc_id").collect()
    assert [r["restored_sha256"] for r in digests] == [sha256((t or "").encode()).hexdigest() for t in TEXTS]
    assert [r["n"] for r in digests] == [len(t or "") for t in TEXTS]


def test_cuts_at_any_character():
    pieces = split(whole("abcdef"), 3)[0] + whole("xyz")
    for at in range(7):
        before, after = split(pieces, at)
        assert ["".join(p.buffer[p.start : p.end] for p in part) for part in (before, after)] == [
            "abcxyz"[:at], "abcxyz"[at:]
        ]


def test_empty_table_rows_without_id_and_own_columns(spark):
    assert infilling_examples(documents(spark, [])).count() == 0
    docs = documents(spark, ["some words"] * 3, ids=[None, None, 1]).withColumnRenamed("held", "form")
    rows = infilling_examples(docs).collect()
    assert len({r["example"] for r in rows if r["doc_id"] is None}) == 1
    assert all(r["form"] in ("plain", "psm", "spm") for r in rows)
