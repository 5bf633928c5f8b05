import hashlib
import random

import numpy as np
import pytest

from tessera.llm import fingerprints, hashing
from tests.llm.rows import ODD_TEXTS, documents


def test_gear_hash_rolls():
    data = hashing.utf8("some bytes to roll over, more than thirty-two of them é")
    rolled = 0
    for byte, got in zip(data, hashing.gear_hashes(data)):
        rolled = ((rolled << 1) + int(hashing.BYTE_KEYS[byte])) & 0xFFFFFFFF
        assert rolled == got


def test_chunks_resist_shifts():
    draw = random.Random(2)
    text = "".join(draw.choices("abcdefgh ", k=20_000))
    ends = hashing.chunk_ends(hashing.utf8(text), 12, 32, 128)
    sizes = np.diff([0, *ends])
    assert ends[-1] == len(text) and sizes.max() <= 128 and sizes[:-1].min() >= 12
    moved = fingerprints.likeness(fingerprints.chunk_set(text), fingerprints.chunk_set("new start " + text))
    assert moved > 0.98
    other = "".join(draw.choices("abcdefgh ", k=20_000))
    assert fingerprints.likeness(fingerprints.chunk_set(text), fingerprints.chunk_set(other)) == 0


@pytest.mark.parametrize("task_bytes", [fingerprints.TASK_BYTES, 500])
def test_edited_texts_follow_the_next_document(spark, task_bytes):
    texts = ODD_TEXTS + [f"{i} " + " ".join(f"word{i * j}" for j in range(200)) for i in range(40)]
    ids = [7 * i - 50 for i in range(len(texts))]
    rows = fingerprints.edited_fingerprints(documents(spark, texts, ids=ids), task_bytes).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == ids
    for i, row in enumerate(rows):
        text, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["fingerprint"] == fingerprints.to_text(fingerprints.chunk_set(text))
        assert row["edited_fingerprint"] == fingerprints.to_text(fingerprints.chunk_set(edited))
        assert i < 10 or row["near_edited"] > 0.5
        assert 0 <= row["near_next"] <= 1


def test_odd_tables(spark):
    assert fingerprints.edited_fingerprints(documents(spark, [])).count() == 0
    lone = fingerprints.edited_fingerprints(documents(spark, ["a lone text"])).collect()
    assert [r["near_next"] for r in lone] == [1.0]
    repeated = fingerprints.edited_fingerprints(documents(spark, ["x", "x", "y", "z"], ids=[1, 1, None, None])).collect()
    assert sorted(r["n_chars"] for r in repeated) == [1, 1, 1, 1]
    marked = fingerprints.fingerprint_documents(documents(spark, ["same", "same", None])).collect()
    assert len({r["fingerprint"] for r in marked}) == 2
