import hashlib
import json

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import jobs
from tessera.llm.encoding import ChunkEncoder, encode_documents, encoding_digests
from tessera.sources.tables import read_table
from tests.llm.rows import ODD_TEXTS, documents

ODD = ["a\u0301 e\u0301x \u0301", "İSTANBUL ΑΣ ΟΔΟΣ", "<|endoftext|> A<|STARTOFTEXT|>b", "x\r\n\x85 \u2003y", "DON'T, don't.. 12,3.",
       "tail.", "x" * 9000, "<|startoftext|>a, b.", "a\x1cb\x1f c"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.tokenizer_file())


def expected(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, dtype="<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)


def test_encoder_equals_the_library(tokenizer, spark, sf_dir):
    texts = [r["text"] for r in read_table(spark, sf_dir, "documents").limit(300).collect()] + ODD
    with open(jobs.tokenizer_file(), encoding="utf-8") as file:
        encoder = ChunkEncoder(file.read())
    for _ in range(2):  # the second time from what is kept
        assert encoder.encode(texts) == [expected(tokenizer, text) for text in texts]


def test_tokenizers_with_other_rules(tokenizer):
    with open(jobs.tokenizer_file(), encoding="utf-8") as file:
        definition = json.load(file)
    # One that tells capitals apart and keeps punctuation with its word.
    definition["normalizer"]["normalizers"].pop()
    definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] = r"\S+"
    text = json.dumps(definition)
    other, encoder = Tokenizer.from_str(text), ChunkEncoder(text)
    texts = ["Hello hello HELLO", "hello end. End, end", "Ab. ab. AB." * 300]
    assert encoder.encode(texts) == [expected(other, text) for text in texts]
    assert expected(other, texts[0]) != expected(tokenizer, texts[0])


def test_whole_table(tokenizer, spark):
    texts = ODD_TEXTS + ODD
    encoded = encode_documents(documents(spark, texts), jobs.tokenizer_file())
    rows = {r["doc_id"]: (bytes(r["ids"]), r["decoded"]) for r in encoded.collect()}
    assert rows == {i: expected(tokenizer, text) for i, text in enumerate(texts)}
    for r in encoding_digests(encoded).collect():
        ids, decoded = rows[r["doc_id"]]
        assert r["n_tokens"] == len(ids) // 4
        assert r["ids_sha256"] == hashlib.sha256(ids).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()
    assert encode_documents(documents(spark, []), jobs.tokenizer_file()).count() == 0
