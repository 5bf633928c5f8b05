"""Byte-pair encoding and decoding that reuses chunks shared by documents.

A rolling hash cuts texts into content-defined chunks, so documents that share
a passage share its chunks. A Python process encodes and decodes each chunk
once and looks it up afterwards, also in later tasks. A cut can fall anywhere,
also inside a word, where the pieces on both sides are not those of the whole
text. Each join is therefore repaired: the words that a cut runs through are taken
out of both chunks and encoded whole.
"""

from __future__ import annotations

import gc
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from struct import pack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import with_fields
from tessera.llm.hashing import chunk_ends, utf8

#: Chunk sizes in bytes.
LEAST, NORMAL, MOST = 64, 256, 2_048
#: Chunks that a process keeps before it starts anew, and words that it keeps
#: before it forgets those that it met once.
KEPT_CHUNKS, KEPT_WORDS = 20_000, 500_000
_SPELLED = 10_000  # words given to the tokenizer at a time
#: Characters of text that a task encodes before it hands the rows on.
_CHARS = 1_000_000
_LETTERS = frozenset(b"abcdefghijklmnopqrstuvwxyz")


class ChunkEncoder:
    """Encodes and decodes whole texts with one tokenizer.

    ``definition`` is the JSON text of a tokenizer that drops white space, so
    that no piece spans it, and joins pieces with a blank when it decodes.
    """

    def __init__(self, definition: str, kept_words: int = KEPT_WORDS):
        self.kept_words = kept_words
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already share the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        letters = "abcdefghijklmnopqrstuvwxyz"
        # Two short cuts that many tokenizers allow: capitals read as small letters,
        # and a comma or full stop after a letter is a piece of its own.
        self.lowers = ids(letters.upper()) == ids(letters)
        self.parts_ends = all(ids(f"{word}{end}") == ids(word) + ids(end) for word in (*letters, "word") for end in ".,")
        self.words: dict[bytes, tuple[bytes, str]] = {}
        self.met_again: set[bytes] = set()  # words that more than one batch of texts had
        self.chunks: dict[bytes, tuple[bytes, str]] = {}

    def _spell(self, words: set[bytes]) -> None:
        """Encode and decode words that are not known yet."""
        new = [w for w in words if w not in self.words]
        self.met_again.update(words.difference(new))
        if len(self.words) > self.kept_words:
            if len(self.met_again) > self.kept_words // 2:
                self.met_again = words.difference(new)
            self.words = {w: self.words[w] for w in self.met_again}
        ended = [w for w in new if self.parts_ends and len(w) > 1 and w[-1] in b".," and w[-2] in _LETTERS]
        plain = {w[:-1] for w in ended}.union((b".", b","), set(new).difference(ended))
        plain = [w for w in plain if w not in self.words]
        for start in range(0, len(plain), _SPELLED):
            part = plain[start : start + _SPELLED]
            texts = [w.decode("utf-8", "surrogatepass") for w in part]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            decoded = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
            for word, own, text in zip(part, ids, decoded):
                self.words[word] = pack(f"<{len(own)}I", *own), text
        for word in ended:
            (a, b), (c, d) = self.words[word[:-1]], self.words[word[-1:]]
            self.words[word] = a + c, f"{b} {d}"

    def _join(self, words: list[bytes]) -> tuple[bytes, str]:
        ids, texts = zip(*map(self.words.__getitem__, words)) if words else ((), ())
        return b"".join(ids), " ".join(texts if all(texts) else filter(None, texts))

    def _parts(self, text: str) -> list[bytes]:
        """The inside of each chunk, from its first to its last blank, and
        between them the words that a cut runs through."""
        data = utf8(text)
        raw = data.tobytes()
        if self.lowers and b"<|" not in raw:  # special tokens are told apart by case
            raw = raw.lower()
            data = np.frombuffer(raw, dtype=np.uint8)
        parts, start, carried = [], 0, b""
        for end in chunk_ends(data, LEAST, NORMAL, MOST).tolist():
            first, last = raw.find(b" ", start, end), raw.rfind(b" ", start, end)
            if first >= 0:
                parts += carried + raw[start:first], raw[first:last]
                carried = raw[last:end]
            else:
                carried += raw[start:end]
            start = end
        parts.append(carried)
        return parts

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """For each text its ids, packed as little-endian unsigned 32-bit
        integers, and the text that they decode to."""
        # Millions of small objects are made here and none refers back to another, so
        # looking for cycles among them would only take time.
        looking = gc.isenabled()
        gc.disable()
        try:
            return self._encode(texts)
        finally:
            if looking:
                gc.enable()

    def _encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        if len(self.chunks) > KEPT_CHUNKS:
            self.chunks.clear()
        rows = [self._parts(text) for text in texts]
        missing = {part: part.split() for part in {p for parts in rows for p in parts} if part not in self.chunks}
        self._spell({word for words in missing.values() for word in words})
        self.chunks.update((part, self._join(words)) for part, words in missing.items())
        found = [[self.chunks[part] for part in parts] for parts in rows]
        return [(b"".join([f[0] for f in row]), " ".join([f[1] for f in row if f[1]])) for row in found]


@lru_cache(maxsize=1)
def _encoder(definition: str, kept_words: int) -> ChunkEncoder:
    """The encoder of this Python process, which its later tasks use again."""
    return ChunkEncoder(definition, kept_words)


def encode_documents(docs: DataFrame, tokenizer_file: str, kept_words: int = KEPT_WORDS) -> DataFrame:
    """``docs`` with ``ids`` (packed as little-endian unsigned 32-bit integers)
    and ``decoded``, each replaced if there is one.

    Whole texts are encoded without added special tokens; null reads as empty
    and gives no ids. The tokenizer's file is read once, on the driver, and
    sent to the tasks. Rows are independent of each other. Each Python process keeps
    about ``kept_words`` words from task to task, some 300 bytes each; with fewer it
    takes longer.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(definition, kept_words)
        for batch in batches:
            part = batch.str.len().cumsum() // _CHARS
            for _, texts in batch.groupby(part.to_numpy()):
                yield pd.DataFrame(encoder.encode(texts.tolist()), columns=["ids", "decoded"])

    encoded = F.pandas_udf(encode, "ids binary, decoded string")
    return with_fields(docs, encoded(F.coalesce("text", F.lit(""))), ["ids", "decoded"])


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """doc_id, number of ids and digests of the ids and of the decoded text."""
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
