"""Language identification by prediction by partial matching.

For each language, byte counts in contexts of up to ``ORDER`` bytes form a
context tree. The longest known context predicts the next byte; a byte that it
has not seen costs the escape probability and is predicted by the context one
byte shorter, down to equal chances for all 256 bytes. The counts are frozen
after training, so the code length of each byte in each context is known
beforehand, and a text's code length is the sum over its bytes. The language
with the shortest code is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.columns import with_fields
from tessera.llm.hashing import utf8
from tessera.session import work_path

ORDER = 4
#: Documents of each language that the trees are counted on, at most.
MAX_DOCUMENTS = 1_500
_PARTS = 64  # parts in which the documents of a language are drawn
_SLICE = 1 << 20  # bytes scored at a time
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class ContextTrees:
    """Context trees of all languages over one set of contexts.

    ``symbols`` numbers the bytes, ``longer[context, symbol]`` is the context
    one byte longer to the left (0: none) and ``shorter[context]`` the one a byte
    shorter. Context 1 is the empty one. ``bits[cells[context, symbol]]`` is the
    code length in each language. Cell 0 stands for a byte that no language has
    seen in the context; it costs ``escapes[context]`` and what it costs in the
    shorter one.
    """

    languages: list[str]
    symbols: np.ndarray
    longer: np.ndarray
    shorter: np.ndarray
    cells: np.ndarray
    escapes: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: str) -> np.ndarray:
        data = self.symbols[_LOWER[utf8(text)]]
        total = np.zeros(len(self.languages))
        for start in range(0, len(data), _SLICE):
            part = data[max(0, start - ORDER) : start + _SLICE]
            at = np.ones(len(part), dtype=np.int32)
            best = at.copy()
            for back in range(1, min(ORDER, len(part) - 1) + 1):
                at = np.concatenate([np.zeros(back, np.int32), self.longer[at[back:], part[:-back]]])
                best = np.where(at > 0, at, best)
            skip = min(start, ORDER)
            best, part = best[skip:], part[skip:]
            while len(part):
                cells = self.cells[best, part]
                total += self.bits[cells].sum(axis=0, dtype=np.float64)
                unseen = np.flatnonzero(cells == 0)
                best, part = best[unseen], part[unseen]
                total += self.escapes[best].sum(axis=0, dtype=np.float64)
                best = self.shorter[best]
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """A language and its probability; ``und`` and 0 if there is no letter."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return "und", 0.0
        lengths = self.code_lengths(text)
        best = int(lengths.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(lengths[best] - lengths, -1000)).sum())


def build_trees(runs: pd.DataFrame) -> ContextTrees:
    """Trees from counts ``n`` of byte runs (``run``: a context of ORDER bytes and the
    byte after it as one integer, the last one lowest) in each ``lang``."""
    languages = sorted(runs["lang"].unique())
    lang = np.searchsorted(np.array(languages, dtype=object), runs["lang"].to_numpy()) if languages else np.zeros(0, int)
    run, n = runs["run"].to_numpy(np.int64), runs["n"].to_numpy(np.float64)
    seen = np.unique(run & 255)
    symbols = np.zeros(256, dtype=np.int32)  # 0: a byte never seen
    symbols[seen] = np.arange(1, len(seen) + 1)
    width, count = len(seen) + 1, max(1, len(languages))
    contexts = [np.zeros(1, np.int64)]
    contexts += [np.unique((run >> 8) & ((1 << 8 * k) - 1)) for k in range(1, ORDER + 1)]
    starts = np.cumsum([1] + [len(c) for c in contexts])
    longer, cells = (np.zeros((starts[-1], width), dtype=np.int32) for _ in range(2))
    shorter = np.ones(starts[-1], dtype=np.int32)
    escapes = np.zeros((starts[-1], count), dtype=np.float32)
    bits = np.zeros((1, count), dtype=np.float32)
    for order, own in enumerate(contexts):
        mask = (1 << 8 * order) - 1
        pairs = np.searchsorted(own, (run >> 8) & mask) * width + symbols[run & 255]
        # The empty context knows every byte.
        known = np.unique(pairs) if order else np.arange(width)
        table = np.zeros((len(known), count))
        np.add.at(table, (np.searchsorted(known, pairs), lang), n)
        at, symbol = known // width, known % width
        places = np.arange(starts[order], starts[order + 1])
        total, kinds = np.zeros((2, len(own), count))
        np.add.at(total, at, table)
        np.add.at(kinds, at, table > 0)
        whole = np.maximum(total + kinds, 1)
        escape = -np.log2(np.where(kinds > 0, kinds / whole, 1))
        below = 8.0
        if order:
            shorter[places] = starts[order - 1] + np.searchsorted(contexts[order - 1], own & (mask >> 8))
            first = symbols[own >> 8 * (order - 1)]
            linked = first > 0
            longer[shorter[places][linked], first[linked]] = places[linked]
            below = bits[cells[shorter[places][at], symbol]]
        length = np.where(table > 0, -np.log2(np.maximum(table, 1) / whole[at]), escape[at] + below)
        cells[places[at], symbol] = np.arange(len(bits), len(bits) + len(known))
        escapes[places] = escape
        bits = np.concatenate([bits, length.astype(np.float32)])
    return ContextTrees(languages, symbols, longer, shorter, cells, escapes, bits)


def train_languages(docs: DataFrame, learn: Column | None = None, max_documents: int = MAX_DOCUMENTS) -> ContextTrees:
    """Count the trees on up to ``max_documents`` whole texts of each language,
    chosen by a hash of the id, among the rows for which ``learn`` holds. Rows
    without an id are left out. All contexts of these texts are kept."""
    known = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    known = known.where(learn) if learn is not None else known
    ids = known.where("doc_id is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("draw")).distinct()
    # First in many parts of a language, then in what these leave of it.
    for part in (["lang", F.pmod("draw", F.lit(_PARTS))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*part).orderBy("draw", "doc_id"))
        ids = ids.withColumn("place", place).where(F.col("place") <= max_documents).drop("place")
    ids = ids.drop("draw")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                runs = []
                for text in rows["text"]:
                    data = _LOWER[utf8(text)].astype(np.int64)
                    size = max(0, len(data) - ORDER)
                    runs.append(sum(data[i : i + size] << 8 * (ORDER - i) for i in range(ORDER + 1)))
                run, n = np.unique(np.concatenate(runs), return_counts=True)
                yield pd.DataFrame({"lang": lang, "run": run, "n": n})

    # The ids are bounded by max_documents for each language.
    sample = known.join(F.broadcast(ids), ["doc_id", "lang"]).mapInPandas(count, "lang string, run bigint, n bigint")
    stored = work_path(docs.sparkSession, "byte-runs")
    sample.groupBy("lang", "run").agg(F.sum("n").alias("n")).write.parquet(stored)
    counts = docs.sparkSession.read.parquet(stored)
    return build_trees(docs.sparkSession.read.parquet(stored).toPandas())


def predict_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (replaced if there are any).

    Whole texts are scored. Null texts and texts without a letter are ``und``
    with score 0. Rows are independent of each other; only texts are read.
    """

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([trees.predict(text) for text in batch], columns=["lang_pred", "score"])

    found = F.pandas_udf(predict, "lang_pred string, score double")
    return with_fields(docs, found("text"), ["lang_pred", "score"])
