"""A quality classifier over random-indexing word vectors.

Every word has a fixed random index vector. Its word vector is the sum of the
index vectors of the words around it, counted over all documents, so words
used alike get vectors alike. A document is the mean and the spread of the
vectors of its words, and a network of two layers turns these into a
probability, whose temperature is set on labelled documents kept from training.

Every word that makes up a ``RARE`` part of all text or more has a vector of its
own, whatever the size of the corpus. Rarer words, of which there is no end, share
``SHARED`` vectors by hash. So no table outgrows a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import LOWER_KEYS, mix64, span_hashes, utf8
from tessera.session import work_path

SHARED, SIZE = 4_096, 32
#: The part of all words below which a word shares its vector.
RARE = 1e-5
#: Labelled documents that the network is fitted on, at most.
MAX_LABELLED = 20_000
_NEAR = (1, 2)  # distances at which words are neighbours
_SIGNS = 2  # entries of an index vector that are not zero
_COUNTED, _POOLED = 2_000_000, 300_000  # characters of text counted and pooled at a time


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, 2, dtype=np.int8)  # punctuation
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    kinds[48:58] = kinds[65:91] = kinds[97:123] = kinds[128:] = 1
    return kinds


_KINDS = _byte_kinds()


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word of a text; a run of punctuation is a word too."""
    data = utf8(text)
    kinds = np.zeros(len(data) + 2, dtype=np.int8)
    kinds[1:-1] = _KINDS[data]
    edges = np.flatnonzero(np.diff(kinds))
    inside = kinds[edges[:-1] + 1] > 0 if len(edges) else np.zeros(0, dtype=bool)
    return span_hashes(data, edges[:-1][inside], edges[1:][inside], LOWER_KEYS)


def word_rows(text: str | None, common: np.ndarray) -> np.ndarray:
    """Table rows of a text's words. ``common`` has the sorted hashes of words with
    a row of their own, which follow the shared ones."""
    hashes = word_hashes(text)
    rows = (hashes % np.uint64(SHARED)).astype(np.int64)
    if len(common):
        place = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        rows = np.where(common[place] == hashes, SHARED + place, rows)
    return rows


def common_words(docs: DataFrame, rare: float = RARE) -> np.ndarray:
    """Sorted hashes of the words that are not rare, at most 1 / ``rare`` of them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [
                np.unique(np.concatenate([word_hashes(text) for text in texts]), return_counts=True)
                for texts in _slices(batch["text"], _COUNTED)
            ]
            if parts:
                words, place = np.unique(np.concatenate([part[0] for part in parts]), return_inverse=True)
                n = np.bincount(place, np.concatenate([part[1] for part in parts]), len(words))
                yield pd.DataFrame({"word": words.view(np.int64), "n": n.astype(np.int64)})

    stored = work_path(docs.sparkSession, "word-counts")
    counted = docs.select("text").mapInPandas(count, "word bigint, n bigint")
    counted.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(stored)
    counts = docs.sparkSession.read.parquet(stored)
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") >= rare * total).select("word").toPandas()["word"].to_numpy(np.int64)
    return np.sort(found.view(np.uint64))


def word_vectors(docs: DataFrame, common: np.ndarray) -> np.ndarray:
    """The table of word vectors, counted over every text of ``docs``."""
    height = SHARED + len(common)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = [mix64(np.arange(height, dtype=np.uint64) + np.uint64(i << 32)) for i in range(_SIGNS)]
        places = [(r % np.uint64(SIZE)).astype(np.int64) for r in random]
        signs = [1.0 - 2.0 * (r >> np.uint64(63)).astype(np.float64) for r in random]
        table = np.zeros(height * SIZE)
        for part in (texts for batch in batches for texts in _slices(batch["text"], _COUNTED)):
            texts, gap = [word_rows(text, common) for text in part], np.full(max(_NEAR), -1)
            rows = np.concatenate([part for text in texts for part in (text, gap)])
            for step in _NEAR:
                left, right = rows[:-step], rows[step:]
                both = (left >= 0) & (right >= 0)
                left, right = left[both], right[both]
                for word, other in ((left, right), (right, left)):
                    for place, sign in zip(places, signs):
                        table += np.bincount(word * SIZE + place[other], sign[other], height * SIZE)
        counts = pd.DataFrame(table.reshape(height, SIZE).astype(np.int64), columns=[f"v{i}" for i in range(SIZE)])
        yield counts.rename_axis("word").reset_index().loc[counts.to_numpy().any(axis=1)]

    names = [f"v{i}" for i in range(SIZE)]
    counted = docs.select("text").mapInPandas(count, "word bigint, " + ", ".join(f"{n} bigint" for n in names))
    summed = counted.groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    table = np.zeros((height, SIZE))
    table[summed["word"].to_numpy()] = summed[names].to_numpy()
    # What all words have in common says nothing about one of them.
    weight = np.abs(table).sum(axis=1, keepdims=True)
    table -= weight * (table.sum(axis=0) / max(weight.sum(), 1))
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: pd.Series, vectors: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For each text the mean and the standard deviation of its words' vectors."""
    rows = [word_rows(text, common) for text in texts]
    sizes = np.array([len(r) for r in rows])
    pooled = np.zeros((len(rows), 2 * SIZE))
    full = np.flatnonzero(sizes)
    if len(full):
        words, starts, n = vectors[np.concatenate(rows)], (np.cumsum(sizes) - sizes)[full], sizes[full, None]
        mean = np.add.reduceat(words, starts, dtype=np.float64) / n
        square = np.add.reduceat(np.square(words, dtype=np.float64), starts) / n
        pooled[full] = np.hstack([mean, np.sqrt(np.maximum(square - mean**2, 0))])
    return pooled


def _slices(texts: pd.Series, chars: int) -> Iterator[pd.Series]:
    """Consecutive parts of a batch, so that no step needs much memory."""
    part = np.maximum(texts.str.len().fillna(0).cumsum() // chars, np.arange(len(texts)) // 500)
    for _, rows in texts.groupby(part.to_numpy()):
        yield rows


@dataclass
class Network:
    """Two layers; ``scores`` gives the probability of label 1."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh((pooled - self.centre) / self.spread @ a + b) @ c + d

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def fit_network(pooled: np.ndarray, labels: np.ndarray, hidden: int = 32, steps: int = 400) -> Network:
    """Fit on four fifths of the rows and set the temperature on the rest."""
    if not len(labels):
        return Network(np.zeros(2 * SIZE), np.ones(2 * SIZE), [np.zeros(s) for s in ((2 * SIZE, 1), 1, 1, ())])
    random = np.random.default_rng(7)
    spread = pooled.std(axis=0) + 1e-3
    layers = [random.normal(0, pooled.shape[1] ** -0.5, (pooled.shape[1], hidden)), np.zeros(hidden)]
    layers += [random.normal(0, hidden**-0.5, hidden), np.zeros(())]
    network = Network(pooled.mean(axis=0), spread, layers)
    kept = np.arange(len(labels)) % 5 == 4
    x, y = (pooled[~kept] - network.centre) / spread, labels[~kept]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in layers]
    for step in range(1, steps + 1):
        a, b, c, d = network.layers
        inner = np.tanh(x @ a + b)
        error = (1 / (1 + np.exp(-np.clip(inner @ c + d, -30, 30))) - y) / len(y)
        back = error[:, None] * c * (1 - inner**2)
        slopes = [x.T @ back + 1e-4 * a, back.sum(axis=0), inner.T @ error + 1e-4 * c, error.sum()]
        for i, slope in enumerate(slopes):  # Adam
            first, second = moments[i]
            moments[i] = first, second = [0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2]
            rate = 0.02 / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            network.layers[i] = network.layers[i] - rate * first
    if kept.any():
        logits, y = network.logits(pooled[kept]), labels[kept]
        loss = lambda t: np.logaddexp(0, np.where(y == 1, -logits, logits) / t).mean()
        network.temperature = float(min(np.geomspace(0.5, 20, 60), key=loss))
    return network


def score_quality(
    docs: DataFrame, labels: DataFrame, learn: Column | None = None, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """``docs`` with ``score`` (replaced if there is one), the probability that a
    document is good.

    Fitted on ``labels`` (doc_id, quality 0 or 1) of the documents for which
    ``learn`` (over doc_id) holds, at most ``max_labelled`` of them, chosen by a
    hash of the id. Rows without a label or an id are never learned from. Null
    and empty texts are scored as texts without words. Without any usable label
    every score is 0.5. Repeated rows get equal scores; only texts are scored.
    """
    common = common_words(docs)
    vectors = word_vectors(docs, common)
    chosen = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = chosen.where(learn) if learn is not None else chosen
    chosen = chosen.groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in _slices(batch["text"], _POOLED):
                yield batch.loc[texts.index, ["doc_id", "quality"]].assign(pooled=list(pool(texts, vectors, common)))

    # The chosen labels are bounded by max_labelled, so they fit everywhere.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = sample.mapInPandas(gather, f"doc_id {kind}, quality int, pooled array<float>")
    sample = sample.toPandas().sort_values("doc_id", kind="stable")
    pooled = np.array(sample["pooled"].tolist(), dtype=float).reshape(-1, 2 * SIZE)
    network = fit_network(pooled, sample["quality"].to_numpy())

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            scores = [network.scores(pool(texts, vectors, common)) for texts in _slices(batch, _POOLED)]
            yield pd.Series(np.concatenate(scores) if scores else [], dtype=float)

    return docs.withColumn("score", F.pandas_udf(score, "double")("text"))
