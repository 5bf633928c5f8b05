"""Near-duplicate documents by bottom-k sketches and exact Jaccard likeness.

1. A document is the set of its distinct word shingles, each hashed once.
   Its sketch is the ``sketch_size`` smallest hashes of the set. Documents
   with equal sets form a class, and only one member of it goes on.
2. Inverted lists hold the documents that retained a value. Two sets that are
   alike share at least ``shared_values`` retained values, so each document
   needs only enough of its rarest values for one common list to remain.
   Values of a passage that many documents quote fall away here.
3. Documents that meet in a list form a family. Inside a family the estimate
   from the union of two sketches passes pairs on, and the exact likeness of
   the full sets decides. A large family is compared block by block, so no
   task holds more than two blocks. A task returns links that connect the same
   documents as all the links it found, never more than one for a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.hashing import mix64, shingle_hashes
from tessera.session import checkpoint_root

#: Documents and shingles that one block of a family aims at.
BLOCK_DOCUMENTS = 1_000
BLOCK_SHINGLES = 2_000_000
_COLUMNS = 4_096  # shingles compared at a time


def shared_values(sketch_size: int, percent: int) -> int:
    """How many of ``sketch_size`` values two sets share that are alike by
    ``percent``, but for one pair in a thousand million."""
    p, chance, least = percent / 100, 0.0, 0
    while True:
        chance += comb(sketch_size, least) * p**least * (1 - p) ** (sketch_size - least)
        if chance > 1e-9:
            return max(1, least)
        least += 1


def sketch_documents(docs: DataFrame, words: int, sketch_size: int) -> DataFrame:
    """doc_id, n_shingles, set_a and set_b (a 128-bit digest of the whole set)
    and the sketch. Texts that are null or have no word have an empty set."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_hashes(text, words)
                a, b = (int(mix64(shingles ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for salt in (1, 2))
                rows.append((len(shingles), a, b, shingles[:sketch_size].view(np.int64)))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "sketch"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        sketch, f"doc_id {kind}, n_shingles bigint, set_a bigint, set_b bigint, sketch array<bigint>"
    )


def _families(sets: DataFrame, percent: int, sketch_size: int) -> DataFrame:
    """doc_id and family: documents that meet in inverted lists, directly or not."""
    least = shared_values(sketch_size, percent)
    # Whole sets shorter than a sketch share that part of all their values.
    shared = F.least(F.lit(least), F.ceil(F.col("n_shingles") * percent / 100))
    values = sets.select(
        "doc_id",
        (F.size("sketch") - shared + 1).alias("prefix"),
        F.size("sketch").alias("retained"),
        F.explode("sketch").alias("value"),
    )
    common = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    keys = (
        values.join(common, "value")
        .groupBy("doc_id", "prefix", "retained")
        .agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("met"))
        # The values that no other document retained are the rarest of all.
        .withColumn("wanted", F.col("prefix") - F.col("retained") + F.size("met"))
        .where("wanted > 0")
        .select("doc_id", F.explode(F.expr("slice(met, 1, int(wanted))")).alias("met"))
        .select("doc_id", F.col("met.value").alias("value"))
        .checkpoint()
    )
    first = keys.groupBy("value").agg(F.min("doc_id").alias("u"))
    return connected_components(keys.join(first, "value").select("u", F.col("doc_id").alias("v"))).select(
        F.col("node").alias("doc_id"), F.col("component").alias("family")
    )


def _block_pairs(members: DataFrame) -> DataFrame:
    """Split each family into blocks, and give each document every pair of
    blocks that its own is part of."""
    sizes = members.groupBy("family").agg(
        F.greatest(
            F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
        ).alias("blocks")
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    return (
        members.join(sizes, "family")
        .withColumn("block", block)
        .select("doc_id", "family", "block", other.alias("other"))
        .select("doc_id", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )


def _estimates(sketches: list[np.ndarray], sketch_size: int) -> np.ndarray:
    """Likeness of every pair, from the smallest values of the two sets' union."""
    values, column = np.unique(np.concatenate(sketches), return_inverse=True)
    row = np.repeat(np.arange(len(sketches)), [len(s) for s in sketches])
    held = np.bincount(column)
    kept = np.flatnonzero(held > 1)
    place = np.full(len(values), -1)
    place[kept] = np.arange(len(kept))
    table = np.zeros((len(sketches), len(kept)), dtype=np.float32)
    inside = place[column] >= 0
    table[row[inside], place[column[inside]]] = 1
    both = table @ table.T
    # A full sketch says nothing about values beyond its largest.
    full = np.iinfo(np.uint64).max
    reach = np.array([s[-1] if len(s) == sketch_size else full for s in sketches], dtype=np.uint64)
    below = np.stack([np.searchsorted(s, reach, side="right") for s in sketches])
    return both / np.maximum(below + below.T - both, 1)


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs are alike by ``percent`` at least, counted on the full sets."""
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float64)
    common = np.bincount(column)[column] > 1
    row, column = row[common], np.unique(column[common], return_inverse=True)[1]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, (start, start + _COLUMNS))
        table = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
        table[row[a:b], column[a:b] - start] = 1
        both += table @ table.T
    sizes = np.array([len(s) for s in sets])
    return 100 * both >= percent * (sizes[:, None] + sizes[None] - both)


def links_among(ids: np.ndarray, texts: list[str], words: int, percent: int, sketch_size: int) -> list[tuple]:
    """Links that connect the documents as all links among them do."""
    sets = [shingle_hashes(text, words) for text in texts]
    likely = _estimates([s[:sketch_size] for s in sets], sketch_size) >= shared_values(sketch_size, percent) / sketch_size
    np.fill_diagonal(likely, False)
    kept = np.flatnonzero(likely.any(axis=1))
    if not len(kept):
        return []
    linked = _linked([sets[i] for i in kept], percent)
    np.fill_diagonal(linked, True)
    first = np.arange(len(kept))
    while True:  # every document takes the first that it can reach
        near = np.where(linked, first[None], len(kept)).min(axis=1)
        near = near[near]
        if (near == first).all():
            return [(ids[kept[i]], ids[kept[j]]) for i, j in enumerate(first) if i != j]
        first = near


def near_duplicate_components(
    docs: DataFrame, words: int = 5, percent: int = 80, sketch_size: int = 64
) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs``.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard likeness of ``percent`` or more. component_id is the smallest
    doc_id that links lead to; the one document with that id is kept. Upper and
    lower case A-Z are equal. Documents without words have no links, and rows
    with a null id belong to no component and are kept. Rows that repeat an
    id share its component. Other columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    sketched = sketch_documents(docs, words, sketch_size).checkpoint()
    classes = sketched.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    sets = sketched.join(
        classes.select(F.col("first_id").alias("doc_id"), "set_a", "set_b"), ["doc_id", "set_a", "set_b"], "left_semi"
    )
    members = _families(sets, percent, sketch_size).join(sketched.select("doc_id", "n_shingles"), "doc_id")
    pairs = _block_pairs(members.dropDuplicates(["doc_id"]))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        found = links_among(group["doc_id"].to_numpy(), group["text"].tolist(), words, percent, sketch_size)
        return pd.DataFrame(found, columns=["u", "v"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    links = (
        docs.select("doc_id", "text")
        .join(pairs, "doc_id")
        .groupBy("family", "low", "high")
        .applyInPandas(link, f"u {kind}, v {kind}")
    )
    found = connected_components(links).withColumnRenamed("node", "first_id")
    component = F.coalesce("component", "first_id", "doc_id")
    return (
        sketched.join(classes, ["set_a", "set_b"], "left")
        .withColumn("first_id", F.when(F.col("n_shingles") > 0, F.col("first_id")))
        .join(found, "first_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates.

    Rows that repeat both id and text count as one document.
    """
    components = near_duplicate_components(docs, words, percent)
    dropped = components.where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
