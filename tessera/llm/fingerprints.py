"""Document fingerprints from content-defined chunks.

A gear hash cuts a text where its content says so, with normalised chunk
sizes; the fingerprint is the set of chunk digests with the chunks' lengths.
An insertion or deletion only changes the chunks that it touches, so shared
passages keep their digests wherever they stand. The likeness of two
fingerprints is the share of the shorter text's chunks, by length, that the
other also has (containment).
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.hashing import chunk_ends, span_hashes, utf8

#: Chunk sizes in bytes. The largest fits in the low bits of a packed chunk.
LEAST, NORMAL, MOST = 12, 32, 128
_LENGTH_BITS = np.uint64(255)
#: Rows that a task gathers before it hands them on.
_ROWS = 500
#: Text that one task reads, on average. For hundreds of terabytes, pass a larger
#: size, so that there are not millions of tasks.
TASK_BYTES = 16 << 20


def chunk_set(text: str | None) -> np.ndarray:
    """The distinct chunks of a text, sorted: 56 bits of digest, 8 of length."""
    data = utf8(text)
    ends = chunk_ends(data, LEAST, NORMAL, MOST)
    starts = np.concatenate([ends[:0], [0], ends[:-1]]).astype(np.int64)[: len(ends)]
    return np.unique(span_hashes(data, starts, ends) & ~_LENGTH_BITS | (ends - starts).astype(np.uint64))


def to_text(chunks: np.ndarray) -> str:
    """A fingerprint as text: base64 of its packed chunks; empty for no chunks."""
    return base64.b64encode(chunks.astype("<u8").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), dtype="<u8")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Containment from 0 to 1; two empty texts are alike, an empty one and
    another are not."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    weigh = lambda chunks: int((chunks & _LENGTH_BITS).sum())
    return weigh(np.intersect1d(a, b, assume_unique=True)) / min(weigh(a), weigh(b))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``fingerprint`` (replaced if there is one).

    Null texts count as empty. Rows are independent of each other.
    """
    fingerprint = F.pandas_udf(lambda texts: texts.map(lambda text: to_text(chunk_set(text))), "string")
    return docs.withColumn("fingerprint", fingerprint(F.coalesce("text", F.lit(""))))


def _with_following(docs: DataFrame, task_bytes: int) -> DataFrame:
    """Rows in order of ``key`` within ranges, each range closed by the first
    row of the next one (``guest``), the last by the first of all. There are more
    ranges the more text there is, so a task reads about ``task_bytes`` of it."""
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    tasks = -(-size // task_bytes) or 1
    ranges = 4 * tasks
    bounds = sorted(set(docs.approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    splits = [-float("inf"), *(bounds or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="key", outputCol="range").transform(docs)
    # One row for each range from here to the join.
    firsts, order = ranged.groupBy("range").agg(F.min("key").alias("first")), Window.orderBy("range")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.coalesce(F.lead("first").over(order), F.first("first").over(whole))
    guests = docs.join(F.broadcast(firsts.select("range", following.alias("key"))), "key")
    return (
        ranged.withColumn("guest", F.lit(False))
        .unionByName(guests.withColumn("guest", F.lit(True)))
        .repartition(tasks, "range")
        .sortWithinPartitions("range", "guest", "key", "text")
    )


def edited_fingerprints(docs: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """How well fingerprints recognise an edited text, for each document.

    The edited text has its last quarter replaced by the start of the next
    document by doc_id (the first one follows the last). Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next, the likeness to the edited text and to the next document.
    Null texts count as empty, null ids come last; a lone document follows
    itself. Rows with equal ids follow each other in the order of their texts.
    """
    keyed = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)).alias("key"),
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        last, rows = None, []
        for batch in batches:
            for doc_id, text, part, guest in zip(batch["doc_id"], batch["text"], batch["range"], batch["guest"]):
                chunks = chunk_set(text)
                if last and last[2] == part and not last[4]:
                    old_id, old, _, old_chunks, _ = last
                    cut = len(old) // 4
                    edited = old[: len(old) - cut] + text[:cut]
                    edited_chunks = chunk_set(edited)
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    near = likeness(old_chunks, edited_chunks), likeness(old_chunks, chunks)
                    rows.append((old_id, len(old), digest, to_text(old_chunks), to_text(edited_chunks), *near))
                last = doc_id, text, part, chunks, guest
                if len(rows) >= _ROWS:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
        yield pd.DataFrame(rows, columns=names)

    return _with_following(keyed, task_bytes).mapInPandas(
        compare,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_chars bigint, edited_sha256 string, "
        "fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
