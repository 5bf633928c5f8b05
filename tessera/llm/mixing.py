"""Mixing sources to target weights.

Every source is dealt into blocks in a fixed random order and taken from the
start of that order until its target is met, beginning again when the source is
used up. How many blocks of each source an output shard gets is drawn by a
splitting tree: each node hands half of its blocks to each side by a
multivariate hypergeometric draw, so quotas stay exact and every shard is a fair
sample. Shards take disjoint blocks and are shuffled on their own.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

#: Blocks that a source is dealt into.
BLOCKS = 1_024
#: Words that an output shard aims at.
SHARD_WORDS = 1_000_000
SEED = 11
_WORD = r"[^\x20\x09-\x0D]+"


def target_sizes(sizes: dict[str | None, int], weights=(3, 1, 2), share: float = 1.5, most: float = 2.0) -> dict:
    """Words to take from each source.

    Sources in order of code points, null last, get ``weights`` in turn and
    share ``share`` times all words. No target exceeds ``most`` times its
    source; what is above goes to the others by weight.
    """
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), cycle(weights)))
    rest, open_, targets = share * sum(sizes.values()), dict(weight), {}
    while open_:
        part = rest / sum(open_.values())
        full = [s for s in open_ if part * open_[s] > most * sizes[s]]
        if not full:
            return targets | {s: part * w for s, w in open_.items()}
        for source in full:
            targets[source] = most * sizes[source]
            rest -= targets[source]
            del open_[source]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); columns add up to
    ``quotas``."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    drawn = random.multivariate_hypergeometric(quotas, round(int(quotas.sum()) * left / shards))
    return np.vstack([split_quotas(drawn, left, random), split_quotas(quotas - drawn, shards - left, random)])


def document_key() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def _document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    """One row for each distinct document: key, doc_id, source, copies (rows that
    repeat it), size in words, its block and its order inside the block."""
    counted = docs.select(
        document_key().alias("key"), "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).alias("size")
    )
    merged = counted.groupBy("key", "doc_id", "source", "size").agg(F.count("*").alias("copies"))
    order = F.xxhash64(F.lit(seed), "key")
    return merged.select(
        "*", order.alias("order"), F.pmod(F.shiftright(order, 20), F.lit(BLOCKS)).cast("int").alias("block")
    ).withColumn("size", F.col("size").cast("bigint"))


def _assign_blocks(starts: dict, totals: dict, targets: dict, shard_words: int, seed: int) -> tuple[dict, int]:
    """Output shards of each (source, block), one for every round in which the
    block is taken, and the number of parts that keep each shard to ``shard_words``. Round r takes the blocks that start before what the target
    leaves after r whole passes over the source."""
    order = sorted(starts, key=lambda b: (b[0] is None, b[0] or "", b[1]))
    draws: dict = {source: [] for source in totals}
    for round_ in range(1 + max((int(targets[s] / max(1, totals[s])) for s in totals), default=0)):
        for source, block in order:
            if starts[source, block] + round_ * totals[source] < targets[source]:
                draws[source].append(block)
    sources = [s for s in draws if draws[s]]
    quotas = np.array([len(draws[s]) for s in sources], dtype=np.int64)
    # A shard of the tree holds a block at least. Where blocks are larger than
    # shards should be, all shards are dealt into as many parts as it takes.
    wanted = max(1, round(sum(targets.values()) / shard_words))
    parts = -(-wanted // max(1, int(quotas.sum())))
    shards = max(1, wanted // parts)
    placed: dict = {b: [] for b in order}
    if sources:
        for source, column in zip(sources, split_quotas(quotas, shards, np.random.default_rng(seed)).T):
            for block, shard in zip(draws[source], np.repeat(np.arange(shards), column).tolist()):
                placed[source, block].append(shard)
    return placed, parts


def plan_mixture(docs: DataFrame, shard_words: int = SHARD_WORDS, seed: int = SEED, **shares) -> DataFrame:
    """key, doc_id, source, copies, size, source_size, target and ``shards``, the
    output shard of each time that a document is taken (none: left out).

    The sizes of the blocks pass through the driver, ``BLOCKS`` for each source:
    a mixture names its sources, so they are few. Texts that are null or have no
    words have size 0. Rows that repeat a document are one row here, with
    ``copies``, and taken together. Equal rows give an equal plan in any order
    and partitioning. ``shares`` go to `target_sizes`.
    """
    checkpoint_root(docs.sparkSession)
    sizes = _document_sizes(docs, seed).checkpoint()
    words = F.col("size") * F.col("copies")
    starts, totals = {}, {}
    blocks = sizes.groupBy("source", "block").agg(F.sum(words).alias("words")).orderBy("source", "block")
    for source, block, size in blocks.collect():
        starts[source, block] = totals.get(source, 0)
        totals[source] = totals.get(source, 0) + size
    targets = target_sizes(totals, **shares)
    placed, parts = _assign_blocks(starts, totals, targets, shard_words, seed)
    rows = [(_source_key(s), b, starts[s, b], totals[s], float(targets[s]), shards) for (s, b), shards in placed.items()]
    blocks = docs.sparkSession.createDataFrame(
        rows, "source_key string, block int, start bigint, source_size bigint, target double, shards array<int>"
    )
    in_block = Window.partitionBy("source", "block").orderBy("order", "key")
    before = F.col("start") + F.sum(words).over(in_block) - words
    rounds = F.ceil((F.col("target") - before) / F.greatest("source_size", F.lit(1)))
    return (
        sizes.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .join(blocks, ["source_key", "block"])
        .withColumn("rounds", F.greatest(rounds, F.lit(0)).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "key", F.lit("part")), F.lit(parts)).cast("int"))
        .select(
            "key", "doc_id", "source", "copies", "size", "source_size", "target",
            F.transform(F.slice("shards", F.lit(1), F.col("rounds")), lambda shard: shard * parts + F.col("part")).alias("shards"),
        )
    )


def _source_key(source: str | None) -> str:
    return "" if source is None else f"={source}"


def mix_documents(docs: DataFrame, seed: int = SEED, **options) -> DataFrame:
    """The mixture: rows of ``docs`` with ``shard`` (replaced if there is one), as
    often as the plan takes them, each shard in one partition and shuffled.

    Options are those of `plan_mixture`, as is the treatment of odd rows.
    """
    plan = plan_mixture(docs, seed=seed, **options).select("key", F.posexplode("shards").alias("round", "shard"))
    names = [name for name in docs.columns if name != "shard"]
    rows = docs.select(document_key().alias("key"), F.struct(*[F.col(f"`{name}`") for name in names]).alias("row"))
    return (
        rows.join(plan, "key")
        .repartition("shard")
        .sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "key", "round"))
        .select(*[F.col(f"row.`{name}`") for name in names], "shard")
    )


def taken_words(plan: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target, taken and shards for each document row."""
    return plan.select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.size("shards")).alias("taken"),
        "shards",
        F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("row"),
    ).drop("row")
