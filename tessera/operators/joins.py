"""Joining a skewed fact table to a dimension where adaptive execution
cannot help.

Batch jobs leave this to adaptive execution, which measures both sides and
splits a hot key's partition. Streaming micro-batches run without it, so both
sides are salted there, and a key holding a large share of the fact rows
spreads over ``buckets`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
BUCKETS = 32


def salt_fact(fact: DataFrame, by: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Add a salt in ``[0, buckets)`` from a hash of ``by`` (columns that
    vary within a key, such as the row id), so equal keys spread evenly
    and a recomputed row keeps its salt."""
    return fact.withColumn(SALT, F.pmod(F.xxhash64(*[F.col(c) for c in by]), F.lit(buckets)).cast("int"))


def replicate_dim(dim: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Each dimension row once per salt value."""
    return dim.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
