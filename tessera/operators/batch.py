"""Shared steps of batch table changes.

Form posts are applied in batches against one snapshot of the table.
Each step here is a join or a partial aggregate (never a window over a
whole key), so a key named by very many requests, or a title carried by
very many rows, is reduced map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def form_rows(submissions: DataFrame, form: str, names: list[str]) -> DataFrame:
    """``request_id``, ``batch_id`` and the named fields of one form's posts.

    A missing key reads as null; ``has_<name>`` tells whether the key was
    posted at all.
    """
    f = F.col("fields")
    cols = [F.try_element_at(f, F.lit(n)).alias(n) for n in names]
    cols += [F.map_contains_key(f, F.lit(n)).alias(f"has_{n}") for n in names]
    return submissions.where(F.col("form") == form).select("request_id", "batch_id", *cols)


def smallest_key_by_name(
    dim: DataFrame, name_col: str, key_col: str, wanted: DataFrame | None = None
) -> DataFrame:
    """One row per distinct name with the smallest key carrying it.

    With ``wanted`` (a frame with a ``name_col`` column), the dimension is
    first cut to the names asked for, so the minimum over text keys (a
    sort-based aggregate in Spark) only sees those rows.
    """
    rows = dim.select(name_col, key_col).where(F.col(name_col).isNotNull())
    if wanted is not None:
        names = wanted.select(name_col).where(F.col(name_col).isNotNull()).distinct()
        rows = rows.join(names, name_col, "left_semi")
    return rows.groupBy(name_col).agg(F.min(key_col).alias(key_col))


def present_values(big: DataFrame, small: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` in ``big`` that also occur in ``small``.

    The semi join keeps the big side streaming; only values asked for by the
    small side come back, so the result is bounded by ``small``.
    """
    wanted = small.select(col).where(F.col(col).isNotNull()).distinct()
    return big.select(col).join(wanted, col, "left_semi").distinct()


def flag_present(rows: DataFrame, big: DataFrame, col: str, flag: str, big_col: str | None = None) -> DataFrame:
    """Add boolean ``flag``: whether ``rows.col`` occurs in ``big[big_col]``."""
    src = big.select(F.col(big_col or col).alias(col))
    found = present_values(src, rows, col).withColumn(flag, F.lit(True))
    return rows.join(found, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def first_request(rows: DataFrame, keys: list[str], flag: str = "is_first") -> DataFrame:
    """Add ``flag``: true when the row has the smallest ``request_id`` among
    rows sharing ``keys``. Rows with a null key are always first."""
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    firsts = rows.where(nonnull).groupBy(*keys).agg(F.min("request_id").alias("_first_id"))
    out = rows.join(firsts, keys, "left")
    return out.withColumn(
        flag, F.col("_first_id").isNull() | (F.col("_first_id") == F.col("request_id"))
    ).drop("_first_id")


def status_chain(*rules: tuple[Column, str], otherwise: str) -> Column:
    """The first status whose condition holds, else ``otherwise``."""
    expr = None
    for cond, status in rules:
        expr = F.when(cond, status) if expr is None else expr.when(cond, status)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def stable_id(prefix: str, *parts) -> Column:
    """A text id built from the request itself, so a rerun or a retried
    task gives the same value. The ``R`` marker keeps it apart from ids of
    the form prefix-plus-digits that earlier tools assigned."""
    cols = [F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts]
    return F.concat(F.lit(prefix + "R"), F.concat_ws("-", *cols))


def with_new_ids(posts: DataFrame, prefix: str, table: DataFrame, id_col: str) -> DataFrame:
    """Add ``new_id``, a :func:`stable_id` of each request that ``table`` does
    not hold in ``id_col``.

    Where an earlier batch had the same request ids, the new id ends in a dash
    and the next free number, so it depends on the request and the table only.
    """
    posts = posts.withColumn("new_id", stable_id(prefix, "request_id"))
    pattern = "^(.*?)(?:-([0-9]{1,18}))?$"
    stored = table.where(F.col(id_col).startswith(prefix + "R")).select(
        F.regexp_extract(id_col, pattern, 1).alias("new_id"),
        F.regexp_extract(id_col, pattern, 2).try_cast("bigint").alias("used"),
    )
    taken = (
        stored.join(posts.select("new_id"), "new_id", "left_semi")
        .groupBy("new_id")
        .agg((F.coalesce(F.max("used"), F.lit(0)) + 1).alias("next"))
    )
    return posts.join(taken, "new_id", "left").withColumn("new_id", F.concat_ws("-", "new_id", "next")).drop("next")
