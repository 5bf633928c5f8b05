"""Catalog reads: document scan, search, lookup by title, and the site's
five reports.

The catalog holds movie documents after bulk loads, so whole documents
repeat under new ``row_id``s and titles repeat across movies. Every report
is one pass with partial aggregation before its single shuffle; the genre
dictionary is a fixed list of a few dozen names and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.schemas import DOCUMENT_FIELDS

UNKNOWN_GENRE = "Unknown"


def _pop() -> F.Column:
    return F.coalesce(F.col("popularity"), F.lit(0.0))


def read_documents(catalog: DataFrame) -> DataFrame:
    """``row_id`` and the 14 document fields; a null genre list is empty."""
    return catalog.select(
        "row_id",
        *[
            F.coalesce(F.col(c), F.array().cast("array<bigint>")).alias(c) if c == "genre_ids" else F.col(c)
            for c in DOCUMENT_FIELDS
        ],
    )


def search_titles(catalog: DataFrame, pattern: str | None) -> DataFrame:
    """Rows whose title or original title contains a match of ``pattern``.

    The pattern is a Java regular expression, matched unanchored and
    case-insensitively under Unicode case rules (so Đ matches đ), with no
    accent folding. An absent or empty pattern returns every row.
    """
    rows = catalog.select("row_id", "title", "original_title")
    if not pattern:
        return rows
    regex = "(?iu)" + pattern
    return rows.filter(F.col("title").rlike(regex) | F.col("original_title").rlike(regex))


def first_by_title(catalog: DataFrame, titles: DataFrame) -> DataFrame:
    """For each title in ``titles`` (column ``title``), the catalog row with
    the smallest ``row_id`` carrying exactly that title: (title, row_id, id).

    The minimum is a partial hash aggregate (``row_id`` is unique, so
    ``min_by`` is exact), so a title shared by very many rows is reduced
    before the shuffle.
    """
    wanted = titles.select("title").where(F.col("title").isNotNull()).distinct()
    return (
        catalog.select("title", "row_id", "id")
        .join(wanted, "title", "left_semi")
        .groupBy("title")
        .agg(F.min("row_id").alias("row_id"), F.min_by("id", "row_id").alias("id"))
    )


def catalog_overview(catalog: DataFrame) -> DataFrame:
    """One row: documents, total and average popularity, total votes.

    The average divides by all rows; an empty catalog gives zeros.
    """
    agg = catalog.agg(
        F.count(F.lit(1)).alias("total_movies"),
        F.coalesce(F.sum(_pop()), F.lit(0.0)).alias("total_popularity"),
        F.coalesce(F.sum(F.coalesce("vote_count", F.lit(0))), F.lit(0)).cast("bigint").alias("total_votes"),
    )
    return agg.select(
        "total_movies",
        "total_popularity",
        F.coalesce(F.try_divide("total_popularity", "total_movies"), F.lit(0.0)).alias("average_popularity"),
        "total_votes",
    )


def label_genres(catalog: DataFrame, genre_names: DataFrame) -> DataFrame:
    """One row per element of each document's genre list with its name, or
    ``Unknown`` for ids not in the dictionary. Null and empty lists give no
    rows; a repeated id gives repeated rows."""
    elements = catalog.select("row_id", "popularity", F.posexplode("genre_ids").alias("genre_pos", "genre_id"))
    return elements.join(genre_names, "genre_id", "left").select(
        "row_id",
        F.col("genre_pos").cast("int").alias("genre_pos"),
        "genre_id",
        F.coalesce("genre", F.lit(UNKNOWN_GENRE)).alias("genre"),
        "popularity",
    )


def genre_stats(catalog: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Count and total popularity per genre name. Each list element counts
    once and adds its document's full popularity; unknown ids pool under
    ``Unknown``."""
    return (
        label_genres(catalog, genre_names)
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("movie_count"), F.sum(_pop()).alias("total_popularity"))
    )


def release_year_genre_stats(catalog: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Count and total popularity per release year and genre name, under
    the genre report's rules. The year is the leading four digits of a
    ``yyyy-...`` release date; rows without one are skipped."""
    year = F.when(F.col("release_date").rlike(r"^[0-9]{4}-"), F.substring("release_date", 1, 4).cast("int"))
    dated = catalog.withColumn("release_year", year).where(F.col("release_year").isNotNull())
    elements = dated.select("release_year", "popularity", F.explode("genre_ids").alias("genre_id"))
    return (
        elements.join(genre_names, "genre_id", "left")
        .withColumn("genre", F.coalesce("genre", F.lit(UNKNOWN_GENRE)))
        .groupBy("release_year", "genre")
        .agg(F.count(F.lit(1)).alias("movie_count"), F.sum(_pop()).alias("total_popularity"))
    )


def language_stats(catalog: DataFrame) -> DataFrame:
    """Count and total popularity per exact original language; null is one
    group and the empty string another."""
    return catalog.groupBy("original_language").agg(
        F.count(F.lit(1)).alias("movie_count"), F.sum(_pop()).alias("total_popularity")
    )


def release_date_stats(catalog: DataFrame) -> DataFrame:
    """Count and total popularity per exact release date text; null and
    empty dates are skipped."""
    return (
        catalog.where(F.col("release_date").isNotNull() & (F.col("release_date") != ""))
        .groupBy("release_date")
        .agg(F.count(F.lit(1)).alias("movie_count"), F.sum(_pop()).alias("total_popularity"))
    )


def adult_stats(catalog: DataFrame) -> DataFrame:
    """Always two rows, Adult and Non-Adult; a missing flag is non-adult.

    One global aggregate of conditional sums, unpivoted with ``stack``.
    """
    adult = F.coalesce(F.col("adult"), F.lit(False))
    sums = catalog.agg(
        F.coalesce(F.sum(F.when(adult, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("a_n"),
        F.coalesce(F.sum(F.when(adult, _pop()).otherwise(0.0)), F.lit(0.0)).alias("a_p"),
        F.coalesce(F.sum(F.when(adult, 0).otherwise(1)), F.lit(0)).cast("bigint").alias("n_n"),
        F.coalesce(F.sum(F.when(adult, 0.0).otherwise(_pop())), F.lit(0.0)).alias("n_p"),
    )
    return sums.select(
        F.expr(
            "stack(2, 'Adult', a_n, a_p, 'Non-Adult', n_n, n_p) AS (category, movie_count, total_popularity)"
        )
    )


def popular_movies(catalog: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most popular documents that are neither adult nor video
    (null flags count as false), ordered by popularity with nulls last, then
    ``row_id``. The limit runs as a per-partition top-n before one merge."""
    order = [F.desc_nulls_last("popularity"), F.asc("row_id")]
    top = (
        catalog.where(~F.coalesce(F.col("adult"), F.lit(False)) & ~F.coalesce(F.col("video"), F.lit(False)))
        .select("row_id", "id", "title", "popularity")
        .orderBy(*order)
        .limit(n)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "row_id", "id", "title", "popularity"
    )


def _document_hash() -> F.Column:
    """64-bit hash of the 14 document fields. Doubles are normalized so
    that 0.0 and -0.0, which grouping treats as equal, hash alike."""
    cols = []
    for c in DOCUMENT_FIELDS:
        if c in ("popularity", "vote_average"):
            cols.append(F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)))
        else:
            cols.append(F.col(c))
    return F.xxhash64(*cols)


def duplicate_documents(catalog: DataFrame) -> DataFrame:
    """Groups of two or more rows whose 14 document fields are all equal
    (nulls equal, lists compared in order), with the smallest ``row_id`` to
    keep and the group size.

    A first pass shuffles only an 8-byte hash per row to find hashes seen
    twice; only rows with such a hash are then grouped on their full
    fields, so long overviews travel for candidate copies alone and hash
    collisions cannot merge different documents.
    """
    hashed = catalog.withColumn("_h", _document_hash())
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h")
    candidates = hashed.join(repeated, "_h", "left_semi")
    return (
        candidates.groupBy(*DOCUMENT_FIELDS)
        .agg(F.min("row_id").alias("keep_row_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("keep_row_id", "id", "title", "copies")
    )
