"""Batch edits of the catalog from add, edit and delete form posts.

Each operator returns ``(new_catalog, outcomes)``: the changed table as a
new DataFrame (write it to a new location; never over the one being read)
and one outcome row per request. The outcomes hold all that an ``apply_``
function needs to make the new table, so a job can store them first and judge
the requests only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import id_list, id_list_is_valid, integer_value, number_or, truncated_or, truthy
from tessera.operators.batch import first_request, form_rows, status_chain
from tessera.operators.catalog import first_by_title
from tessera.schemas import DOCUMENT_FIELDS, TEXT_FIELDS

MOVIE_FORM_FIELDS = [
    "adult", "backdrop_path", "genre_ids", "id", "original_language", "original_title",
    "overview", "popularity", "poster_path", "release_date", "title", "video",
    "vote_average", "vote_count",
]


def _fallback_id() -> F.Column:
    return (F.col("request_id") % 1000 + 1).cast("bigint")


def normalize_movies(submissions: DataFrame) -> DataFrame:
    """Catalog-typed rows from add-movie posts that carry a genre list.

    Blank numbers are 0; a bad genre list becomes ``[0]``; a bad id is
    ``request_id % 1000 + 1``; bad measures are 0 (vote count truncated);
    a flag is true for any non-empty text, so ``false`` is true.
    """
    raw = form_rows(submissions, "add_movie", MOVIE_FORM_FIELDS).where(F.col("genre_ids").isNotNull())
    return raw.select(
        "request_id",
        truthy("adult").alias("adult"),
        F.col("backdrop_path"),
        id_list("genre_ids").alias("genre_ids"),
        F.coalesce(integer_value("id"), _fallback_id()).alias("id"),
        "original_language", "original_title", "overview",
        number_or("popularity").alias("popularity"),
        "poster_path", "release_date", "title",
        truthy("video").alias("video"),
        number_or("vote_average").alias("vote_average"),
        truncated_or("vote_count").alias("vote_count"),
    )


def add_movies(catalog: DataFrame, submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append normalized add-movie posts. A new row's ``row_id`` is the
    largest existing ``row_id`` + 1 + ``request_id``; neither id nor title
    has to be unique."""
    base = catalog.agg(F.coalesce(F.max("row_id"), F.lit(0)).alias("_base"))
    normalized = normalize_movies(submissions).crossJoin(F.broadcast(base)).withColumn(
        "row_id", F.col("_base") + 1 + F.col("request_id")
    )
    requests = submissions.where(F.col("form") == "add_movie").select("request_id")
    documents = normalized.select("request_id", "row_id", F.struct(*DOCUMENT_FIELDS).alias("document"))
    outcomes = requests.join(documents, "request_id", "left").select(
        "request_id",
        "row_id",
        F.when(F.col("row_id").isNotNull(), "added").otherwise("missing_genre_field").alias("status"),
        "document",
    )
    return apply_additions(catalog, outcomes), outcomes


def apply_additions(catalog: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The catalog with the documents of ``added`` outcomes appended."""
    return catalog.unionByName(outcomes.where(F.col("status") == "added").select("row_id", "document.*"))


def update_movies(catalog: DataFrame, submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply edit-movie posts to the first row with each matching title.

    A post fails with ``bad_genre_list`` or ``not_found``; among posts
    sharing a target only the smallest ``request_id`` applies. Popularity
    and both vote fields never change; a text field changes only when
    posted, and a posted null empties it; flags become false when not posted; a bad id is replaced.
    """
    posts = form_rows(submissions, "update_movie", MOVIE_FORM_FIELDS + ["match_title"])
    targets = first_by_title(catalog, posts.select(F.col("match_title").alias("title"))).select(
        F.col("title").alias("match_title"), F.col("row_id").alias("target")
    )
    judged = posts.withColumn("genres_ok", id_list_is_valid("genre_ids")).join(targets, "match_title", "left")
    judged = judged.withColumn(
        "target", F.when(F.col("genres_ok"), F.col("target"))
    )
    judged = first_request(judged, ["target"])
    judged = judged.withColumn(
        "status",
        status_chain(
            (~F.col("genres_ok"), "bad_genre_list"),
            (F.col("target").isNull(), "not_found"),
            (~F.col("is_first"), "duplicate_in_batch"),
            otherwise="updated",
        ),
    )
    change = F.struct(
        id_list("genre_ids").alias("genre_ids"),
        truthy("adult").alias("adult"),
        truthy("video").alias("video"),
        F.coalesce(integer_value("id"), _fallback_id()).alias("id"),
        *TEXT_FIELDS,
        *[f"has_{c}" for c in TEXT_FIELDS],
    )
    outcomes = judged.select(
        "request_id",
        F.col("target").alias("row_id"),
        "status",
        F.when(F.col("status") == "updated", change).alias("change"),
    )
    return apply_updates(catalog, outcomes), outcomes


def apply_updates(catalog: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The catalog with the changes of ``updated`` outcomes made."""
    changes = outcomes.where(F.col("status") == "updated").select("row_id", "change")
    replaced = {c: F.when(F.col("change").isNotNull(), F.col(f"change.{c}")).otherwise(F.col(c))
                for c in ("genre_ids", "adult", "video", "id")}
    posted = {c: F.when(F.col(f"change.has_{c}"), F.col(f"change.{c}")).otherwise(F.col(c)) for c in TEXT_FIELDS}
    merged = catalog.join(changes, "row_id", "left").withColumns(replaced | posted)
    return merged.select("row_id", *DOCUMENT_FIELDS)


def delete_movies(catalog: DataFrame, submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove the first row with each requested title (one row per title;
    other rows with that title stay)."""
    posts = form_rows(submissions, "delete_movie", ["title"])
    targets = first_by_title(catalog, posts.select("title")).select("title", F.col("row_id").alias("target"))
    judged = first_request(posts.join(targets, "title", "left"), ["target"])
    outcomes = judged.select(
        "request_id",
        F.col("target").alias("row_id"),
        status_chain(
            (F.col("target").isNull(), "not_found"),
            (~F.col("is_first"), "duplicate_in_batch"),
            otherwise="deleted",
        ).alias("status"),
    )
    return apply_deletions(catalog, outcomes), outcomes


def apply_edits(catalog: DataFrame, added: DataFrame, updated: DataFrame, deleted: DataFrame) -> DataFrame:
    """The catalog after all three kinds of outcomes, which were judged against it
    as given: a row that is both updated and deleted goes, and added documents are
    never changed or removed."""
    return apply_additions(apply_deletions(apply_updates(catalog, updated), deleted), added)


def apply_deletions(catalog: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The catalog without the target rows of ``deleted`` outcomes."""
    gone = outcomes.where(F.col("status") == "deleted").select("row_id")
    return catalog.join(gone, "row_id", "left_anti")
