"""Catalog jobs over a folder of tables: document scan, search, lookup and
the site's reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import catalog as ops
from tessera.operators import catalog_merge as merge
from tessera.operators import descriptions, tags
from tessera.plans.files import PAGE_MOVIES_SQL
from tessera.schemas import DOCUMENT_FIELDS
from tessera.session import work_path
from tessera.sources import html
from tessera.sources.tables import Tables

DEFAULT_SEARCH = "(đêm|silent h)"

# Reference SQL (DuckDB) for each job, over views named as the tables.
READ_DOCUMENTS_SQL = """
SELECT row_id, adult, backdrop_path, coalesce(genre_ids, []::BIGINT[]) AS genre_ids, id,
       original_language, original_title, overview, popularity, poster_path,
       release_date, title, video, vote_average, vote_count
FROM catalog
"""

SEARCH_TITLES_SQL = """
SELECT row_id, title, original_title FROM catalog
WHERE regexp_matches(title, '(?i)(đêm|silent h)')
   OR regexp_matches(original_title, '(?i)(đêm|silent h)')
"""

FIRST_BY_TITLE_SQL = """
WITH wanted AS (
  SELECT DISTINCT t AS title FROM (
    SELECT fields['title'] AS t FROM submissions WHERE form = 'delete_movie'
    UNION ALL
    SELECT fields['match_title'] FROM submissions WHERE form = 'update_movie') x
  WHERE t IS NOT NULL)
SELECT c.title, min(c.row_id) AS row_id, arg_min(c.id, c.row_id) AS id
FROM catalog c JOIN wanted w ON c.title = w.title
GROUP BY c.title
"""

CATALOG_OVERVIEW_SQL = """
SELECT count(*) AS total_movies,
       coalesce(sum(coalesce(popularity, 0)), 0) AS total_popularity,
       CASE WHEN count(*) = 0 THEN 0 ELSE coalesce(sum(coalesce(popularity, 0)), 0) / count(*) END
         AS average_popularity,
       CAST(coalesce(sum(coalesce(vote_count, 0)), 0) AS BIGINT) AS total_votes
FROM catalog
"""

LABEL_GENRES_SQL = """
SELECT e.row_id, CAST(e.pos - 1 AS INTEGER) AS genre_pos, e.genre_id,
       coalesce(g.genre, 'Unknown') AS genre
FROM (SELECT row_id, unnest(genre_ids) AS genre_id,
             unnest(generate_series(1, len(genre_ids))) AS pos
      FROM catalog WHERE genre_ids IS NOT NULL AND len(genre_ids) > 0) e
LEFT JOIN genre_names g ON e.genre_id = g.genre_id
"""

GENRE_STATS_SQL = """
SELECT coalesce(g.genre, 'Unknown') AS genre, count(*) AS movie_count,
       sum(coalesce(e.popularity, 0)) AS total_popularity
FROM (SELECT unnest(genre_ids) AS genre_id, popularity FROM catalog) e
LEFT JOIN genre_names g ON e.genre_id = g.genre_id
GROUP BY 1
"""

RELEASE_YEAR_GENRE_STATS_SQL = """
SELECT CAST(substr(e.release_date, 1, 4) AS INTEGER) AS release_year, coalesce(g.genre, 'Unknown') AS genre,
       count(*) AS movie_count, sum(coalesce(e.popularity, 0)) AS total_popularity
FROM (SELECT release_date, popularity, unnest(genre_ids) AS genre_id FROM catalog
      WHERE regexp_matches(release_date, '^[0-9]{4}-')) e
LEFT JOIN genre_names g ON e.genre_id = g.genre_id
GROUP BY 1, 2
"""

LANGUAGE_STATS_SQL = """
SELECT original_language, count(*) AS movie_count, sum(coalesce(popularity, 0)) AS total_popularity
FROM catalog GROUP BY original_language
"""

RELEASE_DATE_STATS_SQL = """
SELECT release_date, count(*) AS movie_count, sum(coalesce(popularity, 0)) AS total_popularity
FROM catalog WHERE release_date IS NOT NULL AND release_date <> ''
GROUP BY release_date
"""

ADULT_STATS_SQL = """
SELECT 'Adult' AS category,
       CAST(count(*) FILTER (WHERE adult IS TRUE) AS BIGINT) AS movie_count,
       coalesce(sum(coalesce(popularity, 0)) FILTER (WHERE adult IS TRUE), 0) AS total_popularity
FROM catalog
UNION ALL
SELECT 'Non-Adult',
       CAST(count(*) FILTER (WHERE adult IS NOT TRUE) AS BIGINT),
       coalesce(sum(coalesce(popularity, 0)) FILTER (WHERE adult IS NOT TRUE), 0)
FROM catalog
"""

POPULAR_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, row_id) AS INTEGER) AS position,
       row_id, id, title, popularity
FROM catalog
WHERE adult IS NOT TRUE AND video IS NOT TRUE
ORDER BY popularity DESC NULLS LAST, row_id
LIMIT 100
"""

DUPLICATE_DOCUMENTS_SQL = """
SELECT min(row_id) AS keep_row_id, id, title, count(*) AS copies
FROM catalog
GROUP BY adult, backdrop_path, genre_ids, id, original_language, original_title, overview,
         popularity, poster_path, release_date, title, video, vote_average, vote_count
HAVING count(*) >= 2
"""

_FIELDS_SQL = ", ".join(name for name in DOCUMENT_FIELDS if name != "id")

MERGED_CATALOG_SQL = f"""
WITH n AS (
  SELECT p.* FROM ({PAGE_MOVIES_SQL}) p JOIN fetched_pages f ON f.page_id = p.page_id WHERE p.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY f.fetched_at DESC, p.page_id DESC, p.position DESC) = 1),
c AS (SELECT * FROM catalog QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1)
SELECT id, CASE WHEN id IN (SELECT id FROM c) THEN 'refreshed' ELSE 'added' END AS change, {_FIELDS_SQL} FROM n
UNION ALL
SELECT id, 'kept' AS change, {_FIELDS_SQL} FROM c WHERE id NOT IN (SELECT id FROM n)
"""

MOVIE_HISTORY_SQL = f"""
WITH d AS (
  SELECT p.*, f.fetched_at FROM ({PAGE_MOVIES_SQL}) p JOIN fetched_pages f ON f.page_id = p.page_id WHERE p.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.id, f.fetched_at ORDER BY p.page_id DESC, p.position DESC) = 1),
w AS (SELECT *, row({_FIELDS_SQL}) AS fields FROM d),
c AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1
             OR fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY id ORDER BY fetched_at) AS starts FROM w),
v AS (SELECT *, CAST(sum(CAST(starts AS INTEGER)) OVER (PARTITION BY id ORDER BY fetched_at) AS INTEGER) AS version FROM c),
t AS (SELECT id, version, min(fetched_at) AS valid_from, max(fetched_at) AS last_seen FROM v GROUP BY id, version)
SELECT t.id, t.version, valid_from, lead(valid_from) OVER (PARTITION BY t.id ORDER BY t.version) AS valid_to, last_seen,
       {_FIELDS_SQL}
FROM t JOIN v ON v.id = t.id AND v.fetched_at = t.valid_from
"""

# Tags without repeated spellings, weighed by how rare they are among tagged movies.
CHARACTERISTIC_TAGS_SQL = """
WITH g AS (
  SELECT DISTINCT movie_id, user_id, trim(regexp_replace(lower(nfc_normalize(tag)), '\\s+', ' ', 'g')) AS tag
  FROM tags WHERE movie_id IN (SELECT movie_id FROM movies)),
u AS (SELECT movie_id, tag, count(*) AS users FROM g WHERE tag <> '' GROUP BY movie_id, tag),
w AS (SELECT *, round(users * ln((SELECT count(DISTINCT movie_id) FROM u) / count(*) OVER (PARTITION BY tag)), 9) AS weight FROM u),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY weight DESC, users DESC, tag) AS rank FROM w)
SELECT CAST(r.movie_id AS INTEGER) AS movie_id, CAST(rank AS INTEGER) AS rank, title, tag, users, weight
FROM r JOIN movies m ON m.movie_id = r.movie_id WHERE rank <= 5
"""

# The cosine of every two movies' word weights.
SIMILAR_CATALOG_MOVIES_SQL = """
WITH d AS (SELECT * FROM catalog WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1),
n AS (
  SELECT id, word, count(*) AS n
  FROM (SELECT id, unnest(regexp_extract_all(lower(nfc_normalize(overview)), '[\\p{L}\\p{M}\\p{Nd}]+')) AS word FROM d)
  GROUP BY id, word),
w AS (SELECT id, word, n * ln((SELECT count(DISTINCT id) FROM n) / count(*) OVER (PARTITION BY word)) AS weight FROM n),
l AS (SELECT id, sqrt(sum(weight * weight)) AS length FROM w GROUP BY id HAVING length > 0),
s AS (
  SELECT a.id, b.id AS similar_id, sum(a.weight * b.weight) AS product
  FROM w a JOIN w b ON a.word = b.word AND a.id <> b.id GROUP BY a.id, b.id),
r AS (
  SELECT s.id, similar_id, round(product / (x.length * y.length), 9) AS similarity,
         row_number() OVER (PARTITION BY s.id ORDER BY similarity DESC, similar_id) AS rank
  FROM s JOIN l x ON x.id = s.id JOIN l y ON y.id = similar_id)
SELECT r.id, CAST(rank AS INTEGER) AS rank, similar_id, d.title AS similar_title, similarity
FROM r JOIN d ON d.id = similar_id WHERE rank <= 10 AND similarity > 0
"""


def _film_name_sql(title: str) -> str:
    plain = f"regexp_replace(trim(regexp_replace(lower(nfc_normalize({title})), '\\s+', ' ', 'g')), '^(.+), (the|an?)$', '\\2 \\1')"
    return f"nullif({plain}, '')"


MOVIE_LINKS_SQL = f"""
WITH m AS (
  SELECT movie_id, regexp_extract(trim(title), '\\(([0-9]{{4}})\\)$', 1) AS year,
         {_film_name_sql("regexp_replace(trim(title), '\\([0-9]{4}\\)$', '')")} AS name
  FROM movies),
c AS (
  SELECT *, {_film_name_sql("title")} AS one, {_film_name_sql("original_title")} AS other FROM catalog
  WHERE regexp_matches(release_date, '^[0-9]{{4}}-')),
j AS (
  SELECT m.movie_id, c.row_id, c.id, c.poster_path,
         count(c.row_id) OVER (PARTITION BY m.movie_id) AS candidates,
         row_number() OVER (PARTITION BY m.movie_id ORDER BY c.popularity DESC NULLS LAST, c.row_id) AS place
  FROM m LEFT JOIN c ON m.year = left(c.release_date, 4) AND m.year <> '' AND (m.name = c.one OR m.name = c.other))
SELECT CAST(movie_id AS INTEGER) AS movie_id, candidates, row_id, id AS catalog_id, poster_path FROM j WHERE place = 1
"""


def read_catalog_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog document under the 14-field schema."""
    return ops.read_documents(Tables(spark, data_dir).catalog)


def search_titles(spark: SparkSession, data_dir: str, pattern: str | None = DEFAULT_SEARCH) -> DataFrame:
    """The search box: a regular expression over title and original title."""
    return ops.search_titles(Tables(spark, data_dir).catalog, pattern)


def requested_titles(submissions: DataFrame) -> DataFrame:
    """Titles named by delete-movie and edit-movie form posts."""
    f = F.col("fields")
    return submissions.where(F.col("form").isin("delete_movie", "update_movie")).select(
        F.when(F.col("form") == "delete_movie", F.try_element_at(f, F.lit("title")))
        .otherwise(F.try_element_at(f, F.lit("match_title")))
        .alias("title")
    )


def find_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first document with each title that the edit and delete forms
    name."""
    t = Tables(spark, data_dir)
    return ops.first_by_title(t.catalog, requested_titles(t.submissions))


def catalog_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row catalog overview."""
    return ops.catalog_overview(Tables(spark, data_dir).catalog)


def label_catalog_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every genre id of every document with its name."""
    t = Tables(spark, data_dir)
    return ops.label_genres(t.catalog, t.genre_names).drop("popularity")


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre report."""
    t = Tables(spark, data_dir)
    return ops.genre_stats(t.catalog, t.genre_names)


def release_year_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre report split by release year."""
    t = Tables(spark, data_dir)
    return ops.release_year_genre_stats(t.catalog, t.genre_names)


def language_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language report."""
    return ops.language_stats(Tables(spark, data_dir).catalog)


def release_date_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release-date report."""
    return ops.release_date_stats(Tables(spark, data_dir).catalog)


def adult_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adult / non-adult report."""
    return ops.adult_stats(Tables(spark, data_dir).catalog)


def popular_movies(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The source listing's most popular titles."""
    return ops.popular_movies(Tables(spark, data_dir).catalog, n)


def catalog_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents stored more than once by repeated bulk loads."""
    return ops.duplicate_documents(Tables(spark, data_dir).catalog)


def merge_catalog_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the catalog from all stored API pages, one document per movie.

    The new catalog is written to ``table`` and the catalog rows that it no longer
    holds to ``replaced``."""
    t = Tables(spark, data_dir)
    base = out_dir or work_path(spark, "merge_catalog_pages")
    merge.newest_page_documents(merge.page_documents(t.fetched_pages)).write.parquet(f"{base}/pages")
    merge.merge_documents(t.catalog, spark.read.parquet(f"{base}/pages")).write.parquet(f"{base}/table")
    merged = spark.read.parquet(f"{base}/table")
    merge.replaced_documents(t.catalog, merged).write.parquet(f"{base}/replaced")
    return merged.select("id", "change", *[name for name in DOCUMENT_FIELDS if name != "id"])


def link_movies_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog document of each rated movie."""
    t = Tables(spark, data_dir)
    return merge.link_movies(t.movies, t.catalog)


def catalog_movie_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each movie in the stored API pages, written to a table of its own."""
    path = out_dir or work_path(spark, "catalog_movie_history")
    merge.movie_versions(merge.page_documents(Tables(spark, data_dir).fetched_pages)).write.parquet(path)
    return spark.read.parquet(path)


def compare_listing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings on the stored listing pages beside those of our own users."""
    t = Tables(spark, data_dir)
    cards = html.extract_listing_cards(t.fetched_pages)
    return merge.compare_listing_ratings(cards, t.fetched_pages, t.movies, t.ratings)


def characteristic_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tags that set each movie apart."""
    t = Tables(spark, data_dir)
    return tags.characteristic_tags(t.tags, t.movies)


def similar_catalog_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movies whose descriptions are most like each movie's."""
    return descriptions.similar_descriptions(Tables(spark, data_dir).catalog)
