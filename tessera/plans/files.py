"""File jobs: CSV exports and round trips, the genre dictionary document,
bulk load of stored API pages into the catalog store, and extraction of
tables and film cards from stored web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import strip_parens
from tessera.operators import catalog as cat
from tessera.operators import page_audit
from tessera.operators import price_series as series
from tessera.operators import ratings as rt
from tessera.schemas import DOCUMENT_FIELDS, RATED_MOVIES
from tessera.session import folder_path, work_path
from tessera.sources import api_pages, catalog_store, csv, documents, html, records
from tessera.sources.tables import Tables

LISTING_LABELS = [
    ("Title", "title"), ("Year", "year"), ("Genre", "genre"), ("Rating", "rating"),
    ("Runtime", "runtime"), ("Votes", "votes"), ("Gross", "gross"),
]

# Reference SQL (DuckDB) for the jobs whose result SQL can express.
RATED_MOVIES_SQL = """
SELECT CAST(r.movie_id AS INTEGER) AS movie_id, CAST(r.user_id AS INTEGER) AS user_id, r.rating,
       make_timestamp(r.epoch_s * 1000000) AS rated_at, m.title, m.genres
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
"""

MOVIES_AS_TEXT_SQL = "SELECT CAST(movie_id AS VARCHAR) AS movie_id, title, genres FROM movies"

RATINGS_AS_INFERRED_SQL = """
SELECT CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS movie_id, rating,
       CAST(epoch_s AS INTEGER) AS epoch_s
FROM ratings
"""

GENRE_DICTIONARY_SQL = "SELECT genre_id, genre FROM genre_names"

# Movies of all stored API pages. A field of the wrong JSON type reads as null,
# as in the Spark job.
PAGE_MOVIES_SQL = """
WITH p AS (
  SELECT page_id, CAST(body AS JSON) AS j FROM fetched_pages
  WHERE contains(url, '/discover/movie') AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'),
q AS (
  SELECT page_id, TRY_CAST(j->>'page' AS INTEGER) AS page, j->'results' AS r FROM p
  WHERE json_type(j->'page') IN ('UBIGINT', 'BIGINT') AND json_type(j->'results') = 'ARRAY'),
e AS (
  SELECT page_id, page, CAST(pos AS INTEGER) AS position, r->(CAST(pos AS INTEGER)) AS m
  FROM q, range(CAST(json_array_length(r) AS BIGINT)) t(pos))
SELECT page_id, page, position,
  CASE WHEN json_type(m->'adult') = 'BOOLEAN' THEN CAST(m->>'adult' AS BOOLEAN) END AS adult,
  CASE WHEN json_type(m->'backdrop_path') = 'VARCHAR' THEN m->>'backdrop_path' END AS backdrop_path,
  CASE WHEN json_type(m->'genre_ids') = 'ARRAY'
        AND json_array_length(m->'genre_ids') = len(list_filter(CAST(json_extract(m, '$.genre_ids[*]') AS JSON[]),
                                                                lambda x: json_type(x) IN ('UBIGINT', 'BIGINT')))
       THEN CAST(m->'genre_ids' AS BIGINT[]) END AS genre_ids,
  CASE WHEN json_type(m->'id') IN ('UBIGINT', 'BIGINT') THEN CAST(m->>'id' AS BIGINT) END AS id,
  CASE WHEN json_type(m->'original_language') = 'VARCHAR' THEN m->>'original_language' END AS original_language,
  CASE WHEN json_type(m->'original_title') = 'VARCHAR' THEN m->>'original_title' END AS original_title,
  CASE WHEN json_type(m->'overview') = 'VARCHAR' THEN m->>'overview' END AS overview,
  CASE WHEN json_type(m->'popularity') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(m->>'popularity' AS DOUBLE) END AS popularity,
  CASE WHEN json_type(m->'poster_path') = 'VARCHAR' THEN m->>'poster_path' END AS poster_path,
  CASE WHEN json_type(m->'release_date') = 'VARCHAR' THEN m->>'release_date' END AS release_date,
  CASE WHEN json_type(m->'title') = 'VARCHAR' THEN m->>'title' END AS title,
  CASE WHEN json_type(m->'video') = 'BOOLEAN' THEN CAST(m->>'video' AS BOOLEAN) END AS video,
  CASE WHEN json_type(m->'vote_average') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(m->>'vote_average' AS DOUBLE) END AS vote_average,
  CASE WHEN json_type(m->'vote_count') IN ('UBIGINT', 'BIGINT') THEN CAST(m->>'vote_count' AS BIGINT) END AS vote_count
FROM e
"""

INGESTED_PAGES_SQL = f"SELECT * FROM ({PAGE_MOVIES_SQL}) movies WHERE page BETWEEN 1 AND 5"

GENRES_AFTER_INGEST_SQL = f"""
WITH docs AS (
  SELECT genre_ids, popularity FROM catalog
  UNION ALL
  SELECT genre_ids, popularity FROM ({INGESTED_PAGES_SQL}) i)
SELECT coalesce(g.genre, 'Unknown') AS genre, count(*) AS movie_count,
       sum(coalesce(e.popularity, 0)) AS total_popularity
FROM (SELECT unnest(genre_ids) AS genre_id, popularity FROM docs) e
LEFT JOIN genre_names g ON e.genre_id = g.genre_id
GROUP BY 1
"""


def merge_ratings_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the rated-movie table and write it as headerless CSV for the
    training job; returns the merged rows."""
    t = Tables(spark, data_dir)
    stored = work_path(spark, "rated_movies")
    rt.merge_ratings_movies(t.ratings, t.movies).write.parquet(stored)
    merged = spark.read.parquet(stored)
    csv.write_csv(merged, out_dir or work_path(spark, "rated_movies_csv"), header=False)
    return merged


def rated_movies_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rated-movie table as headerless CSV, then read the whole
    folder back by position under the declared schema."""
    t = Tables(spark, data_dir)
    path = work_path(spark, "rated_movies_csv")
    csv.write_csv(rt.merge_ratings_movies(t.ratings, t.movies), path, header=False)
    return csv.read_csv_typed(spark, path, RATED_MOVIES)


def movies_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export movies as CSV with a header and read them back as text."""
    path = work_path(spark, "movies_csv")
    csv.write_csv(Tables(spark, data_dir).movies, path, header=True)
    return csv.read_csv(spark, path, infer=False).select("movie_id", "title", "genres")


def ratings_csv_infer_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw ratings as CSV with a header and read them back with
    inferred types."""
    path = work_path(spark, "ratings_csv")
    csv.write_csv(Tables(spark, data_dir).ratings, path, header=True)
    back = csv.read_csv(spark, path, infer=True)
    return back.select(
        F.col("user_id").cast("int"), F.col("movie_id").cast("int"),
        F.col("rating").cast("double"), F.col("epoch_s").cast("int"),
    )


def load_genre_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the genre list as the site's nested JSON document and read it
    back into a dimension table."""
    path = work_path(spark, "genre_document")
    documents.write_genre_document(Tables(spark, data_dir).genre_names, path)
    return documents.read_genres(spark, path)


def ingest_catalog_pages(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the movies of stored API pages 1 to 5 into the catalog store;
    returns every row loaded so far (page_id, page, position, document).

    The store belongs to the data folder unless given, so a further run goes
    on where the last one stopped."""
    t = Tables(spark, data_dir)
    store = store or folder_path(spark, "catalog_store", data_dir)
    catalog_store.append_pages(api_pages.ingest_catalog_pages(t.fetched_pages), t.catalog, store)
    return catalog_store.stored_page_rows(spark, store)


def catalog_genre_report_after_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load stored API pages into the catalog store, then report movies and
    popularity per genre over the catalog and the loaded documents."""
    t = Tables(spark, data_dir)
    store = store or folder_path(spark, "catalog_store", data_dir)
    ingest_catalog_pages(spark, data_dir, store)
    loaded = catalog_store.stored_documents(spark, store).select("row_id", *DOCUMENT_FIELDS)
    docs = t.catalog.select("row_id", *DOCUMENT_FIELDS).unionByName(loaded)
    return cat.genre_stats(docs, t.genre_names)


def _quoted(c: F.Column) -> F.Column:
    needs = c.rlike('[",\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def export_price_index_tables(
    spark: SparkSession, data_dir: str, table_id: str = "tbl-macro-data", out_dir: str | None = None
) -> DataFrame:
    """Rows of the price-index tables in stored pages, also written as one
    UTF-8 CSV output (a record of cells per row, header row first per
    table) in page, table and row order."""
    path = work_path(spark, "price_tables")
    html.extract_html_tables(Tables(spark, data_dir).fetched_pages, table_id).write.parquet(path)
    rows = spark.read.parquet(path)
    line = F.array_join(F.transform("cells", _quoted), ",")
    (
        rows.orderBy("page_id", "table_no", "row_no")
        .select(line.alias("value"))
        .write.text(out_dir or work_path(spark, "price_tables_csv"))
    )
    return rows


def price_index_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One numeric series per source and item from the price-index tables of all
    stored pages. Rows that fit no headings are written to ``quarantine``."""
    pages = Tables(spark, data_dir).fetched_pages
    base = out_dir or work_path(spark, "price_series")
    html.extract_html_tables(pages, row_headings=True).write.parquet(f"{base}/tables")
    rows = series.body_rows(spark.read.parquet(f"{base}/tables"))
    series.ragged_rows(rows).write.parquet(f"{base}/quarantine")
    series.price_series(rows, pages).write.parquet(f"{base}/series")
    return spark.read.parquet(f"{base}/series")


def extract_listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film card of the stored listing pages."""
    return html.extract_listing_cards(Tables(spark, data_dir).fetched_pages)


def _listing_records(cards: DataFrame) -> DataFrame:
    return cards.select("page_id", "card_no", records.kv_record(LISTING_LABELS).alias("record"))


def write_listing_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Film cards as labelled text records, written as one text output in
    page and card order."""
    cards = html.extract_listing_cards(Tables(spark, data_dir).fetched_pages)
    staged = work_path(spark, "listing_cards")
    cards.write.parquet(staged)
    recs = _listing_records(spark.read.parquet(staged))
    records.write_kv_records(recs, out_dir or work_path(spark, "listing_records"), ["page_id", "card_no"])
    return recs


def listing_records_to_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write film cards as labelled records, read the records back into one
    column per label with the year's parentheses stripped, and write them
    as CSV with a header."""
    text_path = work_path(spark, "listing_records")
    write_listing_records(spark, data_dir, text_path)
    back = records.read_kv_records(spark, text_path, LISTING_LABELS)
    back = back.withColumn("year", strip_parens("year"))
    csv_path = out_dir or work_path(spark, "listing_csv")
    csv.write_csv(back.orderBy("record_no"), csv_path, header=True)
    return back


def unusable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fetches that gave no data, and the later ones that made up for them."""
    return page_audit.unusable_pages(Tables(spark, data_dir).fetched_pages)
