"""Rating analytics jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import ratings as ops
from tessera.session import checkpoint_root, work_path
from tessera.sources.tables import Tables

# Reference SQL (DuckDB) for each job, over views named as the tables.
RATED_ROWS_SQL = "SELECT * FROM ratings WHERE movie_id IN (SELECT movie_id FROM movies)"

MERGED_RATINGS_SQL = """
SELECT CAST(r.movie_id AS INTEGER) AS movie_id, CAST(r.user_id AS INTEGER) AS user_id, r.rating,
       make_timestamp(r.epoch_s * 1000000) AS rated_at, m.title, m.genres
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
"""

RATING_SUMMARY_SQL = f"""
SELECT count(DISTINCT user_id) AS total_users, count(DISTINCT movie_id) AS total_movies,
       max(rating) AS max_rating, min(rating) AS min_rating
FROM ({RATED_ROWS_SQL}) r
"""

MOVIE_MEAN_RATING_SQL = f"""
SELECT CAST(movie_id AS INTEGER) AS movie_id, avg(rating) AS average_rating
FROM ({RATED_ROWS_SQL}) r GROUP BY movie_id
"""

MEAN_RATING_HISTOGRAM_SQL = f"""
WITH m AS (SELECT average_rating AS v FROM ({MOVIE_MEAN_RATING_SQL}) x WHERE average_rating IS NOT NULL),
b0 AS (SELECT min(v) AS mn, max(v) AS mx FROM m HAVING count(*) > 0),
b AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM b0),
bw AS (SELECT lo, hi, (hi - lo) / 30 AS w FROM b),
c AS (SELECT least(greatest(CAST(floor((m.v - bw.lo) / bw.w) AS INTEGER), 0), 29) AS bin, count(*) AS n
      FROM m, bw GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, bw.lo + g.bin * bw.w AS bin_lo,
       CASE WHEN g.bin = 29 THEN bw.hi ELSE bw.lo + (g.bin + 1) * bw.w END AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS movie_count
FROM bw CROSS JOIN (SELECT range AS bin FROM range(30)) g
LEFT JOIN c ON c.bin = g.bin
"""

MOST_RATED_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS rating_count, avg(rating) AS average_rating
           FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
t AS (SELECT * FROM c ORDER BY rating_count DESC, movie_id LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY t.rating_count DESC, t.movie_id) AS INTEGER) AS position,
       CAST(t.movie_id AS INTEGER) AS movie_id, m.title, t.rating_count, t.average_rating
FROM t LEFT JOIN movies m ON m.movie_id = t.movie_id
"""

BEST_RATED_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS rating_count, avg(rating) AS average_rating
           FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) >= 20),
t AS (SELECT * FROM c ORDER BY average_rating DESC, rating_count DESC, movie_id LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY t.average_rating DESC, t.rating_count DESC, t.movie_id) AS INTEGER)
         AS position,
       CAST(t.movie_id AS INTEGER) AS movie_id, m.title, t.rating_count, t.average_rating
FROM t LEFT JOIN movies m ON m.movie_id = t.movie_id
"""

MONTHLY_RATING_ACTIVITY_SQL = """
SELECT CAST(year(make_timestamp(epoch_s * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(epoch_s * 1000000)) AS INTEGER) AS month,
       count(*) AS rating_rows, count(DISTINCT user_id) AS distinct_raters, avg(rating) AS average_rating
FROM ratings GROUP BY 1, 2
"""

USER_RATING_PROFILE_SQL = """
SELECT CAST(user_id AS INTEGER) AS user_id, count(rating) AS rating_count, avg(rating) AS average_rating,
       make_timestamp(min(epoch_s) * 1000000) AS first_rated_at,
       make_timestamp(max(epoch_s) * 1000000) AS last_rated_at
FROM ratings GROUP BY user_id
"""

LATEST_RATING_PER_PAIR_SQL = """
SELECT CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS movie_id,
       max(rating) FILTER (WHERE epoch_s = mx) AS rating, mx AS epoch_s
FROM (SELECT *, max(epoch_s) OVER (PARTITION BY user_id, movie_id) AS mx FROM ratings) r
GROUP BY user_id, movie_id, mx
"""

NORMALIZE_TAG_TIMES_SQL = """
SELECT CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS movie_id, tag,
  CASE WHEN regexp_full_match(trim(tag_time, E' \\t\\n\\r'), '[0-9]{1,12}')
         THEN make_timestamp(CAST(trim(tag_time, E' \\t\\n\\r') AS BIGINT) * 1000000)
       WHEN regexp_full_match(trim(tag_time, E' \\t\\n\\r'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN CAST(try_strptime(trim(tag_time, E' \\t\\n\\r'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
  END AS tagged_at
FROM tags
"""

VALIDATE_RATINGS_SQL = """
WITH raw AS (
  SELECT request_id, trim(fields['user_id']) AS u, trim(fields['movie_id']) AS m,
         trim(fields['rating']) AS r
  FROM submissions WHERE form = 'rate_movie'),
p AS (
  SELECT request_id,
    CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS INTEGER) END AS user_id,
    CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN TRY_CAST(m AS INTEGER) END AS movie_id,
    CASE WHEN regexp_full_match(r, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND TRY_CAST(r AS DOUBLE) BETWEEN 1 AND 5 THEN TRY_CAST(r AS DOUBLE) END AS rating
  FROM raw)
SELECT request_id, user_id, movie_id, rating,
  CASE WHEN user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
       THEN 'valid' ELSE 'invalid' END AS status
FROM p
"""

NEW_USER_RATINGS_SQL = f"""
SELECT request_id, user_id, movie_id, rating FROM ({VALIDATE_RATINGS_SQL}) v
WHERE status = 'valid' AND user_id NOT IN (SELECT user_id FROM ratings WHERE user_id IS NOT NULL)
"""

APPEND_NEW_USER_RATINGS_SQL = f"""
SELECT request_id, user_id,
  CASE WHEN status <> 'valid' THEN 'invalid'
       WHEN user_id IN (SELECT user_id FROM ratings WHERE user_id IS NOT NULL) THEN 'existing_user'
       ELSE 'appended' END AS status
FROM ({VALIDATE_RATINGS_SQL}) v
"""

FIND_MOVIES_BY_ID_SQL = f"""
SELECT v.request_id, v.movie_id, m.title, m.genres
FROM ({VALIDATE_RATINGS_SQL}) v JOIN movies m ON v.movie_id = m.movie_id
WHERE v.status = 'valid'
"""


def _rated(t: Tables) -> DataFrame:
    return ops.rated_rows(t.ratings, t.movies)


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and movies and the rating range of the rated rows."""
    return ops.rating_summary(_rated(Tables(spark, data_dir)))


def approx_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same profile with sketched distinct counts."""
    return ops.approx_rating_summary(_rated(Tables(spark, data_dir)))


def _means(t: Tables) -> DataFrame:
    return ops.movie_mean_rating(t.ratings, t.movies)


def movie_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rating of every rated movie."""
    return _means(Tables(spark, data_dir))


def mean_rating_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """The rating-distribution chart's bins.

    The bounds and the bin counts both read the per-movie means, so the
    means are checkpointed once (one row per movie) in the session's
    checkpoint folder rather than computed from the ratings twice.
    """
    checkpoint_root(spark)
    return ops.mean_rating_histogram(_means(Tables(spark, data_dir)).checkpoint(eager=True), bins)


def approx_movie_mean_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the per-movie averages."""
    return ops.approx_mean_quantiles(_means(Tables(spark, data_dir)))


def most_rated_movies(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The most-rated movies with count and mean."""
    t = Tables(spark, data_dir)
    return ops.most_rated_movies(t.ratings, t.movies, n)


def best_rated_movies(spark: SparkSession, data_dir: str, min_count: int = 20, n: int = 100) -> DataFrame:
    """The best-rated movies among those rated often enough."""
    t = Tables(spark, data_dir)
    return ops.best_rated_movies(t.ratings, t.movies, min_count, n)


def monthly_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating activity per calendar month."""
    return ops.monthly_rating_activity(Tables(spark, data_dir).ratings)


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user rating activity."""
    return ops.user_rating_profile(Tables(spark, data_dir).ratings)


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating history collapsed to the latest rating per user and movie."""
    return ops.latest_rating_per_pair(Tables(spark, data_dir).ratings)


def normalize_tag_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags with readable times."""
    return ops.normalize_tag_times(Tables(spark, data_dir).tags)


def validate_rating_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked rating submissions."""
    return ops.validate_ratings(ops.rating_submissions(Tables(spark, data_dir).submissions))


def new_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid submissions from users with no rating yet."""
    t = Tables(spark, data_dir)
    valid = ops.validate_ratings(ops.rating_submissions(t.submissions)).where("status = 'valid'")
    return ops.new_user_ratings(valid, t.ratings).select("request_id", "user_id", "movie_id", "rating")


def find_movies_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and genres of the movies that valid rating submissions name."""
    t = Tables(spark, data_dir)
    valid = ops.validate_ratings(ops.rating_submissions(t.submissions)).where("status = 'valid'")
    return ops.find_by_id(t.movies, valid.select("request_id", "movie_id")).select(
        "request_id", "movie_id", "title", "genres"
    )


def append_new_user_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge every rating submission against the history, then write the
    rated-movie table with the new users' ratings appended to a new
    location; returns the outcomes as written."""
    t = Tables(spark, data_dir)
    base = out_dir or work_path(spark, "append_new_user_ratings")
    validated = ops.validate_ratings(ops.rating_submissions(t.submissions))
    ops.rating_outcomes(validated, t.ratings).write.parquet(f"{base}/outcomes")
    outcomes = spark.read.parquet(f"{base}/outcomes")
    merged = ops.merge_ratings_movies(t.ratings, t.movies)
    ops.append_new_user_ratings(merged, outcomes).write.parquet(f"{base}/rated_movies")
    return outcomes.select("request_id", "user_id", "status")
