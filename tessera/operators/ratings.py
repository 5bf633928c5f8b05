"""Rating analytics: the rated-movie table, profiles, per-movie means and
their histogram, per-user activity, rating-history upserts, tag times, and
checks of typed-in rating submissions.

Ratings are the largest table and one movie may hold a tenth of all rows.
Every aggregate here is decomposable (count, sum, min, max, or a struct
max), so Spark combines map-side before the shuffle and the hot movie
reaches its reducer as one partial row per task. The movie list is joined
as the build side; adaptive execution broadcasts it when its measured size
is small and otherwise splits the hot partition of the sort-merge join.
Where only known movies are kept, ratings stream past a hash table of their
ids and are never sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import decimal_value, epoch_to_timestamp, event_time, int_text
from tessera.functions.dates import utc_day
from tessera.session import checkpoint_root

#: Rows grouped in one task, on average.
TASK_ROWS = 500_000


def rated_rows(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings of movies that exist in the movie list (a semi join, so no
    movie columns travel). A task holds its share of the movie ids, however
    many ratings it reads."""
    return ratings.join(movies.select("movie_id").hint("shuffle_hash"), "movie_id", "left_semi")


def find_by_id(movies: DataFrame, ids: DataFrame) -> DataFrame:
    """Title and genres of the movies whose ``movie_id`` appears in ``ids``
    (one output row per row of ``ids`` that names a known movie)."""
    return ids.join(movies.select("movie_id", "title", "genres"), "movie_id")


def merge_ratings_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each rating with its movie's title and genres and a readable time.

    Ratings of unknown movies drop out; repeats and null ratings stay.
    """
    return ratings.join(movies, "movie_id").select(
        "movie_id", "user_id", "rating",
        epoch_to_timestamp("epoch_s").alias("rated_at"),
        "title", "genres",
    )


def rating_summary(rated: DataFrame) -> DataFrame:
    """Exact distinct users and movies, highest and lowest rating, in one
    aggregate (one scan instead of four actions)."""
    return rated.agg(
        F.count_distinct("user_id").alias("total_users"),
        F.count_distinct("movie_id").alias("total_movies"),
        F.max("rating").alias("max_rating"),
        F.min("rating").alias("min_rating"),
    )


def approx_rating_summary(rated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct users and movies by HyperLogLog++ sketches (relative
    standard deviation ``rsd``), exact extremes. Sketches merge map-side, so
    no distinct keys are shuffled."""
    return rated.agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("total_users"),
        F.approx_count_distinct("movie_id", rsd).cast("bigint").alias("total_movies"),
        F.max("rating").alias("max_rating"),
        F.min("rating").alias("min_rating"),
    )


def movie_mean_rating(ratings: DataFrame, movies: DataFrame | None = None) -> DataFrame:
    """Mean of each movie's non-null ratings; every row counts, and a movie
    whose ratings are all null gets a null mean.

    With ``movies``, only movies in the list are kept. The aggregate runs
    first and the semi join after it, so the join sees one row per movie
    instead of every rating.
    """
    means = ratings.groupBy("movie_id").agg(F.avg("rating").alias("average_rating"))
    if movies is None:
        return means
    return means.join(movies.select("movie_id"), "movie_id", "left_semi")


def mean_rating_histogram(means: DataFrame, bins: int = 30) -> DataFrame:
    """Movies per equal-width bin of their mean rating.

    Bins span the observed minimum to maximum (widened by 0.5 each way when
    they are equal); bin ``b`` is ``[lo + b*w, lo + (b+1)*w)`` and the last
    bin also holds the maximum. Empty bins are listed; with no means there
    are no rows. The bounds are a one-row aggregate joined to every row.
    """
    values = means.select(F.col("average_rating").alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("mn"), F.max("v").alias("mx")).where(F.col("mn").isNotNull())
    bounds = bounds.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).select("lo", "hi", ((F.col("hi") - F.col("lo")) / bins).alias("w"))
    raw = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int")
    counts = (
        values.crossJoin(F.broadcast(bounds))
        .select(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )
    grid = bounds.crossJoin(
        means.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    )
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_hi"),
        F.coalesce("movie_count", F.lit(0)).cast("bigint").alias("movie_count"),
    )


QUANTILE_PROBS = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_mean_quantiles(means: DataFrame, probs=QUANTILE_PROBS, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the non-null means (Greenwald-Khanna
    sketches merged map-side; rank error at most 1/accuracy of the count).
    One row per probability; none when there are no means."""
    values = means.where(F.col("average_rating").isNotNull())
    qs = values.agg(
        F.percentile_approx("average_rating", list(probs), accuracy).alias("vals"),
        F.count(F.lit(1)).alias("n"),
    ).where(F.col("n") > 0)
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    return qs.select(F.arrays_zip(probs_col.alias("q"), F.col("vals").alias("value")).alias("z")).select(
        F.inline("z")
    ).select(F.col("q").cast("double").alias("q"), F.col("value").cast("double").alias("value"))


def most_rated_movies(ratings: DataFrame, movies: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` movies with most non-null ratings (ties to the smaller id),
    with count, mean and title; unknown movies compete with a null title.

    The top-n runs per partition before one merge, so only ``n`` rows meet
    the movie list, which is then a bounded broadcast.
    """
    order = [F.desc("rating_count"), F.asc("movie_id")]
    top = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("average_rating"))
        .orderBy(*order)
        .limit(n)
    )
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "*")
    return lookup_titles(ranked, movies).select(
        "position", "movie_id", "title", "rating_count", "average_rating"
    )


def best_rated_movies(ratings: DataFrame, movies: DataFrame, min_count: int = 20, n: int = 100) -> DataFrame:
    """The ``n`` movies with the highest mean rating among those with at
    least ``min_count`` non-null ratings (ties to more ratings, then the
    smaller id), with title; a top-n per partition before one merge."""
    order = [F.desc("average_rating"), F.desc("rating_count"), F.asc("movie_id")]
    top = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("average_rating"))
        .where(F.col("rating_count") >= min_count)
        .orderBy(*order)
        .limit(n)
    )
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "*")
    return lookup_titles(ranked, movies).select(
        "position", "movie_id", "title", "rating_count", "average_rating"
    )


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per calendar month of the rating time (UTC): rating rows, distinct
    raters and the mean of non-null ratings."""
    at = utc_day("epoch_s")
    return ratings.groupBy(F.year(at).alias("year"), F.month(at).alias("month")).agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.count_distinct("user_id").alias("distinct_raters"),
        F.avg("rating").alias("average_rating"),
    )


def lookup_titles(rows: DataFrame, movies: DataFrame, cols=("title",)) -> DataFrame:
    """Left-join movie columns onto a bounded set of rows.

    The movie list is first cut down to the ids present in ``rows`` by a
    semi join with ``rows`` broadcast, so the big list never shuffles; the
    cut list is at most as large as ``rows``. The rows are used twice and so
    checkpointed first.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    ids = rows.select("movie_id").distinct()
    found = movies.select("movie_id", *cols).join(F.broadcast(ids), "movie_id", "left_semi")
    return rows.join(F.broadcast(found), "movie_id", "left")


def user_rating_profile(ratings: DataFrame) -> DataFrame:
    """Per user: non-null rating count and mean, first and last rating time
    over all the user's rows."""
    return ratings.groupBy("user_id").agg(
        F.count("rating").alias("rating_count"),
        F.avg("rating").alias("average_rating"),
        epoch_to_timestamp(F.min("epoch_s")).alias("first_rated_at"),
        epoch_to_timestamp(F.max("epoch_s")).alias("last_rated_at"),
    )


def task_count(rows: DataFrame) -> int:
    """How many tasks to group ``rows`` in.

    A scan task reads by bytes, and ratings take few of them, so grouping rows
    where they are read would hold very many groups in memory.
    """
    return -(-rows.count() // TASK_ROWS) or 1


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """One row per (user, movie): the row with the latest time; among rows
    of that time the largest non-null rating (null only if all are null).

    The best rating per (pair, time) comes first and then the rating at the
    latest time per pair (each time is unique by then, so ``max_by`` is exact).
    Both are hash aggregates over a bounded number of rows, and the times of a
    pair are spread over all tasks. Arrival order does not matter.
    """
    dealt = ratings.repartition(task_count(ratings), "user_id", "movie_id", "epoch_s")
    per_time = dealt.groupBy("user_id", "movie_id", "epoch_s").agg(F.max("rating").alias("rating"))
    return per_time.groupBy("user_id", "movie_id").agg(
        F.max_by("rating", "epoch_s").alias("rating"), F.max("epoch_s").alias("epoch_s")
    )


def normalize_tag_times(tags: DataFrame) -> DataFrame:
    """Tags with their mixed-format time text read as a timestamp."""
    return tags.select("user_id", "movie_id", "tag", event_time("tag_time").alias("tagged_at"))


def rating_submissions(submissions: DataFrame) -> DataFrame:
    """The raw fields of ``rate_movie`` form posts."""
    f = F.col("fields")
    return submissions.where(F.col("form") == "rate_movie").select(
        "request_id",
        F.try_element_at(f, F.lit("user_id")).alias("user_text"),
        F.try_element_at(f, F.lit("movie_id")).alias("movie_text"),
        F.try_element_at(f, F.lit("rating")).alias("rating_text"),
    )


def validate_ratings(raw: DataFrame, lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Parse typed-in ratings. Ids must be trimmed 32-bit integers in ASCII
    digits; the rating a decimal number from ``lo`` to ``hi``. Parsed values
    are kept where valid and ``status`` is ``valid`` or ``invalid``.

    Apply it to typed-in submissions only: stored history holds 0.5.
    """
    rating = decimal_value("rating_text")
    rating = F.when(rating.between(lo, hi), rating)
    parsed = raw.select(
        "request_id",
        int_text("user_text").alias("user_id"),
        int_text("movie_text").alias("movie_id"),
        rating.alias("rating"),
    )
    ok = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
    return parsed.withColumn("status", F.when(ok, "valid").otherwise("invalid"))


def new_user_ratings(valid: DataFrame, ratings: DataFrame) -> DataFrame:
    """Valid submissions whose user has no rating row at all.

    The submitted users are first semi-joined against the rating history,
    which is the big side; only the submitted users that already exist come
    back, so the anti join that follows is between two small inputs.
    """
    submitted = valid.select("user_id").distinct()
    existing = ratings.select("user_id").join(submitted, "user_id", "left_semi").distinct()
    return valid.join(existing, "user_id", "left_anti")


def untitled_ratings() -> list[F.Column]:
    """The columns of the rated-movie table for a submitted rating, whose
    time, title and genres are null."""
    return [
        F.col("movie_id"), F.col("user_id"), F.col("rating"),
        F.lit(None).cast("timestamp").alias("rated_at"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("genres"),
    ]


def append_new_user_ratings(rated: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The rated-movie table plus one row per appended submission, with a
    null time, title and genres."""
    added = outcomes.where(F.col("status") == "appended").select(*untitled_ratings())
    return rated.unionByName(added)


def rating_outcomes(validated: DataFrame, ratings: DataFrame) -> DataFrame:
    """One outcome per rating submission: invalid, existing_user or
    appended, judged against the history as given."""
    valid = validated.where(F.col("status") == "valid")
    new = new_user_ratings(valid, ratings).select("request_id", F.lit(True).alias("is_new"))
    return validated.join(new, "request_id", "left").select(
        "request_id", "user_id", "movie_id", "rating",
        F.when(F.col("status") != "valid", "invalid")
        .when(F.col("is_new"), "appended")
        .otherwise("existing_user")
        .alias("status"),
    )
