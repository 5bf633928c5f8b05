"""Recommender jobs: train and evaluate, store the model and the lists,
serve titled lists, onboard new users, tune, and audit the factors.

The stored model lives in the shared work folder under a name derived from
the data folder, so serving and scoring jobs load what the listing job
saved.
"""

from __future__ import annotations

import time
import uuid

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import evaluation as ev
from tessera.operators import ratings as rt
from tessera.operators import recommend as rec
from tessera.operators import similarity as sim
from tessera.operators.catalog_merge import link_movies
from tessera.plans.ratings import append_new_user_ratings
from tessera.session import checkpoint_root, folder_path, work_path
from tessera.sources.tables import Tables, read_stored

K = 10


# Reference SQL (DuckDB) for the jobs whose result SQL can express.
_LATEST_SQL = """
  SELECT user_id, movie_id, arg_max(rating, (epoch_s, rating)) AS rating, max(epoch_s) AS epoch_s
  FROM ratings WHERE {usable} AND movie_id IN (SELECT movie_id FROM movies) GROUP BY user_id, movie_id
"""

SIMILAR_MOVIES_SQL = f"""
WITH r AS ({_LATEST_SQL.format(usable="rating > 0 AND isfinite(rating)")}),
n AS (SELECT movie_id, sum(rating * rating) AS square FROM r GROUP BY movie_id),
p AS (SELECT x.movie_id, y.movie_id AS similar_movie_id, sum(x.rating * y.rating) AS product, count(*) AS common_users
      FROM r x JOIN r y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY ALL),
s AS (SELECT p.movie_id, similar_movie_id, round(product / sqrt(a.square * b.square), 9) AS similarity, common_users
      FROM p JOIN n a ON a.movie_id = p.movie_id JOIN n b ON b.movie_id = similar_movie_id),
k AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, common_users DESC, similar_movie_id) AS rank
      FROM s)
SELECT CAST(k.movie_id AS INTEGER) AS movie_id, CAST(rank AS INTEGER) AS rank,
       CAST(similar_movie_id AS INTEGER) AS similar_movie_id, m.title AS similar_title, similarity, common_users
FROM k JOIN movies m ON m.movie_id = similar_movie_id WHERE rank <= 10
"""

# Users, and how many find their last movie among the most-rated ones new to them.
POPULARITY_HITS_SQL = f"""
WITH r AS ({_LATEST_SQL.format(usable="rating IS NOT NULL")}),
h AS (SELECT user_id, arg_max(movie_id, (epoch_s, movie_id)) AS held_out FROM r GROUP BY user_id HAVING count(*) > 1),
t AS (SELECT r.* FROM r ANTI JOIN h ON h.user_id = r.user_id AND h.held_out = r.movie_id),
c AS (SELECT movie_id, count(*) AS n FROM t GROUP BY movie_id),
l AS (SELECT h.user_id, held_out, c.movie_id,
        row_number() OVER (PARTITION BY h.user_id ORDER BY n DESC, c.movie_id) AS position
      FROM h CROSS JOIN c ANTI JOIN t ON t.user_id = h.user_id AND t.movie_id = c.movie_id)
SELECT (SELECT count(*) FROM h) AS users, count(*) FILTER (WHERE movie_id = held_out) AS popularity_hits
FROM l WHERE position <= 10
"""


def _rated_training_rows(t: Tables) -> DataFrame:
    checkpoint_root(t.spark)
    return rec.training_rows(rt.rated_rows(t.ratings, t.movies))


def _store(spark: SparkSession, data_dir: str) -> str:
    return folder_path(spark, "store", data_dir)


def _new_run(spark: SparkSession, data_dir: str, kind: str) -> str:
    """A fresh folder for one saved artifact; nothing is overwritten."""
    return f"{_store(spark, data_dir)}/{kind}-{uuid.uuid4().hex[:12]}"


_INDEX_SCHEMA = T.StructType().add("kind", "string").add("run", "string").add("saved_at", "double")


def _index_path(spark: SparkSession, data_dir: str) -> str:
    return f"{_store(spark, data_dir)}/_index"


def _publish(spark: SparkSession, data_dir: str, kind: str, run_dir: str) -> None:
    """Record a completed run in the store's append-only index; readers
    take the newest run of a kind."""
    row = [(kind, run_dir, time.time())]
    spark.createDataFrame(row, _INDEX_SCHEMA).coalesce(1).write.mode("append").parquet(
        _index_path(spark, data_dir)
    )


def _latest(spark: SparkSession, data_dir: str, kind: str) -> str | None:
    row = (
        read_stored(spark, _index_path(spark, data_dir), _INDEX_SCHEMA)
        .where(F.col("kind") == kind)
        .orderBy(F.desc("saved_at"))
        .first()
    )
    return row["run"] if row else None


def _valid_users(t: Tables) -> DataFrame:
    valid = rt.validate_ratings(rt.rating_submissions(t.submissions)).where("status = 'valid'")
    return valid.select("user_id").distinct()


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 80/20 train/test assignment of the rated rows with a rating."""
    t = Tables(spark, data_dir)
    rows = rt.merge_ratings_movies(t.ratings, t.movies).where(F.col("rating").isNotNull()).select(
        "user_id", "movie_id", "rating", "rated_at"
    )
    return rec.label_split(rows)


def train_evaluate_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, fit, score the test part and report test RMSE; the model is
    saved for serving. The input stays cached across split, fit and
    scoring."""
    t = Tables(spark, data_dir)
    rows = rec.persisted(_rated_training_rows(t))
    try:
        train, test = rec.split_ratings(rows)
        model = rec.train_als(train)
        run = _new_run(spark, data_dir, "evaluated")
        rec.save_model(model, f"{run}/model")
        _publish(spark, data_dir, "evaluated", run)
        scored = rec.predict(model, test)
        metrics = rec.rmse(scored).collect()[0]
        train_rows = train.count()
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(train_rows, metrics["n"], metrics["rmse"])], "train_rows bigint, test_rows bigint, rmse double"
    )


def _fit_listing_model(spark: SparkSession, data_dir: str) -> ALSModel:
    t = Tables(spark, data_dir)
    rows = rec.persisted(_rated_training_rows(t))
    try:
        model = rec.train_als(rows)
    finally:
        rows.unpersist()
    return model


def stored_model(spark: SparkSession, data_dir: str) -> ALSModel:
    """The newest model saved by :func:`recommend_all_users`, fitting and
    saving one first when the store has none."""
    run = _latest(spark, data_dir, "listing")
    if run is None:
        recommend_all_users(spark, data_dir)
        run = _latest(spark, data_dir, "listing")
    return rec.load_model(f"{run}/model")


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all rated rows, save the model, and store one top-10 array
    per user; returns the stored lists flattened."""
    model = _fit_listing_model(spark, data_dir)
    run = _new_run(spark, data_dir, "listing")
    rec.save_model(model, f"{run}/model")
    rec.recommend_all(model, K).write.parquet(f"{run}/lists")
    _publish(spark, data_dir, "listing", run)
    return rec.flatten_recommendations(spark.read.parquet(f"{run}/lists"))


def serve_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled top-10 lists for the users of valid rating submissions, from
    the stored model loaded once."""
    t = Tables(spark, data_dir)
    model = stored_model(spark, data_dir)
    flat = rec.flatten_recommendations(rec.recommend_for_users(model, _valid_users(t), K))
    return rec.recommended_titles(flat, t.movies)


def predict_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the tagged (user, movie) pairs known to the stored model."""
    t = Tables(spark, data_dir)
    pairs = t.tags.select("user_id", "movie_id").where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    ).distinct()
    return rec.predict(stored_model(spark, data_dir), pairs).select(
        "user_id", "movie_id", F.col("prediction").cast("float").alias("prediction")
    )


def export_als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all rated rows and write the user and movie factors as a table."""
    path = work_path(spark, "als_factors")
    rec.factor_table(_fit_listing_model(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def model_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the evaluated model, save it to a new folder, load it back and
    score the test rows with both."""
    t = Tables(spark, data_dir)
    rows = rec.persisted(_rated_training_rows(t))
    try:
        train, test = rec.split_ratings(rows)
        model = rec.train_als(train)
        path = work_path(spark, "als_model")
        rec.save_model(model, path)
        loaded = rec.load_model(path)
        scored = rec.predict(loaded, rec.predict(model, test, "prediction_saved"), "prediction_loaded")
        out = work_path(spark, "roundtrip_scores")
        scored.select("user_id", "movie_id", "rating", "prediction_saved", "prediction_loaded").write.parquet(out)
    finally:
        rows.unpersist()
    return spark.read.parquet(out)


def onboard_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new users' ratings, refit once on all rows, and return titled
    top-10 lists for every submitting user the model knows."""
    t = Tables(spark, data_dir)
    base = work_path(spark, "onboard")
    validated = rt.validate_ratings(rt.rating_submissions(t.submissions))
    rt.rating_outcomes(validated, t.ratings).write.parquet(f"{base}/outcomes")
    outcomes = spark.read.parquet(f"{base}/outcomes")
    merged = rt.merge_ratings_movies(t.ratings, t.movies)
    rt.append_new_user_ratings(merged, outcomes).write.parquet(f"{base}/rated_movies")
    rated = spark.read.parquet(f"{base}/rated_movies")
    checkpoint_root(spark)
    rows = rec.persisted(rec.training_rows(rated))
    try:
        model = rec.train_als(rows)
        submitters = validated.where("status = 'valid'").select("user_id").distinct()
        flat = rec.flatten_recommendations(rec.recommend_for_users(model, submitters, K))
        rec.enrich_recommendations(flat, t.movies).write.parquet(f"{base}/lists")
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{base}/lists")


def refresh_recommendation_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add submitted ratings, refit the model and list ten unseen movies for every
    user, each with its catalog poster.

    Beside the outcomes and the new rated-movie table, the model is written to
    ``model`` and one row per user with the whole list to ``pages``."""
    t = Tables(spark, data_dir)
    base = out_dir or work_path(spark, "recommendation_pages")
    append_new_user_ratings(spark, data_dir, base)
    rated = spark.read.parquet(f"{base}/rated_movies")
    checkpoint_root(spark)
    rows = rec.persisted(rec.training_rows(rated).where(F.abs("rating") < float("inf")))
    try:
        model = rec.train_als(rows)
        rec.save_model(model, f"{base}/model")
        users = rows.select("user_id").distinct()
        lists = ev.model_lists(model, rated.select("user_id", "movie_id").distinct(), users, K)
        details = t.movies.select("movie_id", "title").join(link_movies(t.movies, t.catalog), "movie_id")
        entry = F.struct(F.col("position").alias("rank"), "movie_id", "score", "title", "catalog_id", "poster_path")
        pages = lists.join(details, "movie_id", "left").groupBy("user_id").agg(F.sort_array(F.collect_list(entry)).alias("movies"))
        pages.write.parquet(f"{base}/pages")
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{base}/pages").select("user_id", F.inline("movies"))


def cross_validate_als(spark: SparkSession, data_dir: str, grid: dict = rec.FULL_GRID, parallelism: int = 4) -> DataFrame:
    """Three-fold cross-validation over the setting grid on the training
    part; the best setting, refit on that whole part, is saved."""
    t = Tables(spark, data_dir)
    rows = rec.persisted(_rated_training_rows(t))
    try:
        train, _ = rec.split_ratings(rows)
        train = rec.persisted(train)
        model, table = rec.tune_als(train, grid, parallelism=parallelism)
        run = _new_run(spark, data_dir, "tuned")
        rec.save_model(model.bestModel, f"{run}/model")
        _publish(spark, data_dir, "tuned", run)
        train.unpersist()
    finally:
        rows.unpersist()
    return table


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies for each movie that the same users rate most alike."""
    t = Tables(spark, data_dir)
    return sim.similar_movies(t.ratings, t.movies, K)


def evaluate_top10_lists(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hold out each user's last movie, write the lists that the model and
    popularity suggest instead, and count those that hold the movie.

    The lists are written as (user_id, held_out, list, position, movie_id)."""
    t = Tables(spark, data_dir)
    base = out_dir or work_path(spark, "top10_evaluation")
    for name, rows in zip(("training", "users"), ev.hold_out_last(t.ratings, t.movies)):
        rows.write.parquet(f"{base}/{name}")
    training, users = spark.read.parquet(f"{base}/training"), spark.read.parquet(f"{base}/users")
    if users.isEmpty():
        lists = users.select("user_id", "held_out", F.lit("").alias("list"), F.lit(0).alias("position"), F.lit(0).alias("movie_id"))
    else:
        checkpoint_root(spark)
        model = rec.train_als(training)
        rec.save_model(model, f"{base}/model")
        made = ev.model_lists(model, training, users, K).drop("score").withColumn("list", F.lit("model")).unionByName(
            ev.popularity_lists(training, users, K).withColumn("list", F.lit("popularity"))
        )
        lists = made.join(users, "user_id").select("user_id", "held_out", "list", "position", "movie_id")
    lists.write.parquet(f"{base}/lists")
    return ev.list_hits(spark.read.parquet(f"{base}/lists"), users)
