"""Model invariants of the ALS jobs."""

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from tessera.operators import ratings as rt
from tessera.operators import recommend as rec
from tessera.plans import recommend as jobs
from tessera.sources.tables import Tables


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    t = Tables(spark, small_dir)
    return rec.training_rows(rt.rated_rows(t.ratings, t.movies)).cache()


@pytest.fixture(scope="module")
def model(rows):
    return rec.train_als(rows, max_iter=5)


def test_split_keeps_every_row_once(spark, small_dir):
    split = jobs.split_ratings(spark, small_dir)
    t = Tables(spark, small_dir)
    merged = rt.merge_ratings_movies(t.ratings, t.movies).where("rating IS NOT NULL")
    assert split.count() == merged.count()
    assert split.drop("part").exceptAll(merged.select("user_id", "movie_id", "rating", "rated_at")).count() == 0
    again = jobs.split_ratings(spark, small_dir)
    assert split.exceptAll(again).count() == 0


def test_factors_non_negative_and_rank_long(model):
    table = rec.factor_table(model)
    lengths = table.select(F.size("features").alias("n")).distinct().collect()
    assert [r.n for r in lengths] == [15]
    assert table.where(F.exists("features", lambda x: x < 0)).count() == 0


def test_predictions_are_factor_dot_products(model, rows):
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    for r in rec.predict(model, rows.limit(200)).collect():
        assert r.prediction == pytest.approx(float(users[r.user_id] @ items[r.movie_id]), rel=1e-5)


def test_top_k_matches_brute_force(model, rows):
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    ids = np.array(sorted(items))
    mat = np.stack([items[i] for i in ids])
    flat = rec.flatten_recommendations(rec.recommend_all(model, 10)).collect()
    by_user = {}
    for r in flat:
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == set(users)
    for uid, entries in by_user.items():
        entries.sort(key=lambda r: r.rank)
        assert len(entries) == min(10, len(ids))
        scores = [e.score for e in entries]
        assert all(a >= b - 1e-6 for a, b in zip(scores, scores[1:]))
        brute = mat @ users[uid]
        tenth = np.sort(brute)[-len(entries)]
        assert scores[-1] == pytest.approx(tenth, rel=1e-4, abs=1e-4)


def test_rmse_equals_evaluator(model, rows):
    scored = rec.predict(model, rows)
    ours = rec.rmse(scored).first()["rmse"]
    theirs = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction").evaluate(scored)
    assert ours == pytest.approx(theirs, rel=1e-9)


def test_train_evaluate_beats_the_mean(spark, sf_dir):
    out = jobs.train_evaluate_als(spark, sf_dir).first()
    t = Tables(spark, sf_dir)
    data = rec.training_rows(rt.rated_rows(t.ratings, t.movies))
    total = data.count()
    train, test = rec.split_ratings(data)
    mean = train.agg(F.avg("rating")).first()[0]
    baseline = test.agg(F.sqrt(F.avg((F.col("rating") - mean) ** 2))).first()[0]
    assert out.rmse < baseline
    assert abs(out.test_rows / total - 0.2) < 0.02
    assert out.train_rows + out.test_rows <= total


def test_save_load_scores_identically(spark, small_dir):
    rows_ = jobs.model_save_load_roundtrip(spark, small_dir).collect()
    assert rows_ and all(r.prediction_saved == r.prediction_loaded for r in rows_)


def test_serving_uses_stored_lists(spark, small_dir):
    listed = jobs.recommend_all_users(spark, small_dir)
    served = jobs.serve_recommendations(spark, small_dir)
    t = Tables(spark, small_dir)
    known = listed.join(t.movies.select("movie_id"), "movie_id", "left_semi")
    chosen = served.select("user_id").distinct()
    assert chosen.count() > 0
    want = known.join(chosen, "user_id", "left_semi").select("user_id", "rank", "movie_id")
    assert served.select("user_id", "rank", "movie_id").exceptAll(want).count() == 0


def test_onboarding_lists_new_users(spark, small_dir):
    lists = jobs.onboard_new_users(spark, small_dir)
    t = Tables(spark, small_dir)
    valid = rt.validate_ratings(rt.rating_submissions(t.submissions)).where("status = 'valid'")
    new_users = {r.user_id for r in rt.new_user_ratings(valid, t.ratings).select("user_id").distinct().collect()}
    counts = {r.user_id: r.n for r in lists.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert new_users and new_users <= set(counts)
    assert all(n == 10 for n in counts.values())


def test_tuning_marks_one_best(rows):
    grid = {"max_iter": (2,), "reg_param": (0.1, 1.0), "rank": (2, 3)}
    _, table = rec.tune_als(rows, grid, parallelism=2)
    got = table.collect()
    assert len(got) == 4 and sum(r.best for r in got) == 1
    best = min(got, key=lambda r: (r.avg_rmse, r.rank, r.max_iter, r.reg_param))
    assert best.best


def test_predicted_pairs_are_tagged_pairs_known_to_the_model(spark, small_dir):
    got = jobs.predict_rating_pairs(spark, small_dir).collect()
    model = jobs.stored_model(spark, small_dir)
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    tags = spark.read.parquet(f"{small_dir}/tags.parquet").select("user_id", "movie_id").distinct().collect()
    want = {(r.user_id, r.movie_id) for r in tags if r.user_id in users and r.movie_id in items}
    assert {(r.user_id, r.movie_id) for r in got} == want
    for r in got:
        assert r.prediction == pytest.approx(float(users[r.user_id] @ items[r.movie_id]), rel=1e-5)
