import math
import os
import tempfile

import pytest
from tessera.operators import recommend as rec
from tessera.plans import recommend as jobs
from tests.compare import assert_same, duck_views


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_movies_match_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.similar_movies(spark, data_dir), duck_views(data_dir), jobs.SIMILAR_MOVIES_SQL)


def _tables(spark, rows, n_movies):
    ratings = spark.createDataFrame(rows, "user_id int, movie_id int, rating double, epoch_s long")
    movies = spark.createDataFrame([(m, f"Film {m}", "Drama") for m in range(n_movies)], "movie_id int, title string, genres string")
    return ratings, movies


def test_evaluation_agrees_with_its_lists_and_sql(spark, small_dir):
    out = tempfile.mkdtemp(prefix="lists-")
    row = jobs.evaluate_top10_lists(spark, small_dir, f"{out}/run").first()
    sql = duck_views(small_dir).execute(jobs.POPULARITY_HITS_SQL).fetchone()
    assert (row["users"], row["popularity_hits"]) == sql
    training = spark.read.parquet(f"{out}/run/training").collect()
    seen = {}
    for r in training:
        seen.setdefault(r["user_id"], set()).add(r["movie_id"])
    movies = {r["movie_id"] for r in training}
    lists, held_out = {"model": {}, "popularity": {}}, {}
    for r in spark.read.parquet(f"{out}/run/lists").orderBy("position").collect():
        lists[r["list"]].setdefault(r["user_id"], []).append(r["movie_id"])
        held_out[r["user_id"]] = r["held_out"]
    for name, of_users in lists.items():
        assert set(of_users) == set(held_out) and len(held_out) == row["users"]
        for user, listed in of_users.items():
            assert len(set(listed)) == len(listed) == min(10, len(movies - seen[user]))
            assert not set(listed) & seen[user]
        hits = sum(held_out[user] in listed for user, listed in of_users.items())
        assert (row[f"{name}_hits"], row[f"{name}_hit_rate"]) == (hits, pytest.approx(hits / row["users"]))
    # No unseen movie beats the model's list.
    factors = {(r["side"], r["id"]): r["features"] for r in rec.factor_table(rec.load_model(f"{out}/run/model")).collect()}
    for user, listed in lists["model"].items():
        score = {m: sum(a * b for a, b in zip(factors["user", user], factors["item", m])) for m in movies - seen[user]}
        assert min(score[m] for m in listed) >= max([s for m, s in score.items() if m not in listed], default=0) - 1e-4


def test_recommendation_pages_hold_the_best_unseen_movies(spark, small_dir):
    out = tempfile.mkdtemp(prefix="pages-") + "/run"
    pages = {}
    for r in jobs.refresh_recommendation_pages(spark, small_dir, out).orderBy("user_id", "rank").collect():
        pages.setdefault(r["user_id"], []).append((r["rank"], r["movie_id"], r["score"]))
    assert spark.read.parquet(f"{out}/pages").count() == len(pages)
    rated = spark.read.parquet(f"{out}/rated_movies").collect()
    known, movies = {}, {r["movie_id"] for r in rated if r["rating"] is not None}
    for r in rated:
        known.setdefault(r["user_id"], set()).add(r["movie_id"])
    assert set(pages) == {r["user_id"] for r in rated if r["rating"] is not None}
    factors = {(r["side"], r["id"]): r["features"] for r in rec.factor_table(rec.load_model(f"{out}/model")).collect()}
    for user, listed in pages.items():
        score = {m: sum(a * b for a, b in zip(factors["user", user], factors["item", m])) for m in movies - known[user]}
        assert [rank for rank, _, _ in listed] == list(range(1, min(10, len(score)) + 1))
        assert all(s == pytest.approx(score.pop(m), rel=1e-4) for _, m, s in listed)
        assert min(s for _, _, s in listed) >= max(score.values(), default=0) - 1e-4
