"""Shape of the physical plans: the properties that matter at scale."""

import contextlib
import io

import pytest

from tessera.operators import ratings as rt
from tessera.operators import recommend as rec
from tessera.plans import catalog, edits, files, payroll, ratings, recommend


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


NATIVE_JOBS = [
    payroll.monthly_payroll, payroll.daily_payroll, payroll.monthly_payroll_per_employee,
    payroll.repeated_attendance_days, catalog.genre_stats, catalog.find_by_title,
    catalog.catalog_duplicate_documents, catalog.popular_movies, catalog.search_titles,
    ratings.rating_summary, ratings.movie_mean_rating, ratings.mean_rating_histogram,
    ratings.most_rated_movies, ratings.user_rating_profile, ratings.latest_rating_per_pair,
    ratings.new_user_ratings, ratings.validate_rating_submissions, edits.resolve_attendance_names,
    edits.normalize_movie_submissions, files.ingest_catalog_pages,
]


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=[j.__name__ for j in NATIVE_JOBS])
def test_no_python_and_no_cartesian(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct"):
        assert bad not in plan, bad


HASH_ONLY = [
    catalog.find_by_title, catalog.genre_stats, catalog.catalog_duplicate_documents,
    ratings.latest_rating_per_pair, ratings.user_rating_profile, ratings.movie_mean_rating,
    payroll.monthly_payroll,
]


@pytest.mark.parametrize("job", HASH_ONLY, ids=[j.__name__ for j in HASH_ONLY])
def test_hot_aggregates_are_hash_based(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_only_html_jobs_run_python(spark, small_dir):
    assert "MapInPandas" in plan_text(files.extract_listing_cards(spark, small_dir))


def test_fixed_dimensions_are_broadcast(spark, small_dir):
    plan = plan_text(payroll.daily_payroll(spark, small_dir))
    assert plan.count("BroadcastExchange") >= 2


def test_top_k_per_key_limits_before_the_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in plan_text(recommend.similar_movies(spark, small_dir))


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_text(ratings.user_rating_profile(spark, small_dir))
    assert "ReadSchema: struct<user_id:bigint,rating:double,epoch_s:bigint>" in plan


def test_ratings_are_not_sorted_to_find_known_movies(spark):
    movies = spark.createDataFrame([(1, "One"), (2, "Two")], "movie_id int, title string")
    known = rt.rated_rows(spark.createDataFrame([(7, 1), (7, 3)], "user_id int, movie_id int"), movies)
    plan = plan_text(known)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert [r["movie_id"] for r in known.collect()] == [1]


def test_list_entries_are_not_sorted_to_add_titles(spark):
    movies = spark.createDataFrame([(1, "One", "Drama"), (2, "Two", "")], "movie_id int, title string, genres string")
    flat = spark.createDataFrame([(7, 1, 1, 5.0), (7, 2, 3, 4.0)], "user_id int, rank int, movie_id int, score float")
    rows = rec.enrich_recommendations(flat, movies)
    plan = plan_text(rows)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert sorted((r["movie_id"], r["title"]) for r in rows.collect()) == [(1, "One"), (3, None)]


def test_list_entries_are_not_sorted_to_keep_known_movies(spark):
    movies = spark.createDataFrame([(1, "One", "Drama"), (2, "Two", "")], "movie_id int, title string, genres string")
    flat = spark.createDataFrame([(7, 1, 1, 5.0), (7, 2, 3, 4.0)], "user_id int, rank int, movie_id int, score float")
    rows = rec.recommended_titles(flat, movies)
    plan = plan_text(rows)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert sorted((r["movie_id"], r["title"]) for r in rows.collect()) == [(1, "One")]
