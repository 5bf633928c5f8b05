import pytest

from tessera.operators import ratings as ops
from tessera.plans import ratings as jobs
from tests.compare import assert_same

CASES = [
    (jobs.rating_summary, jobs.RATING_SUMMARY_SQL),
    (jobs.movie_mean_rating, jobs.MOVIE_MEAN_RATING_SQL),
    (jobs.mean_rating_histogram, jobs.MEAN_RATING_HISTOGRAM_SQL),
    (jobs.most_rated_movies, jobs.MOST_RATED_MOVIES_SQL),
    (jobs.best_rated_movies, jobs.BEST_RATED_MOVIES_SQL),
    (jobs.monthly_rating_activity, jobs.MONTHLY_RATING_ACTIVITY_SQL),
    (jobs.user_rating_profile, jobs.USER_RATING_PROFILE_SQL),
    (jobs.latest_rating_per_pair, jobs.LATEST_RATING_PER_PAIR_SQL),
    (jobs.normalize_tag_times, jobs.NORMALIZE_TAG_TIMES_SQL),
    (jobs.validate_rating_submissions, jobs.VALIDATE_RATINGS_SQL),
    (jobs.new_user_ratings, jobs.NEW_USER_RATINGS_SQL),
    (jobs.find_movies_by_id, jobs.FIND_MOVIES_BY_ID_SQL),
    (jobs.append_new_user_ratings, jobs.APPEND_NEW_USER_RATINGS_SQL),
]


def test_appended_table_grows_by_appended_outcomes(spark, sf_dir, tmp_path):
    out = str(tmp_path / "append")
    outcomes = jobs.append_new_user_ratings(spark, sf_dir, out)
    table = spark.read.parquet(out + "/rated_movies")
    t_merged = jobs.ops.merge_ratings_movies(spark.read.parquet(sf_dir + "/ratings.parquet"),
                                             spark.read.parquet(sf_dir + "/movies.parquet"))
    appended = outcomes.where("status = 'appended'").count()
    assert appended > 0
    assert table.count() == t_merged.count() + appended
    assert table.where("rated_at IS NULL AND title IS NULL").count() == appended


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_approx_summary_within_bounds(spark, sf_dir):
    exact = jobs.rating_summary(spark, sf_dir).collect()[0]
    approx = jobs.approx_rating_summary(spark, sf_dir).collect()[0]
    assert abs(approx.total_users - exact.total_users) <= 0.05 * exact.total_users
    assert abs(approx.total_movies - exact.total_movies) <= 0.05 * exact.total_movies
    assert (approx.max_rating, approx.min_rating) == (exact.max_rating, exact.min_rating)


def test_approx_quantiles_rank_error(spark, sf_dir):
    import math
    means = sorted(r.average_rating for r in jobs.movie_mean_rating(spark, sf_dir).collect()
                   if r.average_rating is not None)
    n = len(means)
    for row in jobs.approx_movie_mean_quantiles(spark, sf_dir).collect():
        target = math.ceil(row.q * n)
        ranks = [i + 1 for i, v in enumerate(means) if v == row.value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_histogram_golden_cases(spark):
    means = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 5.0)], "movie_id int, average_rating double")
    got = [r.movie_count for r in ops.mean_rating_histogram(means, 2).orderBy("bin").collect()]
    assert got == [2, 1]
    flat = spark.createDataFrame([(i, 3.0) for i in range(4)], "movie_id int, average_rating double")
    rows = ops.mean_rating_histogram(flat, 30).orderBy("bin").collect()
    assert len(rows) == 30 and rows[0].bin_lo == 2.5 and rows[-1].bin_hi == 3.5
    assert [r.bin for r in rows if r.movie_count] == [15]
    empty = spark.createDataFrame([], "movie_id int, average_rating double")
    assert ops.mean_rating_histogram(empty, 30).count() == 0


def test_rating_validation_rules(spark):
    # Made-up form posts covering each rejection.
    raw = spark.createDataFrame(
        [(1, "7", "3", "1"), (2, "7", "3", "5"), (3, "7", "3", "0.5"), (4, "7", "3", "abc"),
         (5, "7", "3", "NaN"), (6, " 8 ", "3", " 4.5 "), (7, "７", "3", "2"), (8, "1e3", "3", "2"),
         (9, "99999999999", "3", "2"), (10, "7", None, "2"), (11, "7", "3", "1e0"), (12, "7", "3", "5."),
         (13, "7", "3", ".5e1"), (14, "7", "3", ".5"), (15, "7", "3", "."), (16, "7", "3", "1.2.3")],
        "request_id long, user_text string, movie_text string, rating_text string")
    got = {r.request_id: r for r in ops.validate_ratings(raw).collect()}
    assert [k for k, r in sorted(got.items()) if r.status == "valid"] == [1, 2, 6, 11, 12, 13]
    assert got[12].rating == got[13].rating == 5.0


def test_latest_rating_prefers_time_then_rating(spark):
    df = spark.createDataFrame(
        [(1, 1, 3.0, 10), (1, 1, None, 20), (1, 1, 2.0, 20), (2, 1, None, 5), (2, 1, None, 5)],
        "user_id int, movie_id int, rating double, epoch_s long")
    got = sorted(tuple(r) for r in ops.latest_rating_per_pair(df).collect())
    assert got == [(1, 1, 2.0, 20), (2, 1, None, 5)]


def test_more_ratings_are_grouped_in_more_tasks(spark, monkeypatch):
    # Made-up ratings: each pair has several times, each twice.
    monkeypatch.setattr(ops, "TASK_ROWS", 40)
    rows = [(u, m, 1.0 + (u + m + at) % 5, at) for u in range(10) for m in range(5) for at in range(4)] * 2
    df = spark.createDataFrame(rows, "user_id int, movie_id int, rating double, epoch_s long").coalesce(1)
    assert ops.task_count(df) == 10 and ops.task_count(df.limit(0)) == 1
    latest = ops.latest_rating_per_pair(df)
    assert "REPARTITION_BY_NUM" in latest._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, latest.collect())) == [(u, m, 1.0 + (u + m + 3) % 5, 3) for u in range(10) for m in range(5)]
