import pytest

from tessera.operators import catalog as ops
from tessera.plans import catalog as jobs
from tests.compare import assert_same

CASES = [
    (jobs.read_catalog_documents, jobs.READ_DOCUMENTS_SQL),
    (jobs.search_titles, jobs.SEARCH_TITLES_SQL),
    (jobs.find_by_title, jobs.FIRST_BY_TITLE_SQL),
    (jobs.catalog_overview, jobs.CATALOG_OVERVIEW_SQL),
    (jobs.label_catalog_genres, jobs.LABEL_GENRES_SQL),
    (jobs.genre_stats, jobs.GENRE_STATS_SQL),
    (jobs.language_stats, jobs.LANGUAGE_STATS_SQL),
    (jobs.release_year_genre_stats, jobs.RELEASE_YEAR_GENRE_STATS_SQL),
    (jobs.release_date_stats, jobs.RELEASE_DATE_STATS_SQL),
    (jobs.adult_stats, jobs.ADULT_STATS_SQL),
    (jobs.popular_movies, jobs.POPULAR_MOVIES_SQL),
    (jobs.catalog_duplicate_documents, jobs.DUPLICATE_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


SCHEMA = ("row_id bigint, title string, original_title string, adult boolean, video boolean, "
          "popularity double, genre_ids array<bigint>, vote_count bigint, original_language string, "
          "release_date string")


def _cat(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumn("id", df.row_id + 100)


def test_empty_catalog_reports_zeros(spark):
    empty = _cat(spark, [])
    assert [tuple(r) for r in ops.catalog_overview(empty).collect()] == [(0, 0.0, 0.0, 0)]
    assert sorted(tuple(r) for r in ops.adult_stats(empty).collect()) == [("Adult", 0, 0.0), ("Non-Adult", 0, 0.0)]


def test_genre_counting_rules(spark):
    genres = spark.createDataFrame([(28, "Action")], "genre_id bigint, genre string")
    cat = _cat(spark, [
        (1, "a", "a", None, None, 10.0, [28, 28], 1, "en", "2023-05-01"),
        (2, "b", "b", None, None, 4.0, [999, 0], 1, None, ""),
        (3, "c", "c", True, None, 7.0, [], None, "", None),
        (4, "d", "d", False, None, None, None, 2, "en", "2023-05-01"),
    ])
    got = sorted(tuple(r) for r in ops.genre_stats(cat, genres).collect())
    assert got == [("Action", 2, 20.0), ("Unknown", 2, 8.0)]
    ov = ops.catalog_overview(cat).collect()[0]
    assert ov.total_movies == 4 and ov.total_popularity == 21.0 and ov.average_popularity == 5.25
    assert ov.total_votes == 4
    assert sorted(tuple(r) for r in ops.release_date_stats(cat).collect()) == [("2023-05-01", 2, 10.0)]
    langs = {r.original_language: r.movie_count for r in ops.language_stats(cat).collect()}
    assert langs == {"en": 2, None: 1, "": 1}


def test_search_folds_vietnamese_case(spark):
    cat = _cat(spark, [(1, "ĐẤT RỪNG", None, None, None, 1.0, [], 0, "vi", ""),
                       (2, "other", "Silent House", None, None, 1.0, [], 0, "en", "")])
    assert [r.row_id for r in ops.search_titles(cat, "đất").collect()] == [1]
    assert [r.row_id for r in ops.search_titles(cat, "silent h").collect()] == [2]
    assert ops.search_titles(cat, "").count() == 2


def test_first_by_title_takes_smallest_row(spark):
    cat = _cat(spark, [(9, "T", "x", None, None, 1.0, [], 0, "en", ""),
                       (3, "T", "x", None, None, 1.0, [], 0, "en", ""),
                       (5, "T ", "x", None, None, 1.0, [], 0, "en", "")])
    titles = spark.createDataFrame([("T",), ("missing",), (None,)], "title string")
    assert [tuple(r) for r in ops.first_by_title(cat, titles).collect()] == [("T", 3, 103)]


def test_popular_movies_order_and_flags(spark):
    cat = _cat(spark, [(1, "a", "", None, None, None, [], 0, "", ""),
                       (2, "b", "", True, None, 9.0, [], 0, "", ""),
                       (3, "c", "", False, True, 9.0, [], 0, "", ""),
                       (4, "d", "", None, False, 5.0, [], 0, "", ""),
                       (5, "e", "", None, None, 5.0, [], 0, "", "")])
    got = [(r.position, r.row_id) for r in ops.popular_movies(cat, 100).collect()]
    assert got == [(1, 4), (2, 5), (3, 1)]
