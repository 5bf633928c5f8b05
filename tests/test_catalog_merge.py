import datetime as dt
import json
import os
import re
import tempfile
import unicodedata

import pytest
from tessera.plans import catalog as jobs
from tessera.sources import html
from tessera.sources.tables import Tables
from tests.compare import assert_same, duck_views

CASES = [(jobs.merge_catalog_pages, jobs.MERGED_CATALOG_SQL), (jobs.link_movies_to_catalog, jobs.MOVIE_LINKS_SQL),
         (jobs.catalog_movie_history, jobs.MOVIE_HISTORY_SQL), (jobs.characteristic_tags, jobs.CHARACTERISTIC_TAGS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), duck_views(data_dir), sql)


def test_listing_ratings_match_a_plain_reading(spark, sf_dir):
    t = Tables(spark, sf_dir)
    fetched = {p["page_id"]: p["fetched_at"] for p in t.fetched_pages.collect()}
    name = lambda title: re.sub(r"^(.+), (the|an?)$", r"\2 \1", re.sub(r"\s+", " ", unicodedata.normalize("NFC", title).lower().strip()))
    best = {}
    for c in html.extract_listing_cards(t.fetched_pages).collect():
        years = re.findall(r"(?<![0-9])[0-9]{4}(?![0-9])", c["year"])
        if c["title"] != "N/A" and years and re.fullmatch(r"[0-9]+(\.[0-9]+)?", c["rating"]):
            key, order = (years[-1], name(c["title"])), (fetched[c["page_id"]], c["page_id"], c["card_no"])
            best[key] = max(best.get(key, (order,)), (order, float(c["rating"])))
    ratings = {}
    for r in t.ratings.where("rating IS NOT NULL").collect():
        ratings.setdefault(r["movie_id"], []).append(r["rating"])
    expected = {}
    for m in t.movies.collect():
        found = re.fullmatch(r"(?s)(.*)\(([0-9]{4})\)", m["title"].strip())
        key = found and (found[2], name(found[1]))
        if key in best and m["movie_id"] in ratings:
            own = ratings[m["movie_id"]]
            expected[m["movie_id"]] = (best[key][1], pytest.approx(2 * sum(own) / len(own)), len(own))
    got = jobs.compare_listing_ratings(spark, sf_dir).collect()
    assert {r["movie_id"]: (r["listing_rating"], r["user_rating"], r["ratings"]) for r in got} == expected and expected
