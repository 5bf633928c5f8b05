import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import files as jobs
from tessera.sources import api_pages, catalog_store, html, records
from tests.compare import assert_same

CASES = [
    (jobs.merge_ratings_movies, jobs.RATED_MOVIES_SQL),
    (jobs.rated_movies_csv_roundtrip, jobs.RATED_MOVIES_SQL),
    (jobs.movies_csv_roundtrip, jobs.MOVIES_AS_TEXT_SQL),
    (jobs.ratings_csv_infer_roundtrip, jobs.RATINGS_AS_INFERRED_SQL),
    (jobs.load_genre_dictionary, jobs.GENRE_DICTIONARY_SQL),
    (jobs.ingest_catalog_pages, jobs.INGESTED_PAGES_SQL),
    (jobs.catalog_genre_report_after_ingest, jobs.GENRES_AFTER_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_inferred_types(spark, sf_dir):
    from tessera.sources import csv
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "r")
    csv.write_csv(spark.read.parquet(os.path.join(sf_dir, "ratings.parquet")), path)
    types = dict(csv.read_csv(spark, path).dtypes)
    assert types == {"user_id": "int", "movie_id": "int", "rating": "double", "epoch_s": "int"}


def test_csv_keeps_awkward_titles(spark):
    from tessera.sources import csv
    # Made-up titles with commas, quotes, spaces, Vietnamese letters and a line break.
    rows = [(1, 'Đất, "Rừng" ', "a|b"), (2, " lead", ""), (3, "two\nlines", None)]
    df = spark.createDataFrame(rows, "movie_id int, title string, genres string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "m")
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path, infer=False)
    assert sorted(tuple(r) for r in back.collect()) == [("1", 'Đất, "Rừng" ', "a|b"), ("2", " lead", ""), ("3", "two\nlines", None)]


# Made-up page bodies exercising the table rules.
TABLE_PAGE = """<html><body>
<table id="tbl-macro-data"><tr><th>no head</th></tr></table>
<table id="other"><thead><tr><th>x</th></tr></thead><tbody><tr><td>y</td></tr></tbody></table>
<table id="tbl-macro-data"><thead><tr><th> K&#7923; </th><th>
  <span>Th&aacute;ng 1</span>&nbsp;</th><td>skip</td></tr></thead>
<tbody><tr><th>row head</th><td> 0,85 </td><td>-</td></tr><tr></tr><tr><td>a<td>b</tr></tbody></table>
</body></html>"""


def test_table_rules():
    got = html.page_tables(TABLE_PAGE, "tbl-macro-data")
    assert got == [(1, 0, ["Kỳ", "Tháng 1"]), (1, 1, ["0,85", "-"]), (1, 2, []), (1, 3, ["a", "b"])]


def test_matching_tables_inside_others_are_found():
    inner = "<table id='t'><thead><tr><th>in<tbody><tr><td>1</table>"
    outer = f"<table id='t'><thead><tr><th>out</th></tr></thead><tbody><tr><td>{inner}</td><td>2</td></tr></tbody></table>"
    assert html.page_tables(outer, "t") == [
        (0, 0, ["out"]), (0, 1, ["in1", "1", "2"]), (0, 2, []), (0, 3, ["1"]), (1, 0, ["in"]), (1, 1, ["1"])]
    assert html.page_tables(f"<table id='x'>{inner}", "t") == [(0, 0, ["in"]), (0, 1, ["1"])]


CARD_PAGE = """<html><head><script>var x = "<div class='lister-item mode-advanced'>";</script></head><body>
<div class="lister-item mode-advanced"><h3><a href="/t/1/"> The  Film </a>
<span class="lister-item-year text-muted">(I) (2019)</span></h3>
<p class="text-muted"><span class="runtime">99 min</span> | <span class="genre">
Drama            </span></p>
<div class="inline-block ratings-imdb-rating"><strong>7.1</strong></div>
<p><span class="text-muted">Votes:</span> <span name="nv" data-value="5">5</span></p></div>
<div class="lister-item mode-advanced"><p><span class="runtime">80 min</span></p>
<p><span>Gross:</span></p></div>
<div class="lister-item"><h3><a>not a card</a></h3></div>
<div class="mode-advanced lister-item extra"><h3>no link</h3><span>Votes:</span><span name="nv">1</span></div>
</body></html>"""


def test_card_rules():
    cards = html.page_cards(CARD_PAGE)
    assert len(cards) == 3
    assert cards[0] == {"title": "The  Film", "year": "(I) (2019)", "genre": "Drama", "rating": "7.1",
                        "runtime": "99 min", "votes": "5", "gross": "N/A"}
    assert cards[1]["title"] == "N/A" and cards[1]["runtime"] == "80 min" and cards[1]["gross"] == "N/A"
    assert cards[2]["title"] == "N/A" and cards[2]["votes"] == "N/A" and cards[2]["genre"] == "N/A"


def test_records_round_trip_matches_cards(spark, sf_dir):
    cards = jobs.extract_listing_cards(spark, sf_dir).orderBy("page_id", "card_no").collect()
    back = jobs.listing_records_to_csv(spark, sf_dir).orderBy("record_no").collect()
    bad = lambda r: any(("\n" in (v or "")) or (v or "").endswith("---") for v in list(r)[2:])
    kept = [c for c in cards if not bad(c)]
    assert len(back) == len(kept)
    for i, (c, b) in enumerate(zip(kept, back)):
        assert b.record_no == i
        want = c.asDict()
        want["year"] = want["year"].lstrip("(").rstrip(")")
        assert {k: want[k] for k in html.CARD_FIELDS} == {k: b[k] for k in html.CARD_FIELDS}


def test_record_reader_rules(spark):
    path = tempfile.mkdtemp(prefix="kv-")
    # Made-up record text: CRLF lines, a repeated label, a junk line, an
    # empty record and an unterminated last record.
    text = ("Title: A: B\r\nYear: (2000)\r\nYear: (2001)\r\njunk\r\n---\r\n---\r\n"
            "Title: C\nGross: 5\n")
    with open(os.path.join(path, "part-00000.txt"), "w", encoding="utf-8") as f:
        f.write(text)
    got = records.read_kv_records(spark, path, [("Title", "title"), ("Year", "year"), ("Gross", "gross")])
    assert sorted(tuple(r) for r in got.collect()) == [(0, "A: B", "(2001)", None), (1, "C", None, "5")]


def test_large_record_file_is_read_by_several_tasks_in_order(spark):
    path = tempfile.mkdtemp(prefix="kv-")
    with open(os.path.join(path, "part-00000.txt"), "w", encoding="utf-8", newline="") as f:
        f.writelines(f"Title: film {i}\n---\n" + "---\n" * (i % 7 == 0) for i in range(5000))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = records.read_kv_records(spark, path, [("Title", "title")])
        assert spark.read.text(path).rdd.getNumPartitions() > 5
        assert sorted(tuple(r) for r in got.collect()) == [(i, f"film {i}") for i in range(5000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_ingest_rules_and_rerun(spark, sf_dir):
    # Made-up API responses: a good page, a cut-off body, an error object,
    # page 6, and a movie with popularity as text and escaped letters.
    pages = spark.createDataFrame([
        (1, "https://x/3/discover/movie?page=1", '{"page":1,"results":[{"id":5,"title":"Caf\\u00e9","popularity":"9"},{"id":6,"genre_ids":[3]}]}'),
        (2, "https://x/3/discover/movie?page=2", '{"page":2,"results":[{"id":'),
        (3, "https://x/3/discover/movie?page=3", '{"status_code":7}'),
        (4, "https://x/3/discover/movie?page=6", '{"page":6,"results":[{"id":1}]}'),
        (5, "https://x/other", '{"page":1,"results":[{"id":1}]}'),
    ], "page_id long, url string, body string")
    rows = api_pages.ingest_catalog_pages(pages).collect()
    assert [(r.page_id, r.position, r.id, r.title, r.popularity) for r in rows] == [
        (1, 0, 5, "Café", None), (1, 1, 6, None, None)]
    catalog = spark.read.parquet(os.path.join(sf_dir, "catalog.parquet")).select("row_id")
    store = tempfile.mkdtemp(prefix="store-") + "/s"
    for _ in range(2):
        catalog_store.append_pages(api_pages.ingest_catalog_pages(pages), catalog, store)
        stored = catalog_store.stored_documents(spark, store)
        assert stored.count() == stored.select("row_id").distinct().count() == 2


def test_ingest_keeps_only_values_of_the_declared_type(spark):
    # Made-up API responses.
    url = "https://x/3/discover/movie"
    movies = ('[{"title":123,"popularity":"NaN","overview":{"a":1},"vote_count":2.0,"genre_ids":[1,"2"]},'
              '{"title":"T","popularity":3,"adult":"true","vote_count":4,"genre_ids":[]},'
              '{"popularity":1e400,"vote_average":7.25,"video":false,"id":9223372036854775808,"genre_ids":[null]}, 5]')
    good = f'{{"page":1,"results":{movies}}}'
    bodies = [good, good + " trailing", good + good, f"{good},{good}", f"[{good}]", good.replace(":1,", ':"1",', 1), "", None]
    pages = spark.createDataFrame([(i, url, b) for i, b in enumerate(bodies)], "page_id long, url string, body string")
    rows = api_pages.ingest_catalog_pages(pages).orderBy("page_id", "position").collect()
    got = [{k: v for k, v in r.asDict().items() if v is not None} for r in rows]
    page = {"page_id": 0, "page": 1}
    assert got == [
        {**page, "position": 0},
        {**page, "position": 1, "title": "T", "popularity": 3.0, "vote_count": 4, "genre_ids": []},
        {**page, "position": 2, "vote_average": 7.25, "video": False},
        {**page, "position": 3},
    ]


def test_a_field_named_twice_has_its_last_value(spark):
    # Made-up API responses.
    body = '{"page":9,"page":1,"results":[{"id":1,"title":"a","title":"b"},{"id":2}]}'
    pages = spark.createDataFrame([(1, "/discover/movie", body)], "page_id long, url string, body string")
    rows = api_pages.ingest_catalog_pages(pages).collect()
    assert [(r.page, r.id, r.title) for r in rows] == [(1, 1, "b"), (1, 2, None)]


def test_reading_a_store_writes_nothing(spark, sf_dir, tmp_path):
    store = f"{tmp_path}/store"
    assert catalog_store.stored_documents(spark, store).count() == 0 and not os.path.exists(store)
    jobs.ingest_catalog_pages(spark, sf_dir, store)
    before = sorted(os.listdir(f"{store}/documents"))
    assert catalog_store.stored_documents(spark, store).count() > 0
    assert sorted(os.listdir(f"{store}/documents")) == before
    pages_by_file = catalog_store.stored_documents(spark, store).select("page_id", F.input_file_name()).distinct()
    assert pages_by_file.count() == pages_by_file.select("page_id").distinct().count()


def test_each_body_is_parsed_once(spark, sf_dir):
    pages = spark.read.parquet(os.path.join(sf_dir, "fetched_pages.parquet"))
    plan = api_pages.ingest_catalog_pages(pages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.count("parseJson") == 1


def test_genre_report_after_ingest_counts_elements(spark, sf_dir):
    report = jobs.catalog_genre_report_after_ingest(spark, sf_dir)
    catalog = spark.read.parquet(os.path.join(sf_dir, "catalog.parquet"))
    from tessera.sources.tables import Tables
    ingested = api_pages.ingest_catalog_pages(Tables(spark, sf_dir).fetched_pages)
    elements = (catalog.select(F.explode("genre_ids")).count() + ingested.select(F.explode("genre_ids")).count())
    assert report.agg(F.sum("movie_count")).first()[0] == elements


def _brute_force_ingest(pages):
    """Plain-Python reading of the API pages, for comparison."""
    import json

    kinds = {"adult": bool, "backdrop_path": str, "id": int, "original_language": str,
             "original_title": str, "overview": str, "popularity": (int, float), "poster_path": str,
             "release_date": str, "title": str, "video": bool, "vote_average": (int, float), "vote_count": int}
    out = []
    for page_id, url, body in pages:
        if "/discover/movie" not in url:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        page, results = doc.get("page"), doc.get("results")
        if not isinstance(page, int) or isinstance(page, bool) or not 1 <= page <= 5 or not isinstance(results, list):
            continue
        for pos, m in enumerate(results):
            m = m if isinstance(m, dict) else {}
            row = {}
            for k, t in kinds.items():
                v = m.get(k)
                ok = isinstance(v, t) and not (t is not bool and isinstance(v, bool))
                row[k] = (float(v) if k in ("popularity", "vote_average") else v) if ok else None
            g = m.get("genre_ids")
            row["genre_ids"] = g if isinstance(g, list) and all(isinstance(x, int) and not isinstance(x, bool) for x in g) else None
            out.append((page_id, page, pos, row["adult"], row["backdrop_path"], tuple(row["genre_ids"]) if row["genre_ids"] is not None else None,
                        row["id"], row["original_language"], row["original_title"], row["overview"], row["popularity"],
                        row["poster_path"], row["release_date"], row["title"], row["video"], row["vote_average"], row["vote_count"]))
    return out


def test_ingest_matches_brute_force(spark, sf_dir):
    pages = spark.read.parquet(os.path.join(sf_dir, "fetched_pages.parquet")).select("page_id", "url", "body").collect()
    want = sorted(_brute_force_ingest(pages), key=repr)
    got = api_pages.ingest_catalog_pages(spark.read.parquet(os.path.join(sf_dir, "fetched_pages.parquet")))
    got = sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in got.collect()), key=repr)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_document_store_round_trip(spark, sf_dir, fmt):
    from tessera.sources import documents
    from tessera.sources.tables import read_table
    catalog = read_table(spark, sf_dir, "catalog")
    path = os.path.join(tempfile.mkdtemp(prefix="docs-"), "store")
    documents.append_documents(catalog, path, fmt)
    documents.append_documents(catalog, path, fmt)
    back = documents.read_catalog(spark, path, fmt)
    assert back.count() == 2 * catalog.count()
    assert back.exceptAll(catalog.unionByName(catalog)).count() == 0
