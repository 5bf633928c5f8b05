import datetime as dt
import json

from tessera.operators.page_audit import unusable_pages
from tessera.sources import html
from tessera.sources.tables import Tables


def reason(url, body):
    if "/discover/movie" in url:
        try:
            doc = json.loads(body)
        except ValueError:
            return "not_json"
        if not isinstance(doc, dict):
            return "not_json"
        fine = type(doc.get("page")) is int and isinstance(doc.get("results"), list) and doc["results"]
        return None if fine else "no_results"
    if "/cpi.htm" in url:
        return None if any(n and cells for _, n, cells in html.page_tables(body, "tbl-macro-data")) else "no_table"
    return None if html.page_cards(body) else "no_cards"


def plain_audit(pages):
    kinds = ("/discover/movie", "/cpi.htm", "/search/title/")
    judged = [(p, reason(p["url"], p["body"])) for p in pages if any(kind in p["url"] for kind in kinds)]
    usable = [(p["url"], p["fetched_at"], p["page_id"]) for p, why in judged if why is None]
    return {
        p["page_id"]: (why, min([(at, i) for url, at, i in usable if url == p["url"] and at > p["fetched_at"]], default=(0, None))[1])
        for p, why in judged if why
    }


def test_audit_matches_a_plain_reading(spark, sf_dir):
    pages = Tables(spark, sf_dir).fetched_pages
    got = {r["page_id"]: (r["reason"], r["recovered_by"]) for r in unusable_pages(pages).collect()}
    assert got == plain_audit(pages.collect()) and got


def test_every_reason_and_the_next_usable_fetch(spark):
    # Made-up pages.
    good = '{"page":1,"results":[{"id":1}]}'
    table = "<table id='tbl-macro-data'><thead><tr><th>a</th></tr></thead><tbody>{}</tbody></table>"
    api = "/discover/movie?page=1"
    rows = [
        (1, api, 1, good[:-1]), (2, api, 2, "[1]"), (3, api, 3, good), (4, api, 3, good), (5, api, 4, '{"page":"1","results":[1]}'),
        (6, api, 2, '{"page":1,"results":[]}'), (7, "/cpi.htm", 1, table.format("<tr></tr>")),
        (8, "/cpi.htm", 1, table.format("<tr><td></td></tr>")), (9, "/search/title/", 1, "<p>none</p>"), (10, "/other", 1, ""),
        (11, "/search/title/?next=/cpi.htm", 1, "x"),
    ]
    pages = spark.createDataFrame(
        [(i, url, dt.datetime(2024, 1, day), "", body) for i, url, day, body in rows],
        "page_id long, url string, fetched_at timestamp, content_type string, body string")
    got = {r["page_id"]: (r["reason"], r["recovered_by"]) for r in unusable_pages(pages).collect()}
    assert got == plain_audit(pages.collect()) == {
        1: ("not_json", 3), 2: ("not_json", 3), 5: ("no_results", None), 6: ("no_results", 3),
        7: ("no_table", None), 9: ("no_cards", None), 11: ("no_table", None)}
