import datetime as dt
import re
import tempfile

from tessera.plans import files as jobs
from tessera.sources import html
from tessera.sources.tables import Tables


def plain_series(pages):
    """The newest observation of each url, item and period, and the ragged rows, page by page."""
    best, ragged = {}, 0
    for page in pages:
        headings = {}
        for table_no, row_no, cells in html.page_tables(page["body"], "tbl-macro-data", row_headings=True):
            if row_no == 0:
                headings[table_no] = cells
                continue
            if len(cells) != len(headings[table_no]):
                ragged += 1
                continue
            for at, (period, cell) in enumerate(zip(headings[table_no], cells)):
                if at and re.fullmatch("[+-]?[0-9]+(,[0-9]+)?", cell):
                    order = (page["fetched_at"], page["page_id"], table_no, row_no, at)
                    key = (page["url"], cells[0], period)
                    best[key] = max(best.get(key, (order,)), (order, float(cell.replace(",", "."))))
    return {key: (value, order[0]) for key, (order, value) in best.items()}, ragged


def test_series_match_a_plain_reading(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="series-") + "/run"
    got = jobs.price_index_series(spark, sf_dir, out).collect()
    pages = Tables(spark, sf_dir).fetched_pages.where("body LIKE '%<table%'").collect()
    expected, ragged = plain_series(pages)
    assert len(got) == len(expected) > 100
    assert {(r["url"], r["item"], r["period"]): (r["value"], r["fetched_at"]) for r in got} == expected
    assert spark.read.parquet(f"{out}/quarantine").count() == ragged > 0


def test_later_pages_replace_observations_but_not_with_dashes(spark):
    # Made-up price pages.
    table = lambda *rows: (
        "<table id='tbl-macro-data'><thead><tr><th>Kỳ</th><th>T1</th><th>T2</th></tr></thead><tbody>"
        + "".join("<tr>" + "".join(f"<{tag}>{text}</{tag}>" for tag, text in row) + "</tr>" for row in rows) + "</tbody></table>"
    )
    td = lambda *texts: [("td", text) for text in texts]
    bodies = [
        table(td("A", "1,5", "+2"), [("th", "B"), *td("-0,25", "3.5")], td("A", "9")),
        table(td("A", "-", "4"), td("A", "", "5"), td("C", "1,", "٣")),
    ]
    folder = tempfile.mkdtemp(prefix="pages-")
    spark.createDataFrame(
        [(i, "u", dt.datetime(2024, 1, 1 + i), "text/html", body) for i, body in enumerate(bodies)],
        "page_id long, url string, fetched_at timestamp, content_type string, body string",
    ).write.parquet(f"{folder}/fetched_pages.parquet")
    got = {(r["item"], r["period"]): r["value"] for r in jobs.price_index_series(spark, folder).collect()}
    assert got == {("A", "T1"): 1.5, ("A", "T2"): 5.0, ("B", "T1"): -0.25}
