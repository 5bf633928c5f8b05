"""Tables and film cards out of stored web pages.

HTML cannot be parsed with Spark expressions, so each page body goes
through Python's standard ``html.parser`` inside ``mapInPandas``: pages
stay spread over the cluster, Arrow moves them in batches, and only the
page id and body columns travel. A cheap native filter drops pages that
cannot hold what is sought before any Python runs.

The parsers are sent to executors by value, so executors need only pandas
and the standard library, not this package.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_ROW_SCHEMA = "page_id bigint, table_no int, row_no int, cells array<string>"
CARD_FIELDS = ["title", "year", "genre", "rating", "runtime", "votes", "gross"]
CARD_SCHEMA = "page_id bigint, card_no int, " + ", ".join(f"{c} string" for c in CARD_FIELDS)
MISSING = "N/A"
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def _text(value: str) -> str:
    """Cell or field text without surrounding white space of any kind."""
    return value.strip()


def page_tables(body: str, table_id: str, row_headings: bool = False) -> list[tuple[int, int, list[str]]]:
    """(table_no, row_no, cells) of every table with ``table_id`` that holds
    ``thead`` and ``tbody``.

    Row 0 has the text of every ``th`` inside ``thead``; each ``tr`` inside
    ``tbody`` is a row of its ``td`` texts, with ``row_headings`` of its ``th``
    texts too. A table inside another with the same id gives its own rows and is
    part of the outer one's.
    """
    cells = ("td", "th") if row_headings else ("td",)
    tables = [t for t in _tree(body).all("table") if t.attrs.get("id") == table_id]
    out = []
    for table_no, table in enumerate(tables):
        head, rows = next(table.all("thead"), None), next(table.all("tbody"), None)
        if head is None or rows is None:
            continue
        out.append((table_no, 0, [_text(cell.text()) for cell in head.all("th")]))
        for row_no, row in enumerate(rows.all("tr"), start=1):
            out.append((table_no, row_no, [_text(cell.text()) for cell in row.all(*cells)]))
    return out


def extract_html_tables(pages: DataFrame, table_id: str = "tbl-macro-data", row_headings: bool = False) -> DataFrame:
    """Rows of the tables with ``table_id`` in every page, as
    (page_id, table_no, row_no, cells); row 0 is the header. ``row_headings``
    counts ``th`` cells in the other rows too."""

    def run(batches):
        for pdf in batches:
            rows = []
            for page_id, body in zip(pdf["page_id"], pdf["body"]):
                for table_no, row_no, cells in page_tables(body or "", table_id, row_headings):
                    rows.append((page_id, table_no, row_no, cells))
            yield pd.DataFrame(rows, columns=["page_id", "table_no", "row_no", "cells"])

    candidates = pages.where(F.col("body").rlike("(?i)<table")).select("page_id", "body")
    return candidates.mapInPandas(run, TABLE_ROW_SCHEMA)


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def iter(self):
        """This node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, _Node):
                yield node
                stack.extend(reversed(node.children))

    def all(self, *tags: str):
        """The elements of these names inside this one, in document order."""
        return (node for node in self.iter() if node is not self and node.tag in tags)

    def text(self) -> str:
        parts = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def first(self, pred):
        for node in self.iter():
            if node is not self and pred(node):
                return node
        return None


_CELLS = {"td", "th"}
_SECTIONS = {"thead", "tbody", "tfoot"}
#: The parts of a table that end where another part starts, as browsers allow.
_ENDED_BY = (
    dict.fromkeys(_CELLS, _CELLS) | {"tr": _CELLS | {"tr"}} | dict.fromkeys(_SECTIONS, _CELLS | {"tr"} | _SECTIONS)
)


class _TreeParser(HTMLParser):
    """Builds an element tree; an end tag closes the nearest open element
    of that name and everything opened inside it. Cells, rows and sections
    of a table may be left unclosed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.open = [self.root]

    def _end_table_parts(self, ended):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == "table":
                return
            if self.open[i].tag in ended:
                del self.open[i:]

    def handle_starttag(self, tag, attrs):
        if tag in _ENDED_BY:
            self._end_table_parts(_ENDED_BY[tag])
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.open[-1])
        self.open[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def _tree(body: str) -> _Node:
    parser = _TreeParser()
    parser.feed(body)
    parser.close()
    return parser.root


def _has_class(*names):
    return lambda n: set(names) <= n.classes()


def _field_after_label(card: _Node, label: str) -> str:
    seen = False
    for node in card.iter():
        if node is card:
            continue
        if not seen:
            if node.tag == "span" and _text(node.text()) == label:
                seen = True
        elif node.tag == "span" and node.attrs.get("name") == "nv" and "data-value" in node.attrs:
            return _text(node.text())
    return MISSING


def _text_or_missing(node) -> str:
    return MISSING if node is None else _text(node.text())


def card_fields(card: _Node) -> dict[str, str]:
    """The seven fields of one film card as raw trimmed text."""
    h3 = card.first(lambda n: n.tag == "h3")
    p = card.first(lambda n: n.tag == "p")
    rating_box = card.first(lambda n: n.tag == "div" and "ratings-imdb-rating" in n.classes())
    return {
        "title": _text_or_missing(h3.first(lambda n: n.tag == "a") if h3 else None),
        "year": _text_or_missing(
            h3.first(lambda n: n.tag == "span" and "lister-item-year" in n.classes()) if h3 else None
        ),
        "genre": _text_or_missing(p.first(lambda n: n.tag == "span" and "genre" in n.classes()) if p else None),
        "runtime": _text_or_missing(p.first(lambda n: n.tag == "span" and "runtime" in n.classes()) if p else None),
        "rating": _text_or_missing(rating_box.first(lambda n: n.tag == "strong") if rating_box else None),
        "votes": _field_after_label(card, "Votes:"),
        "gross": _field_after_label(card, "Gross:"),
    }


def page_cards(body: str) -> list[dict[str, str]]:
    """Fields of every ``div.lister-item.mode-advanced`` card in a page."""
    is_card = _has_class("lister-item", "mode-advanced")
    cards = [n for n in _tree(body).all("div") if is_card(n)]
    return [card_fields(c) for c in cards]


def extract_listing_cards(pages: DataFrame) -> DataFrame:
    """One row per film card: (page_id, card_no, title, year, genre,
    rating, runtime, votes, gross); a missing element gives ``N/A``."""

    def run(batches):
        for pdf in batches:
            rows = []
            for page_id, body in zip(pdf["page_id"], pdf["body"]):
                for card_no, fields in enumerate(page_cards(body or "")):
                    rows.append((page_id, card_no, *[fields[c] for c in CARD_FIELDS]))
            yield pd.DataFrame(rows, columns=["page_id", "card_no", *CARD_FIELDS])

    candidates = pages.where(F.col("body").contains("lister-item")).select("page_id", "body")
    return candidates.mapInPandas(run, CARD_SCHEMA)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
