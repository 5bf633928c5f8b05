"""Stored fetches that gave no data, and the later fetches that made up for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources import api_pages, html

CATALOG_PAGE, PRICE_PAGE, LISTING_PAGE = "/discover/movie", "/cpi.htm", "/search/title/"


def _catalog_reasons(pages: DataFrame) -> DataFrame:
    docs = api_pages.page_objects(pages.select("page_id", "body"))
    kind = lambda path: F.schema_of_variant(F.try_variant_get("doc", path, "variant"))
    results = F.try_variant_get("doc", "$.results", "array<variant>")
    usable = (kind("$.page") == "BIGINT") & (F.size(results) > 0)
    return docs.select(
        "page_id",
        F.when(~F.coalesce(F.schema_of_variant("doc").startswith("OBJECT"), F.lit(False)), "not_json")
        .when(~F.coalesce(usable, F.lit(False)), "no_results")
        .alias("reason"),
    )


def _missing(pages: DataFrame, found: DataFrame, reason: str) -> DataFrame:
    """``reason`` for the pages that gave no row of ``found``."""
    given = found.select("page_id").distinct().withColumn("given", F.lit(True))
    return pages.select("page_id").join(given, "page_id", "left").select(
        "page_id", F.when(F.col("given").isNull(), reason).alias("reason")
    )


def unusable_pages(pages: DataFrame) -> DataFrame:
    """Catalog, price and listing pages without data, each with the reason:
    not_json, no_results, no_table or no_cards.

    ``recovered_by`` is the usable page of the same url that was fetched next (ties:
    the smallest page_id), null when the url must be fetched again.
    """
    kind = F.coalesce(*[F.when(F.contains("url", F.lit(part)), part) for part in (CATALOG_PAGE, PRICE_PAGE, LISTING_PAGE)])
    known = pages.withColumn("kind", kind)
    of = lambda part: known.where(F.col("kind") == part)
    tables = html.extract_html_tables(of(PRICE_PAGE)).where((F.col("row_no") > 0) & (F.size("cells") > 0))
    reasons = (
        _catalog_reasons(of(CATALOG_PAGE))
        .unionByName(_missing(of(PRICE_PAGE), tables, "no_table"))
        .unionByName(_missing(of(LISTING_PAGE), html.extract_listing_cards(of(LISTING_PAGE)), "no_cards"))
    )
    judged = pages.select("page_id", "url", "fetched_at").join(reasons, "page_id")
    # From the last fetch back, all that are later than the current one.
    later = Window.partitionBy("url").orderBy(F.desc(F.unix_micros("fetched_at"))).rangeBetween(Window.unboundedPreceding, -1)
    usable = F.when(F.col("reason").isNull(), F.struct("fetched_at", "page_id"))
    return judged.withColumn("next", F.min(usable).over(later)).where(F.col("reason").isNotNull()).select(
        "page_id", "url", "fetched_at", "reason", F.col("next.page_id").alias("recovered_by")
    )
