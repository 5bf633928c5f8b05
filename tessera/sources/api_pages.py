"""Bulk load of stored catalog API responses.

Each response body is parsed once into a variant, which keeps the JSON type
of every value. A field counts only with the type that the catalog declares,
so a number given as text reads as null. A cut-off body, text after the
object or an error object yields nothing. Where an object names a field twice,
the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schemas import CATALOG_FIELDS

API_PATH = "/discover/movie"
_REPEATED_FIELDS = "spark.sql.variant.allowDuplicateKeys"


def _typed(movie: str, field: T.StructField) -> Column:
    """A field of a JSON object, or null if its JSON type is another one."""
    value = F.try_variant_get(movie, f"$.{field.name}", "variant")
    kind = F.schema_of_variant(value)
    read = F.try_variant_get(movie, f"$.{field.name}", field.dataType.simpleString())
    if isinstance(field.dataType, T.ArrayType):
        return F.when(kind.isin("ARRAY<BIGINT>", "ARRAY<VOID>") & F.forall(read, lambda x: x.isNotNull()), read)
    if isinstance(field.dataType, T.DoubleType):
        return F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)") & (F.abs(read) < float("inf")), read)
    return F.when(kind == field.dataType.simpleString().upper(), read)


def page_objects(pages: DataFrame) -> DataFrame:
    """``pages`` with ``doc``, the variant of a body that is one complete JSON
    value, else null."""
    # The parser stops after one value, so the body is read as the only
    # element of an array. Exploding it keeps later filters from parsing again.
    values = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))), "$", "array<variant>"
    )
    only = F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, F.get(v, F.lit(0))))
    # Spark takes this setting into the plan when it is made.
    before = pages.sparkSession.conf.get(_REPEATED_FIELDS)
    pages.sparkSession.conf.set(_REPEATED_FIELDS, "true")
    try:
        return pages.select("*", F.explode(only).alias("doc"))
    finally:
        pages.sparkSession.conf.set(_REPEATED_FIELDS, before)


def ingest_catalog_pages(
    pages: DataFrame, first_page: int | None = 1, last_page: int | None = 5, carried: tuple[str, ...] = ()
) -> DataFrame:
    """One row per movie in the ``results`` of API pages ``first_page`` to
    ``last_page``: (page_id, page, position, 14 document fields). None leaves
    that end open. The columns ``carried`` of the page come along.

    Repeated movies stay repeated. The url filter runs before the JSON
    parse, so only API bodies are parsed.
    """
    docs = page_objects(pages.where(F.col("url").contains(API_PATH)).select("page_id", "body", *carried))
    page = F.try_variant_get("doc", "$.page", "bigint")
    kept = docs.where(F.schema_of_variant(F.try_variant_get("doc", "$.page", "variant")) == "BIGINT")
    if first_page is not None:
        kept = kept.where(page >= first_page)
    if last_page is not None:
        kept = kept.where(page <= last_page)
    return kept.select(
        "page_id",
        *carried,
        page.try_cast("int").alias("page"),
        F.posexplode(F.try_variant_get("doc", "$.results", "array<variant>")).alias("position", "movie"),
    ).select("page_id", *carried, "page", "position", *[_typed("movie", f).alias(f.name) for f in CATALOG_FIELDS.fields])
