"""The catalog store: documents loaded from API pages, kept as Parquet files
that are only ever added to.

Batch and streaming loads append through the same function, so both skip
pages that are stored and give ids that nothing stored has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schemas import CATALOG, DOCUMENT_FIELDS
from tessera.session import work_path
from tessera.sources.documents import append_documents
from tessera.sources.tables import read_stored

STORED = T.StructType(
    CATALOG.fields
    + [
        T.StructField("page_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
    ]
)


def stored_documents(spark: SparkSession, store: str) -> DataFrame:
    """Every document in the store, with the page that it came from."""
    return read_stored(spark, f"{store}/documents", STORED)


def stored_page_rows(spark: SparkSession, store: str) -> DataFrame:
    """The store's documents as (page_id, page, position, document fields)."""
    return stored_documents(spark, store).select("page_id", "page", "position", *DOCUMENT_FIELDS)


def append_pages(rows: DataFrame, catalog: DataFrame, store: str) -> None:
    """Append the movies of API pages to the store, once for each page.

    Pages that are stored already are skipped, so a rerun or a restart adds
    nothing twice. New ``row_id``s lie above all those of the catalog and the
    store: every page gets as many ids as the largest new page has movies.
    """
    spark = rows.sparkSession
    stored = stored_documents(spark, store)
    known = stored.select(F.col("page_id").alias("known_page")).distinct()
    fresh = rows.join(known, F.col("page_id").eqNullSafe(F.col("known_page")), "left_anti")
    # Written first, so that the pages are parsed once and ids rest on stored rows.
    staging = work_path(spark, "ingest_staging")
    place = F.row_number().over(Window.partitionBy("page_id").orderBy("position")) - 1
    fresh.withColumn("place", place).write.parquet(staging)
    staged = spark.read.parquet(staging)
    low, width = staged.agg(F.min("page_id"), F.max("place") + 1).first()
    if width is None:
        return
    base = catalog.select("row_id").unionByName(stored.select("row_id")).agg(F.max("row_id")).first()[0] or 0
    number = F.coalesce(F.col("page_id") - F.lit(low) + 1, F.lit(0))  # a page without an id comes first
    numbered = staged.withColumn("row_id", F.lit(base) + 1 + number * width + F.col("place"))
    # A page lies in one file, so a stop while files are added leaves no part of one.
    append_documents(numbered.select(*STORED.names).repartition("page_id"), f"{store}/documents")
