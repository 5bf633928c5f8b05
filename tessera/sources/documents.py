"""Document stores: catalog documents kept as Parquet or JSON files, and
the nested genre dictionary document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import CATALOG


def append_documents(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append documents with no key check; a rerun duplicates them."""
    df.write.mode("append").format(fmt).save(path)


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan catalog documents under the declared schema; fields absent from
    a document read as null."""
    return spark.read.schema(CATALOG).format(fmt).load(path)


def write_genre_document(genre_names: DataFrame, path: str) -> None:
    """Write the dictionary as one multi-line JSON document
    ``{"genres": [{"id": .., "name": ..}, ...]}`` in a single file.

    The dictionary is a fixed list of a few dozen names, so gathering it
    into one row is bounded.
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col("genre_id").alias("id"), F.col("genre").alias("name"))))
    doc = genre_names.agg(entries.alias("g")).select(
        F.concat(
            F.lit('{"genres": [\n  '),
            F.array_join(F.transform("g", lambda e: F.to_json(e)), ",\n  "),
            F.lit("\n]}"),
        ).alias("value")
    )
    doc.coalesce(1).write.text(path)


def read_genres(spark: SparkSession, path: str) -> DataFrame:
    """Read a nested genre document into (genre_id, genre) rows."""
    doc = spark.read.schema("genres array<struct<id:bigint,name:string>>").option("multiLine", True).json(path)
    return doc.select(F.inline("genres")).select(F.col("id").alias("genre_id"), F.col("name").alias("genre"))
