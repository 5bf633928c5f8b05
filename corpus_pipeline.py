"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one
before kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.encoding import encode_documents
from tessera.llm.jobs import GOOD, tokenizer_file
from tessera.llm.mixing import mix_documents
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.passages import remove_repeated_passages
from tessera.llm.quality import score_quality
from tessera.session import work_path
from tessera.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = score_quality(docs, read_table(spark, data_dir, "labels"))
    return scored.where(F.col("score") >= GOOD).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove later copies of passages, and documents of which nothing is left."""
    cleaned = remove_repeated_passages(docs).where("removed_lines = 0 or trim(text) != ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source as often as its target weight says, shuffled into shards."""
    return mix_documents(docs).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, packed, with their number."""
    # Python processes go on to other work afterwards, so they keep fewer words.
    encoded = encode_documents(docs, tokenizer_file(), kept_words=100_000)
    return encoded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("int").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_copy),
    ("source mixing", mix_sources),
    ("bpe encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
