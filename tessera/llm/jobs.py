"""Jobs over a folder of tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import encoding, fingerprints, infilling, languages, mixing, near_duplicates, neighbours, passages
from tessera.llm import personal_data_scan, quality, secret_scan, urls
from tessera.sources.tables import read_table

#: The mildest score at which a document counts as good.
GOOD = 0.7
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def held_out() -> Column:
    """A quarter of the documents, by their id, which nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and how well they recognise an edited text."""
    return fingerprints.edited_fingerprints(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, learned from three quarters of the labels."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scores = quality.score_quality(docs, labels, learn=~held_out())
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the known ones."""
    docs = read_table(spark, data_dir, "documents")
    found = languages.predict_languages(docs, languages.train_languages(docs, learn=~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in all documents."""
    return secret_scan.secret_digests(secret_scan.scan_secrets(read_table(spark, data_dir, "documents")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the later copies of repeated passages."""
    cleaned = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = urls.filter_urls(read_table(spark, data_dir, "pages"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encoding.encoding_digests(
        encoding.encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mixture of all sources takes from each document."""
    return mixing.taken_words(mixing.plan_mixture(read_table(spark, data_dir, "documents")))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their three-word shingles."""
    return near_duplicates.near_duplicate_components(
        read_table(spark, data_dir, "documents"), words=3, percent=85
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in all documents."""
    found = personal_data_scan.find_personal_data(read_table(spark, data_dir, "documents"))
    return personal_data_scan.personal_data_digests(found)


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts and digests of the fill-in-the-middle example made of each document."""
    return infilling.infilling_digests(infilling.infilling_examples(read_table(spark, data_dir, "documents")))
