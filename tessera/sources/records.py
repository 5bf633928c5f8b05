"""Labelled text records: ``Label: value`` lines, one per label, each
record closed by a ``---`` line.

Writing builds each record with native string functions. Reading takes the
closing line as the separator of rows, so a large file spreads over many tasks,
and numbers records in file order through a count per part of a file, so no
step sorts all records in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

SEPARATOR = "---"


def kv_record(values: list[tuple[str, str]], newline: str = "\n") -> F.Column:
    """The record text for (label, column) pairs, or null when a value
    holds a line break or ends in the separator, since it could not be
    read back."""
    lines = [F.concat(F.lit(f"{label}: "), F.coalesce(F.col(col), F.lit("")), F.lit(newline)) for label, col in values]
    text = F.concat(*lines, F.lit(SEPARATOR + newline))
    bad = F.lit(False)
    for _, col in values:
        c = F.coalesce(F.col(col), F.lit(""))
        bad = bad | c.rlike("[\r\n]") | c.endswith(SEPARATOR)
    return F.when(~bad, text)


def write_kv_records(df: DataFrame, path: str, order: list[str], newline: str = "\n") -> None:
    """Write the non-null ``record`` column as one text output in ``order``.

    The global sort range-partitions the rows, so part files follow the
    order by name.
    """
    body = F.expr(f"substring(record, 1, length(record) - {len(newline)})")
    (
        df.where(F.col("record").isNotNull())
        .orderBy(*order)
        .select(body.alias("value"))
        .write.option("lineSep", newline)
        .text(path)
    )


def _starts_with(prefix: str):
    return lambda line: line.startswith(prefix)


def read_kv_records(
    spark: SparkSession, path: str, labels: list[tuple[str, str]], newline: str = "\n"
) -> DataFrame:
    """Read records back, one column per (label, column) pair, with a
    0-based ``record_no`` in file order.

    Lines split at their first ``": "``; lines without one are ignored;
    when a label repeats in a record the last value wins; records with no
    label line are skipped; a last record without its ``---`` still counts.
    LF and CRLF files read the same, but only files whose line end is
    ``newline`` spread over several tasks; others are read as one row each.
    """
    checkpoint_root(spark)
    parts = spark.read.text(path, lineSep=newline + SEPARATOR + newline).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.explode(F.split("value", rf"(?md)^{SEPARATOR}\r?$")).alias("text"),
    )
    # Ids rise by one from record to record of a part, once those to skip are gone.
    found = parts.where(F.col("text").contains(": ")).withColumn("at", F.monotonically_increasing_id())
    cols = []
    for label, col in labels:
        prefix = f"{label}: "
        hit = F.try_element_at(F.filter("lines", _starts_with(prefix)), F.lit(-1))
        cols.append(F.substring(hit, len(prefix) + 1, 1 << 30).alias(col))
    rows = found.withColumn("lines", F.split("text", r"\r?\n")).select("file", "part", "at", *cols).checkpoint()
    counts = rows.groupBy("file", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    # One row per part: a running sum over the parts gives the number of each one's first record.
    before = F.sum("n").over(Window.orderBy("file", "part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    offsets = counts.select("file", "part", (before - F.col("first")).alias("offset"))
    return rows.join(offsets, ["file", "part"]).select(
        (F.col("offset") + F.col("at")).cast("bigint").alias("record_no"), *[col for _, col in labels]
    )
