"""CSV readers and writers.

Quotes inside fields are doubled (``escape='"'``), not backslash-escaped,
so files round-trip through other tools. Spark's writer trims leading and
trailing spaces by default; that is turned off so titles keep them.
Whole folders are read, never a single part file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Bounds the size of each written file, so a reader can split work by file
# even where records may span lines.
MAX_RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write UTF-8 CSV; fields holding commas, quotes or line breaks are
    quoted and inner quotes doubled. Null is an empty field."""
    (
        df.write.mode(mode)
        .option("header", header)
        .option("escape", '"')
        .option("quote", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .csv(path)
    )


def _reader(spark: SparkSession, multi_line: bool):
    # Only an unquoted empty field is null; the writer quotes empty strings
    # (""), and a null marker that never occurs keeps them empty on read.
    return (
        spark.read.option("escape", '"')
        .option("nullValue", "\u0000")
        .option("quote", '"')
        .option("encoding", "UTF-8")
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
    )


def read_csv(spark: SparkSession, path: str, infer: bool = True, multi_line: bool = True) -> DataFrame:
    """Read CSV with a header line; column types are inferred, or all text
    when ``infer`` is false."""
    return _reader(spark, multi_line).option("header", True).option("inferSchema", infer).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, header: bool = False,
                   multi_line: bool = True) -> DataFrame:
    """Read CSV by position into a declared schema."""
    return _reader(spark, multi_line).option("header", header).schema(schema).csv(path)
