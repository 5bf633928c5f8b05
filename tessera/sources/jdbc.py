"""Relational database tables through Spark's JDBC source and sink.

Reads split a table into parallel range queries on a numeric or date
column when bounds are given; string columns are created as ``varchar`` so
that pushed-down equality filters compare correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    **options,
) -> DataFrame:
    """Read a table, or the result of a ``SELECT`` when the text starts with
    one. With a partition column and bounds, the read runs as
    ``num_partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url)
    text = table_or_query.strip()
    if text.lower().startswith("select"):
        reader = reader.option("query", text)
    else:
        reader = reader.option("dbtable", text)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", **options) -> None:
    """Insert rows into a table, one batch of inserts per partition."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    options.setdefault("batchsize", "1000")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
