"""Adding columns without minding what the others are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores in front if a column has it."""
    while name.lower() in map(str.lower, rows.columns):
        name = f"_{name}"
    return name


def with_fields(rows: DataFrame, made: Column, names: list[str]) -> DataFrame:
    """``rows`` with the named fields of the struct ``made`` as columns, each
    replaced if there is one. Other columns keep their names and values."""
    own = unused_name(rows, "made")
    kept = [F.col(f"`{name}`") for name in rows.columns if name not in names]
    return rows.withColumn(own, made).select(*kept, *[F.col(f"{own}.{name}") for name in names])
