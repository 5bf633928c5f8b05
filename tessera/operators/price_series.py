"""Numeric series out of the wide price-index tables of stored pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A whole number or one with a decimal comma, in ASCII digits.
OBSERVATION = r"^[+-]?[0-9]+(,[0-9]+)?\z"


def _number(cell: Column) -> Column:
    return F.when(cell.rlike(OBSERVATION), F.replace(cell, F.lit(","), F.lit(".")).cast("double"))


def body_rows(tables: DataFrame) -> DataFrame:
    """Every row after a table's headings, with the texts of these as ``periods``."""
    headings = tables.where("row_no = 0").select("page_id", "table_no", F.col("cells").alias("periods"))
    return tables.where("row_no > 0").join(headings, ["page_id", "table_no"])


def ragged_rows(rows: DataFrame) -> DataFrame:
    """Rows with more or fewer cells than their table has headings, whose cells
    can't be told apart by period."""
    return rows.where(F.size("cells") != F.size("periods"))


def price_series(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """url, item, period, value and fetched_at: the newest observation of each item
    and period of a source.

    The first cell of a row is the item, each further one belongs to the heading
    at its position. Of several observations, the one fetched last counts, then the
    one of the largest page, table, row and cell. A cell without a number leaves an
    earlier observation standing.
    """
    cells = F.arrays_zip(F.col("periods").alias("period"), F.transform("cells", _number).alias("value"))
    observed = rows.where(F.size("cells") == F.size("periods")).select(
        "page_id", "table_no", "row_no", F.get("cells", F.lit(0)).alias("item"), F.posexplode(cells).alias("cell", "x")
    ).where("cell > 0 AND x.value IS NOT NULL")
    dated = observed.join(pages.select("page_id", "url", "fetched_at"), "page_id")
    newest = Window.partitionBy("url", "item", "x.period").orderBy(
        *[F.desc(name) for name in ("fetched_at", "page_id", "table_no", "row_no", "cell")]
    )
    return dated.withColumn("age", F.row_number().over(newest)).where("age = 1").select(
        "url", "item", "x.period", "x.value", "fetched_at"
    )
