"""Tags that set a movie apart from others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import folded


def characteristic_tags(tags: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` tags of each listed movie with the largest weight: the users who
    gave it, times the logarithm of how rare the tag is among tagged movies.

    Spellings that differ in case, Unicode form or spacing are one tag, and a user
    counts once. Ties go to more users, then to the first tag by code point.
    """
    given = tags.select("movie_id", "user_id", folded("tag").alias("tag")).where("tag != ''")
    given = given.join(movies.select("movie_id"), "movie_id", "left_semi").distinct()
    users = given.groupBy("movie_id", "tag").agg(F.count(F.lit(1)).alias("users"))
    spread = users.groupBy("tag").agg(F.count(F.lit(1)).alias("with_tag"))
    tagged = users.agg(F.count_distinct("movie_id").alias("tagged"))
    weight = F.round(F.col("users") * F.log(F.col("tagged") / F.col("with_tag")), 9)
    weighed = users.join(spread, "tag").crossJoin(F.broadcast(tagged)).withColumn("weight", weight)
    order = Window.partitionBy("movie_id").orderBy(F.desc("weight"), F.desc("users"), "tag")
    best = weighed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(movies.select("movie_id", "title"), "movie_id").select("movie_id", "rank", "title", "tag", "users", "weight")
