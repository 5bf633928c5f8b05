"""The employees whose names are closest to a name that matches nobody.

Two names within two edits become equal when at most two characters are taken out
of each. So both sides list what is left of a name after up to two deletions, an
equi-join finds the pairs, and the true distance decides. Each distinct name is
listed once, however many employees or forms carry it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import folded, strip_ws
from tessera.operators.batch import form_rows

EDITS = 2


def _shorter(texts: Column) -> Column:
    """The texts and all that one deletion makes of them."""
    less = lambda text: F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))),
        lambda at: F.concat(F.substr(text, F.lit(1), at - 1), F.substr(text, at + 1)),
    )
    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, less))))


def _remains(names: DataFrame) -> DataFrame:
    """``names`` once for each text that up to two deletions leave of ``name``."""
    rests = F.array(F.col("name"))
    for _ in range(EDITS):
        names = names.withColumn("rests", _shorter(rests))
        rests = F.col("rests")
    return names.select("name", F.explode("rests").alias("rest"))


def unmatched_names(submissions: DataFrame, employees: DataFrame) -> DataFrame:
    """request_id and full_name of attendance forms whose name no employee has."""
    forms = [form_rows(submissions, form, ["full_name"]) for form in ("add_attendance", "delete_attendance")]
    posts = forms[0].unionByName(forms[1]).select("request_id", "full_name").where(strip_ws("full_name") != "")
    return posts.join(employees.select("full_name"), "full_name", "left_anti")


def suggest_employees(posts: DataFrame, employees: DataFrame) -> DataFrame:
    """For each row of ``posts`` (request_id, full_name) the employee whose name is
    closest, within two inserted, deleted or replaced characters; case, spacing and
    Unicode form don't count.

    ``candidates`` counts the employees at that distance, and employee_id is the
    smallest of theirs. Without any, it is 0 and the others are null.
    """
    typed = posts.select("full_name").distinct().select("full_name", folded("full_name").alias("name"))
    people = employees.groupBy(folded("full_name").alias("name")).agg(
        F.count(F.lit(1)).alias("people"), F.min("employee_id").alias("employee_id")
    )
    left = _remains(typed.select("name").distinct())
    right = _remains(people.select("name")).withColumnRenamed("name", "known")
    pairs = left.join(right, "rest").select("name", "known").distinct()
    near = pairs.withColumn("distance", F.levenshtein("name", "known")).where(F.col("distance") <= EDITS)
    by_distance = near.join(people.withColumnRenamed("name", "known"), "known").groupBy("name", "distance").agg(
        F.sum("people").alias("candidates"), F.min("employee_id").alias("employee_id")
    )
    closest = by_distance.groupBy("name").agg(F.min(F.struct("distance", "candidates", "employee_id")).alias("closest"))
    found = typed.join(closest, "name").select("full_name", "closest.*")
    return posts.join(found, "full_name", "left").select(
        "request_id", "full_name", "employee_id", "distance", F.coalesce("candidates", F.lit(0)).alias("candidates")
    )
