"""Batch changes of attendance from entry and deletion forms, and the
change log that records them.

Names typed on forms are matched exactly (case, accents, Unicode form and
spaces count); when several rows carry a name, the smallest key wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import hours_value, parse_ymd
from tessera.operators.batch import (
    first_request,
    form_rows,
    smallest_key_by_name,
    stable_id,
    status_chain,
    with_new_ids,
)

DEFAULT_AS_OF = dt.date(2025, 1, 2)


def _as_of(as_of) -> F.Column:
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def resolve_names(posts: DataFrame, employees: DataFrame, day_types: DataFrame | None = None) -> DataFrame:
    """Add ``employee_id`` (and ``day_type_id`` when ``day_types`` is
    given) from the posted ``full_name`` and ``day_name``."""
    people = smallest_key_by_name(employees, "full_name", "employee_id", posts)
    out = posts.join(people, "full_name", "left")
    if day_types is not None:
        days = smallest_key_by_name(day_types, "day_name", "day_type_id")
        out = out.join(days, "day_name", "left")
    return out


def entry_posts(submissions: DataFrame) -> DataFrame:
    return form_rows(submissions, "add_attendance", ["full_name", "day_name", "hours", "by"])


def deletion_posts(submissions: DataFrame) -> DataFrame:
    return form_rows(submissions, "delete_attendance", ["full_name", "work_date", "by"]).withColumnRenamed(
        "work_date", "date_text"
    )


def resolve_entry_names(submissions: DataFrame, employees: DataFrame, day_types: DataFrame) -> DataFrame:
    """Keys for the names on attendance-entry forms."""
    return resolve_names(entry_posts(submissions), employees, day_types).select(
        "request_id", "employee_id", "day_type_id"
    )


def _deletion_targets(submissions: DataFrame, employees: DataFrame, attendance: DataFrame) -> DataFrame:
    """Deletion posts with the resolved employee, parsed date, and the
    number of attendance rows of that employee on that date (null if
    none). Attendance is cut to the requested pairs by a semi join before
    it is counted."""
    posts = resolve_names(deletion_posts(submissions), employees).withColumn(
        "work_date", parse_ymd("date_text")
    )
    pairs = posts.select("employee_id", "work_date").where(
        F.col("employee_id").isNotNull() & F.col("work_date").isNotNull()
    ).distinct()
    counts = (
        attendance.select("employee_id", "work_date")
        .join(pairs, ["employee_id", "work_date"], "left_semi")
        .groupBy("employee_id", "work_date")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return posts.join(counts, ["employee_id", "work_date"], "left")


def attendance_exists(submissions: DataFrame, employees: DataFrame, attendance: DataFrame) -> DataFrame:
    """Deletion requests whose employee and date have attendance rows, with
    the number of rows."""
    return _deletion_targets(submissions, employees, attendance).where(F.col("records").isNotNull()).select(
        "request_id", "employee_id", "work_date", "records"
    )


def add_attendance(
    attendance: DataFrame,
    submissions: DataFrame,
    employees: DataFrame,
    day_types: DataFrame,
    as_of=DEFAULT_AS_OF,
) -> tuple[DataFrame, DataFrame]:
    """Append entry forms as attendance rows dated ``as_of``.

    Rejects, in order: unknown_employee, unknown_day_type, bad_hours. There
    is no range or duplicate check. New ids are ``BC`` + a marker + the
    request id, so a rerun assigns the same ids, and a number if attendance
    has that id.
    """
    entries = with_new_ids(entry_posts(submissions), "BC", attendance, "attendance_id")
    posts = resolve_names(entries, employees, day_types).withColumn(
        "parsed_hours", hours_value("hours")
    )
    status = status_chain(
        (F.col("employee_id").isNull(), "unknown_employee"),
        (F.col("day_type_id").isNull(), "unknown_day_type"),
        (F.col("parsed_hours").isNull(), "bad_hours"),
        otherwise="added",
    )
    judged = posts.withColumn("status", status)
    added = F.col("status") == "added"
    outcomes = judged.select(
        "request_id",
        F.when(added, F.col("new_id")).alias("attendance_id"),
        F.when(added, F.col("employee_id")).alias("employee_id"),
        F.when(added, F.col("day_type_id")).alias("day_type_id"),
        F.when(added, _as_of(as_of)).alias("work_date"),
        F.when(added, F.col("parsed_hours")).alias("hours"),
        "status",
        "by",
    )
    return apply_additions(attendance, outcomes), outcomes


def apply_additions(attendance: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Attendance with the ``added`` outcomes appended."""
    new_rows = outcomes.where(F.col("status") == "added").select(
        "attendance_id", "day_type_id", "employee_id", "work_date", "hours"
    )
    return attendance.unionByName(new_rows)


def delete_attendance(
    attendance: DataFrame, submissions: DataFrame, employees: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove every record of the named employee on the given date.

    Rejects, in order: bad_date, empty_name, unknown_employee, not_found,
    duplicate_in_batch (a smaller request targets the same employee and
    date).
    """
    judged = first_request(_deletion_targets(submissions, employees, attendance), ["employee_id", "work_date"])
    status = status_chain(
        (F.col("work_date").isNull(), "bad_date"),
        (F.col("full_name").isNull() | (F.col("full_name") == ""), "empty_name"),
        (F.col("employee_id").isNull(), "unknown_employee"),
        (F.col("records").isNull(), "not_found"),
        (~F.col("is_first"), "duplicate_in_batch"),
        otherwise="deleted",
    )
    judged = judged.withColumn("status", status)
    outcomes = judged.select(
        "request_id",
        "employee_id",
        "work_date",
        F.when(F.col("status") == "deleted", F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("removed"),
        "status",
        "by",
    )
    return apply_deletions(attendance, outcomes), outcomes


def apply_deletions(attendance: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Attendance without every record of a ``deleted`` outcome's employee
    and date."""
    gone = outcomes.where(F.col("status") == "deleted").select("employee_id", "work_date")
    remaining = attendance.join(gone, ["employee_id", "work_date"], "left_anti")
    return remaining.select(*attendance.columns)


def removed_rows(attendance: DataFrame, delete_outcomes: DataFrame) -> DataFrame:
    """The attendance rows a deletion batch removes, with the request that
    removed each."""
    gone = delete_outcomes.where(F.col("status") == "deleted").select("request_id", "employee_id", "work_date", "by")
    return attendance.select("attendance_id", "employee_id", "work_date").join(gone, ["employee_id", "work_date"])


def change_log_rows(
    add_outcomes: DataFrame,
    removed: DataFrame,
    staff_accounts: DataFrame,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """One log row per added record (action ``add``) and per removed record
    (action ``delete``), with the acting account: the smallest account id
    whose login equals the form's ``by`` exactly."""
    adds = add_outcomes.where(F.col("status") == "added").select(
        "request_id", "attendance_id", "by", F.lit("add").alias("action")
    )
    deletes = removed.select("request_id", "attendance_id", "by", F.lit("delete").alias("action"))
    actors = adds.unionByName(deletes).select(F.col("by").alias("login"))
    accounts = smallest_key_by_name(staff_accounts, "login", "account_id", actors).withColumnRenamed("login", "by")
    return adds.unionByName(deletes).join(accounts, "by", "left").select(
        stable_id("LSCN", "request_id", "attendance_id").alias("log_id"),
        "account_id",
        "attendance_id",
        _as_of(as_of).alias("changed_on"),
        "action",
    )
