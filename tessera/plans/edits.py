"""Batch edit jobs: apply one batch of form posts to a snapshot of each
table, write the new table to a fresh location beside the outcomes, and
return the outcomes as written."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import accounts as acc
from tessera.operators import attendance_edits as att
from tessera.operators import catalog_edits as cat
from tessera.operators import payroll as pay
from tessera.operators.name_suggestions import suggest_employees, unmatched_names
from tessera.plans.payroll import MONTHLY_PAY_PER_EMPLOYEE_SQL
from tessera.schemas import DOCUMENT_FIELDS, TEXT_FIELDS
from tessera.session import work_path
from tessera.sources.tables import Tables


def persist_change(
    spark: SparkSession,
    name: str,
    new_table: Callable[[DataFrame], DataFrame],
    outcomes: DataFrame,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the outcomes, then the new table, under a new folder and
    return the outcomes read back from storage.

    ``new_table`` makes the new table from the stored outcomes, so the batch
    is judged once and the big table is scanned once more only to be
    rewritten.
    """
    base = out_dir or work_path(spark, name)
    stored = _stored(spark, outcomes, f"{base}/outcomes")
    new_table(stored).write.mode("errorifexists").parquet(f"{base}/table")
    return stored


def _stored(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new folder and read them from there."""
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) for the outcomes, over views named as the tables.
_NUM = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _int_text_sql(x: str) -> str:
    t = f"trim({x})"
    return (
        f"(CASE WHEN {t} = '' THEN 0::BIGINT "
        f"WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS BIGINT) "
        f"WHEN regexp_matches({t}, {_NUM}) AND TRY_CAST({t} AS DOUBLE) = floor(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST(TRY_CAST({t} AS DOUBLE) AS BIGINT) END)"
    )


def _num_or_zero_sql(x: str) -> str:
    t = f"trim({x})"
    return f"coalesce(CASE WHEN {t} = '' THEN 0.0 WHEN regexp_matches({t}, {_NUM}) THEN TRY_CAST({t} AS DOUBLE) END, 0.0)"


def _genre_list_sql(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN list_bool_and(list_transform(string_split({x}, ','), lambda p: {_int_text_sql('p')} IS NOT NULL)) "
        f"THEN list_transform(string_split({x}, ','), lambda p: {_int_text_sql('p')}) ELSE [0::BIGINT] END)"
    )


NORMALIZE_MOVIES_SQL = f"""
SELECT request_id,
  coalesce(fields['adult'] <> '', false) AS adult,
  fields['backdrop_path'] AS backdrop_path,
  {_genre_list_sql("fields['genre_ids']")} AS genre_ids,
  coalesce({_int_text_sql("fields['id']")}, request_id % 1000 + 1) AS id,
  fields['original_language'] AS original_language,
  fields['original_title'] AS original_title,
  fields['overview'] AS overview,
  {_num_or_zero_sql("fields['popularity']")} AS popularity,
  fields['poster_path'] AS poster_path,
  fields['release_date'] AS release_date,
  fields['title'] AS title,
  coalesce(fields['video'] <> '', false) AS video,
  {_num_or_zero_sql("fields['vote_average']")} AS vote_average,
  coalesce(TRY_CAST(trunc(CASE WHEN trim(fields['vote_count']) = '' THEN 0.0
       WHEN regexp_matches(trim(fields['vote_count']), {_NUM}) THEN TRY_CAST(trim(fields['vote_count']) AS DOUBLE) END) AS BIGINT), 0) AS vote_count
FROM submissions
WHERE form = 'add_movie' AND fields['genre_ids'] IS NOT NULL
"""

ADD_MOVIES_SQL = """
SELECT s.request_id,
  CASE WHEN s.fields['genre_ids'] IS NOT NULL THEN (SELECT max(row_id) FROM catalog) + 1 + s.request_id END AS row_id,
  CASE WHEN s.fields['genre_ids'] IS NOT NULL THEN 'added' ELSE 'missing_genre_field' END AS status
FROM submissions s WHERE s.form = 'add_movie'
"""

_FIRST_ROW_BY_TITLE = "(SELECT title, min(row_id) AS row_id FROM catalog GROUP BY title)"

DELETE_MOVIES_SQL = f"""
WITH p AS (
  SELECT s.request_id, f.row_id AS target
  FROM submissions s LEFT JOIN {_FIRST_ROW_BY_TITLE} f ON f.title = s.fields['title']
  WHERE s.form = 'delete_movie')
SELECT request_id, target AS row_id,
  CASE WHEN target IS NULL THEN 'not_found'
       WHEN request_id > min(request_id) OVER (PARTITION BY target) THEN 'duplicate_in_batch'
       ELSE 'deleted' END AS status
FROM p
"""


def _genre_ok_sql(x: str) -> str:
    return (
        f"({x} IS NOT NULL AND "
        f"list_bool_and(list_transform(string_split({x}, ','), lambda p: {_int_text_sql('p')} IS NOT NULL)))"
    )


UPDATE_MOVIES_SQL = f"""
WITH p AS (
  SELECT s.request_id, coalesce({_genre_ok_sql("s.fields['genre_ids']")}, false) AS genres_ok,
    f.row_id AS found
  FROM submissions s LEFT JOIN {_FIRST_ROW_BY_TITLE} f ON f.title = s.fields['match_title']
  WHERE s.form = 'update_movie'),
q AS (SELECT request_id, genres_ok, CASE WHEN genres_ok THEN found END AS target FROM p)
SELECT request_id, target AS row_id,
  CASE WHEN NOT genres_ok THEN 'bad_genre_list'
       WHEN target IS NULL THEN 'not_found'
       WHEN request_id > min(request_id) OVER (PARTITION BY target) THEN 'duplicate_in_batch'
       ELSE 'updated' END AS status
FROM q
"""

RESOLVE_NAMES_SQL = """
SELECT s.request_id, e.employee_id, d.day_type_id
FROM submissions s
LEFT JOIN (SELECT full_name, min(employee_id) AS employee_id FROM employees GROUP BY full_name) e
  ON e.full_name = s.fields['full_name']
LEFT JOIN (SELECT day_name, min(day_type_id) AS day_type_id FROM day_types GROUP BY day_name) d
  ON d.day_name = s.fields['day_name']
WHERE s.form = 'add_attendance'
"""

_DELETE_TARGETS = """
  SELECT s.request_id, s.fields['full_name'] AS full_name, e.employee_id,
    CASE WHEN regexp_full_match(s.fields['work_date'], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN TRY_CAST(try_strptime(s.fields['work_date'], '%Y-%m-%d') AS DATE) END AS work_date
  FROM submissions s
  LEFT JOIN (SELECT full_name, min(employee_id) AS employee_id FROM employees GROUP BY full_name) e
    ON e.full_name = s.fields['full_name']
  WHERE s.form = 'delete_attendance'
"""

ATTENDANCE_EXISTS_SQL = f"""
WITH t AS ({_DELETE_TARGETS})
SELECT t.request_id, t.employee_id, t.work_date, count(*) AS records
FROM t JOIN attendance a ON a.employee_id = t.employee_id AND a.work_date = t.work_date
GROUP BY t.request_id, t.employee_id, t.work_date
"""

DELETE_ATTENDANCE_SQL = f"""
WITH t AS ({_DELETE_TARGETS}),
c AS (SELECT t.request_id, t.full_name, t.employee_id, t.work_date,
        (SELECT count(*) FROM attendance a WHERE a.employee_id = t.employee_id AND a.work_date = t.work_date) AS n
      FROM t),
r AS (SELECT *, min(request_id) OVER (PARTITION BY employee_id, work_date) AS first_id FROM c)
SELECT request_id, employee_id, work_date,
  CAST(CASE WHEN work_date IS NOT NULL AND coalesce(full_name, '') <> '' AND employee_id IS NOT NULL
            AND n > 0 AND request_id = first_id THEN n ELSE 0 END AS BIGINT) AS removed,
  CASE WHEN work_date IS NULL THEN 'bad_date'
       WHEN coalesce(full_name, '') = '' THEN 'empty_name'
       WHEN employee_id IS NULL THEN 'unknown_employee'
       WHEN n = 0 THEN 'not_found'
       WHEN request_id > first_id THEN 'duplicate_in_batch'
       ELSE 'deleted' END AS status
FROM r
"""

ADD_ATTENDANCE_SQL = f"""
WITH r AS ({RESOLVE_NAMES_SQL}),
h AS (SELECT s.request_id,
        CASE WHEN regexp_matches(trim(s.fields['hours']), {_NUM})
             THEN TRY_CAST(trim(s.fields['hours']) AS DECIMAL(5,2)) END AS hours
      FROM submissions s WHERE s.form = 'add_attendance'),
j AS (SELECT r.request_id, r.employee_id, r.day_type_id, h.hours,
        CASE WHEN r.employee_id IS NULL THEN 'unknown_employee'
             WHEN r.day_type_id IS NULL THEN 'unknown_day_type'
             WHEN h.hours IS NULL THEN 'bad_hours' ELSE 'added' END AS status
      FROM r JOIN h USING (request_id))
SELECT request_id,
  CASE WHEN status = 'added' THEN 'BCR' || request_id END AS attendance_id,
  CASE WHEN status = 'added' THEN employee_id END AS employee_id,
  CASE WHEN status = 'added' THEN day_type_id END AS day_type_id,
  CASE WHEN status = 'added' THEN DATE '2025-01-02' END AS work_date,
  CASE WHEN status = 'added' THEN hours END AS hours,
  status
FROM j
"""

ADD_ACCOUNTS_SQL = """
WITH p AS (
  SELECT s.request_id, s.fields['login'] AS login,
    coalesce(s.fields['login'], '') = '' AS empty,
    EXISTS (SELECT 1 FROM staff_accounts a WHERE a.login = s.fields['login']) AS taken
  FROM submissions s WHERE s.form = 'add_account'),
q AS (SELECT *, min(request_id) FILTER (WHERE NOT empty AND NOT taken)
                  OVER (PARTITION BY login) AS first_id FROM p)
SELECT request_id, login,
  CASE WHEN NOT empty AND NOT taken AND request_id = first_id THEN 'TKR' || request_id END AS account_id,
  CASE WHEN empty THEN 'empty_login' WHEN taken THEN 'taken'
       WHEN request_id > first_id THEN 'duplicate_in_batch' ELSE 'added' END AS status
FROM q
"""

DELETE_ACCOUNTS_SQL = """
WITH p AS (
  SELECT s.request_id, s.fields['login'] AS login,
    coalesce(s.fields['login'], '') = '' AS empty,
    (SELECT count(*) FROM staff_accounts a WHERE a.login = s.fields['login']) AS n
  FROM submissions s WHERE s.form = 'delete_account'),
q AS (SELECT *, min(request_id) FILTER (WHERE NOT empty AND n > 0) OVER (PARTITION BY login) AS first_id FROM p)
SELECT request_id, login,
  CAST(CASE WHEN NOT empty AND n > 0 AND request_id = first_id THEN n ELSE 0 END AS BIGINT) AS removed,
  CASE WHEN empty THEN 'empty_login' WHEN n = 0 THEN 'not_found'
       WHEN request_id > first_id THEN 'duplicate_in_batch' ELSE 'deleted' END AS status
FROM q
"""

CHANGE_LOG_SQL = f"""
WITH adds AS (
  SELECT o.request_id, o.attendance_id, s.fields['by'] AS by, 'add' AS action
  FROM ({ADD_ATTENDANCE_SQL}) o JOIN submissions s USING (request_id) WHERE o.status = 'added'),
dels AS (
  SELECT d.request_id, a.attendance_id, s.fields['by'] AS by, 'delete' AS action
  FROM ({DELETE_ATTENDANCE_SQL}) d JOIN submissions s USING (request_id)
  JOIN attendance a ON a.employee_id = d.employee_id AND a.work_date = d.work_date
  WHERE d.status = 'deleted'),
acc AS (SELECT login, min(account_id) AS account_id FROM staff_accounts GROUP BY login)
SELECT 'LSCNR' || x.request_id || '-' || x.attendance_id AS log_id, acc.account_id, x.attendance_id,
       DATE '2025-01-02' AS changed_on, x.action
FROM (SELECT * FROM adds UNION ALL SELECT * FROM dels) x LEFT JOIN acc ON acc.login = x.by
"""

# A text field that a post names is set, even to null.
_EDITED_TEXT_SQL = ", ".join(
    f"CASE WHEN array_contains(map_keys(u.fields), '{c}') THEN u.fields['{c}'] ELSE c.{c} END AS {c}" for c in TEXT_FIELDS
)
_DOCUMENT_SQL = ", ".join(DOCUMENT_FIELDS)

CATALOG_AFTER_EDITS_SQL = f"""
WITH u AS (SELECT o.row_id, s.fields, s.request_id FROM ({UPDATE_MOVIES_SQL}) o JOIN submissions s USING (request_id)
           WHERE o.status = 'updated'),
changed AS (
  SELECT c.row_id, coalesce(u.fields['adult'] <> '', false) AS adult, coalesce(u.fields['video'] <> '', false) AS video,
    {_genre_list_sql("u.fields['genre_ids']")} AS genre_ids,
    coalesce({_int_text_sql("u.fields['id']")}, u.request_id % 1000 + 1) AS id,
    c.popularity, c.vote_average, c.vote_count, {_EDITED_TEXT_SQL}
  FROM catalog c JOIN u ON u.row_id = c.row_id),
merged AS (
  SELECT row_id, {_DOCUMENT_SQL} FROM changed
  UNION ALL SELECT row_id, {_DOCUMENT_SQL} FROM catalog WHERE row_id NOT IN (SELECT row_id FROM u))
SELECT * FROM merged WHERE row_id NOT IN (SELECT row_id FROM ({DELETE_MOVIES_SQL}) d WHERE status = 'deleted')
UNION ALL
SELECT a.row_id, {_DOCUMENT_SQL} FROM ({ADD_MOVIES_SQL}) a JOIN ({NORMALIZE_MOVIES_SQL}) n USING (request_id)
"""

# The monthly report over the attendance that the forms leave.
PAYROLL_AFTER_FORMS_SQL = f"""
WITH gone AS (SELECT employee_id, work_date FROM ({DELETE_ATTENDANCE_SQL}) d WHERE status = 'deleted'),
kept AS (
  SELECT attendance_id, employee_id, day_type_id, work_date, hours FROM attendance a
  WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.employee_id = a.employee_id AND g.work_date = a.work_date)
  UNION ALL
  SELECT attendance_id, employee_id, day_type_id, work_date, hours FROM ({ADD_ATTENDANCE_SQL}) n WHERE status = 'added')
{MONTHLY_PAY_PER_EMPLOYEE_SQL.replace("FROM attendance a", "FROM kept a")}
"""


def normalize_movie_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-movie posts coerced to catalog types."""
    return cat.normalize_movies(Tables(spark, data_dir).submissions)


def add_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append add-movie posts to the catalog."""
    t = Tables(spark, data_dir)
    _, outcomes = cat.add_movies(t.catalog, t.submissions)
    apply = partial(cat.apply_additions, t.catalog)
    return persist_change(spark, "add_movies", apply, outcomes, out_dir).drop("document")


def update_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply edit-movie posts to the catalog."""
    t = Tables(spark, data_dir)
    _, outcomes = cat.update_movies(t.catalog, t.submissions)
    apply = partial(cat.apply_updates, t.catalog)
    return persist_change(spark, "update_movies", apply, outcomes, out_dir).drop("change")


def delete_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply delete-movie posts to the catalog."""
    t = Tables(spark, data_dir)
    _, outcomes = cat.delete_movies(t.catalog, t.submissions)
    apply = partial(cat.apply_deletions, t.catalog)
    return persist_change(spark, "delete_movies", apply, outcomes, out_dir)


def catalog_after_edits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all add, edit and delete posts together and return the new catalog.

    It is written to ``table``, and one outcome per post to ``outcomes``, by form."""
    t = Tables(spark, data_dir)
    base = out_dir or work_path(spark, "catalog_after_edits")
    judges = {"add_movie": cat.add_movies, "update_movie": cat.update_movies, "delete_movie": cat.delete_movies}
    outcomes = [
        _stored(spark, judge(t.catalog, t.submissions)[1], f"{base}/outcomes/form={form}") for form, judge in judges.items()
    ]
    return _stored(spark, cat.apply_edits(t.catalog, *outcomes), f"{base}/table")


def resolve_attendance_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the names typed on attendance-entry forms."""
    t = Tables(spark, data_dir)
    return att.resolve_entry_names(t.submissions, t.employees, t.day_types)


def attendance_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletion requests that name existing attendance."""
    t = Tables(spark, data_dir)
    return att.attendance_exists(t.submissions, t.employees, t.attendance)


def add_attendance(spark: SparkSession, data_dir: str, as_of=att.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Append attendance-entry forms to attendance."""
    t = Tables(spark, data_dir)
    _, outcomes = att.add_attendance(t.attendance, t.submissions, t.employees, t.day_types, as_of)
    apply = partial(att.apply_additions, t.attendance)
    return persist_change(spark, "add_attendance", apply, outcomes, out_dir).drop("by")


def delete_attendance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply attendance-deletion forms."""
    t = Tables(spark, data_dir)
    _, outcomes = att.delete_attendance(t.attendance, t.submissions, t.employees)
    apply = partial(att.apply_deletions, t.attendance)
    return persist_change(spark, "delete_attendance", apply, outcomes, out_dir).drop("by")


def append_change_log(spark: SparkSession, data_dir: str, as_of=att.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Apply one batch of attendance adds and deletes and append a log row
    for every record added or removed."""
    base = out_dir or work_path(spark, "change_log")
    _judge_attendance_forms(spark, Tables(spark, data_dir), as_of, base)
    return spark.read.parquet(f"{base}/change_log")


def _judge_attendance_forms(spark: SparkSession, t: Tables, as_of, base: str) -> tuple[DataFrame, DataFrame]:
    """Judge all attendance forms once, log what they change, and return the stored
    outcomes of the entries and the deletions. Both lie in ``outcomes``, by form;
    read them together with the option ``mergeSchema``."""
    _, adds = att.add_attendance(t.attendance, t.submissions, t.employees, t.day_types, as_of)
    _, deletes = att.delete_attendance(t.attendance, t.submissions, t.employees)
    adds = _stored(spark, adds, f"{base}/outcomes/form=add_attendance")
    deletes = _stored(spark, deletes, f"{base}/outcomes/form=delete_attendance")
    removed = _stored(spark, att.removed_rows(t.attendance, deletes), f"{base}/removed")
    rows = att.change_log_rows(adds, removed, t.staff_accounts, as_of)
    rows.write.mode("append").parquet(f"{base}/change_log")
    return adds, deletes


def payroll_after_attendance_forms(
    spark: SparkSession, data_dir: str, as_of=att.DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Apply all attendance forms, then compute monthly pay per employee.

    The new attendance is written to ``table``, one outcome per form to
    ``outcomes`` and the applied changes to ``change_log``."""
    t = Tables(spark, data_dir)
    base = out_dir or work_path(spark, "payroll_after_forms")
    adds, deletes = _judge_attendance_forms(spark, t, as_of, base)
    attendance = _stored(spark, att.apply_additions(att.apply_deletions(t.attendance, deletes), adds), f"{base}/table")
    daily = pay.daily_payroll(attendance, t.employees, t.day_types, t.positions, keep_employee_id=True)
    return pay.monthly_payroll_per_employee(daily)


def suggest_employees_for_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employees that attendance forms with an unknown name may mean."""
    t = Tables(spark, data_dir)
    return suggest_employees(unmatched_names(t.submissions, t.employees), t.employees)


def add_staff_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create payroll accounts from account forms."""
    t = Tables(spark, data_dir)
    _, outcomes = acc.add_accounts(t.staff_accounts, t.submissions)
    apply = partial(acc.apply_additions, t.staff_accounts)
    return persist_change(spark, "add_staff_accounts", apply, outcomes, out_dir)


def delete_staff_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove payroll accounts named by deletion forms."""
    t = Tables(spark, data_dir)
    _, outcomes = acc.delete_accounts(t.staff_accounts, t.submissions)
    apply = partial(acc.apply_deletions, t.staff_accounts)
    return persist_change(spark, "delete_staff_accounts", apply, outcomes, out_dir)


def register_users(spark: SparkSession, users: DataFrame, submissions: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Register sign-ups against a user table; writes the new user table."""
    _, outcomes = acc.register_users(users, submissions)
    apply = partial(acc.apply_registrations, users)
    return persist_change(spark, "register_users", apply, outcomes, out_dir)
