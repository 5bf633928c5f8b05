import pytest
from pyspark.sql import functions as F

from tessera.operators import accounts as acc
from tessera.operators import attendance_edits as att
from tessera.operators import catalog_edits as cat
from tessera.plans import edits as jobs
from tests.compare import assert_same

CASES = [
    (jobs.normalize_movie_submissions, jobs.NORMALIZE_MOVIES_SQL),
    (jobs.add_movies, jobs.ADD_MOVIES_SQL),
    (jobs.update_movies, jobs.UPDATE_MOVIES_SQL),
    (jobs.delete_movies, jobs.DELETE_MOVIES_SQL),
    (jobs.resolve_attendance_names, jobs.RESOLVE_NAMES_SQL),
    (jobs.attendance_exists, jobs.ATTENDANCE_EXISTS_SQL),
    (jobs.add_attendance, jobs.ADD_ATTENDANCE_SQL),
    (jobs.delete_attendance, jobs.DELETE_ATTENDANCE_SQL),
    (jobs.append_change_log, jobs.CHANGE_LOG_SQL),
    (jobs.add_staff_accounts, jobs.ADD_ACCOUNTS_SQL),
    (jobs.delete_staff_accounts, jobs.DELETE_ACCOUNTS_SQL),
    (jobs.catalog_after_edits, jobs.CATALOG_AFTER_EDITS_SQL),
    (jobs.payroll_after_attendance_forms, jobs.PAYROLL_AFTER_FORMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def _subs(spark, rows):
    return spark.createDataFrame(
        [(i, 1, None, form, fields) for i, form, fields in rows],
        "request_id long, batch_id long, submitted_at timestamp, form string, fields map<string,string>",
    )


def test_normalize_coercions(spark):
    # Made-up add-movie posts covering each coercion rule.
    subs = _subs(spark, [
        (1, "add_movie", {"genre_ids": "28, 12", "adult": "on", "video": "false", "id": "1e3"}),
        (2, "add_movie", {"genre_ids": "", "adult": "", "id": "abc", "popularity": "NaN", "vote_count": "12.9"}),
        (3, "add_movie", {"genre_ids": "28,x", "adult": None, "id": " 7 ", "popularity": " 1.5 "}),
        (4, "add_movie", {"title": "no genres"}),
    ])
    got = {r.request_id: r for r in cat.normalize_movies(subs).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].genre_ids == [28, 12] and got[1].adult and got[1].video and got[1].id == 1000
    assert got[2].genre_ids == [0] and not got[2].adult and got[2].id == 3 and got[2].popularity == 0.0
    assert got[2].vote_count == 12
    assert got[3].genre_ids == [0] and not got[3].adult and got[3].id == 7 and got[3].popularity == 1.5


CAT = ("row_id bigint, adult boolean, backdrop_path string, genre_ids array<bigint>, id bigint, "
       "original_language string, original_title string, overview string, popularity double, "
       "poster_path string, release_date string, title string, video boolean, vote_average double, "
       "vote_count bigint")


def _catalog(spark, titles):
    return spark.createDataFrame(
        [(rid, None, None, [1], rid, "en", "o", "v", 1.0, None, "2000-01-01", t, None, 5.0, 3)
         for rid, t in titles], CAT)


def test_delete_removes_only_first_row(spark):
    catalog = _catalog(spark, [(3, "A"), (9, "A"), (4, "B")])
    subs = _subs(spark, [(1, "delete_movie", {"title": "A"}), (2, "delete_movie", {"title": "A"}),
                         (5, "delete_movie", {"title": "Z"}), (6, "delete_movie", {})])
    new, out = cat.delete_movies(catalog, subs)
    assert sorted(r.row_id for r in new.collect()) == [4, 9]
    assert {r.request_id: (r.row_id, r.status) for r in out.collect()} == {
        1: (3, "deleted"), 2: (3, "duplicate_in_batch"), 5: (None, "not_found"), 6: (None, "not_found")}


def test_update_keeps_measures_and_unposted_text(spark):
    catalog = _catalog(spark, [(3, "A"), (9, "A")])
    subs = _subs(spark, [
        (1, "update_movie", {"match_title": "A", "genre_ids": "5", "overview": "new", "popularity": "99"}),
        (2, "update_movie", {"match_title": "A", "genre_ids": "x"}),
        (4, "update_movie", {"match_title": "A", "genre_ids": "6"}),
    ])
    new, out = cat.update_movies(catalog, subs)
    rows = {r.row_id: r for r in new.collect()}
    assert rows[3].overview == "new" and rows[3].genre_ids == [5] and rows[3].popularity == 1.0
    assert rows[3].title == "A" and rows[3].adult is False and rows[3].id == 2
    assert rows[9].overview == "v"
    assert {r.request_id: r.status for r in out.collect()} == {
        1: "updated", 2: "bad_genre_list", 4: "duplicate_in_batch"}


def test_a_posted_null_empties_a_text_field(spark):
    catalog = _catalog(spark, [(3, "A")])
    subs = _subs(spark, [(1, "update_movie", {"match_title": "A", "genre_ids": "5", "overview": None, "title": ""})])
    new, _ = cat.update_movies(catalog, subs)
    row = new.first()
    assert (row.overview, row.title, row.original_title) == (None, "", "o")


def test_edits_of_one_batch_share_a_snapshot(spark, tmp_path):
    # Made-up posts: A is edited and deleted, B is renamed to A, an added A stays.
    catalog = _catalog(spark, [(3, "A"), (4, "B"), (5, "A")])
    subs = _subs(spark, [
        (1, "update_movie", {"match_title": "A", "genre_ids": "5", "overview": "new"}),
        (2, "delete_movie", {"title": "A"}),
        (3, "update_movie", {"match_title": "B", "genre_ids": "5", "title": "A"}),
        (4, "add_movie", {"title": "A", "genre_ids": "1"}),
        (5, "add_movie", {"title": "no genres"}),
        (6, "delete_movie", {"title": "A"}),
    ])
    catalog.write.parquet(f"{tmp_path}/catalog.parquet")
    subs.write.parquet(f"{tmp_path}/submissions.parquet")
    rows = {r.row_id: (r.title, r.overview) for r in jobs.catalog_after_edits(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert rows == {4: ("A", "v"), 5: ("A", "v"), 10: ("A", None)}
    outcomes = spark.read.parquet(f"{tmp_path}/out/outcomes").select("request_id", "form", "status").collect()
    assert {r.request_id: r.status for r in outcomes} == {
        1: "updated", 2: "deleted", 3: "updated", 4: "added", 5: "missing_genre_field", 6: "duplicate_in_batch"}


def test_payroll_run_writes_attendance_outcomes_and_log(spark, sf_dir, tmp_path):
    jobs.payroll_after_attendance_forms(spark, sf_dir, out_dir=f"{tmp_path}/out").count()
    stored = lambda name: spark.read.option("mergeSchema", True).parquet(f"{tmp_path}/out/{name}")
    outcomes, log = stored("outcomes"), stored("change_log")
    forms = spark.read.parquet(f"{sf_dir}/submissions.parquet").where("form LIKE '%_attendance'")
    assert outcomes.count() == forms.count()
    added, removed = outcomes.where("status = 'added'").count(), log.where("action = 'delete'").count()
    assert removed == outcomes.agg(F.sum("removed")).first()[0] > 0 and added > 0
    assert log.count() == added + removed
    assert stored("table").count() == spark.read.parquet(f"{sf_dir}/attendance.parquet").count() + added - removed


def test_delete_attendance_removes_all_records_of_the_day(spark):
    attendance = spark.createDataFrame(
        [("BC1", "N0", "NV1", "2023-01-18", "8"), ("BC2", "N0", "NV1", "2023-01-18", "2"),
         ("BC3", "N0", "NV1", "2023-01-19", "8")],
        "attendance_id string, day_type_id string, employee_id string, work_date string, hours string",
    ).withColumn("work_date", F.col("work_date").cast("date")).withColumn("hours", F.col("hours").cast("decimal(5,2)"))
    employees = spark.createDataFrame([("NV1", "An", None, "CV0"), ("NV0", "An", None, "CV0")],
                                      "employee_id string, full_name string, birth_date date, position_id string")
    employees = employees.where("employee_id = 'NV1'")
    subs = _subs(spark, [(1, "delete_attendance", {"full_name": "An", "work_date": "2023-1-18"}),
                         (2, "delete_attendance", {"full_name": "An", "work_date": "2023-02-30"}),
                         (3, "delete_attendance", {"full_name": "", "work_date": "2023-01-18"}),
                         (4, "delete_attendance", {"full_name": "Bo", "work_date": "2023-01-18"}),
                         (5, "delete_attendance", {"full_name": "An", "work_date": "2023-01-20"}),
                         (6, "delete_attendance", {"full_name": "An", "work_date": "2023-01-18"})])
    new, out = att.delete_attendance(attendance, subs, employees)
    assert [r.attendance_id for r in new.collect()] == ["BC3"]
    got = {r.request_id: (r.status, r.removed) for r in out.collect()}
    assert got == {1: ("deleted", 2), 2: ("bad_date", 0), 3: ("empty_name", 0),
                   4: ("unknown_employee", 0), 5: ("not_found", 0), 6: ("duplicate_in_batch", 0)}


def test_register_users_checks_both_keys(spark):
    users = spark.createDataFrame([("ann", "ann@x")], "username string, email string")
    subs = _subs(spark, [(1, "register_user", {"username": "bob", "email": "ann@x"}),
                         (2, "register_user", {"username": "cy", "email": "cy@x"}),
                         (3, "register_user", {"username": "cy", "email": "cy2@x"}),
                         (4, "register_user", {"username": "dee", "email": None}),
                         (5, "register_user", {"username": "eve", "email": None})])
    new, out = acc.register_users(users, subs)
    assert {r.request_id: r.status for r in out.collect()} == {
        1: "taken", 2: "registered", 3: "duplicate_in_batch", 4: "registered", 5: "registered"}
    assert new.count() == 4


def test_accounts_case_counts(spark):
    accounts = spark.createDataFrame([("TK00001", "an5"), ("TK00002", "an5")], "account_id string, login string")
    subs = _subs(spark, [(1, "add_account", {"login": "AN5"}), (2, "add_account", {"login": "an5"}),
                         (3, "add_account", {"login": ""}), (4, "add_account", {"login": "AN5"}),
                         (5, "delete_account", {"login": "an5"}), (6, "delete_account", {"login": "zz"})])
    _, added = acc.add_accounts(accounts, subs)
    assert {r.request_id: r.status for r in added.collect()} == {
        1: "added", 2: "taken", 3: "empty_login", 4: "duplicate_in_batch"}
    left, deleted = acc.delete_accounts(accounts, subs)
    assert {r.request_id: (r.status, r.removed) for r in deleted.collect()} == {5: ("deleted", 2), 6: ("not_found", 0)}
    assert left.count() == 0


def test_written_tables_reflect_outcomes(spark, sf_dir, tmp_path):
    attendance = spark.read.parquet(f"{sf_dir}/attendance.parquet")
    out = str(tmp_path / "del")
    deleted = jobs.delete_attendance(spark, sf_dir, out_dir=out)
    removed = deleted.agg(F.sum("removed")).first()[0]
    assert removed > 0
    assert spark.read.parquet(out + "/table").count() == attendance.count() - removed
    out = str(tmp_path / "add")
    added = jobs.add_attendance(spark, sf_dir, out_dir=out).where("status = 'added'").count()
    table = spark.read.parquet(out + "/table")
    assert table.count() == attendance.count() + added
    assert table.select("attendance_id").distinct().count() == table.count()
    catalog = spark.read.parquet(f"{sf_dir}/catalog.parquet")
    out = str(tmp_path / "movies")
    gone = jobs.delete_movies(spark, sf_dir, out_dir=out).where("status = 'deleted'").count()
    assert spark.read.parquet(out + "/table").count() == catalog.count() - gone
    out = str(tmp_path / "upd")
    jobs.update_movies(spark, sf_dir, out_dir=out)
    assert spark.read.parquet(out + "/table").count() == catalog.count()


def test_second_batch_with_the_same_request_ids_gets_unused_ids(spark):
    # Made-up forms and tables.
    employees = spark.createDataFrame([("NV1", "An")], "employee_id string, full_name string")
    days = spark.createDataFrame([("LN1", "Day")], "day_type_id string, day_name string")
    attendance = spark.createDataFrame(
        [("BC1", "LN1", "NV1", None, None), ("BCR2-7", "LN1", "NV1", None, None)],
        "attendance_id string, day_type_id string, employee_id string, work_date date, hours decimal(5,2)")
    accounts = spark.createDataFrame([("TKR3", "old")], "account_id string, login string")
    subs = _subs(spark, [(i, "add_attendance", {"full_name": "An", "day_name": "Day", "hours": "8", "by": "x"}) for i in (1, 2)]
                 + [(i, "add_account", {"login": f"new{i}"}) for i in (3, 4)])
    ids = []
    for _ in range(3):
        attendance, out = att.add_attendance(attendance, subs, employees, days)
        ids.append([r.attendance_id for r in out.orderBy("request_id").collect()])
    assert ids == [["BCR1", "BCR2-8"], ["BCR1-1", "BCR2-9"], ["BCR1-2", "BCR2-10"]]
    _, out = acc.add_accounts(accounts, subs)
    assert [r.account_id for r in out.orderBy("request_id").collect()] == ["TKR3-1", "TKR4"]


def test_change_log_judges_stored_outcomes(spark, sf_dir, tmp_path):
    log = jobs.append_change_log(spark, sf_dir, out_dir=str(tmp_path / "log"))
    assert {r.action for r in log.select("action").distinct().collect()} == {"add", "delete"}
    assert log.select("log_id").distinct().count() == log.count()
