import re
import unicodedata

from tessera.operators.name_suggestions import suggest_employees, unmatched_names
from tessera.sources.tables import Tables


def folded(name):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", name).lower().strip())


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_suggestion(name, employees):
    found = [(distance(folded(name), folded(full)), key) for key, full in employees]
    least = min((d for d, _ in found), default=9)
    if least > 2:
        return None, None, 0
    nearest = [key for d, key in found if d == least]
    return min(nearest), least, len(nearest)


def check(posts, employees):
    keyed = [(e["employee_id"], e["full_name"]) for e in employees.collect()]
    rows = suggest_employees(posts, employees).collect()
    assert len(rows) == posts.count()
    for r in rows:
        assert (r["employee_id"], r["distance"], r["candidates"]) == plain_suggestion(r["full_name"], keyed), r["full_name"]
    return rows


def test_suggestions_match_a_plain_search(spark, sf_dir):
    t = Tables(spark, sf_dir)
    posts = unmatched_names(t.submissions, t.employees)
    known = {e["full_name"] for e in t.employees.collect()}
    forms = t.submissions.where("form IN ('add_attendance', 'delete_attendance')").collect()
    assert {r["request_id"] for r in posts.collect()} == {
        f["request_id"] for f in forms if (f["fields"].get("full_name") or "").strip() and f["fields"]["full_name"] not in known}
    check(posts, t.employees)


def test_every_kind_of_edit_is_found(spark):
    # Made-up names: other accents, swapped and missing letters, Unicode forms, spaces.
    employees = spark.createDataFrame(
        [("E3", "Trần Ánh"), ("E1", "Trần Ánh "), ("E2", "Trần Anh"), ("E4", "Bo"), ("E5", "Lê Văn Đạt"), ("E6", "")],
        "employee_id string, full_name string")
    typed = ["trần  ánh", "Trần Ánh", "Tran Anh", "Trần Ánhhh", "Tần nh", "x", "", "Lê Văn Dat", "Le Van Dat", "oB", "Bob Bo"]
    posts = spark.createDataFrame(list(enumerate(typed)), "request_id long, full_name string")
    rows = check(posts, employees)
    assert {r["distance"] for r in rows} == {None, 0, 1, 2}
    assert suggest_employees(posts, employees.limit(0)).where("candidates > 0").count() == 0
