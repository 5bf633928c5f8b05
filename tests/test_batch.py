from pyspark.sql import functions as F

from tessera.operators import batch


def test_first_request_per_key_and_null_keys(spark):
    rows = spark.createDataFrame([(5, "a"), (2, "a"), (9, "b"), (1, None), (3, None)], "request_id long, k string")
    got = {r.request_id: r.is_first for r in batch.first_request(rows, ["k"]).collect()}
    assert got == {5: False, 2: True, 9: True, 1: True, 3: True}


def test_flag_present_checks_the_big_side(spark):
    big = spark.createDataFrame([("x",), ("x",), ("y",)], "login string")
    small = spark.createDataFrame([(1, "x"), (2, "z"), (3, None)], "request_id long, login string")
    got = {r.request_id: r.taken for r in batch.flag_present(small, big, "login", "taken").collect()}
    assert got == {1: True, 2: False, 3: False}


def test_smallest_key_by_name_only_for_wanted_names(spark):
    dim = spark.createDataFrame([("NV9", "An"), ("NV10", "An"), ("NV3", "Bo"), ("NV1", None)], "employee_id string, full_name string")
    wanted = spark.createDataFrame([("An",), ("Cy",)], "full_name string")
    got = sorted(tuple(r) for r in batch.smallest_key_by_name(dim, "full_name", "employee_id", wanted).collect())
    assert got == [("An", "NV10")]  # text order: "NV10" < "NV9"


def test_status_chain_takes_the_first_rule(spark):
    df = spark.createDataFrame([(1,), (5,), (12,)], "v int")
    status = batch.status_chain((F.col("v") > 10, "big"), (F.col("v") > 3, "mid"), otherwise="small")
    assert [r[0] for r in df.select(status).collect()] == ["small", "mid", "big"]


def test_stable_ids_are_marked_and_repeatable(spark):
    df = spark.createDataFrame([(7, "BC1")], "request_id long, attendance_id string")
    first = df.select(batch.stable_id("LSCN", "request_id", "attendance_id")).first()[0]
    again = df.select(batch.stable_id("LSCN", "request_id", "attendance_id")).first()[0]
    assert first == again == "LSCNR7-BC1"


def test_form_rows_reads_missing_keys_as_null(spark):
    subs = spark.createDataFrame(
        [(1, 1, None, "add_account", {"login": "a"}), (2, 1, None, "add_account", {}), (3, 1, None, "other", {"login": "b"})],
        "request_id long, batch_id long, submitted_at timestamp, form string, fields map<string,string>",
    )
    got = sorted(tuple(r) for r in batch.form_rows(subs, "add_account", ["login"]).collect())
    assert got == [(1, 1, "a", True), (2, 1, None, False)]
