"""Property tests over generated inputs."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import accounts as acc
from tessera.operators import payroll as pay
from tessera.operators import ratings as rt
from tessera.sources import records

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

hours = st.one_of(st.none(), st.decimals(min_value=0, max_value=120, places=2))
attendance_rows = st.lists(
    st.tuples(st.sampled_from(["NV1", "NV2", "NV3", "NV9"]), st.sampled_from(["N0", "N1", "N7", None]),
              st.dates(dt.date(2022, 1, 1), dt.date(2024, 12, 31)), hours),
    max_size=40,
)


@SETTINGS
@given(attendance_rows)
def test_monthly_totals_equal_daily_totals(spark, rows):
    att = spark.createDataFrame(
        [(f"BC{i}", d, e, w, h) for i, (e, d, w, h) in enumerate(rows)],
        "attendance_id string, day_type_id string, employee_id string, work_date date, hours decimal(5,2)",
    )
    emp = spark.createDataFrame([("NV1", "An", None, "CV0"), ("NV2", "An", None, "CV0"), ("NV3", "Bo", None, "CV1")],
                                "employee_id string, full_name string, birth_date date, position_id string")
    days = spark.createDataFrame([("N0", "a", Decimal("1.00")), ("N1", "b", Decimal("2.00"))],
                                 "day_type_id string, day_name string, day_factor decimal(4,2)")
    pos = spark.createDataFrame([("CV0", "x", Decimal("1.00")), ("CV1", "y", Decimal("1.25"))],
                                "position_id string, position_name string, position_factor decimal(4,2)")
    daily = pay.daily_payroll(att, emp, days, pos, keep_employee_id=True)
    total = lambda df, c: df.agg(F.sum(c)).first()[0]
    want = total(daily, "pay")
    assert total(pay.monthly_payroll(daily), "pay") == want
    assert total(pay.monthly_payroll_per_employee(daily), "pay") == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(0.5, 5.0)), max_size=60), st.integers(1, 30))
def test_histogram_places_every_mean_once(spark, values, bins):
    means = spark.createDataFrame(list(enumerate(values)), "movie_id int, average_rating double")
    hist = rt.mean_rating_histogram(means, bins).orderBy("bin").collect()
    present = [v for v in values if v is not None]
    if not present:
        assert hist == []
        return
    assert len(hist) == bins
    assert sum(r.movie_count for r in hist) == len(present)
    assert hist[0].bin_lo <= min(present) and max(present) <= hist[-1].bin_hi


text = st.text(alphabet=st.characters(blacklist_categories=["Cs"], blacklist_characters="\r\n"),
               max_size=12).filter(lambda s: not s.endswith("---"))


@SETTINGS
@given(st.lists(st.tuples(text, text), min_size=1, max_size=8))
def test_records_round_trip(spark, cards):
    labels = [("Title", "title"), ("Gross", "gross")]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(cards)], "card_no int, title string, gross string")
    recs = df.select("card_no", records.kv_record(labels).alias("record"))
    path = os.path.join(tempfile.mkdtemp(prefix="kv-"), "r")
    records.write_kv_records(recs, path, ["card_no"])
    back = records.read_kv_records(spark, path, labels).orderBy("record_no").collect()
    assert [(r.title, r.gross) for r in back] == [(a, b) for a, b in cards]
    assert [r.record_no for r in back] == list(range(len(cards)))


logins = st.one_of(st.none(), st.sampled_from(["", "an5", "AN5", "bo", "cy"]))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["add_account", "delete_account"]), logins), max_size=25))
def test_every_request_gets_one_outcome(spark, posts):
    subs = spark.createDataFrame(
        [(i, 1, None, form, {"login": login}) for i, (form, login) in enumerate(posts)],
        "request_id long, batch_id long, submitted_at timestamp, form string, fields map<string,string>",
    )
    accounts = spark.createDataFrame([("TK1", "an5"), ("TK2", "bo"), ("TK3", "bo")], "account_id string, login string")
    _, added = acc.add_accounts(accounts, subs)
    _, deleted = acc.delete_accounts(accounts, subs)
    ids = sorted(r.request_id for r in added.collect()) + sorted(r.request_id for r in deleted.collect())
    assert sorted(ids) == list(range(len(posts)))
    new_ids = [r.account_id for r in added.where("status = 'added'").collect()]
    assert len(new_ids) == len(set(new_ids))
