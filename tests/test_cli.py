import os
import tempfile

from tessera.__main__ import jobs, main


def test_jobs_cover_the_plans():
    names = set(jobs())
    assert {"monthly_payroll", "genre_stats", "train_evaluate_als", "listing_records_to_csv"} <= names
    assert "stored_model" not in names and "register_users" not in names


def test_main_writes_output(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "adult")
    main(["adult_stats", sf_dir, "--output", out])
    assert spark.read.parquet(out).count() == 2
