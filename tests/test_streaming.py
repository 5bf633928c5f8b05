"""Streaming jobs: the final result equals the batch computation, and a
restart after new files arrive counts every row exactly once."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.operators import ratings as rt
from tessera.plans import files, payroll, ratings
from tessera.streaming import jobs
from tests.compare import rows_of_spark


def _split_table(spark, src_dir, name, dest, parts):
    """Copy a table into ``dest`` as several files arriving one by one."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    pieces = df.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, piece in enumerate(pieces):
        tmp = os.path.join(tempfile.mkdtemp(prefix="piece-"), "p")
        piece.coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        paths.append((os.path.join(tmp, part), os.path.join(dest, f"{name}-{i}.parquet")))
    return paths


def _arrive(path_pair):
    shutil.copyfile(*path_pair)


def test_movie_stats_restart_counts_once(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="stream-") + "/o"
    first, second = _split_table(spark, small_dir, "ratings", folder, 2)
    _arrive(first)
    jobs.movie_rating_stats(spark, folder, out)
    _arrive(second)
    got = jobs.movie_rating_stats(spark, folder, out)
    want = spark.read.parquet(os.path.join(small_dir, "ratings.parquet")).groupBy("movie_id").agg(
        F.count("rating").alias("rating_count"), F.avg("rating").alias("average_rating"))
    assert rows_of_spark(got.select(F.col("movie_id").cast("bigint"), "rating_count", "average_rating")) == rows_of_spark(want)


def test_totals_are_written_together_now_and_then(spark, small_dir, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    folder = tempfile.mkdtemp(prefix="arrivals-")
    ratings_table = spark.read.parquet(os.path.join(small_dir, "ratings.parquet"))
    for number, piece in enumerate(_split_table(spark, small_dir, "ratings", folder, 5), start=1):
        _arrive(piece)
        got = jobs.movie_rating_stats(spark, folder, f"{tmp_path}/o")
        compactions = jobs.read_stored(spark, f"{tmp_path}/o/compactions", jobs._COMPACTED)
        assert compactions.count() == number // 2
    counts = ratings_table.groupBy("movie_id").agg(F.count("rating").alias("rating_count"))
    assert rows_of_spark(got.select(F.col("movie_id").cast("bigint"), "rating_count")) == rows_of_spark(counts)


def test_daily_counts_restart_counts_once(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="stream-") + "/o"
    first, second = _split_table(spark, small_dir, "ratings", folder, 2)
    _arrive(first)
    jobs.daily_rating_counts(spark, folder, out)
    _arrive(second)
    got = jobs.daily_rating_counts(spark, folder, out)
    r = spark.read.parquet(os.path.join(small_dir, "ratings.parquet"))
    want = r.groupBy(F.to_date(F.timestamp_seconds("epoch_s")).alias("day")).agg(
        F.count(F.lit(1)).alias("rating_rows"), F.count_distinct("user_id").alias("distinct_users"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_monthly_payroll_stream_equals_batch(spark, small_dir):
    got = jobs.monthly_payroll_stream(spark, small_dir)
    assert rows_of_spark(got) == rows_of_spark(payroll.monthly_payroll_per_employee(spark, small_dir))


def test_catalog_ingest_stream_equals_batch(spark, small_dir):
    got = jobs.catalog_ingest_stream(spark, small_dir)
    assert rows_of_spark(got) == rows_of_spark(files.ingest_catalog_pages(spark, small_dir))


def test_price_tables_stream_equals_batch(spark, small_dir):
    got = jobs.price_tables_stream(spark, small_dir)
    assert rows_of_spark(got) == rows_of_spark(files.export_price_index_tables(spark, small_dir))


def test_new_user_ratings_stream_equals_batch(spark, small_dir):
    got = jobs.new_user_ratings_stream(spark, small_dir)
    assert rows_of_spark(got) == rows_of_spark(ratings.new_user_ratings(spark, small_dir))


def test_monthly_payroll_restart_counts_once(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="stream-") + "/o"
    first, second = _split_table(spark, small_dir, "attendance", folder, 2)
    _arrive(first)
    jobs.monthly_payroll_stream(spark, folder, dims_folder=small_dir, out=out)
    _arrive(second)
    got = jobs.monthly_payroll_stream(spark, folder, dims_folder=small_dir, out=out)
    assert rows_of_spark(got) == rows_of_spark(payroll.monthly_payroll_per_employee(spark, small_dir))


def test_new_user_ratings_restart_appends_once(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="stream-") + "/o"
    first, second = _split_table(spark, small_dir, "submissions", folder, 2)
    _arrive(first)
    jobs.new_user_ratings_stream(spark, folder, history_folder=small_dir, out=out)
    jobs.new_user_ratings_stream(spark, folder, history_folder=small_dir, out=out)
    _arrive(second)
    got = jobs.new_user_ratings_stream(spark, folder, history_folder=small_dir, out=out)
    assert rows_of_spark(got) == rows_of_spark(ratings.new_user_ratings(spark, small_dir))


def test_running_query_keeps_stats_current(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="stream-") + "/o"
    first, second = _split_table(spark, small_dir, "ratings", folder, 2)
    _arrive(first)
    query = jobs.movie_rating_stats(spark, folder, out, available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
        after_first = jobs.movie_rating_means(spark, out).agg(F.sum("rating_count")).first()[0]
        _arrive(second)
        query.processAllAvailable()
        after_both = jobs.movie_rating_means(spark, out).agg(F.sum("rating_count")).first()[0]
    finally:
        query.stop()
    total = spark.read.parquet(os.path.join(small_dir, "ratings.parquet")).where("rating IS NOT NULL").count()
    assert 0 < after_first < total and after_both == total


def test_page_streams_restart_write_each_page_once(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    first, second = _split_table(spark, small_dir, "fetched_pages", folder, 2)
    shutil.copyfile(os.path.join(small_dir, "catalog.parquet"), os.path.join(folder, "catalog.parquet"))
    store = tempfile.mkdtemp(prefix="stream-") + "/store"
    tables = tempfile.mkdtemp(prefix="stream-") + "/tables"
    _arrive(first)
    jobs.catalog_ingest_stream(spark, folder, store)
    jobs.price_tables_stream(spark, folder, tables)
    _arrive(second)
    ingested = jobs.catalog_ingest_stream(spark, folder, store)
    price_rows = jobs.price_tables_stream(spark, folder, tables)
    assert rows_of_spark(ingested) == rows_of_spark(files.ingest_catalog_pages(spark, small_dir))
    assert rows_of_spark(price_rows) == rows_of_spark(files.export_price_index_tables(spark, small_dir))


def test_stream_and_batch_loads_share_a_store(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    first, second, third = _split_table(spark, small_dir, "fetched_pages", folder, 3)
    catalog = spark.read.parquet(os.path.join(small_dir, "catalog.parquet"))
    catalog.write.parquet(f"{folder}/catalog.parquet")
    store = tempfile.mkdtemp(prefix="stream-") + "/store"
    _arrive(first)
    jobs.catalog_ingest_stream(spark, folder, store)
    _arrive(second)
    os.mkdir(f"{folder}/batch")
    catalog.withColumn("row_id", F.col("row_id") + 1_000_100).write.parquet(f"{folder}/batch/catalog.parquet")
    shutil.copyfile(second[1], f"{folder}/batch/fetched_pages.parquet")
    files.ingest_catalog_pages(spark, f"{folder}/batch", store)
    _arrive(third)
    got = jobs.catalog_ingest_stream(spark, folder, store)
    assert rows_of_spark(got) == rows_of_spark(files.ingest_catalog_pages(spark, small_dir))
    ids = spark.read.parquet(f"{store}/documents").unionByName(catalog, allowMissingColumns=True).select("row_id")
    assert ids.distinct().count() == ids.count()


STREAMS = {
    jobs.movie_rating_stats: ["ratings"],
    jobs.daily_rating_counts: ["ratings"],
    jobs.monthly_payroll_stream: ["attendance", "employees", "day_types", "positions"],
    jobs.catalog_ingest_stream: ["fetched_pages", "catalog"],
    jobs.price_tables_stream: ["fetched_pages"],
    jobs.new_user_ratings_stream: ["submissions", "ratings"],
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_streams_read_folders_and_resume_by_themselves(spark, small_dir, job):
    folder = tempfile.mkdtemp(prefix="folders-")
    for name in STREAMS[job]:
        stored = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        stored.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    want = rows_of_spark(job(spark, small_dir))
    assert want
    assert rows_of_spark(job(spark, folder)) == want
    assert rows_of_spark(job(spark, folder)) == want
