"""Structured Streaming jobs that keep results current as table files
arrive in a folder.

Every query keeps its progress in a checkpoint under the shared work
folder, in a place that belongs to the table folder unless one is given, so a
restart resumes where it stopped. Three patterns give exactly-once results
without a transactional table format:

* New ratings and rows of price tables go through Spark's file sink, whose commit log
  makes each micro-batch's files visible exactly once.
* Aggregations keep their running totals in Spark's state store. A micro-batch
  adds only the totals that it changed, with its batch id, and readers take the
  newest totals of each key. A replayed batch adds equal totals again, which
  changes nothing. After every so many batches the newest totals of all keys are
  written together, and readers start from these.
* Movies are appended to the catalog store, leaving out pages that are stored
  already.

No watermark is set: late rows must still count in their own day or month,
so state is kept for every key.

Each job processes what has arrived and returns the final result
(``available_now=True``), or starts a query that keeps running on a
trigger every ``interval`` and returns the ``StreamingQuery``.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import utc_day
from tessera.operators import payroll as pay_ops
from tessera.operators.joins import SALT, replicate_dim, salt_fact
from tessera.operators import ratings as rt
from tessera.schemas import TABLES
from tessera.session import folder_path
from tessera.sources import api_pages, catalog_store, html
from tessera.sources.tables import conform, read_stored, read_table


def table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Rows of table ``name`` as its Parquet files arrive in ``folder``
    (files, or folders of files, named ``<name>*.parquet``), cast to the declared schema.

    The stored column types are taken from the files already present (one
    footer is read), then cast, so writers may store wider integer types.
    """
    path = f"{folder.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(path)
    return conform(stream, TABLES[name]) if name in TABLES else stream


def _run(writer, checkpoint: str, available_now: bool = True, interval: str = "30 seconds"):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---- totals that change with each micro-batch ---------------------------


#: Micro-batches after which the totals of all keys are written together.
COMPACT_EVERY = 100
_COMPACTED = T.StructType().add("path", "string").add("batch_id", "long")


def _keep_totals(totals: DataFrame, keys: list[str], out: str, available_now: bool, interval: str):
    """Run a streaming aggregation that adds the totals changed by each
    micro-batch to ``out``. Each batch has a folder, so readers open only those
    since the totals were last written together."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out}/totals/batch_id={batch_id}")
        if (batch_id + 1) % COMPACT_EVERY == 0:
            spark = batch.sparkSession
            path = f"{out}/compacted/{batch_id}-{uuid.uuid4().hex[:12]}"
            newest_totals(spark, out, keys).write.parquet(path)
            # Named only once it is complete, so a stop before leaves the earlier ones in use.
            spark.createDataFrame([(path, batch_id)], _COMPACTED).write.mode("append").parquet(f"{out}/compactions")

    writer = totals.writeStream.outputMode("update").foreachBatch(write)
    return _run(writer, f"{out}/checkpoint", available_now, interval)


def newest_totals(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The latest totals of each key."""
    stored = spark.read.parquet(f"{out}/totals").withColumn("batch_id", F.col("batch_id").cast("bigint"))
    compacted = read_stored(spark, f"{out}/compactions", _COMPACTED).orderBy(F.desc("batch_id")).first()
    if compacted:
        older = spark.read.parquet(compacted["path"]).withColumn("batch_id", F.lit(compacted["batch_id"]))
        stored = stored.where(F.col("batch_id") > compacted["batch_id"]).unionByName(older)
    values = [c for c in stored.columns if c not in (*keys, "batch_id")]
    newest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
    return newest.select(*keys, "newest.*")


# ---- jobs ---------------------------------------------------------------

# Reference SQL (DuckDB) for the final results, over views named as the tables.
MOVIE_STATS_SQL = """
SELECT CAST(movie_id AS INTEGER) AS movie_id, count(rating) AS rating_count, avg(rating) AS average_rating
FROM ratings GROUP BY movie_id
"""

DAILY_COUNTS_SQL = """
SELECT CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day, count(*) AS rating_rows,
       count(DISTINCT user_id) AS distinct_users
FROM ratings GROUP BY 1
"""


def movie_rating_stats(
    spark: SparkSession, folder: str, out: str | None = None, files_per_trigger: int | None = None,
    available_now: bool = True, interval: str = "30 seconds",
) -> DataFrame:
    """Per-movie count and mean of non-null ratings."""
    out = out or folder_path(spark, "stream_movie_rating_stats", folder)
    stats = table_stream(spark, folder, "ratings", files_per_trigger).groupBy("movie_id").agg(
        F.count("rating").alias("rating_count"), F.sum("rating").alias("rating_sum")
    )
    query = _keep_totals(stats, ["movie_id"], out, available_now, interval)
    return movie_rating_means(spark, out) if available_now else query


def movie_rating_means(spark: SparkSession, out: str) -> DataFrame:
    """The stats that ``movie_rating_stats`` has stored so far."""
    return newest_totals(spark, out, ["movie_id"]).select(
        "movie_id", "rating_count", F.try_divide("rating_sum", "rating_count").alias("average_rating")
    )


def daily_rating_counts(
    spark: SparkSession, folder: str, out: str | None = None, files_per_trigger: int | None = None,
    available_now: bool = True, interval: str = "30 seconds",
) -> DataFrame:
    """Rows and distinct users per UTC day of the event time, from rows per
    day and user. A row that arrives late still counts in its own day."""
    out = out or folder_path(spark, "stream_daily_rating_counts", folder)
    rows = table_stream(spark, folder, "ratings", files_per_trigger)
    per_user = rows.groupBy(utc_day("epoch_s").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    query = _keep_totals(per_user, ["day", "user_id"], out, available_now, interval)
    if not available_now:
        return query
    return newest_totals(spark, out, ["day", "user_id"]).groupBy("day").agg(
        F.sum("n").cast("bigint").alias("rating_rows"),
        F.count("user_id").alias("distinct_users"),
    )


def monthly_payroll_stream(
    spark: SparkSession, folder: str, dims_folder: str | None = None, out: str | None = None,
    files_per_trigger: int | None = None, available_now: bool = True, interval: str = "30 seconds",
) -> DataFrame:
    """Monthly pay per employee, year, month and day factor while
    attendance streams in; employees, day types and positions are static
    tables joined to the stream."""
    out = out or folder_path(spark, "stream_monthly_payroll", folder)
    dims = dims_folder or folder
    # Micro-batches run without adaptive execution, which would split an
    # employee with very many records, so the employee join is salted.
    attendance = salt_fact(table_stream(spark, folder, "attendance", files_per_trigger), ["attendance_id"])
    daily = pay_ops.daily_payroll(
        attendance, replicate_dim(read_table(spark, dims, "employees")), read_table(spark, dims, "day_types"),
        read_table(spark, dims, "positions"), keep_employee_id=True, extra_keys=[SALT],
    )
    monthly = pay_ops.monthly_payroll_per_employee(daily)
    keys = [c for c in monthly.columns if c not in ("total_hours", "pay")]
    query = _keep_totals(monthly, keys, out, available_now, interval)
    if not available_now:
        return query
    return newest_totals(spark, out, keys).select(*monthly.columns)


def catalog_ingest_stream(
    spark: SparkSession, folder: str, store: str | None = None, files_per_trigger: int | None = None,
    available_now: bool = True, interval: str = "30 seconds",
) -> DataFrame:
    """Movies of API pages 1 to 5, appended to the catalog store as pages
    arrive. Batch loads may add to the same store in between."""
    store = store or folder_path(spark, "stream_catalog_store", folder)

    def append(batch: DataFrame, batch_id: int) -> None:
        catalog = read_table(batch.sparkSession, folder, "catalog")
        catalog_store.append_pages(api_pages.ingest_catalog_pages(batch), catalog, store)

    writer = table_stream(spark, folder, "fetched_pages", files_per_trigger).writeStream.foreachBatch(append)
    query = _run(writer, f"{store}/checkpoint", available_now, interval)
    return catalog_store.stored_page_rows(spark, store) if available_now else query


def price_tables_stream(
    spark: SparkSession, folder: str, out: str | None = None, table_id: str = "tbl-macro-data",
    files_per_trigger: int | None = None, available_now: bool = True, interval: str = "30 seconds",
) -> DataFrame:
    """Price-index table rows appended to an output folder as pages
    arrive."""
    out = out or folder_path(spark, "stream_price_tables", folder)
    rows = html.extract_html_tables(table_stream(spark, folder, "fetched_pages", files_per_trigger), table_id)
    writer = rows.writeStream.format("parquet").option("path", f"{out}/rows")
    query = _run(writer, f"{out}/checkpoint", available_now, interval)
    return spark.read.parquet(f"{out}/rows") if available_now else query


def new_user_ratings_stream(
    spark: SparkSession, folder: str, history_folder: str | None = None, out: str | None = None,
    files_per_trigger: int | None = None, available_now: bool = True, interval: str = "30 seconds",
) -> DataFrame:
    """Valid rating submissions from users absent from the (static) rating
    history, appended as they arrive to the rated-movie rows in ``out``.

    These have the columns of the rated-movie table, with a null time, title
    and genres, and the request that each came from."""
    out = out or folder_path(spark, "stream_new_user_ratings", folder)
    ratings = read_table(spark, history_folder or folder, "ratings")
    # Known users are derived from the fixed history once and cached; the
    # distinct leaves them hash-partitioned by user_id, so each micro-batch
    # shuffles only its own submissions to meet them.
    known = ratings.select("user_id").where(F.col("user_id").isNotNull()).distinct().persist(
        StorageLevel.MEMORY_AND_DISK
    )
    valid = rt.validate_ratings(rt.rating_submissions(table_stream(spark, folder, "submissions", files_per_trigger)))
    fresh = valid.where(F.col("status") == "valid").join(known, "user_id", "left_anti")
    rows = fresh.select(*rt.untitled_ratings(), "request_id")
    writer = rows.writeStream.format("parquet").option("path", f"{out}/rated_movies")
    query = _run(writer, f"{out}/checkpoint", available_now, interval)
    if not available_now:
        return query
    known.unpersist()
    return spark.read.parquet(f"{out}/rated_movies").select("request_id", "user_id", "movie_id", "rating")
