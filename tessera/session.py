"""Spark session helpers and the shared working folder.

Jobs that write tables, models or streaming checkpoints put them under the
folder named by ``spark.checkpoint.dir``. On a cluster that setting must name
shared storage; it is read from the running session and never replaced. Only
a local session without the setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings every job relies on: UTC wall clock, adaptive execution with
# skew handling for the hot movie and user keys, Arrow for the few
# Python stages, no web UI, and cleanup of the checkpoint files this
# context wrote once nothing refers to them any more.
DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tessera",
    shuffle_partitions: int | None = None,
    conf: dict | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    checkpoint_root(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure the context uses it.

    A cluster names it in ``spark.checkpoint.dir``. A local session without
    the setting gets a new private folder; a cluster session without it is
    an error, because a machine-local folder would not survive a lost
    executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; point it at shared storage"
            )
        configured = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _root_folder(spark: SparkSession) -> str:
    configured = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            configured = None
    if configured:
        return configured
    root = checkpoint_root(spark)
    # setCheckpointDir adds a random child folder; outputs sit beside it.
    return os.path.dirname(root.rstrip("/")) if root.startswith("/") else root


def work_path(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A path for a job's output under the shared folder.

    With ``fresh`` every call returns a new location, so a job never writes
    over a table it is reading.
    """
    base = _root_folder(spark).rstrip("/") + "/tessera-work"
    if fresh:
        return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    return f"{base}/{name}"


def folder_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """The lasting place of a job's output for one data folder, so that a
    further run over the folder goes on from what is stored."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, f"{name}-{digest}", fresh=False)
