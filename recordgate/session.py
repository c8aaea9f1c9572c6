"""Session helpers: a configured session for command-line use and shared work folders.

Jobs that write tables need a folder every executor can reach. It is taken from
``recordgate.work.dir`` if set, else from the cluster's ``spark.checkpoint.dir``.
Only a local-mode session with neither setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WORK_DIR_CONF = "recordgate.work.dir"


def build_session(master: str | None = None, app_name: str = "recordgate",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC time, AQE, no web UI."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Streaming dedupe keeps one key per change ever seen; RocksDB keeps that state on disk.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and models written by the jobs."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/") + "/recordgate"
    if not _is_local(spark):
        raise RuntimeError(
            f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="recordgate-")
    spark.conf.set(WORK_DIR_CONF, folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder for ``DataFrame.checkpoint``; set under the work root if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or work_root(spark) + "/checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: ``<work root>/<name>/<UTC time>-<random>``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{work_root(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")
